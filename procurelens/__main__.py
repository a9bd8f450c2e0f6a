"""Run one job from the command line.

    python -m procurelens JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--rows N]
                          [--master URL]

JOB is a function of ``procurelens.plans.jobs`` or ``procurelens.plans.stages``
taking (spark, data_dir); ``--set`` gives its further parameters, as JSON or
plain text (``--set n=6 --set 'ids=[17, 42]'``).  Without ``--out`` the first rows are printed;
with it, the full result is written as Parquet (replacing PATH).  A run with a
failed stage exits with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from procurelens.plans import jobs, stages
from procurelens.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stages):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def setting(text: str) -> tuple[str, object]:
    """Name and value of ``NAME=VALUE``; a value that is no JSON is plain text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="procurelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--set", action="append", default=[], type=setting, dest="settings",
                        metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    settings = dict(args.settings)
    unknown = settings.keys() - set(list(inspect.signature(known[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(f"procurelens-{args.job}", master=args.master)
    result = known[args.job](spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return int("status" in result.columns and not result.where("status = 'failed'").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
