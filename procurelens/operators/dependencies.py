"""Discovery of keys and functional dependencies.

Some columns determine another when no two rows agree in them and differ in it.
Rows at hand can only refute this, so a few are searched first, which leaves few
rules to check on the whole table.  Every check that fails returns rows that break
the rule; they join the rows at hand, and the search runs again until all rules hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.session import collect_once

# Stands for all columns of a row: what determines it is a key.
WHOLE_ROW = "*"
FIRST_ROWS = 5_000
WITNESSES = 50
# A column deals out rows only if none of its values holds a larger share of those seen.
MOST_IN_ONE_TASK = 0.01
# Most wrong rules are refuted by a small part of the table; those left meet all rows.
SHARES = (16, 1)

Rule = tuple[tuple[str, ...], str]


def _codes(values: Iterable) -> np.ndarray:
    """A number per distinct value; NULL equals NULL, NaN equals NaN and -0.0 equals 0.0."""
    seen: dict = {}
    return np.array([seen.setdefault(repr(v + 0.0) if isinstance(v, float) else v, len(seen))
                     for v in values], np.int64)


def _refine(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Number the groups that remain when each group is split by ``codes``."""
    return np.unique(groups * (len(codes) + 1) + codes, return_inverse=True)[1]


def minimal_rules(rows: list[tuple], columns: list[str]) -> set[Rule]:
    """Every rule that holds in ``rows`` and fails once a column is taken from its left side.

    Left sides grow by one column at a time.  One that includes a smaller one with
    the same right side is skipped, and one that is a key is not extended.
    """
    table = [_codes(values) for values in zip(*rows)] if rows else [np.zeros(0, np.int64)] * len(columns)
    whole = reduce(_refine, table)
    groups = {(): np.zeros(len(rows), np.int64)}
    found: dict[int, list[set[int]]] = {target: [] for target in range(len(columns) + 1)}
    for size in range(len(columns) + 1):
        for left in combinations(range(len(columns)), size):
            if any(smaller <= set(left) for smaller in found[len(columns)]):
                continue
            if left:
                groups[left] = _refine(groups[left[:-1]], table[left[-1]])
            n_groups = len(np.unique(groups[left]))
            for target, codes in enumerate([*table, whole]):
                if target in left or any(smaller <= set(left) for smaller in found[target]):
                    continue
                if len(np.unique(_refine(groups[left], codes))) == n_groups:
                    found[target].append(set(left))
    names = [*columns, WHOLE_ROW]
    return {(tuple(columns[i] for i in sorted(left)), names[target])
            for target, lefts in found.items() for left in lefts}


def _group_id(left: tuple[str, ...]) -> Column:
    return F.xxhash64(*left) if left else F.lit(0).cast("bigint")


def _broken_groups(rows: DataFrame, left: tuple[str, ...], targets: list[str]) -> DataFrame:
    """Up to WITNESSES groups for each of ``targets`` that rows equal in ``left`` differ in.

    ``rows`` are all different, so more than one of them in a group breaks a key.
    """
    columns = [target for target in targets if target != WHOLE_ROW]
    groups = rows.groupBy(*left).agg(F.count("*").alias("_rows"), *[
        extreme(f"`{name}`").alias(f"_{kind}_{name}") for name in columns
        for kind, extreme in (("min", F.min), ("max", F.max), ("set", F.count))])

    def broken(target: str) -> Column:
        if target == WHOLE_ROW:
            return F.col("_rows") > 1
        low, high, filled = (F.col(f"`_{kind}_{target}`") for kind in ("min", "max", "set"))
        return (low != high) | ((filled > 0) & (filled < F.col("_rows")))

    group = _group_id(left)
    found = groups.groupBy(F.pmod(group, F.lit(WITNESSES)).alias("_share")).agg(
        F.array(*[F.min(F.when(broken(target), group)) for target in targets]).alias("groups"))
    return found.select(F.explode("groups").alias("group")).where("group is not null")


def _counterexamples(table: DataFrame, groups: list[tuple[Column, list[str]]]) -> DataFrame:
    """Two rows that differ in a target, for each group and each of its targets that has such rows.

    ``groups`` holds, per left side, a row's group (NULL for rows of no interest) and the targets.
    """
    columns = table.columns
    numbers = {target: number for number, target in enumerate([*columns, WHOLE_ROW])}
    cases = F.array(*[F.struct(F.lit(left).alias("left"), group.alias("id"), F.lit(numbers[target]).alias("target"))
                      for left, (group, targets) in enumerate(groups) for target in targets])
    rows = (table.where(F.coalesce(*[group for group, _ in groups]).isNotNull())
            .select(F.struct(*columns).alias("row"), F.explode(cases).alias("case")).where("case.id is not null"))
    # The target's value comes first, so the extremes differ in it if any two rows do.
    whole = F.col("case.target") == numbers[WHOLE_ROW]
    value = F.struct(*[F.when(whole | (F.col("case.target") == numbers[name]), F.col(f"row.`{name}`")).alias(f"v{numbers[name]}")
                       for name in columns])
    ranked = rows.select("case", F.struct(value.alias("value"), "row").alias("ranked"))
    return (ranked.groupBy("case").agg(F.min("ranked").alias("low"), F.max("ranked").alias("high"))
            .select(F.explode(F.array("low.row", "high.row")).alias("row")))


def _spread_column(left: tuple[str, ...], columns: list[str], seen: set[tuple]) -> str | None:
    """The column of ``left`` whose most frequent value is rarest, if that is rare enough."""
    shares = {name: max(Counter(row[columns.index(name)] for row in seen).values()) / len(seen)
              for name in left if seen}
    best = min(shares, key=shares.get, default=None)
    return best if best and shares[best] <= MOST_IN_ONE_TASK else None


def _refute(table: DataFrame, rules: set[Rule], seen: set[tuple], share: int) -> set[tuple]:
    """Rows of ``table`` that break those of ``rules`` that do not hold.

    The table is dealt out by one column at a time, and all rules with this column on
    their left side are checked where its rows then are.  Of the column's values, one
    in ``share`` is taken with all its rows.
    """
    by_left: dict[tuple[str, ...], list[str]] = {}
    for left, target in sorted(rules):
        by_left.setdefault(left, []).append(target)
    by_column: dict[str | None, list[tuple[str, ...]]] = {}
    for left in by_left:
        by_column.setdefault(_spread_column(left, table.columns, seen), []).append(left)
    broken = []
    for column, lefts in by_column.items():
        taken = F.pmod(F.xxhash64(*([column] if column else table.columns)), F.lit(share)) == 0
        rows = table.where(taken) if share > 1 else table
        rows = (rows.repartition(column) if column else rows).distinct()
        suspects: dict[tuple[str, ...], set[int]] = {}
        for number, group in collect_once(reduce(DataFrame.unionByName, [
                _broken_groups(rows, left, by_left[left]).select(F.lit(number).alias("left"), "group")
                for number, left in enumerate(lefts)])):
            suspects.setdefault(lefts[number], set()).add(group)
        broken += [(F.when(taken & _group_id(left).isin(sorted(groups)), _group_id(left)), by_left[left])
                   for left, groups in suspects.items()]
    return {tuple(found["row"]) for found in collect_once(_counterexamples(table, broken))} if broken else set()


def table_rules(table: DataFrame, first_rows: int = FIRST_ROWS) -> set[Rule]:
    """All minimal rules of ``table``, as (columns, determined column or ``*`` for a key).

    ``first_rows`` sets how many rows the search starts with.  It changes the time
    taken, not the result: each rule returned was checked on all rows, and each one
    left out is broken by rows that were seen.  The number of possible left sides
    doubles with every column, so very wide tables should be cut into parts.
    """
    columns = table.columns
    first = [tuple(row) for row in table.limit(first_rows).collect()]
    seen = set(first)
    if len(first) < first_rows:
        return minimal_rules(list(seen), columns)
    for share in SHARES:
        checked: set[Rule] = set()
        while True:
            rules = minimal_rules(list(seen), columns)
            keys = {left for left, target in rules if target == WHOLE_ROW}
            # A key determines every column, so its other rules need no check of their own.
            unsure = {(left, target) for left, target in rules - checked if target == WHOLE_ROW or left not in keys}
            if not unsure:
                break
            seen |= _refute(table, unsure, seen, share)
            checked |= unsure
    return rules


def table_dependencies(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and minimal rule; ``dependent`` is ``*`` where columns are a key."""
    rows = [(name, ",".join(left), target) for name, table in tables.items()
            for left, target in sorted(table_rules(table))]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, determinant string, dependent string")
