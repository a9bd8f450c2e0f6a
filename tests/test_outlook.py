"""Dependencies, delivery changes, forecasts, alerts and calibrated risk against plain loops."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from statistics import mean, pstdev

import pytest

from procurelens.operators import changes, dependencies, outlook
from procurelens.operators.model import OneClassLabelsError
from procurelens.plans import jobs
from tests.oracle import canonical, duckdb_rows
from tests.shuffle_files import count_shuffle_files, leaves_no_more_than

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rules_by_definition(rows, columns):
    def holds(left, target):
        seen = {}
        return all(seen.setdefault(tuple(row[i] for i in left), target(row)) == target(row) for row in rows)

    found = set()
    targets = {name: (lambda row, i=i: row[i]) for i, name in enumerate(columns)} | {"*": tuple}
    for name, target in targets.items():
        lefts = []
        for size in range(len(columns) + 1):
            for left in combinations(range(len(columns)), size):
                if name in [columns[i] for i in left] or any(set(other) <= set(left) for other in lefts):
                    continue
                if holds(left, target):
                    lefts.append(left)
                    found.add((tuple(columns[i] for i in left), name))
    return found


@pytest.mark.parametrize("first_rows", [1, 10, 1000])
def test_rules_equal_their_definition(spark, first_rows):
    rng = random.Random(first_rows)
    rows = []
    for number in range(60):
        a, b = rng.randrange(12), rng.choice(["x", "y", None])
        rows.append((a, b, a % 4 if a % 3 else None, float(number // 2), "same"))
    table = spark.createDataFrame(rows, "a int, b string, c int, d double, e string")
    assert dependencies.table_rules(table, first_rows) == rules_by_definition(rows, table.columns)


def test_rules_of_odd_tables(spark):
    table = spark.createDataFrame([(1, None)] * 3, "a int, b string")
    assert dependencies.table_rules(table) == {((), "a"), ((), "b"), ((), "*")}
    assert dependencies.table_rules(table.limit(0)) == {((), "a"), ((), "b"), ((), "*")}


def test_search_for_rules_leaves_no_shuffle_files(spark):
    table = spark.range(3000).selectExpr("id", "id % 1500 AS half", "id % 7 AS day")
    before = count_shuffle_files(spark)
    assert (("id",), "*") in dependencies.table_rules(table, first_rows=100)
    assert leaves_no_more_than(spark, before)


def test_dependencies_of_all_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    found = {tuple(row) for row in jobs.table_dependencies(spark, data_dir).collect()}
    for name in ("suppliers", "contracts"):
        table = getattr(jobs.load_raw(spark, data_dir), name)
        rules = rules_by_definition([tuple(row) for row in table.collect()], table.columns)
        assert {row[1:] for row in found if row[0] == name} == {(",".join(left), target) for left, target in rules}


@SCALES
def test_delivery_diff_counts_every_record(spark, data_root, scale, scratch_dir):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for name, keys in changes.RECORD_KEYS.items():
        columns = f"{', '.join(keys)}, * EXCLUDE ({', '.join(keys)})"
        old, new = (duckdb_rows(f"SELECT {columns} FROM read_parquet('{data_dir}/{prefix}{name}.parquet')", data_dir)
                    for prefix in ("", "clean_"))
        sides = [defaultdict(Counter), defaultdict(Counter)]
        for side, rows in zip(sides, (old, new)):
            for row in rows:
                side[row[:len(keys)]][row] += 1
        before, after = sides
        both = before.keys() & after.keys()
        same = sum(before[key] == after[key] for key in both)
        expected.append((name, len(old), len(new), len(after.keys() - both), len(before.keys() - both),
                         len(both) - same, same))
    assert canonical(map(tuple, jobs.delivery_diff(spark, data_dir, scratch_dir).collect())) == canonical(expected)
    stored = spark.read.parquet(f"{scratch_dir}/purchase_orders.parquet")
    orders = next(row for row in expected if row[0] == "purchase_orders")
    assert stored.select("order_id").distinct().count() == sum(orders[3:6])


def test_a_delivery_equal_to_the_published_tables_changes_nothing(spark, data_root):
    for row in jobs.delivery_diff(spark, f"{data_root}/odd", prefix="").collect():
        assert (row.added, row.removed, row.changed) == (0, 0, 0) and row.published_rows == row.delivered_rows


@SCALES
def test_forecasts_equal_a_loop_over_months(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    orders = duckdb_rows("""
        SELECT supplier_id, year(order_date) * 12 + month(order_date) - 1, coalesce(qty_ordered, 0)
        FROM (FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
        WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL""", data_dir)
    running = max(month for _, month, _ in orders)
    units = defaultdict(Counter)
    for supplier, month, quantity in orders:
        units[supplier][month] += quantity
    expected = []
    for supplier, by_month in units.items():
        series = [by_month[month] for month in range(min(by_month), running)]
        if not series:
            continue
        fits = []
        for tenth in range(1, 11):
            level, errors = series[0], []
            for value in series[1:]:
                errors.append(value - level)
                level = tenth / 10 * value + (1 - tenth / 10) * level
            fits.append((sum(e * e for e in errors), tenth / 10, level, errors))
        least = min(fits)[0]
        _, alpha, level, errors = next(fit for fit in fits if fit[0] <= least + 0.001)
        expected.append((supplier, len(series), alpha, date(running // 12, running % 12 + 1, 1), float(level),
                         mean(map(abs, errors)) if errors else None))
    found = jobs.demand_forecast(spark, data_dir).collect()
    assert canonical(map(tuple, found), 6) == canonical(expected, 6)


@SCALES
def test_alerts_are_logged_once(spark, data_root, scale, scratch_dir):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for metric, rates in (("on_time", jobs.monthly_on_time_rate(spark, data_dir)),
                          ("fill_rate", jobs.monthly_fill_rate(spark, data_dir))):
        series = defaultdict(list)
        for supplier, name, month, rate in {tuple(row) for row in rates.collect()}:
            if month is not None and rate is not None:
                series[supplier, name].append((month, rate))
        for key, rows in series.items():
            rows.sort()
            for place in range(3, len(rows)):
                before = [rate for _, rate in rows[max(place - 6, 0):place]]
                month, rate = rows[place]
                if rate < 0.95 and round(rate, 9) < round(mean(before) - 2 * pstdev(before), 9):
                    expected.append((metric, *key, month, rate, mean(before)))
    for _ in range(2):
        log = jobs.supply_risk_alerts(spark, data_dir, f"{scratch_dir}/log").collect()
        assert canonical(map(tuple, log)) == canonical(expected)


def test_an_alert_needs_three_months_and_a_clear_fall(spark):
    """Made-up rates of three suppliers."""
    rates = {1: [0.9, 0.9, 0.9, 0.8], 2: [0.9, 0.9, 0.1], 3: [1.0, 0.5, 1.0, 0.5]}
    rows = [(supplier, None, f"2024-{month:02}", rate)
            for supplier, values in rates.items() for month, rate in enumerate(values, 1)]
    frame = spark.createDataFrame(rows, "supplier_id long, supplier_name string, year_month string, on_time_rate double")
    fill = frame.withColumnRenamed("on_time_rate", "fill_rate").limit(0)
    found = outlook.service_alerts(frame, fill).collect()
    assert [(row.supplier_id, row.year_month, row.rate) for row in found] == [(1, "2024-04", 0.8)]
