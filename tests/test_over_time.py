"""Allocation, contract cover, prices, transit times, subtotals and levels against plain loops."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import duckdb
import pytest

from procurelens.operators import allocation, duplicates, shifts, transit
from procurelens.plans import jobs
from tests.oracle import assert_same_rows, canonical, duckdb_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
LOTS = "SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at DESC) = 1"
ORDERS = "SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1"


def queues(data_dir):
    orders, lots = defaultdict(list), defaultdict(list)
    for row in duckdb_rows(f"SELECT supplier_id, order_date, order_id, qty_ordered FROM ({ORDERS})", data_dir):
        if None not in row and row[3] > 0:
            orders[row[0]].append(row[1:])
    for row in duckdb_rows(f"SELECT supplier_id, delivered_date, shipment_id, qty_delivered FROM ({LOTS})", data_dir):
        if None not in row and row[3] > 0:
            lots[row[0]].append(row[1:])
    return orders, lots


@SCALES
def test_deliveries_fill_orders_in_turn(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    orders, lots = queues(data_dir)
    expected = []
    for supplier in orders.keys() | lots.keys():
        open_orders = sorted(orders[supplier], key=lambda row: row[:2])
        open_lots = sorted(lots[supplier], key=lambda row: (row[0], row[1].encode()))
        while open_orders or open_lots:
            ordered, order_id, wanted = open_orders.pop(0) if open_orders else (None, None, math.inf)
            arrived, lot_id, sent = open_lots.pop(0) if open_lots else (None, None, math.inf)
            units = min(wanted, sent)
            wait = (arrived - ordered).days if order_id is not None and lot_id is not None else None
            expected.append((supplier, order_id, lot_id, units, wait))
            if order_id is not None and wanted > units:
                open_orders.insert(0, (ordered, order_id, wanted - units))
            if lot_id is not None and sent > units:
                open_lots.insert(0, (arrived, lot_id, sent - units))
    raw = jobs.load_raw(spark, data_dir)
    for rows_per_section in (allocation.ROWS_PER_SECTION, 20):  # whole lines, and lines cut into many sections
        found = allocation.allocate_deliveries(raw.orders, raw.shipments, rows_per_section)
        assert canonical(map(tuple, found.collect())) == canonical(expected)


@SCALES
def test_contract_cover_equals_a_look_at_every_day(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    span = duckdb_rows("SELECT min(order_date), max(order_date) FROM purchase_orders", data_dir)[0]
    terms, spend = defaultdict(set), Counter()
    for supplier, start, end in duckdb_rows("SELECT supplier_id, start_date, end_date FROM contracts", data_dir):
        if start and end:
            terms[supplier].add((start, end))
    for supplier, day, cents in duckdb_rows(
            "SELECT supplier_id, order_date, qty_ordered * round(unit_price * 100)::BIGINT FROM purchase_orders", data_dir):
        spend[supplier, day] += cents or 0
    expected = []
    for (supplier,) in duckdb_rows("SELECT DISTINCT supplier_id FROM suppliers", data_dir):
        run = None
        for number in range((span[1] - span[0]).days + 1):
            day = span[0] + timedelta(number)
            covered = any(start <= day <= end for start, end in terms[supplier])
            if run is None or run[4] != covered:
                run = [supplier, day, day, 0, covered, 0]
                expected.append(run)
            run[2], run[3], run[5] = day, run[3] + 1, run[5] + spend[supplier, day]
    found = jobs.contract_cover_gaps(spark, data_dir).collect()
    assert canonical(map(tuple, found), 6) == canonical([(*run[:5], run[5] / 100) for run in expected], 6)


@SCALES
def test_price_changes_look_back_one_price(spark, data_root, scale):
    sql = f"""
    WITH o AS ({ORDERS})
    SELECT o.order_id, supplier_id, order_date, unit_price, p.order_id, p.price, unit_price / nullif(p.price, 0) - 1
    FROM o LEFT JOIN LATERAL (
      SELECT q.order_id, q.unit_price AS price FROM o q
      WHERE q.supplier_id = o.supplier_id AND q.order_date < o.order_date AND q.unit_price IS NOT NULL
      ORDER BY q.order_date DESC, q.order_id DESC LIMIT 1) p ON true"""
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(jobs.price_change_at_order(spark, data_dir).collect(), sql, data_dir)


@SCALES
def test_survival_counts_lots_at_risk(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    today = duckdb_rows("SELECT max(loaded_at)::DATE FROM shipments", data_dir)[0][0]
    times = defaultdict(list)
    for supplier, shipped, delivered in duckdb_rows(
            f"SELECT supplier_id, shipped_date, delivered_date FROM ({LOTS})", data_dir):
        days = ((delivered or today) - shipped).days
        if days >= 0:
            times[supplier].append((days, delivered is not None))
    expected = []
    for supplier, lots in times.items():
        still_open = 1.0
        for days in sorted({days for days, delivered in lots if delivered}):
            at_risk = sum(other >= days for other, _ in lots)
            delivered = lots.count((days, True))
            still_open *= 1 - delivered / at_risk
            expected.append((supplier, days, at_risk, delivered, still_open))
    found = jobs.delivery_time_survival(spark, data_dir).collect()
    assert canonical(map(tuple, found)) == canonical(expected)


def test_survival_of_a_worked_example(spark):
    """Made up: delivered after 2, 2 and 5 days, one lot still open after 3 days, another after 9."""
    start, now = date(2024, 1, 1), date(2024, 1, 10)
    rows = [("a", 1, start, start + timedelta(2), now), ("b", 1, start, start + timedelta(2), now),
            ("c", 1, start, start + timedelta(5), now), ("d", 1, now - timedelta(3), None, now),
            ("e", 1, start, None, now), ("f", 1, now, start, now)]
    lots = spark.createDataFrame(rows, "shipment_id string, supplier_id long, shipped_date date, "
                                       "delivered_date date, loaded_at date")
    found = [tuple(row) for row in transit.delivery_time_survival(lots).orderBy("transit_days").collect()]
    assert found == [(1, 2, 5, 2, pytest.approx(0.6)), (1, 5, 2, 1, pytest.approx(0.3))]


@SCALES
def test_transit_quantiles_stay_within_their_error(spark, data_root, scale, scratch_dir):
    data_dir = f"{data_root}/{scale}"
    days = defaultdict(list)
    for supplier, quarter, transit_days in duckdb_rows(
            f"SELECT supplier_id, year(delivered_date) || '-Q' || quarter(delivered_date), delivered_date - shipped_date "
            f"FROM ({LOTS}) WHERE delivered_date IS NOT NULL", data_dir):
        days[supplier, quarter].append(transit_days)
    found = jobs.transit_quantiles(spark, data_dir, f"{scratch_dir}/summaries").collect()
    assert {(row.supplier_id, row.quarter): row.lots for row in found} == {key: len(v) for key, v in days.items()}
    for row in found:
        ranked = sorted(days[row.supplier_id, row.quarter])
        for share, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            ranks = [rank for rank, other in enumerate(ranked, 1) if other == value]
            assert min(abs(rank - share * len(ranked)) for rank in ranks) <= 0.01 * len(ranked) + 1


def test_merged_sketches_keep_their_error(spark, scratch_dir):
    rng = random.Random(7)
    days = [int(rng.expovariate(0.01)) for _ in range(60_000)]
    first = date(2023, 1, 1)
    rows = [(str(n), 1, first + timedelta(n % 700 - wait), first + timedelta(n % 700), first)
            for n, wait in enumerate(days)]
    lots = spark.createDataFrame(rows, "shipment_id string, supplier_id long, shipped_date date, "
                                       "delivered_date date, loaded_at date")
    transit.write_transit_summaries(lots, scratch_dir + "/all")
    row = transit.transit_quantiles(spark.read.parquet(scratch_dir + "/all")).first()
    ranked = sorted(days)
    assert row.lots == len(days)
    for share, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
        low, high = ranked.index(value) + 1, len(ranked) - ranked[::-1].index(value)
        assert low - 600 <= share * len(ranked) <= high + 600


CUBE_SQL = """
WITH s AS (SELECT supplier_id, min(upper(trim(country))) AS country, max(lead_time_days) AS lead
           FROM suppliers GROUP BY 1),
moves AS (
  SELECT supplier_id, strftime(order_date, '%Y-%m') AS m, qty_ordered AS wanted, NULL AS sent,
         qty_ordered * round(unit_price * 100)::HUGEINT AS cents,
         EXISTS (FROM contracts c WHERE c.contract_id = o.contract_id
                 AND o.order_date BETWEEN c.start_date AND c.end_date) AS inside, NULL AS on_time
  FROM purchase_orders o WHERE order_date IS NOT NULL
  UNION ALL
  SELECT h.supplier_id, strftime(delivered_date, '%Y-%m'), NULL, qty_delivered, NULL, NULL,
         CASE WHEN order_id IN (SELECT order_id FROM purchase_orders WHERE order_date IS NOT NULL)
              THEN coalesce(delivered_date - shipped_date <= lead, false)::INT END
  FROM shipments h JOIN s USING (supplier_id) WHERE delivered_date IS NOT NULL)
SELECT '{level}', '{period}', {country}, {supplier}, {month}, coalesce(sum(wanted), 0), coalesce(sum(sent), 0),
       coalesce(sum(sent), 0) / nullif(coalesce(sum(wanted), 0), 0), avg(on_time), coalesce(sum(cents), 0) / 100,
       coalesce(sum(cents) FILTER (NOT inside), 0) / nullif(sum(cents), 0)
FROM moves JOIN s USING (supplier_id) GROUP BY ALL
"""


@SCALES
def test_every_subtotal_equals_its_own_query(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for level, country, supplier in [("supplier", "country", "supplier_id"), ("country", "country", "NULL"),
                                     ("all", "NULL", "NULL")]:
        for period, month in [("month", "m"), ("all", "NULL")]:
            expected += duckdb_rows(CUBE_SQL.format(level=level, period=period, country=country, supplier=supplier,
                                                    month=month), data_dir)
    found = jobs.kpi_cube(spark, data_dir).collect()
    assert canonical(map(tuple, found), 6) == canonical(expected, 6)


def cost(lots, on_time, cuts):
    total = 0.0
    for start, end in zip(cuts, [*cuts[1:], len(lots)]):
        n, k = sum(lots[start:end]), sum(on_time[start:end])
        total += math.log(sum(lots)) - sum(part * math.log(part / n) for part in (k, n - k) if part)
    return total


def test_levels_equal_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(60):
        lots = [rng.randint(1, 40) for _ in range(rng.randint(1, 8))]
        on_time = [rng.choice([0, n // 2, n]) for n in lots]
        splits = [[0, *cuts] for size in range(len(lots)) for cuts in combinations(range(1, len(lots)), size)]
        least = min(cost(lots, on_time, cuts) for cuts in splits)
        tied = [cuts for cuts in splits if cost(lots, on_time, cuts) <= least + 1e-9]
        assert shifts.split_levels(lots, on_time) == min(tied, key=lambda cuts: (len(cuts), cuts))
    assert shifts.split_levels([50] * 12, [45] * 5 + [20] * 7) == [0, 5]


@SCALES
def test_levels_cover_the_monthly_rates(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    months = defaultdict(list)
    for row in jobs.monthly_on_time_rate(spark, data_dir).where("year_month is not null").collect():
        months[row.supplier_id, row.supplier_name].append(row.year_month)
    runs = defaultdict(list)
    for row in jobs.on_time_shifts(spark, data_dir).collect():
        runs[row.supplier_id, row.supplier_name].append(row)
    assert runs.keys() == months.keys()
    for key, own in runs.items():
        own.sort(key=lambda row: row.from_month)
        assert (own[0].from_month, own[-1].to_month) == (min(months[key]), max(months[key]))
        assert own[0].change is None
        for before, after in zip(own, own[1:]):
            assert before.to_month < after.from_month
            assert after.change == pytest.approx(after.on_time_rate - before.on_time_rate)


def test_every_similar_name_is_found(spark):
    """Made up: supplier names, some with planted misspellings."""
    rng = random.Random(11)
    names = ["".join(rng.choices("abé ", k=rng.randint(1, 12))) for _ in range(250)]
    names += [f"{rng.choice(['nor', 'sud', 'ost'])}{rng.choice(['val', 'gor'])} {rng.choice(['metals', 'foods'])} s.a. de c.v."
              for _ in range(60)]
    for _ in range(120):
        text = list(rng.choice(names))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "A", " "])
        names.append("".join(text))
    rows = [(n % 400, name) for n, name in enumerate(names)] + [(1, None), (2, "  "), (None, "abc")]
    found = duplicates.supplier_duplicates(spark.createDataFrame(rows, "supplier_id long, supplier_name string"))
    best = {}
    plain = [(key, " ".join(name.lower().split())) for key, name in rows if name and name.strip() and key is not None]
    con = duckdb.connect()
    con.execute("CREATE TABLE n (id BIGINT, name VARCHAR)")
    con.executemany("INSERT INTO n VALUES (?, ?)", plain)
    for a, one, b, two in con.execute("SELECT a.id, a.name, b.id, b.name FROM n a JOIN n b ON a.id < b.id "
                                      "AND abs(length(a.name) - length(b.name)) <= 2").fetchall():
        row = list(range(len(two) + 1))
        for i, letter in enumerate(one, 1):
            last, row[0] = row[0], i
            for j, other in enumerate(two, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (letter != other))
        if row[-1] <= 2:
            best[a, b] = min(row[-1], best.get((a, b), 2))
    assert len(best) > 100
    assert {(row[0], row[1]): row[2] for row in found.collect()} == best
