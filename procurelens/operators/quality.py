"""Data-quality rules for the raw tables.

Rules, in gate order:

1. ``null_check``: supplier id and name hold no NULL;
2. ``negative_check``: no value below zero in five numeric columns (zero and
   NULL pass);
3. ``orphan_check``: every distinct order supplier id, NULL included, occurs
   in the supplier master.

The report reduces each table with a single aggregation (orders with one
grouping by supplier that serves two rules).
Nothing is repaired or dropped; the gate only decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NULL_CHECKED = [("suppliers", "supplier_id"), ("suppliers", "supplier_name")]
NEGATIVE_CHECKED = [
    ("suppliers", "lead_time_days"),
    ("suppliers", "quality_score"),
    ("purchase_orders", "qty_ordered"),
    ("purchase_orders", "unit_price"),
    ("shipments", "qty_delivered"),
]
ORPHAN_CHECKED = [("purchase_orders", "supplier_id")]
RULES = ["null_check", "negative_check", "orphan_check"]

# Sort keys of the violation sample, per table.
SAMPLE_KEYS = {
    "suppliers": ["supplier_id"],
    "purchase_orders": ["order_id", "loaded_at"],
    "shipments": ["shipment_id", "loaded_at"],
}
SAMPLE_SIZE = 5


class QualityGateError(ValueError):
    """Raised when a quality rule fails; carries its counts and the first rows at fault."""

    def __init__(self, rule: str, table: str, column: str, bad_count: int, sample: list[dict]):
        super().__init__(f"quality gate failed: {rule} on {table}.{column}: "
                         f"{bad_count} bad value(s), first rows: {sample}")
        self.rule, self.table, self.column, self.bad_count = rule, table, column, bad_count
        self.sample = sample


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _long_form(counts: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    """Turn one wide row of per-column counts into one row per column."""
    entries = F.array(*[F.struct(F.lit(table).alias("table_name"),
                                 F.lit(c).alias("column_name"),
                                 F.col(c).alias(value)) for c in columns])
    return counts.select(F.explode(entries).alias("e")).select("e.*")


def null_counts(suppliers: DataFrame) -> DataFrame:
    """NULL count of every checked supplier column, zero counts included."""
    cols = [c for _, c in NULL_CHECKED]
    counts = suppliers.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in cols])
    return (_long_form(counts, "suppliers", cols, "null_count")
            .select("column_name", "null_count",
                    (F.col("null_count") > 0).alias("failed")))


def negative_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count of values below zero per checked column (one scan per table)."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NEGATIVE_CHECKED):
        cols = [c for t, c in NEGATIVE_CHECKED if t == table]
        counts = tables[table].agg(*[_count_if(F.col(c) < 0).alias(c) for c in cols])
        parts.append(_long_form(counts, table, cols, "negative_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failed", F.col("negative_count") > 0)


def orphan_suppliers(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct order supplier ids missing from the master (NULL is an orphan).

    Orders are reduced to one row per supplier id (with its row count) by a
    partial aggregation before the anti join, so a supplier holding many
    orders costs nothing extra.
    """
    used = orders.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("order_rows"))
    known = suppliers.select("supplier_id").distinct()
    return used.join(known, "supplier_id", "left_anti")


def _report_rows(counts: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Long-form rows (rule, table, column, bad_count) from one wide count row."""
    structs = [F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.col(field).cast("bigint").alias("bad_count"))
               for rule, table, column, field in entries]
    return counts.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def dq_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule's outcome per checked column, ranked in gate order.

    Each table is read once: suppliers and shipments by one aggregation,
    orders by one grouping per supplier id whose rows, matched against the
    known ids, give both the negative-value totals and the orphan count.
    """
    suppliers, orders = tables["suppliers"], tables["purchase_orders"]
    sup_cols = [c for t, c in NEGATIVE_CHECKED if t == "suppliers"]
    ord_cols = [c for t, c in NEGATIVE_CHECKED if t == "purchase_orders"]
    ship_cols = [c for t, c in NEGATIVE_CHECKED if t == "shipments"]

    sup = suppliers.agg(*[_count_if(F.col(c).isNull()).alias(f"null_{c}")
                          for _, c in NULL_CHECKED],
                        *[_count_if(F.col(c) < 0).alias(f"neg_{c}") for c in sup_cols])
    by_supplier = orders.groupBy("supplier_id").agg(
        *[_count_if(F.col(c) < 0).alias(f"neg_{c}") for c in ord_cols])
    known = suppliers.select("supplier_id").distinct().withColumn("known", F.lit(True))
    ords = by_supplier.join(known, "supplier_id", "left").agg(
        *[F.coalesce(F.sum(f"neg_{c}"), F.lit(0)).alias(f"neg_{c}") for c in ord_cols],
        _count_if(F.col("known").isNull()).alias("orphans"))
    ship = tables["shipments"].agg(*[_count_if(F.col(c) < 0).alias(f"neg_{c}")
                                     for c in ship_cols])

    parts = [
        _report_rows(sup, [("null_check", t, c, f"null_{c}") for t, c in NULL_CHECKED]
                     + [("negative_check", "suppliers", c, f"neg_{c}") for c in sup_cols]),
        _report_rows(ords, [("negative_check", "purchase_orders", c, f"neg_{c}")
                            for c in ord_cols]
                     + [("orphan_check", t, c, "orphans") for t, c in ORPHAN_CHECKED]),
        _report_rows(ship, [("negative_check", "shipments", c, f"neg_{c}") for c in ship_cols]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = [("null_check", t, c) for t, c in NULL_CHECKED]
    order += [("negative_check", t, c) for t, c in NEGATIVE_CHECKED]
    order += [("orphan_check", t, c) for t, c in ORPHAN_CHECKED]
    rank = F.lit(None).cast("int")
    for i, (r, t, c) in reversed(list(enumerate(order, start=1))):
        hit = (F.col("rule") == r) & (F.col("table_name") == t) & (F.col("column_name") == c)
        rank = F.when(hit, F.lit(i)).otherwise(rank)
    return report.select("rule", "table_name", "column_name", "bad_count",
                         (F.col("bad_count") == 0).alias("passed"), rank.alias("rank"))


def quality_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: whether every rule passes, else the first failing rule and column."""
    report = dq_report(tables)
    first = report.agg(F.min_by(
        F.when(~F.col("passed"), F.struct("rule", "column_name", "bad_count")),
        F.when(~F.col("passed"), F.col("rank"))).alias("f"))
    return first.select(
        F.col("f").isNull().alias("passed"),
        F.col("f.rule").alias("failed_rule"),
        F.col("f.column_name").alias("failed_column"),
        F.coalesce(F.col("f.bad_count"), F.lit(0)).cast("bigint").alias("bad_count"))


def enforce_quality_gate(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`QualityGateError` for the first failing rule, if any."""
    report = dq_report(tables).where(~F.col("passed")).orderBy("rank").limit(1).collect()
    if report:
        r = report[0]
        raise QualityGateError(r["rule"], r["table_name"], r["column_name"], r["bad_count"],
                               _first_faults(tables, r["rule"], r["table_name"], r["column_name"]))


def _first_faults(tables: dict[str, DataFrame], rule: str, table: str, column: str) -> list[dict]:
    """Keys and value of the first few rows that break a rule, in key order."""
    rows, keys = tables[table], SAMPLE_KEYS[table]
    if rule == "orphan_check":
        bad = rows.join(tables["suppliers"].select("supplier_id").distinct(), "supplier_id", "left_anti")
    else:
        bad = rows.where(F.col(column).isNull() if rule == "null_check" else F.col(column) < 0)
    shown = list(dict.fromkeys([*keys, column]))
    return [row.asDict() for row in bad.select(*shown).orderBy(*shown).limit(SAMPLE_SIZE).collect()]


def violation_sample(tables: dict[str, DataFrame], n: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``n`` offending rows per failing non-negative rule, in key order.

    Each column's sample is a distributed top-n (every partition keeps its
    own n smallest keys), so no task gathers all failing rows.
    """
    parts = []
    for table, column in NEGATIVE_CHECKED:
        keys = SAMPLE_KEYS[table]
        df = tables[table]
        row_key = F.col(keys[0]).cast("string")
        loaded = F.col("loaded_at") if "loaded_at" in keys else F.lit(None)
        bad = (df.where(F.col(column) < 0)
               .orderBy(*keys, column)
               .select(row_key.alias("row_key"),
                       loaded.cast("timestamp_ntz").alias("loaded_at"),
                       F.col(column).cast("double").alias("bad_value")))
        parts.append(bad.limit(n).select(F.lit(table).alias("table_name"),
                                         F.lit(column).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_faults(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The checked tables with ``faults``, the rules each row breaks and the columns at fault.

    A supplier row at fault does not count as known, so orders that name only
    such rows break the orphan rule.
    """
    def listed(checks: list[tuple[str, str, F.Column]]) -> F.Column:
        return F.array_compact(F.array(*[
            F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
            for rule, column, broken in checks]))

    checks = {table: [] for table in SAMPLE_KEYS}
    for table, column in NULL_CHECKED:
        checks[table].append(("null_check", column, F.col(column).isNull()))
    for table, column in NEGATIVE_CHECKED:
        checks[table].append(("negative_check", column, F.col(column) < 0))
    marked = {table: tables[table].withColumn("faults", listed(checks[table]))
              for table in ("suppliers", "shipments")}

    known = (marked["suppliers"].where(F.size("faults") == 0).select("supplier_id").distinct()
             .withColumn("_known", F.lit(True)))
    orders = tables["purchase_orders"]
    orphan = ("orphan_check", "supplier_id", F.col("_known").isNull())
    marked["purchase_orders"] = (
        orders.join(known, "supplier_id", "left")
        .select(*orders.columns, listed([*checks["purchase_orders"], orphan]).alias("faults")))
    return marked


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, filled values and different values of every column of a table.

    Each column is counted on its own, since counting several columns' different values
    at once would copy every row per column.  ``table`` should be stored in columns.
    """
    return reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("row_count"), F.count(column).alias("filled_count"),
                  F.count_distinct(column).alias("distinct_count"))
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for column in table.columns])


# Equivalent SQL (DuckDB, over the raw tables).
QUARANTINED_ROWS_SQL = """
WITH checked AS (
  SELECT *, [
      CASE WHEN supplier_id IS NULL THEN 'null_check/supplier_id' END,
      CASE WHEN supplier_name IS NULL THEN 'null_check/supplier_name' END,
      CASE WHEN lead_time_days < 0 THEN 'negative_check/lead_time_days' END,
      CASE WHEN quality_score < 0 THEN 'negative_check/quality_score' END] AS faults
  FROM suppliers),
found AS (
  SELECT 'suppliers' AS t, CAST(supplier_id AS VARCHAR) AS id, unnest(faults) AS fault FROM checked
  UNION ALL
  SELECT 'purchase_orders', CAST(order_id AS VARCHAR), unnest([
      CASE WHEN qty_ordered < 0 THEN 'negative_check/qty_ordered' END,
      CASE WHEN unit_price < 0 THEN 'negative_check/unit_price' END,
      CASE WHEN NOT EXISTS (FROM checked c WHERE c.supplier_id = o.supplier_id AND list_count(faults) = 0)
           THEN 'orphan_check/supplier_id' END])
  FROM purchase_orders o
  UNION ALL
  SELECT 'shipments', shipment_id, 'negative_check/qty_delivered' FROM shipments
  WHERE qty_delivered < 0)
SELECT t AS table_name, id AS record_id, split_part(fault, '/', 1) AS rule,
       split_part(fault, '/', 2) AS column_name
FROM found WHERE fault IS NOT NULL
"""

NULL_COUNTS_SQL = """
SELECT 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_count,
       count(*) FILTER (WHERE supplier_id IS NULL) > 0 AS failed FROM suppliers
UNION ALL
SELECT 'supplier_name', count(*) FILTER (WHERE supplier_name IS NULL),
       count(*) FILTER (WHERE supplier_name IS NULL) > 0 FROM suppliers
"""

_NEG = """SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} < 0) AS negative_count,
       count(*) FILTER (WHERE {c} < 0) > 0 AS failed FROM {t}"""
NEGATIVE_COUNTS_SQL = "\nUNION ALL\n".join(_NEG.format(t=t, c=c) for t, c in NEGATIVE_CHECKED)

ORPHAN_SUPPLIERS_SQL = """
SELECT supplier_id, count(*) AS order_rows FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = o.supplier_id)
GROUP BY supplier_id
"""

DQ_REPORT_SQL = f"""
SELECT 'null_check' AS rule, 'suppliers' AS table_name, column_name, null_count AS bad_count,
       null_count = 0 AS passed,
       CAST(CASE column_name WHEN 'supplier_id' THEN 1 ELSE 2 END AS INTEGER) AS rank
FROM ({NULL_COUNTS_SQL})
UNION ALL
SELECT 'negative_check', table_name, column_name, negative_count, negative_count = 0,
       CAST(CASE column_name WHEN 'lead_time_days' THEN 3 WHEN 'quality_score' THEN 4
            WHEN 'qty_ordered' THEN 5 WHEN 'unit_price' THEN 6 ELSE 7 END AS INTEGER)
FROM ({NEGATIVE_COUNTS_SQL})
UNION ALL
SELECT 'orphan_check', 'purchase_orders', 'supplier_id', count(*), count(*) = 0,
       CAST(8 AS INTEGER)
FROM ({ORPHAN_SUPPLIERS_SQL})
"""

QUALITY_GATE_SQL = f"""
WITH r AS ({DQ_REPORT_SQL}),
f AS (SELECT * FROM r WHERE NOT passed ORDER BY rank LIMIT 1)
SELECT (SELECT count(*) FROM f) = 0 AS passed,
       (SELECT rule FROM f) AS failed_rule,
       (SELECT column_name FROM f) AS failed_column,
       coalesce((SELECT bad_count FROM f), 0) AS bad_count
"""

_SAMPLE = """SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key,
         {ts} AS loaded_at, CAST({c} AS DOUBLE) AS bad_value
  FROM {t} WHERE {c} < 0
  ORDER BY {order} LIMIT {n})"""


def _sample_sql(t: str, c: str, n: int = SAMPLE_SIZE) -> str:
    keys = SAMPLE_KEYS[t]
    ts = "loaded_at" if "loaded_at" in keys else "CAST(NULL AS TIMESTAMP)"
    order = ", ".join(keys + [c])
    return _SAMPLE.format(t=t, c=c, k=keys[0], ts=ts, order=order, n=n)


VIOLATION_SAMPLE_SQL = "\nUNION ALL\n".join(_sample_sql(t, c) for t, c in NEGATIVE_CHECKED)
