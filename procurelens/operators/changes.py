"""What a new delivery would change in a published table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.sources.raw import table_path

RECORD_KEYS = {
    "suppliers": ["supplier_id"],
    "contracts": ["contract_id"],
    "purchase_orders": ["order_id"],
    "shipments": ["shipment_id"],
    "inventory": ["date", "sku"],
}


def compare_rows(published: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """Every distinct row of both sides with its number on each and its record's ``status``.

    A record, all rows that agree in ``keys``, is ``added``, ``removed``, ``changed`` or,
    if both sides hold the same rows equally often, ``unchanged``.  Repeated rows are
    counted before anything is shuffled.
    """
    columns = published.columns
    sides = (published.withColumns({"n_published": F.lit(1), "n_delivered": F.lit(0)})
             .unionByName(delivered.withColumns({"n_published": F.lit(0), "n_delivered": F.lit(1)})))
    rows = sides.groupBy(*columns).agg(F.sum("n_published").alias("n_published"),
                                       F.sum("n_delivered").alias("n_delivered"))
    record = F.struct(*keys)
    status = (F.when(F.sum("n_published") == 0, "added").when(F.sum("n_delivered") == 0, "removed")
              .when(F.bool_or(F.col("n_published") != F.col("n_delivered")), "changed")
              .otherwise("unchanged"))
    records = rows.groupBy(record.alias("record")).agg(status.alias("status"))
    return rows.withColumn("record", record).join(records, "record")


def store_changes(published: dict[str, DataFrame], delivered: dict[str, DataFrame], path: str) -> DataFrame:
    """Store the rows that differ below ``path`` and return one row of counts per table.

    The stored rows hold those of added, removed and changed records, with their
    ``status`` and how often each side has them.  The published tables are only read.
    """
    spark = next(iter(published.values())).sparkSession
    totals = []
    for name, keys in RECORD_KEYS.items():
        rows = compare_rows(published[name], delivered[name], keys)
        rows.where("status <> 'unchanged'").drop("record").write.mode("overwrite").parquet(table_path(path, name))
        changes = spark.read.parquet(table_path(path, name)).withColumn("record", F.struct(*keys))
        differing = changes.groupBy("record").agg(F.first("status").alias("status")).agg(*[
            F.count_if(F.col("status") == status).alias(status) for status in ("added", "removed", "changed")])
        sizes = (published[name].select(*keys, F.lit(1).alias("old"), F.lit(0).alias("new"))
                 .unionByName(delivered[name].select(*keys, F.lit(0).alias("old"), F.lit(1).alias("new")))
                 .groupBy(F.struct(*keys)).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
                 .agg(F.coalesce(F.sum("old"), F.lit(0)).alias("published_rows"),
                      F.coalesce(F.sum("new"), F.lit(0)).alias("delivered_rows"), F.count("*").alias("records")))
        totals.append(sizes.crossJoin(differing).select(  # one row each
            F.lit(name).alias("table_name"), "published_rows", "delivered_rows", "added", "removed", "changed",
            (F.col("records") - F.col("added") - F.col("removed") - F.col("changed")).alias("unchanged")))
    return reduce(DataFrame.unionByName, totals)
