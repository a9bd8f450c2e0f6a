"""Curated storage, star-schema publishing and CSV exports.

Curated tables are Parquet folders named like the raw tables, so the same
declared-schema reader serves both.  All tables of a write become visible at once
(see :mod:`procurelens.sources.versions`), which makes each stage safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.sources import schemas
from procurelens.sources.raw import RawTables, table_path
from procurelens.sources.versions import current_folder, new_version

# Raw table -> staging view name of its curated copy.
STAGING_VIEWS = {
    "suppliers": "stg_suppliers",
    "contracts": "stg_contracts",
    "purchase_orders": "stg_orders",
    "shipments": "stg_shipments",
    "inventory": "stg_inventory",
}

CURATED_SCHEMAS = {**schemas.RAW_TABLES, "purchase_orders": schemas.ORDERS}


def write_curated(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the tables unchanged (repeats kept) and replace the earlier ones together.

    If any table fails, readers keep the earlier version of all of them.
    """
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, out_dir) as folder:
        for name, df in tables.items():
            df.write.parquet(table_path(folder, name))


def read_curated(spark: SparkSession, out_dir: str, register_views: bool = True) -> RawTables:
    """Read the curated copies with their declared schemas; register ``stg_*`` views."""
    folder = current_folder(spark, out_dir)
    frames = {name: spark.read.schema(CURATED_SCHEMAS[name]).parquet(table_path(folder, name))
              for name in STAGING_VIEWS}
    if register_views:
        for name, df in frames.items():
            df.createOrReplaceTempView(STAGING_VIEWS[name])
    return RawTables(suppliers=frames["suppliers"], contracts=frames["contracts"],
                     orders=frames["purchase_orders"], shipments=frames["shipments"],
                     inventory=frames["inventory"])


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
                   location: str, buckets: dict[str, tuple[str, int]] | None = None) -> None:
    """Create ``namespace`` if absent and replace each table in it.

    Tables are registered with explicit paths below ``location``, so a rerun
    replaces their files even when the catalog no longer knows them (for
    example a fresh session over an earlier run's output).  A table named in
    ``buckets`` is bucketed and sorted by the given column into that many
    buckets (one file each), so joins of tables bucketed alike on that column
    read co-located data without a shuffle.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, df in tables.items():
        writer = df
        bucketing = (buckets or {}).get(name)
        if bucketing:
            column, n = bucketing
            writer = df.repartition(n, column)
        w = (writer.write.mode("overwrite").format("parquet")
             .option("path", f"{location.rstrip('/')}/{name}"))
        if bucketing:
            w = w.bucketBy(n, column).sortBy(column)
        w.saveAsTable(f"{namespace}.{name}")


def export_csv(df: DataFrame, path: str, order_by: list) -> None:
    """Write a headered CSV folder whose part files, in order, are globally sorted."""
    df.orderBy(*order_by).write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).csv(path)
