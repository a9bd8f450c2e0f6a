"""Declared-schema reads of the raw tables.

Parquet files are read with their declared schema, so a file whose column
types disagree fails the read instead of silently converting.  CSV files
are matched by header name, in any order, and parsed in FAILFAST mode: a
malformed value, a missing or an unknown column fails; an empty field becomes
NULL.  The float-stored ``contract_id`` of purchase orders becomes a
whole-number ``bigint``; a value that is not a whole number fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from procurelens.session import path_exists
from procurelens.sources import schemas
from procurelens.sources.versions import current_folder


# Tables whose texts may hold line breaks.  Such a CSV file is read by one task;
# in the other, larger tables a line break fails the read and files are split.
FREE_TEXT_TABLES = {"suppliers", "contracts"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str,
             fmt: str = "parquet", prefix: str = "") -> DataFrame:
    """Read one raw table (``parquet`` or headered ``csv``) with its schema."""
    schema = schemas.RAW_TABLES[name]
    path = table_path(data_dir, prefix + name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _read_csv(spark, path, schema, name in FREE_TEXT_TABLES)
    raise ValueError(f"unsupported format {fmt!r}")


def _read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool) -> DataFrame:
    options = {"header": True, "mode": "FAILFAST", "enforceSchema": False, "escape": '"',
               "multiLine": line_breaks, "dateFormat": "yyyy-MM-dd",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    header = spark.read.options(**options).csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"{path} has the columns {header} instead of {schema.names}")
    found = spark.read.options(**options).schema(StructType([schema[c] for c in header])).csv(path)
    return found.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else f.name for f in schema])


def whole_number_id(col: Column, what: str) -> Column:
    """Cast a float-stored id to bigint, failing on a fractional value."""
    bad = F.isnan(col) | (col != F.floor(col))
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(bad, F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "),
                                              col.cast("string"))).cast("bigint"))
            .otherwise(col.cast("bigint")))


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Purchase orders with ``contract_id`` as a whole-number bigint."""
    return raw_orders.withColumn(
        "contract_id", whole_number_id(F.col("contract_id"), "purchase_orders.contract_id"))


@dataclass(frozen=True)
class RawTables:
    """The five raw tables; ``orders`` already has a bigint ``contract_id``."""

    suppliers: DataFrame
    contracts: DataFrame
    orders: DataFrame
    shipments: DataFrame
    inventory: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"suppliers": self.suppliers, "contracts": self.contracts,
                "purchase_orders": self.orders, "shipments": self.shipments,
                "inventory": self.inventory}


def load_raw(spark: SparkSession, data_dir: str, fmt: str | None = None,
             prefix: str = "") -> RawTables:
    """Lazily read all five tables from ``data_dir``, raw or curated.

    ``prefix`` is put before the tables' file names, for folders with several deliveries.

    Without ``fmt``, a table without a Parquet copy is read from its CSV file.
    Curated orders already hold whole-number contract ids.  Of a folder with several
    versions, the newest complete one is read.
    """
    data_dir = current_folder(spark, data_dir)

    def read(name: str) -> DataFrame:
        kind = fmt or ("parquet" if path_exists(
            spark, table_path(data_dir, prefix + name)) else "csv")
        if name != "purchase_orders":
            return read_raw(spark, data_dir, name, kind, prefix)
        path = table_path(data_dir, prefix + name, kind)
        if kind == "parquet" and "contract_id: bigint" in str(spark.read.parquet(path)):
            return spark.read.schema(schemas.ORDERS).parquet(path)
        return typed_orders(read_raw(spark, data_dir, name, kind, prefix))

    return RawTables(suppliers=read("suppliers"), contracts=read("contracts"),
                     orders=read("purchase_orders"), shipments=read("shipments"),
                     inventory=read("inventory"))


# Equivalent SQL (DuckDB): the typed order read.
TYPED_ORDERS_SQL = """
SELECT order_id, supplier_id, order_date, qty_ordered, unit_price,
       CAST(contract_id AS BIGINT) AS contract_id, loaded_at
FROM purchase_orders
"""

SHIPMENTS_SQL = """
SELECT shipment_id, order_id, supplier_id, shipped_date, delivered_date, qty_delivered,
       defect_units, loaded_at
FROM shipments
"""
