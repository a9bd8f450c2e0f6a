"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelens.session import fresh_work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder that all executors share and read them back.

    This cuts the lineage: executors that are lost later cost no recomputation
    of what came before, and a table that is read twice is computed once.
    """
    path = fresh_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
