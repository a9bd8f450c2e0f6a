"""Curated tables change all at once, and a refused delivery says which rows are at fault."""

import pytest
from pyspark.sql import functions as F

from procurelens.operators import quality, reports
from procurelens.plans import jobs, stages
from procurelens.sources import curated
from procurelens.sources.raw import load_raw
from tests.oracle import canonical


def failing(table):
    """The table with a first column that cannot be read; made up for the test."""
    first = table.columns[0]
    broken = F.when(F.rand(1) >= 0, F.raise_error(F.lit("broken on purpose"))).cast(table.schema[first].dataType)
    return table.withColumn(first, broken)


def test_a_failure_at_any_table_keeps_all_earlier_ones(spark, data_root, scratch_dir):
    tables = load_raw(spark, f"{data_root}/sf0.001", prefix="clean_").as_dict()
    small = {name: table.limit(3) for name, table in tables.items()}
    curated.write_curated(small, scratch_dir)
    for name in tables:
        with pytest.raises(Exception, match="broken on purpose"):
            curated.write_curated(tables | {name: failing(tables[name])}, scratch_dir)
        for table in curated.read_curated(spark, scratch_dir).as_dict().values():
            assert table.count() == 3
    curated.write_curated(tables, scratch_dir)
    back = curated.read_curated(spark, scratch_dir).as_dict()
    assert {name: back[name].count() for name in back} == {name: tables[name].count() for name in tables}


def test_tables_can_be_rewritten_from_themselves(spark, data_root, scratch_dir):
    curated.write_curated(load_raw(spark, f"{data_root}/sf0.001").as_dict(), scratch_dir)
    own = curated.read_curated(spark, scratch_dir).as_dict()
    curated.write_curated({name: table.limit(1) for name, table in own.items()}, scratch_dir)
    assert curated.read_curated(spark, scratch_dir).suppliers.count() == 1


@pytest.mark.parametrize("rule,table,column,expected", [
    ("null_check", "suppliers", "supplier_name", lambda v: v is None),
    ("negative_check", "purchase_orders", "unit_price", lambda v: v < 0),
    ("orphan_check", "purchase_orders", "supplier_id", lambda v: True)])
def test_gate_error_shows_the_first_rows(spark, data_root, rule, table, column, expected):
    tables = load_raw(spark, f"{data_root}/sf0.001", prefix="clean_").as_dict()
    # Deliberately corrupted for the test: seven rows of one column.
    spoilt = {"null_check": F.lit(None), "negative_check": F.lit(-1.0), "orphan_check": F.lit(-5)}[rule]
    key = quality.SAMPLE_KEYS[table][0]
    chosen = [row[0] for row in tables[table].select(key).distinct().orderBy(key).limit(7).collect()]
    kind = tables[table].schema[column].dataType
    tables[table] = tables[table].withColumn(
        column, F.when(F.col(key).isin(chosen), spoilt.cast(kind)).otherwise(F.col(column)))
    with pytest.raises(quality.QualityGateError, match="first rows") as error:
        quality.enforce_quality_gate(tables)
    sample = error.value.sample
    assert error.value.rule == rule and len(sample) == 5 and all(expected(row[column]) for row in sample)
    assert [row[key] for row in sample] == sorted(row[key] for row in sample)
    assert sample[0][key] == chosen[0]


def test_labels_select_like_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    option = jobs.supplier_options(spark, data_dir).where("label is not null").first()
    by_label, by_id = (jobs.kpi_cards(spark, data_dir, [picked]).collect() for picked in (option.label, option.supplier_id))
    assert by_label == by_id != jobs.kpi_cards(spark, data_dir).collect()
    suppliers = load_raw(spark, data_dir).suppliers
    assert reports.resolve_selection(["17 — nobody of this name"], suppliers) is None
    assert reports.resolve_selection([str(option.supplier_id), "All"], suppliers) is None


@pytest.mark.parametrize("picked", [False, True])
def test_dashboard_stores_all_five_outputs(spark, data_root, scratch_dir, picked):
    data_dir = f"{data_root}/sf0.001"
    option = jobs.supplier_options(spark, data_dir).where("label is not null").first()
    ids = [option.label] if picked else None
    cards = stages.dashboard_refresh(spark, data_dir, ids, scratch_dir)
    assert canonical(map(tuple, cards.collect())) == canonical(map(tuple, jobs.kpi_cards(spark, data_dir, ids).collect()))

    def trend(name):
        rows = spark.read.parquet(f"{scratch_dir}/dashboard/{name}").collect()
        return canonical(map(tuple, rows))

    chosen = [option.supplier_id]
    expected = {
        "on_time_trend": jobs.on_time_trend_by_supplier(spark, data_dir, chosen) if picked
        else jobs.on_time_trend(spark, data_dir),
        "fill_rate_trend": jobs.fill_rate_trend_by_supplier(spark, data_dir, chosen) if picked
        else jobs.fill_rate_trend(spark, data_dir),
        "leakage_trend": jobs.leakage_trend(spark, data_dir), "utilization": jobs.utilization_table(spark, data_dir)}
    for name, rows in expected.items():
        assert trend(name) == canonical(map(tuple, rows.collect())) != []
