"""CSV deliveries, exact money and stars built from curated tables."""

import os

import pytest
from procurelens.plans import stages
from procurelens.sources.curated import write_curated
from procurelens.sources.raw import load_raw
from tests.worked_example import write_csvs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_csv(tables, folder):
    for name, df in tables.as_dict().items():
        df.write.option("header", True).csv(f"{folder}/{name}.csv")


def test_jobs_read_csv_where_there_is_no_parquet(spark, data_root, scratch_dir):
    tables = load_raw(spark, f"{data_root}/sf0.001")
    write_csv(tables, scratch_dir)
    assert rows(load_raw(spark, scratch_dir).orders) == rows(tables.orders)


def test_csv_columns_load_by_name(spark, data_root, scratch_dir):
    tables = load_raw(spark, f"{data_root}/sf0.001")
    write_csv(tables, scratch_dir)
    (tables.inventory.select("date", "sku", "backorder", "on_hand")
     .write.mode("overwrite").option("header", True).csv(f"{scratch_dir}/inventory.csv"))
    assert rows(load_raw(spark, scratch_dir).inventory) == rows(tables.inventory)
    (tables.inventory.withColumnRenamed("sku", "item")
     .write.mode("overwrite").option("header", True).csv(f"{scratch_dir}/inventory.csv"))
    with pytest.raises(ValueError, match="has the columns"):
        load_raw(spark, scratch_dir)


def test_csv_import_profiles_typed_columns(spark, scratch_dir):
    folder = write_csvs(f"{scratch_dir}/in")
    # Made-up suppliers: blanks, quotes and a line break in names, and an empty name.
    with open(f"{folder}/suppliers.csv", "w") as f:
        f.write('supplier_name,supplier_id,country,lead_time_days,quality_score\n'
                '" Ac""me, \nLtd ",1,US,5,0.9\n"",2,US,7,0.9\n')
    profile = stages.import_csv_delivery(spark, folder, scratch_dir).where("table_name = 'suppliers'")
    assert {r.column_name: tuple(r)[2:] for r in profile.collect()} == {
        "supplier_id": (2, 2, 2), "supplier_name": (2, 1, 1), "country": (2, 2, 1),
        "lead_time_days": (2, 2, 2), "quality_score": (2, 2, 1)}
    stored = load_raw(spark, f"{scratch_dir}/imported").suppliers
    assert {r.supplier_name for r in stored.collect()} == {' Ac"me, \nLtd ', None}


def test_malformed_csv_value_replaces_nothing(spark, scratch_dir):
    folder = write_csvs(f"{scratch_dir}/in")
    # Deliberately corrupted for the test: a lead time that is no number.
    with open(f"{folder}/suppliers.csv", "w") as f:
        f.write("supplier_id,supplier_name,country,lead_time_days,quality_score\n1,A,US,soon,0.9\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        stages.import_csv_delivery(spark, folder, scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/imported")


def test_star_from_curated_tables_in_sized_buckets(spark, data_root, scratch_dir):
    tables = load_raw(spark, f"{data_root}/sf0.001")
    write_curated(tables.as_dict(), f"{scratch_dir}/curated")
    built = stages.build_star_schema(spark, f"{scratch_dir}/curated", scratch_dir, "from_curated")
    assert {r.table_name: r.row_count for r in built.collect()}["fact_order"] == tables.orders.count()
    assert len(spark.table("from_curated.fact_order").inputFiles()) == 1
