"""Current-state tables keep the latest arrived version of every key."""

import datetime as dt

from procurelens.operators import upsert

SCHEMA = "order_id bigint, qty_ordered bigint, loaded_at timestamp_ntz"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_latest_version_wins_whatever_the_batching(spark, scratch_dir):
    # Made-up order versions: order 1 re-sent twice, order 2 repeated exactly.
    rows = [(1, 10, ts(1)), (2, 5, ts(1)), (2, 5, ts(1)), (1, 12, ts(3)), (3, 7, ts(2)),
            (1, 11, ts(2))]
    df = spark.createDataFrame(rows, SCHEMA)
    for batches in (1, 2, 3):
        out = upsert.upsert_by_arrival(spark, df, f"{scratch_dir}/t{batches}", "order_id",
                                       "loaded_at", batches)
        assert sorted(tuple(r) for r in out.collect()) == [
            (1, 12, ts(3)), (2, 5, ts(1)), (3, 7, ts(2))]


def test_stopped_merge_is_ignored_and_rerun(spark, scratch_dir):
    df = spark.createDataFrame([(1, 10, ts(1)), (1, 12, ts(3)), (2, 4, ts(2))], SCHEMA)
    path = f"{scratch_dir}/t"
    upsert.upsert_by_arrival(spark, df.where("loaded_at < '2024-01-02'"), path, "order_id", batches=1)
    # A part without its success file stands for a merge that stopped midway.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/delta-2")
    assert upsert.LatestTable(spark, path, "order_id").read().count() == 1
    out = upsert.upsert_by_arrival(spark, df, path, "order_id")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 12, ts(3)), (2, 4, ts(2))]


def test_later_runs_merge_what_has_arrived_since(spark, scratch_dir):
    # Made-up orders: every call sees a longer history, with re-sent orders, over two snapshots.
    rows = [(i % 7, i, ts(1 + i // 2, i % 2)) for i in range(40)]
    for seen in (3, 4, 11, 26, 40, 40):
        df = spark.createDataFrame(rows[:seen], SCHEMA)
        out = upsert.upsert_by_arrival(spark, df, f"{scratch_dir}/t", "order_id", batches=5)
        latest = {key: (key, qty, at) for key, qty, at in rows[:seen]}
        assert sorted(tuple(r) for r in out.collect()) == sorted(latest.values())


def test_versioned_table_keeps_two_slots(spark, scratch_dir):
    import os
    table = upsert.VersionedTable(spark, f"{scratch_dir}/t")
    for version in range(1, 5):
        table.commit(spark.range(version), version)
    assert sorted(os.listdir(f"{scratch_dir}/t")) == ["slot=0", "slot=1"]
    assert table.current_version() == 4 and table.read().count() == 4
