"""Physical plans: built-in expressions only, pruned and filtered scans."""

import pytest

from procurelens.plans import jobs


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.monthly_on_time_rate, jobs.monthly_fill_rate,
                                 jobs.contract_utilization, jobs.monthly_spend_leakage,
                                 jobs.supplier_features, jobs.kpi_cards, jobs.on_time_trend])
def test_no_python_udfs(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in text


def test_order_date_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.monthly_on_time_rate(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(order_date)" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.monthly_fill_rate(spark, f"{data_root}/sf0.001")
    schemas = [line for line in plan_text(df).splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("unit_price" not in s and "loaded_at" not in s for s in schemas)


def test_kpi_aggregates_before_the_supplier_join(spark, data_root):
    df = jobs.monthly_on_time_rate(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at != -1
    assert "Aggregate [supplier_id" in text[join_at:]


def test_null_contract_keys_are_salted_and_orders_scanned_once(spark, data_root):
    from procurelens.operators import joins
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.monthly_spend_leakage(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert keys and all(joins._SALT in line for line in keys)
    scans = [line for line in text.splitlines() if line.startswith("Location")]
    assert sum("purchase_orders" in line for line in scans) == 1


def subtree(text, marker):
    """Lines of the plan tree below the first node containing ``marker``."""
    lines = text.split("\n\n")[0].splitlines()
    start = next(i for i, line in enumerate(lines) if marker in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :|+-"))
    out = []
    for line in lines[start + 1:]:
        if len(line) - len(line.lstrip(" :|+-")) <= depth:
            break
        out.append(line)
    return out


def test_bucketed_facts_join_without_a_shuffle(spark, data_root, scratch_dir):
    from procurelens.plans import stages
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stages.register_kpi_views(spark, f"{data_root}/sf0.001", scratch_dir, namespace="bkt")
        text = plan_text(spark.table("v_kpi_supplier_ontime"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = subtree(text, "LeftSemi")
    assert any("fact_order" in line for line in below)
    assert not any("Exchange" in line for line in below)


def window_partition_sizes(df):
    """Partition-key counts of every Window node of the physical plan."""
    sizes, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return sizes


# Windows over an all-supplier monthly series (one row per month) need no partition key.
MONTHLY_SERIES = {"leakage_trend", "on_time_trend", "fill_rate_trend"}
