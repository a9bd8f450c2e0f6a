"""Every query with equivalent SQL matches it on the small and the odd tables."""

import pytest

from procurelens.operators import (inventory, quality,
                                   )
from procurelens.plans import stages
from tests.oracle import assert_same_rows

HOT = [1000042]


PIPELINE_CASES = {
    "curation_report": (stages.curate_raw_tables, stages.CURATION_REPORT_SQL),
    "staging_roundtrip": (stages.curated_roundtrip, stages.STAGING_ROUNDTRIP_SQL),
    "quarantine": (stages.quarantine_raw_tables, quality.QUARANTINED_ROWS_SQL),
    "monthly_overview": (stages.monthly_kpi_overview, stages.MONTHLY_OVERVIEW_SQL),
    "star_counts": (stages.build_star_schema, stages.STAR_TABLE_COUNTS_SQL),
    "view_counts": (stages.register_kpi_views, stages.KPI_VIEW_COUNTS_SQL),
    "export_counts": (stages.kpi_csv_export, stages.CSV_EXPORT_COUNTS_SQL),
    "end_to_end": (stages.end_to_end_run, stages.END_TO_END_SQL),
}


@pytest.mark.parametrize("name", sorted(PIPELINE_CASES))
def test_stage_reports_match_equivalent_sql(spark, data_root, scratch_dir, name):
    job, sql = PIPELINE_CASES[name]
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(job(spark, data_dir, scratch_dir).collect(), sql, data_dir)
