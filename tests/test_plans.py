"""Physical plans: built-in expressions only, pruned scans, no raw rows in one partition."""

from __future__ import annotations

import re

import pytest

from civicflow import jobs

REPORTS = [
    "accidents_per_season", "accidents_per_season_type", "top_neighborhood_per_type",
    "response_time_by_neighborhood", "response_time_by_season",
    "response_time_by_season_neighborhood", "volume_rank_by_date",
    "busiest_date_by_neighborhood", "quietest_date_by_neighborhood", "neighborhood_count",
    "accident_hotspot_addresses", "top_k_busiest_dates_by_neighborhood",
    "csv_service_requests", "coerce_types", "duplicate_request_keys",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_pruned_scans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert schema.count(":") <= 6, (name, schema)


def test_unpartitioned_window_sees_aggregated_rows_only(spark, data_dir):
    plan = _plan(jobs.volume_rank_by_date(spark, f"{data_dir}/sf0.01"))
    # Each side's single-partition numbering sits above a grouped count.
    for part in plan.split("Window [row_number()")[1:]:
        below = part[: part.find("FileScan")]
        assert "HashAggregate" in below
