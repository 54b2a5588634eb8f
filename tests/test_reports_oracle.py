"""Every query with reference SQL returns the same rows as that SQL on the test tables."""

from __future__ import annotations

import pytest

from civicflow import jobs
from civicflow.plans.sql import available, reference_sql
from tests.oracle import assert_same, duck

# Queries whose row order is part of their result and fully determined.
ORDERED = {
    "accidents_per_season_type",
    "response_time_by_neighborhood",
    "response_time_by_season",
    "response_time_by_season_neighborhood",
    "volume_rank_by_date",
    "daily_volume_by_month_day",
    "monthly_request_volume",
    "order_by",
    "first_n",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), reference_sql(name), ordered=name in ORDERED)
