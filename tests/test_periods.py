"""The cut of a daily series into periods, against every possible cut."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from civicflow.plans import timelines


def plain_periods(counts: list[int], least: int) -> list[int]:
    """The best of all cuts, in exact fractions."""

    def spread(part):
        return sum(Fraction(x) ** 2 for x in part) - Fraction(sum(part)) ** 2 / len(part)

    whole, days = spread(counts), len(counts)
    if not whole:
        return [0]
    best = None
    for changes in range(days // least if days >= 2 * least else 1):
        for cut in itertools.combinations(range(least, days - least + 1), changes):
            edges = [0, *cut, days]
            if all(b - a >= least for a, b in itertools.pairwise(edges)):
                cost = sum(spread(counts[a:b]) for a, b in itertools.pairwise(edges)) / whole + Fraction(len(edges) - 1, 100)
                best = min(best or (cost, changes, cut), (cost, changes, cut))
    return [0, *best[2]]


@pytest.mark.parametrize("seed", range(60))
def test_periods_are_the_best_of_all_cuts(seed):
    rng = random.Random(seed)
    levels = rng.choices([0, 1, 1, 5], k=4)
    counts = [levels[i // 5 % 4] + rng.choice([0, 0, 0, 1]) * (seed % 3 > 0) for i in range(rng.randint(3, 17))]
    assert timelines.best_periods(np.array(counts), least_days=3) == plain_periods(counts, 3)


def test_agencies_share_one_span_and_constant_series_stay_whole(spark):
    start = dt.datetime(2016, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(100)]
    rows = [("steady", day) for day in days] + [("grew", day) for i, day in enumerate(days) for _ in range(1 if i < 40 else 9)]
    rows += [(None, days[0]), ("undated", None)]
    got = timelines.request_volume_changes(spark.createDataFrame(rows, "agency string, case_created_date timestamp_ntz")).collect()
    found = {(r.agency, r.period): (r.first_day, r.last_day, r.requests, r.mean_per_day) for r in got}
    day = lambda i: days[i].date()
    assert found["steady", 1] == (day(0), day(99), 100, 1.0)
    assert found["grew", 1] == (day(0), day(39), 40, 1.0) and found["grew", 2] == (day(40), day(99), 540, 9.0)
    assert {agency for agency, _ in found} == {"steady", "grew", None}


def test_requests_closed_before_their_creation_do_not_lengthen_the_watch(spark):
    day = lambda number: dt.datetime(2016, 1, number, 12)
    # The last row is wrong: it was closed long before it was created.
    rows = [("parks", day(1), day(3)), ("parks", day(1), day(6)), ("parks", day(4), None), ("parks", day(30), day(2))]
    requests = spark.createDataFrame(rows, "agency string, case_created_dttm timestamp_ntz, case_closed_dttm timestamp_ntz")
    got = sorted(tuple(row) for row in timelines.closing_time_curve_by_agency(requests).collect())
    # The open request was watched for two days, until the 6th.
    assert got == [("parks", 2, 3, 1, pytest.approx(2 / 3)), ("parks", 5, 1, 1, 0.0)]


def test_tables_without_rows(spark):
    requests = spark.createDataFrame([], "topic string, agency string, case_created_date timestamp_ntz, case_created_dttm timestamp_ntz, case_closed_dttm timestamp_ntz")
    accidents = spark.createDataFrame([], "reported_date timestamp_ntz")
    assert timelines.request_volume_changes(requests).count() == timelines.request_backlog_by_day(requests).count() == 0
    assert timelines.closing_time_curve_by_agency(requests).count() == timelines.request_accident_correlation(requests, accidents).count() == 0
