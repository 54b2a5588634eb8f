"""How service requests develop over days: backlog, time to close, lasting changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import calendar_date


def _created_and_closed(requests: DataFrame) -> DataFrame:
    """``agency, created, closed`` (calendar dates) of requests with a creation time."""
    return requests.where("case_created_dttm is not null").select(
        "agency", calendar_date("case_created_dttm").alias("created"), calendar_date("case_closed_dttm").alias("closed")
    )


def _every_day(groups: DataFrame, span: DataFrame) -> DataFrame:
    """Each row of ``groups`` on every day from ``first`` to ``last`` of the one row of ``span``."""
    return groups.join(F.broadcast(span)).select(*groups.columns, F.explode(F.sequence("first", "last")).alias("day"))


def request_backlog_by_day(requests: DataFrame) -> DataFrame:
    """Per agency and calendar day: requests open at its end, and their mean age in days.

    A request adds one on its creation date and takes one away on its closing date;
    running sums of these give each day's backlog, so no request is spread over the
    days it was open.  Summed creation dates give the ages in the same way.
    """
    cases = _created_and_closed(requests)
    span = cases.agg(F.min("created").alias("first"), F.greatest(F.max("created"), F.max("closed")).alias("last")).where("first is not null")
    stayed = F.col("closed").isNull() | (F.col("closed") > F.col("created"))
    born = F.unix_date("created")
    # One row per agency and pair of dates leaves this step, however many requests share them.
    counted = cases.where(stayed).groupBy("agency", "created", "closed").agg(F.count("*").alias("n"))
    events = F.array(
        F.struct(F.col("created").alias("day"), F.col("n").alias("change"), (F.col("n") * born).alias("born")),
        F.struct(F.col("closed").alias("day"), (-F.col("n")).alias("change"), (-F.col("n") * born).alias("born")),
    )
    changes = counted.select("agency", F.inline(events)).where("day is not null")
    days = _every_day(cases.select("agency").distinct(), span).select("agency", "day", F.lit(0).alias("change"), F.lit(0).alias("born"))
    daily = changes.union(days).groupBy("agency", "day").agg(F.sum("change").alias("change"), F.sum("born").alias("born"))
    so_far = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select("agency", "day", F.sum("change").over(so_far).alias("open_requests"), F.sum("born").over(so_far).alias("born"))
    age = F.unix_date("day") - F.try_divide("born", "open_requests")
    return running.select("agency", "day", "open_requests", age.alias("mean_age_days"))


def closing_time_curve_by_agency(requests: DataFrame) -> DataFrame:
    """Per agency and number of days: the share of requests still open after so many days.

    This is the product-limit estimate.  Requests that are still open count as at
    risk for as long as they have been watched, and then leave without closing.
    Requests closed on a date before their creation play no part at all.
    """
    cases = _created_and_closed(requests).where("closed is null or closed >= created")
    last = cases.agg(F.greatest(F.max("created"), F.max("closed")).alias("last"))
    lasted = F.datediff(F.coalesce("closed", "last"), "created")
    counts = cases.join(F.broadcast(last)).groupBy("agency", lasted.alias("days")).agg(
        F.count("*").alias("rows"), F.count("closed").alias("closed")
    )
    of_agency = Window.partitionBy("agency").orderBy("days")
    at_risk = F.sum("rows").over(of_agency.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = counts.withColumn("at_risk", at_risk).where("closed > 0")
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(of_agency.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("agency", "days", "at_risk", "closed", stay.alias("share_open"))


def best_periods(counts: np.ndarray, least_days: int = 28, penalty: float = 0.01) -> list[int]:
    """First days of the periods that describe a daily series best, from 0.

    Each period has at least ``least_days`` days.  The cut has the least sum of the
    squared distances from the periods' means, as a share of that of one period,
    plus ``penalty`` for each period.  Among equal cuts the fewest periods win, then
    the earlier first change.  Works backwards: the best cut of the days from each
    one on follows from those of later days.
    """
    days = len(counts)
    sums, squares = (np.concatenate(([0.0], np.cumsum(counts.astype(float) ** power))) for power in (1, 2))

    def spread(first: int, ends: np.ndarray) -> np.ndarray:
        total = sums[ends] - sums[first]
        return np.maximum(squares[ends] - squares[first] - total * total / (ends - first), 0.0)

    whole = float(spread(0, np.array([days]))[0])
    if days < 2 * least_days or whole <= 1e-9 * max(squares[-1], 1.0):
        return [0]
    cost, periods, following = np.full(days + 1, np.inf), np.zeros(days + 1, np.int64), np.zeros(days + 1, np.int64)
    cost[days] = 0.0
    for first in range(days - least_days, -1, -1):
        ends = np.arange(first + least_days, days + 1)
        costs = spread(first, ends) / whole + penalty + cost[ends]
        # Costs that differ by rounding only are equal.
        equal = ends[costs <= costs.min() + 1e-12]
        end = equal[periods[equal].argmin()]
        cost[first], periods[first], following[first] = costs[end - ends[0]], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def request_volume_changes(requests: DataFrame) -> DataFrame:
    """Per agency, the periods between which its daily number of requests changed lastingly.

    Requests are counted per agency and day first, so each agency's series has one
    number for each day of the whole span, however many requests there are.
    """
    daily = requests.where("case_created_date is not null").groupBy("agency", calendar_date("case_created_date").alias("day")).agg(F.count("*").alias("n"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        first, last = series["first"].iloc[0], series["last"].iloc[0]
        counts = np.zeros((last - first).days + 1, np.int64)
        counts[[(day - first).days for day in series["day"]]] = series["n"]
        starts = best_periods(counts)
        ends = [*starts[1:], len(counts)]
        totals = [int(counts[a:b].sum()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "agency": series["agency"].iloc[0],
            "period": range(1, len(starts) + 1),
            "first_day": [first + pd.Timedelta(days=a).to_pytimedelta() for a in starts],
            "last_day": [first + pd.Timedelta(days=b - 1).to_pytimedelta() for b in ends],
            "requests": totals,
            "mean_per_day": [total / (b - a) for total, a, b in zip(totals, starts, ends, strict=True)],
        })

    schema = "agency string, period int, first_day date, last_day date, requests bigint, mean_per_day double"
    return daily.join(F.broadcast(span)).groupBy("agency").applyInPandas(cut, schema)


def request_accident_correlation(requests: DataFrame, accidents: DataFrame, most_lag: int = 7) -> DataFrame:
    """Per request topic and lag: how the topic's daily requests and all accidents rise and fall together.

    Compares the requests of each day with the accidents ``lag_days`` later, over the
    days that both tables cover.  Days without rows count 0 and never become rows:
    sums over the days with requests give the same correlation.
    """
    counted = [
        table.where(F.col(column).isNotNull()).groupBy(*by, calendar_date(column).alias("day")).agg(F.count("*").cast("double").alias("n"))
        for table, column, by in ((requests, "case_created_date", ["topic"]), (accidents, "reported_date", []))
    ]
    ends = [side.agg(F.min("day").alias("low"), F.max("day").alias("high")) for side in counted]
    period = ends[0].union(ends[1]).agg(F.max("low").alias("low"), F.min("high").alias("high"), F.count("low").alias("sides")).where("sides = 2 and low <= high")
    lags = period.select("low", "high", F.explode(F.sequence(F.lit(-most_lag), F.lit(most_lag))).alias("lag_days"))
    # The days on which both a day and its partner lie in the period.
    bounds = lags.select(
        "lag_days", "low", "high",
        F.greatest("low", F.date_sub("low", F.col("lag_days"))).alias("from"), F.least("high", F.date_sub("high", F.col("lag_days"))).alias("to"),
    ).withColumn("days", F.greatest(F.datediff("to", "from") + 1, F.lit(0)).cast("long"))
    later = counted[1].join(F.broadcast(bounds)).withColumn("day", F.date_sub("day", F.col("lag_days"))).where(F.col("day").between(F.col("from"), F.col("to")))
    later = later.select("lag_days", "day", F.col("n").alias("accidents"))
    of_lag = later.groupBy("lag_days").agg(F.sum("accidents").alias("y"), F.sum(F.col("accidents") ** 2).alias("yy"))

    seen = counted[0].join(F.broadcast(bounds)).where(F.col("day").between(F.col("low"), F.col("high")))
    inside = F.col("day").between(F.col("from"), F.col("to"))
    here = F.when(inside, F.col("n")).otherwise(0.0)
    paired = seen.join(later, ["lag_days", "day"], "left")
    sums = paired.groupBy("topic", "lag_days", "days").agg(
        F.sum(here).alias("x"), F.sum(here * here).alias("xx"), F.sum(here * F.coalesce("accidents", F.lit(0.0))).alias("xy")
    ).join(of_lag, "lag_days", "left").fillna(0.0, ["y", "yy"])

    def product(a: str, b: str, ab: str) -> Column:
        return F.col("days") * F.col(ab) - F.col(a) * F.col(b)

    spread = product("x", "x", "xx") * product("y", "y", "yy")
    correlation = F.when((F.col("days") >= 2) & (spread > 0), product("x", "y", "xy") / F.sqrt(spread))
    return sums.select("topic", "lag_days", "days", F.when(correlation.isNotNull(), F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))
