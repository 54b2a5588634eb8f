"""The single steps the standard reports are built from, each over the whole stored tables.

Each function applies one step exactly as a report uses it, so the step
can be inspected and tested on its own: projections and predicates, the
two joins, grouped counts, sums and means, numbering and winners per
group, ordering and display limits, and the calendar and name functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import days_between, month_day, season
from civicflow.functions.names import name_key
from civicflow.operators import ranking
from civicflow.plans.reports import accidents_per_season_type


def project_alias(sr: DataFrame) -> DataFrame:
    """Select, compute and rename: each request's key, neighbourhood and days to close."""
    return sr.select(
        "case_summary", "case_created_dttm", "neighborhood",
        days_between("case_closed_dttm", "case_created_dttm").alias("date_diff"),
    )


def filter_not_null(sr: DataFrame) -> DataFrame:
    """Requests that have a duration (both timestamps present)."""
    return project_alias(sr).where(F.col("date_diff").isNotNull())


def filter_equals(ta: DataFrame) -> DataFrame:
    """Rows numbered 1 by a per-type window over neighbourhood counts: the top neighbourhood per type.

    The filter sits before the projection that drops the row number.
    """
    counts = ranking.count_by(ta, ["offense_type_id", "neighborhood_id"], alias="crime_count")
    w = Window.partitionBy("offense_type_id").orderBy(
        F.col("crime_count").desc(), F.col("neighborhood_id").asc_nulls_last())
    return (
        counts.withColumn("row_count", F.row_number().over(w))
        .where(F.col("row_count") == F.lit(1))
        .select("crime_count", "neighborhood_id", "offense_type_id")
    )


def between_inclusive(ta: DataFrame) -> DataFrame:
    """Whether each accident's first-occurrence month-day lies in the spring range, bounds inclusive."""
    md = month_day("first_occurrence_date")
    return ta.select(
        "incident_id", "first_occurrence_date", md.alias("month_day"),
        md.between(F.lit("03-20"), F.lit("06-20")).alias("in_spring"),
    )


def case_when(ta: DataFrame) -> DataFrame:
    """Season of each accident's first occurrence: first matching range wins, else winter."""
    return ta.select("incident_id", "first_occurrence_date",
                     season("first_occurrence_date").alias("season"))


def _ranked_days(df: DataFrame, ts: str, day: str, n: str) -> DataFrame:
    counts = df.select(month_day(ts).alias(day)).groupBy(day).agg(F.count(day).alias(n))
    return ranking.number_by_count(counts, n, day)


def global_row_number(ta: DataFrame) -> DataFrame:
    """Report month-days numbered 1..n by accident volume, ties to the earlier month-day."""
    return _ranked_days(ta, "reported_date", "traffic_accident_date", "num_traffic_accidents").select(
        "rank", "traffic_accident_date", "num_traffic_accidents")


def join_on_rank(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """The two month-day rankings joined on position; as long as the shorter one."""
    acc = _ranked_days(ta, "reported_date", "traffic_accident_date", "num_traffic_accidents")
    req = _ranked_days(sr, "case_created_date", "service_request_date", "num_service_requests")
    return ranking.pair_by_rank(acc, req).select(
        "rank", "traffic_accident_date", "num_traffic_accidents", "service_request_date",
        "num_service_requests")


def join_on_name_key(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Accident and request neighbourhood names paired when their name keys are equal."""
    acc = ranking.count_by(ta, ["neighborhood_id"], alias="accident_rows").withColumn(
        "_key", name_key("neighborhood_id"))
    req = ranking.count_by(sr, ["neighborhood"], alias="request_rows").withColumn(
        "_key", name_key("neighborhood"))
    return acc.join(req, "_key", "inner").select(
        F.col("_key").alias("name_key"), "neighborhood_id", "accident_rows", "neighborhood",
        "request_rows")


def count_non_null(ta: DataFrame) -> DataFrame:
    """Accidents per report month-day counting non-null month-days; the null group counts 0."""
    return ranking.count_by(ta.select(month_day("reported_date").alias("month_day")),
                            ["month_day"], counted="month_day", alias="num_traffic_accidents")


def count_rows(ta: DataFrame) -> DataFrame:
    """Every accident row counted per neighbourhood and offense type, nulls as groups."""
    return ranking.count_by(ta, ["neighborhood_id", "offense_type_id"], alias="crime_count")


def sum_by_group(sr: DataFrame) -> DataFrame:
    """Total and number of durations per neighbourhood."""
    return filter_not_null(sr).groupBy("neighborhood").agg(
        F.sum("date_diff").alias("date_sum"), F.count("date_diff").alias("date_count"))


def ratio(sr: DataFrame) -> DataFrame:
    """The mean duration per neighbourhood as sum divided by count, in floating point."""
    return sum_by_group(sr).select(
        (F.col("date_sum") / F.col("date_count")).alias("average_response_time"), "neighborhood")


def mean_by_group(sr: DataFrame) -> DataFrame:
    """Mean duration per neighbourhood with the built-in average."""
    return filter_not_null(sr).groupBy("neighborhood").agg(
        F.avg("date_diff").alias("average_response_time"))


def count_distinct(sr: DataFrame) -> DataFrame:
    """Exact number of distinct non-null neighbourhood values."""
    return sr.agg(F.count_distinct("neighborhood").alias("distinct_neighborhoods"))


def _neighbourhood_days(ta: DataFrame) -> DataFrame:
    return ranking.count_by(
        ta.select("neighborhood_id", month_day("reported_date").alias("traffic_accident_date")),
        ["neighborhood_id", "traffic_accident_date"], counted="traffic_accident_date",
        alias="num_traffic_accidents")


def top_per_group(ta: DataFrame) -> DataFrame:
    """Each accident neighbourhood's busiest report month-day (ties to the earlier day)."""
    return ranking.top_per_group(_neighbourhood_days(ta), ["neighborhood_id"],
                                 "num_traffic_accidents", "traffic_accident_date")


def bottom_per_group(ta: DataFrame) -> DataFrame:
    """Each accident neighbourhood's quietest observed report month-day."""
    return ranking.bottom_per_group(_neighbourhood_days(ta), ["neighborhood_id"],
                                    "num_traffic_accidents", "traffic_accident_date")


def order_by(sr: DataFrame) -> DataFrame:
    """Mean durations sorted by neighbourhood, ascending with null first."""
    return mean_by_group(sr).select("average_response_time", "neighborhood").orderBy(
        F.col("neighborhood").asc_nulls_first())


def first_n(ta: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the season-and-type report, as a display shows them."""
    return accidents_per_season_type(ta).limit(n)


def month_day_of(ta: DataFrame) -> DataFrame:
    """Each accident's report month-day (``MM-dd``; null stays null)."""
    return ta.select("incident_id", "reported_date", month_day("reported_date").alias("month_day"))


def season_of(ta: DataFrame) -> DataFrame:
    """Each accident's season of first occurrence."""
    return case_when(ta)


def days_between_of(sr: DataFrame) -> DataFrame:
    """Calendar days from creation to closing for every request (null when either is missing)."""
    return sr.select("case_summary", "case_created_dttm", "case_closed_dttm",
                     days_between("case_closed_dttm", "case_created_dttm").alias("date_diff"))


def name_key_of(sr: DataFrame) -> DataFrame:
    """Each request's neighbourhood with its name key."""
    return sr.select("case_summary", "neighborhood", name_key("neighborhood").alias("name_key"))
