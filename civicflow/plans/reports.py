"""The ten standard reports over the two stored tables.

``sr`` is a service_requests DataFrame and ``ta`` a traffic_accidents
DataFrame.  Every report selects only the columns it needs, so Parquet scans
read a handful of columns, and aggregates before any window or join, so
windows and joins see at most one row per month-day or per neighbourhood
name.  Reports return every row; display limits are the caller's business.

Conventions shared by the reports:

* season comes from a timestamp's month-day (see
  :func:`civicflow.functions.dates.season`); null timestamps are winter;
* durations are whole calendar days from ``case_created_dttm`` to
  ``case_closed_dttm``; rows missing either end are left out;
* month-days are ``MM-dd`` text with years pooled; a null month-day forms a
  group whose count is 0;
* neighbourhood names are matched across tables by their name key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import days_between, month_day, season
from civicflow.functions.names import name_key
from civicflow.operators import ranking


def accidents_per_season(ta: DataFrame) -> DataFrame:
    """Accidents with a known offense type per season of first occurrence.

    Columns: season, accidents_per_season.  A season holding only untyped
    rows shows 0.
    """
    return (
        ta.select(season("first_occurrence_date").alias("season"), "offense_type_id")
        .groupBy("season")
        .agg(F.count("offense_type_id").alias("accidents_per_season"))
    )


def accidents_per_season_type(ta: DataFrame) -> DataFrame:
    """Accidents per season and offense type, ordered by type (null first) then season.

    A null type is its own group, with count 0.
    """
    return (
        ta.select(season("first_occurrence_date").alias("season"), "offense_type_id")
        .groupBy("season", "offense_type_id")
        .agg(F.count("offense_type_id").alias("accidents_per_season"))
        .orderBy(F.col("offense_type_id").asc_nulls_first(), F.col("season").asc_nulls_first())
    )


def top_neighborhood_per_type(ta: DataFrame) -> DataFrame:
    """For each offense type, the neighbourhood with the most accident rows.

    Columns: crime_count, neighborhood_id, offense_type_id.  Nulls are
    groups on both sides; ties go to the smallest name, null last.
    """
    counts = ranking.count_by(ta, ["offense_type_id", "neighborhood_id"], alias="crime_count")
    best = ranking.top_per_group(counts, ["offense_type_id"], "crime_count", "neighborhood_id")
    return best.select("crime_count", "neighborhood_id", "offense_type_id")


def _durations(sr: DataFrame, *extra) -> DataFrame:
    kept = sr.where(F.col("case_created_dttm").isNotNull() & F.col("case_closed_dttm").isNotNull())
    return kept.select(
        *extra, days_between("case_closed_dttm", "case_created_dttm").alias("days")
    )


def response_time_by_neighborhood(sr: DataFrame) -> DataFrame:
    """Mean days to close per neighbourhood as written, ordered by neighbourhood (null first)."""
    return (
        _durations(sr, "neighborhood")
        .groupBy("neighborhood")
        .agg(F.avg("days").alias("average_response_time"))
        .select("average_response_time", "neighborhood")
        .orderBy(F.col("neighborhood").asc_nulls_first())
    )


def response_time_by_season(sr: DataFrame) -> DataFrame:
    """Mean days to close per season of ``case_created_dttm``, ordered by season text."""
    return (
        _durations(sr, season("case_created_dttm").alias("season"))
        .groupBy("season")
        .agg(F.avg("days").alias("average_response_time"))
        .select("average_response_time", "season")
        .orderBy("season")
    )


def response_time_by_season_neighborhood(sr: DataFrame) -> DataFrame:
    """Mean days to close per neighbourhood and season of ``case_created_date``.

    The season comes from the date column, not the time column, so this is
    not a breakdown of :func:`response_time_by_season`.
    """
    return (
        _durations(sr, season("case_created_date").alias("season"), "neighborhood")
        .groupBy("season", "neighborhood")
        .agg(F.avg("days").alias("average_response_time"))
        .select("average_response_time", "season", "neighborhood")
        .orderBy(F.col("neighborhood").asc_nulls_first(), F.col("season").asc_nulls_first())
    )


def _daily_counts(df: DataFrame, ts: str, keys: tuple[str, ...], day: str, n: str) -> DataFrame:
    """Rows per (keys, month-day of ``ts``); the null month-day counts 0."""
    return (
        df.select(*keys, month_day(ts).alias(day))
        .groupBy(*keys, day)
        .agg(F.count(day).alias(n))
    )


def volume_rank_by_date(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Month-days ranked by accident and by request volume, paired by rank.

    Accidents use ``reported_date`` and requests ``case_created_date``;
    pairs are by position, not by date, and there are as many rows as the
    shorter ranking.  Ordered by rank.
    """
    acc = ranking.number_by_count(
        _daily_counts(ta, "reported_date", (), "traffic_accident_date", "num_traffic_accidents"),
        "num_traffic_accidents", "traffic_accident_date",
    )
    req = ranking.number_by_count(
        _daily_counts(sr, "case_created_date", (), "service_request_date", "num_service_requests"),
        "num_service_requests", "service_request_date",
    )
    return (
        ranking.pair_by_rank(acc, req)
        .select(
            "rank",
            "traffic_accident_date",
            "num_traffic_accidents",
            "service_request_date",
            "num_service_requests",
        )
        .orderBy("rank")
    )


def _date_by_neighborhood(sr: DataFrame, ta: DataFrame, busiest: bool) -> DataFrame:
    pick = ranking.top_per_group if busiest else ranking.bottom_per_group
    acc = pick(
        _daily_counts(ta, "reported_date", ("neighborhood_id",), "traffic_accident_date",
                      "num_traffic_accidents"),
        ["neighborhood_id"], "num_traffic_accidents", "traffic_accident_date",
    ).select(
        name_key("neighborhood_id").alias("_key"), "num_traffic_accidents", "traffic_accident_date"
    )
    req = pick(
        _daily_counts(sr, "case_created_date", ("neighborhood",), "service_request_date",
                      "num_service_requests"),
        ["neighborhood"], "num_service_requests", "service_request_date",
    ).select(
        name_key("neighborhood").alias("_key"), "num_service_requests", "service_request_date",
        "neighborhood",
    )
    return (
        acc.join(req, "_key", "inner")
        .select(
            "num_traffic_accidents",
            "traffic_accident_date",
            "num_service_requests",
            "service_request_date",
            "neighborhood",
        )
        .orderBy(F.col("neighborhood").asc_nulls_first())
    )


def busiest_date_by_neighborhood(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Each neighbourhood's busiest month-day for accidents and requests, side by side.

    Winners are chosen per name as written and matched by name key
    afterwards, so two request spellings give two rows.  Names present on
    one side only, and null names, drop out.
    """
    return _date_by_neighborhood(sr, ta, busiest=True)


def quietest_date_by_neighborhood(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Each neighbourhood's quietest observed month-day, side by side.

    Days without rows are not candidates; a null-date group counts 0 and
    therefore wins whenever it exists.
    """
    return _date_by_neighborhood(sr, ta, busiest=False)


def neighborhood_count(sr: DataFrame) -> DataFrame:
    """Distinct non-null neighbourhood values plus one (used to size displays).

    One row, column ``neighborhood_count`` (int); an empty table gives 1.
    """
    return sr.agg(
        (F.count_distinct("neighborhood") + F.lit(1)).cast("int").alias("neighborhood_count")
    )


def neighborhood_distinct_count(sr: DataFrame) -> DataFrame:
    """Exact number of distinct non-null neighbourhood values, as one row."""
    return sr.agg(F.count_distinct("neighborhood").alias("neighborhood_distinct"))


STANDARD_REPORTS = (
    "accidents_per_season",
    "accidents_per_season_type",
    "top_neighborhood_per_type",
    "response_time_by_neighborhood",
    "response_time_by_season",
    "response_time_by_season_neighborhood",
    "volume_rank_by_date",
    "busiest_date_by_neighborhood",
    "quietest_date_by_neighborhood",
    "neighborhood_count",
)


def standard_reports(sr: DataFrame, ta: DataFrame) -> dict[str, DataFrame]:
    """All ten standard reports, by name, over the same two tables."""
    return {
        "accidents_per_season": accidents_per_season(ta),
        "accidents_per_season_type": accidents_per_season_type(ta),
        "top_neighborhood_per_type": top_neighborhood_per_type(ta),
        "response_time_by_neighborhood": response_time_by_neighborhood(sr),
        "response_time_by_season": response_time_by_season(sr),
        "response_time_by_season_neighborhood": response_time_by_season_neighborhood(sr),
        "volume_rank_by_date": volume_rank_by_date(sr, ta),
        "busiest_date_by_neighborhood": busiest_date_by_neighborhood(sr, ta),
        "quietest_date_by_neighborhood": quietest_date_by_neighborhood(sr, ta),
        "neighborhood_count": neighborhood_count(sr),
    }
