"""Operational breakdowns of the two stored tables beyond the standard reports.

Like the standard reports, every breakdown prunes to the columns it needs,
aggregates before any window or join (so windows and joins see one row per
group), and returns every row.  Top-k reports keep ties: a dense rank cut at
``k`` can keep more than ``k`` rows.  Distinct counts per group are planned
by Spark as two aggregation steps, each combined on the map side, so a hot
group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import (
    calendar_date,
    days_between,
    hours_between,
    month_day,
    season,
    year_month,
    year_of,
)
from civicflow.functions.names import name_key
from civicflow.operators import ranking


def _closed(sr: DataFrame, *extra) -> DataFrame:
    kept = sr.where(F.col("case_created_dttm").isNotNull() & F.col("case_closed_dttm").isNotNull())
    return kept.select(*extra, days_between("case_closed_dttm", "case_created_dttm").alias("days"))


def response_time_by_agency(sr: DataFrame) -> DataFrame:
    """Closed requests and mean days to close per agency as written."""
    return _closed(sr, "agency").groupBy("agency").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.avg("days").alias("average_response_time"),
    )


def response_time_by_topic_year(sr: DataFrame) -> DataFrame:
    """Yearly closing-time trend per topic, with the count of negative durations."""
    return (
        _closed(sr, "topic", year_of("case_created_dttm").alias("year"))
        .groupBy("topic", "year")
        .agg(
            F.count(F.lit(1)).alias("closed_requests"),
            F.avg("days").alias("average_response_time"),
            F.count_if(F.col("days") < F.lit(0)).alias("negative_durations"),
        )
    )


def open_requests_by_neighborhood(sr: DataFrame) -> DataFrame:
    """Backlog per neighbourhood name key: requests, still open, open share."""
    return (
        sr.select(name_key("neighborhood").alias("name_key"), "case_closed_dttm")
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("case_closed_dttm").isNull()).alias("open_requests"),
        )
        .withColumn("open_share", F.col("open_requests") / F.col("requests"))
    )


def first_call_resolution_rate_by_agency(sr: DataFrame) -> DataFrame:
    """Share of answered requests resolved on the first call, per agency.

    Only the exact texts ``Yes`` and ``No`` count as answers; the rate is
    null when an agency has no answered request.
    """
    fcr = F.col("first_call_resolution")
    return (
        sr.select("agency", "first_call_resolution")
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(fcr.isin("Yes", "No")).alias("answered"),
            F.count_if(fcr == F.lit("Yes")).alias("resolved"),
        )
        .withColumn(
            "resolution_rate",
            F.when(F.col("answered") > 0, F.col("resolved") / F.col("answered")),
        )
    )


def accidents_per_season_neighborhood(ta: DataFrame) -> DataFrame:
    """Accident rows per season of first occurrence and neighbourhood name key."""
    return (
        ta.select(
            season("first_occurrence_date").alias("season"),
            name_key("neighborhood_id").alias("name_key"),
        )
        .groupBy("season", "name_key")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )


def accidents_by_district_precinct(ta: DataFrame) -> DataFrame:
    """Accidents, distinct incidents, cyclist and pedestrian accidents per district and precinct."""
    return (
        ta.select("district_id", "precinct_id", "incident_id", "bicycle_ind", "pedestrian_ind")
        .groupBy("district_id", "precinct_id")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_distinct("incident_id").alias("distinct_incidents"),
            F.count_if(F.col("bicycle_ind") == F.lit(1)).alias("bicycle_accidents"),
            F.count_if(F.col("pedestrian_ind") == F.lit(1)).alias("pedestrian_accidents"),
        )
    )


def vulnerable_road_user_accidents_by_season(ta: DataFrame) -> DataFrame:
    """Per season, accidents involving a cyclist, a pedestrian, or either."""
    bike = F.coalesce(F.col("bicycle_ind") == F.lit(1), F.lit(False))
    walk = F.coalesce(F.col("pedestrian_ind") == F.lit(1), F.lit(False))
    return (
        ta.select(season("first_occurrence_date").alias("season"), bike.alias("_b"), walk.alias("_p"))
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_if("_b").alias("bicycle_accidents"),
            F.count_if("_p").alias("pedestrian_accidents"),
            F.count_if(F.col("_b") | F.col("_p")).alias("either_accidents"),
        )
    )


def reporting_delay_by_offense_type(ta: DataFrame) -> DataFrame:
    """Hours from occurrence to report per offense type, with late and impossible reports."""
    kept = ta.where(F.col("first_occurrence_date").isNotNull() & F.col("reported_date").isNotNull())
    return (
        kept.select("offense_type_id",
                    hours_between("reported_date", "first_occurrence_date").alias("_h"))
        .groupBy("offense_type_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg("_h").alias("mean_delay_hours"),
            F.count_if(F.col("_h") > F.lit(24.0)).alias("late_reports"),
            F.count_if(F.col("_h") < F.lit(0.0)).alias("reported_before_occurrence"),
        )
    )


def _volume_by_day(df: DataFrame, ts: str, alias: str) -> DataFrame:
    return (
        df.select(month_day(ts).alias("month_day"))
        .where(F.col("month_day").isNotNull())
        .groupBy("month_day")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def daily_volume_by_month_day(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Accident and request volume side by side per calendar month-day, years pooled."""
    acc = _volume_by_day(ta, "reported_date", "num_traffic_accidents")
    req = _volume_by_day(sr, "case_created_date", "num_service_requests")
    return (
        acc.join(req, "month_day", "full")
        .select(
            "month_day",
            F.coalesce("num_traffic_accidents", F.lit(0)).alias("num_traffic_accidents"),
            F.coalesce("num_service_requests", F.lit(0)).alias("num_service_requests"),
        )
        .orderBy("month_day")
    )


def top_k_busiest_dates_by_neighborhood(sr: DataFrame, k: int = 3) -> DataFrame:
    """Per request neighbourhood name key, its month-days among the top ``k`` counts (ties kept)."""
    counts = (
        sr.where(F.col("neighborhood").isNotNull() & F.col("case_created_date").isNotNull())
        .select(name_key("neighborhood").alias("name_key"),
                month_day("case_created_date").alias("month_day"))
        .groupBy("name_key", "month_day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return ranking.dense_rank_within(counts, ["name_key"], "requests", max_rank=k)


def _spellings(df: DataFrame, column: str, source: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(name_key("spelling").alias("name_key"), F.lit(source).alias("source"), "spelling",
                "rows")
    )


def neighborhood_name_variants(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Every written neighbourhood spelling of both tables, grouped by name key, with row counts."""
    both = _spellings(sr, "neighborhood", "service_requests").unionByName(
        _spellings(ta, "neighborhood_id", "traffic_accidents")
    )
    in_key = Window.partitionBy("name_key")
    return both.withColumn(
        "spellings_in_key", F.size(F.collect_set("spelling").over(in_key)).cast("long")
    )


def _key_counts(df: DataFrame, column: str, rows: str, spellings: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(rows)]
    if spellings:
        aggs.append(F.count_distinct(column).alias(spellings))
    return (
        df.where(F.col(column).isNotNull())
        .select(name_key(column).alias("name_key"), column)
        .groupBy("name_key")
        .agg(*aggs)
    )


def neighborhood_crosswalk(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Request and accident neighbourhoods matched by name key, one-sided keys kept."""
    req = _key_counts(sr, "neighborhood", "request_rows", "request_spellings")
    acc = _key_counts(ta, "neighborhood_id", "accident_rows", "accident_spellings")
    zero = F.lit(0).cast("long")
    return req.join(acc, "name_key", "full").select(
        "name_key",
        F.coalesce("request_rows", zero).alias("request_rows"),
        F.coalesce("accident_rows", zero).alias("accident_rows"),
        F.coalesce("request_spellings", zero).alias("request_spellings"),
        F.coalesce("accident_spellings", zero).alias("accident_spellings"),
        ((F.coalesce("request_rows", zero) > 0) & (F.coalesce("accident_rows", zero) > 0))
        .alias("matched"),
    )


def accident_request_ratio_by_neighborhood(sr: DataFrame, ta: DataFrame) -> DataFrame:
    """Accidents per hundred requests for neighbourhood name keys present on both sides."""
    req = _key_counts(sr, "neighborhood", "requests", None)
    acc = _key_counts(ta, "neighborhood_id", "accidents", None)
    return req.join(acc, "name_key", "inner").select(
        "name_key", "requests", "accidents",
        (F.lit(100.0) * F.col("accidents") / F.col("requests")).alias("accidents_per_100_requests"),
    )


def yearly_accidents_by_type(ta: DataFrame) -> DataFrame:
    """Accident rows and distinct incidents per year of first occurrence and offense type."""
    return (
        ta.select(year_of("first_occurrence_date").alias("year"), "offense_type_id", "incident_id")
        .groupBy("year", "offense_type_id")
        .agg(F.count(F.lit(1)).alias("offenses"), F.count_distinct("incident_id").alias("incidents"))
    )


def monthly_request_volume(sr: DataFrame) -> DataFrame:
    """Requests opened and closed per calendar month (``yyyy-MM``), ordered by month."""
    events = F.array(
        F.struct(year_month("case_created_dttm").alias("month"), F.lit(1).alias("o"),
                 F.lit(0).alias("c")),
        F.struct(year_month("case_closed_dttm").alias("month"), F.lit(0).alias("o"),
                 F.lit(1).alias("c")),
    )
    return (
        sr.select(F.inline(events))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed"))
        .orderBy("month")
    )


def case_status_by_neighborhood(sr: DataFrame) -> DataFrame:
    """Stored requests per neighbourhood and case status, both as written."""
    return sr.groupBy("neighborhood", "case_status").agg(F.count(F.lit(1)).alias("requests"))


def top_offense_types_per_season(ta: DataFrame, k: int = 3) -> DataFrame:
    """Per season, offense types among the top ``k`` counts (ties kept)."""
    counts = (
        ta.where(F.col("offense_type_id").isNotNull())
        .select(season("first_occurrence_date").alias("season"), "offense_type_id")
        .groupBy("season", "offense_type_id")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    return ranking.dense_rank_within(counts, ["season"], "accidents", max_rank=k)


def accidents_by_hour_of_day(ta: DataFrame) -> DataFrame:
    """Accident rows per hour of first occurrence, weekday versus weekend."""
    ts = F.col("first_occurrence_date")
    return (
        ta.where(ts.isNotNull())
        .select(
            F.hour(ts).alias("hour"),
            F.dayofweek(calendar_date(ts)).isin(1, 7).alias("weekend"),
        )
        .groupBy("hour", "weekend")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )


def request_volume_by_zip(sr: DataFrame) -> DataFrame:
    """Requests per five-digit incident postal code, with the neighbourhoods it spans."""
    trimmed = F.regexp_replace("incident_zip_code", r"^\s+|\s+$", "")
    zip5 = F.when(trimmed != F.lit(""), F.substring(trimmed, 1, 5))
    return (
        sr.select(zip5.alias("zip5"), "neighborhood")
        .groupBy("zip5")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("neighborhood").alias("neighborhoods"))
    )


def accident_hotspot_addresses(ta: DataFrame, k: int = 20) -> DataFrame:
    """Accident locations whose row count is among the ``k`` highest counts (ties kept).

    The dense rank is found without a global sort of all addresses: the
    ``k`` highest distinct counts are a top-``k`` (at most ``k`` rows), which
    is numbered and broadcast to the per-address counts.
    """
    counts = (
        ta.where(F.col("incident_address").isNotNull())
        .groupBy("incident_address")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_distinct("incident_id").alias("incidents"),
            F.count_if((F.col("bicycle_ind") == F.lit(1)) | (F.col("pedestrian_ind") == F.lit(1)))
            .alias("vulnerable_user_accidents"),
        )
    )
    top = (
        counts.select("accidents").distinct().orderBy(F.col("accidents").desc()).limit(k)
        .withColumn("count_rank", F.row_number().over(Window.orderBy(F.col("accidents").desc())))
    )
    return counts.join(F.broadcast(top), "accidents", "inner").select(
        "incident_address", "accidents", "incidents", "vulnerable_user_accidents",
        F.col("count_rank").cast("int").alias("count_rank"),
    )


# Approximate aggregates: bounded error, one pass, fixed-size sketches per group.

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_neighborhood_count(sr: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null neighbourhood values (1% standard error)."""
    return sr.agg(
        F.approx_count_distinct("neighborhood", DISTINCT_RSD).cast("double")
        .alias("neighborhood_distinct_estimate")
    )


def approx_distinct_addresses_by_neighborhood(sr: DataFrame) -> DataFrame:
    """Per name key: exact request count and an estimate of distinct incident addresses."""
    return (
        sr.select(name_key("neighborhood").alias("name_key"), "incident_address_1")
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("incident_address_1", DISTINCT_RSD).cast("double")
            .alias("distinct_addresses_estimate"),
        )
    )


def approx_response_time_quantiles(sr: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days to close per agency.

    ``percentile_approx`` keeps a fixed-size summary per group and is merged
    across partitions, with rank error at most 1/10000 of the group size.
    """
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _closed(sr, "agency")
        .groupBy("agency")
        .agg(F.count(F.lit(1)).alias("closed_requests"), q.alias("_q"))
        .select(
            "agency", "closed_requests",
            F.col("_q")[0].cast("double").alias("median_days"),
            F.col("_q")[1].cast("double").alias("p90_days"),
        )
    )
