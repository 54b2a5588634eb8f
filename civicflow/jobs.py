"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads ``service_requests``, ``traffic_accidents``,
``request_extract`` and/or ``accident_extract`` from ``root`` (one Parquet
table per name) and returns a lazy DataFrame; nothing is collected.  Jobs
that store tables write under the session's shared working folder (see
:mod:`civicflow.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import merge, sessions
from civicflow.plans import addresses, breakdowns, building_blocks, histories, models, places, profile, quality, refresh, reports, suite, timelines
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.session import new_workspace
from civicflow.sources import extracts, snapshots, tables


def _sr(spark: SparkSession, root: str) -> DataFrame:
    return tables.service_requests(spark, root)


def _ta(spark: SparkSession, root: str) -> DataFrame:
    return tables.traffic_accidents(spark, root)


# Standard reports -----------------------------------------------------------

def accidents_per_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.accidents_per_season(_ta(spark, root))


def accidents_per_season_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.accidents_per_season_type(_ta(spark, root))


def top_neighborhood_per_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_neighborhood_per_type(_ta(spark, root))


def response_time_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.response_time_by_neighborhood(_sr(spark, root))


def response_time_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.response_time_by_season(_sr(spark, root))


def response_time_by_season_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.response_time_by_season_neighborhood(_sr(spark, root))


def volume_rank_by_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.volume_rank_by_date(_sr(spark, root), _ta(spark, root))


def busiest_date_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_date_by_neighborhood(_sr(spark, root), _ta(spark, root))


def quietest_date_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.quietest_date_by_neighborhood(_sr(spark, root), _ta(spark, root))


def neighborhood_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.neighborhood_count(_sr(spark, root))


def neighborhood_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.neighborhood_distinct_count(_sr(spark, root))


# Loading and validating delivered CSV extracts --------------------------------

def _req_x(spark: SparkSession, root: str) -> DataFrame:
    return tables.request_extract(spark, root)


def _acc_x(spark: SparkSession, root: str) -> DataFrame:
    return tables.accident_extract(spark, root)


def csv_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows of every accepted delivered file."""
    return extracts.load_extract(_staged(spark, root, SERVICE_REQUESTS), SERVICE_REQUESTS, parsed=True)


def csv_traffic_accidents(spark: SparkSession, root: str) -> DataFrame:
    """Typed accident rows of every accepted delivered file."""
    return extracts.load_extract(_staged(spark, root, TRAFFIC_ACCIDENTS), TRAFFIC_ACCIDENTS, parsed=True)


def force_null(spark: SparkSession, root: str) -> DataFrame:
    """Request records split into 24 text fields, quoted empties null in force-null columns."""
    return extracts.stage_records(
        extracts.text_fields(_req_x(spark, root), SERVICE_REQUESTS), new_workspace(spark, "request-fields"))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Accident records converted to their types, with the columns that failed."""
    return extracts.stage_records(
        extracts.coerce_fields(_acc_x(spark, root), TRAFFIC_ACCIDENTS), new_workspace(spark, "accident-values"))


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared rule of both stored tables; fails if any rule is broken."""
    return quality.validate_tables(
        [(_sr(spark, root), SERVICE_REQUESTS), (_ta(spark, root), TRAFFIC_ACCIDENTS)]
    )


def extract_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file of both sources: records, bad records, accepted."""
    return quality.extract_status(_req_x(spark, root), SERVICE_REQUESTS).unionByName(
        quality.extract_status(_acc_x(spark, root), TRAFFIC_ACCIDENTS)
    )


def _staged(spark: SparkSession, root: str, spec) -> DataFrame:
    """Parsed records of one source, staged once in the shared working folder."""
    extract = tables.read_table(spark, root, spec.extract_table)
    return extracts.stage_records(
        extracts.parse_records(extract, spec), new_workspace(spark, f"{spec.extract_table}-staged")
    )


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Every bad record of both sources, written to a quarantine table and read back."""
    bad = quality.quarantine(_staged(spark, root, SERVICE_REQUESTS), SERVICE_REQUESTS).unionByName(
        quality.quarantine(_staged(spark, root, TRAFFIC_ACCIDENTS), TRAFFIC_ACCIDENTS)
    )
    store = snapshots.SnapshotTable(spark, new_workspace(spark, "quarantine"))
    return store.read(store.write(bad))


def late_arriving_records(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file: records over a week late at delivery, and the worst lateness."""
    return quality.late_records(_staged(spark, root, SERVICE_REQUESTS), SERVICE_REQUESTS).unionByName(
        quality.late_records(_staged(spark, root, TRAFFIC_ACCIDENTS), TRAFFIC_ACCIDENTS)
    )


# Stored tables ------------------------------------------------------------------

def ensure_table(spark: SparkSession, root: str) -> DataFrame:
    """The service_requests table, created empty with its declared schema if absent."""
    return tables.ensure_table(
        spark, f"{root.rstrip('/')}/{SERVICE_REQUESTS.name}.parquet", SERVICE_REQUESTS.schema
    )


def empty_like(spark: SparkSession, root: str) -> DataFrame:
    """An empty staging table shaped exactly like traffic_accidents."""
    return snapshots.empty_like(_ta(spark, root))


def table_sink(spark: SparkSession, root: str) -> DataFrame:
    """traffic_accidents stored as a new complete snapshot, read back."""
    store = snapshots.SnapshotTable(spark, new_workspace(spark, "traffic_accidents"))
    return store.read(store.write(_ta(spark, root)))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Total, distinct and surplus rows of each stored table."""
    return quality.exact_duplicates(_sr(spark, root), SERVICE_REQUESTS).unionByName(
        quality.exact_duplicates(_ta(spark, root), TRAFFIC_ACCIDENTS)
    )


def duplicate_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Request merge keys held by several rows, with their different rows."""
    return quality.duplicate_keys(_sr(spark, root), SERVICE_REQUESTS)


def duplicate_accident_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accident merge keys held by several rows, with their different rows."""
    return quality.duplicate_keys(_ta(spark, root), TRAFFIC_ACCIDENTS)


# Keyed maintenance with one batch of accepted delivered rows -----------------

def _request_batch(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root, SERVICE_REQUESTS)
    return extracts.load_extract(staged, SERVICE_REQUESTS, parsed=True).select(
        *SERVICE_REQUESTS.names)


_SR_KEY = list(SERVICE_REQUESTS.key)


def update_matched(spark: SparkSession, root: str) -> DataFrame:
    """Stored requests overwritten from key-matching batch rows (case_source kept)."""
    return merge.update_matched(_sr(spark, root), _request_batch(spark, root), _SR_KEY,
                                keep=("case_source",))


def insert_if_no_match(spark: SparkSession, root: str) -> DataFrame:
    """Stored requests plus the batch, only when no stored row matches any batch key."""
    return merge.insert_if_no_match(_sr(spark, root), _request_batch(spark, root), _SR_KEY,
                                    null_columns=("case_source",))


def upsert_gated(spark: SparkSession, root: str) -> DataFrame:
    """Update matched requests; append the batch only when nothing matched."""
    return merge.upsert_gated(_sr(spark, root), _request_batch(spark, root), _SR_KEY,
                              keep=("case_source",))


def upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows replace all stored rows of their key; new keys are inserted."""
    return merge.upsert_merge(_sr(spark, root), _request_batch(spark, root), _SR_KEY)


def join_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Accident keys present in the stored table and the accepted batch, with row counts."""
    batch = extracts.load_extract(_staged(spark, root, TRAFFIC_ACCIDENTS), TRAFFIC_ACCIDENTS,
                                  parsed=True)
    return quality.composite_key_matches(_ta(spark, root), batch, TRAFFIC_ACCIDENTS)


# Refreshes ------------------------------------------------------------------------

def _refresh(spark: SparkSession, root: str, spec, mode: str) -> DataFrame:
    stored = tables.stored_table(spark, root, spec.name)
    extract = tables.read_table(spark, root, spec.extract_table)
    ws = new_workspace(spark, f"{spec.name}-{mode}")
    outcome = refresh.run_refresh(
        snapshots.SnapshotTable(spark, f"{ws}/table"), extract, spec, mode=mode,
        initial=stored, quarantine=snapshots.SnapshotTable(spark, f"{ws}/quarantine"),
    )
    return outcome.table


def refresh_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """service_requests after merging every accepted request file in delivery order."""
    return _refresh(spark, root, SERVICE_REQUESTS, "merge")


def refresh_traffic_accidents(spark: SparkSession, root: str) -> DataFrame:
    """traffic_accidents after merging every accepted accident file in delivery order."""
    return _refresh(spark, root, TRAFFIC_ACCIDENTS, "merge")


def refresh_service_requests_gated(spark: SparkSession, root: str) -> DataFrame:
    """service_requests after the gated update-then-insert refresh of every accepted file."""
    return _refresh(spark, root, SERVICE_REQUESTS, "gated")


def refresh_traffic_accidents_gated(spark: SparkSession, root: str) -> DataFrame:
    """traffic_accidents after the gated update-then-insert refresh of every accepted file."""
    return _refresh(spark, root, TRAFFIC_ACCIDENTS, "gated")


def extract_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file, new and replaced keys and rows as a merge refresh applies it."""
    return refresh.change_summary(
        _sr(spark, root), _staged(spark, root, SERVICE_REQUESTS), SERVICE_REQUESTS
    ).unionByName(refresh.change_summary(
        _ta(spark, root), _staged(spark, root, TRAFFIC_ACCIDENTS), TRAFFIC_ACCIDENTS))


# Operational breakdowns ------------------------------------------------------

def response_time_by_agency(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.response_time_by_agency(_sr(spark, root))


def response_time_by_topic_year(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.response_time_by_topic_year(_sr(spark, root))


def open_requests_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.open_requests_by_neighborhood(_sr(spark, root))


def first_call_resolution_rate_by_agency(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.first_call_resolution_rate_by_agency(_sr(spark, root))


def accidents_per_season_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.accidents_per_season_neighborhood(_ta(spark, root))


def accidents_by_district_precinct(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.accidents_by_district_precinct(_ta(spark, root))


def vulnerable_road_user_accidents_by_season(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.vulnerable_road_user_accidents_by_season(_ta(spark, root))


def reporting_delay_by_offense_type(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.reporting_delay_by_offense_type(_ta(spark, root))


def daily_volume_by_month_day(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.daily_volume_by_month_day(_sr(spark, root), _ta(spark, root))


def top_k_busiest_dates_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.top_k_busiest_dates_by_neighborhood(_sr(spark, root))


def neighborhood_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.neighborhood_name_variants(_sr(spark, root), _ta(spark, root))


def neighborhood_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.neighborhood_crosswalk(_sr(spark, root), _ta(spark, root))


def accident_request_ratio_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.accident_request_ratio_by_neighborhood(_sr(spark, root), _ta(spark, root))


def yearly_accidents_by_type(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.yearly_accidents_by_type(_ta(spark, root))


def monthly_request_volume(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.monthly_request_volume(_sr(spark, root))


def case_status_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.case_status_by_neighborhood(_sr(spark, root))


def top_offense_types_per_season(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.top_offense_types_per_season(_ta(spark, root))


def accidents_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.accidents_by_hour_of_day(_ta(spark, root))


def request_volume_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.request_volume_by_zip(_sr(spark, root))


def accident_hotspot_addresses(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.accident_hotspot_addresses(_ta(spark, root))


def approx_neighborhood_count(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_neighborhood_count(_sr(spark, root))


def approx_distinct_addresses_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_distinct_addresses_by_neighborhood(_sr(spark, root))


def approx_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_response_time_quantiles(_sr(spark, root))


# End to end -----------------------------------------------------------------------

def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Refresh both stored tables, write the ten standard reports, return their row counts."""
    ws = new_workspace(spark, "report-suite")
    return suite.run_report_suite(
        snapshots.SnapshotTable(spark, f"{ws}/service_requests"),
        snapshots.SnapshotTable(spark, f"{ws}/traffic_accidents"),
        _req_x(spark, root), _acc_x(spark, root), f"{ws}/reports",
        initial_requests=tables.stored_table(spark, root, SERVICE_REQUESTS.name),
        initial_accidents=tables.stored_table(spark, root, TRAFFIC_ACCIDENTS.name),
        quarantine=snapshots.SnapshotTable(spark, f"{ws}/quarantine"),
    )


def duplicate_request_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Requests of one topic and address created in chains of gaps of at most 48 hours."""
    return sessions.duplicate_request_clusters(_sr(spark, root))


# Models ---------------------------------------------------------------------------

def response_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and actual days to close for requests created in 2017."""
    return models.response_time_model(_sr(spark, root))


def first_call_resolution_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted chance of first-call resolution for labelled requests created in 2017."""
    return models.first_call_resolution_model(_sr(spark, root))


def agency_routing_model(spark: SparkSession, root: str) -> DataFrame:
    """The agency that each request created in 2017 should go to, judged by its summary."""
    return models.agency_routing_model(_sr(spark, root))


def accident_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accident hot-spot centres found by k-means over accident coordinates."""
    return models.accident_location_clusters(_ta(spark, root))


def daily_request_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily request forecast per neighbourhood for four weeks after the history."""
    return models.daily_request_forecast(_sr(spark, root))


# Places ---------------------------------------------------------------------------

def accidents_following_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request topic, how many requests saw a traffic accident close by within 30 days."""
    return places.accidents_following_requests(_sr(spark, root), _ta(spark, root))


def infer_missing_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """The likely neighbourhood of located requests that lack one, from the nearest known request."""
    return places.infer_missing_neighborhoods(_sr(spark, root))


def address_spelling_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Request addresses that are probably one address written in two ways."""
    return addresses.address_spelling_pairs(_sr(spark, root))


def topic_sequences_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of up to three request topics that several addresses show."""
    return addresses.topic_sequences_by_address(_sr(spark, root))


# Histories and profiles -------------------------------------------------------------

def accident_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One consolidated row per accident from the rows of its offenses."""
    return histories.accident_incidents(_ta(spark, root))


def request_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each request, with the time for which it held."""
    return histories.request_version_history(_staged(spark, root, SERVICE_REQUESTS))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, variety, most frequent value and range of every stored column."""
    return profile.column_profile(_sr(spark, root), SERVICE_REQUESTS).unionByName(profile.column_profile(_ta(spark, root), TRAFFIC_ACCIDENTS))


# Timelines ------------------------------------------------------------------------

def request_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Open requests and their mean age at the end of every day, per agency."""
    return timelines.request_backlog_by_day(_sr(spark, root))


def closing_time_curve_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests still open after each number of days, open requests included."""
    return timelines.closing_time_curve_by_agency(_sr(spark, root))


def request_volume_changes(spark: SparkSession, root: str) -> DataFrame:
    """Periods between which each agency's daily number of requests changed lastingly."""
    return timelines.request_volume_changes(_sr(spark, root))


def request_accident_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each topic's daily requests with accidents up to a week earlier or later."""
    return timelines.request_accident_correlation(_sr(spark, root), _ta(spark, root))


# Building blocks of the reports, each over the whole tables --------------------


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.project_alias(_sr(spark, root))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.filter_not_null(_sr(spark, root))


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.filter_equals(_ta(spark, root))


def between_inclusive(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.between_inclusive(_ta(spark, root))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.case_when(_ta(spark, root))


def join_on_rank(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.join_on_rank(_sr(spark, root), _ta(spark, root))


def join_on_name_key(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.join_on_name_key(_sr(spark, root), _ta(spark, root))


def count_non_null(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.count_non_null(_ta(spark, root))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.count_rows(_ta(spark, root))


def sum_by_group(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.sum_by_group(_sr(spark, root))


def mean_by_group(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.mean_by_group(_sr(spark, root))


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.count_distinct(_sr(spark, root))


def global_row_number(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.global_row_number(_ta(spark, root))


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.top_per_group(_ta(spark, root))


def bottom_per_group(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.bottom_per_group(_ta(spark, root))


def order_by(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.order_by(_sr(spark, root))


def first_n(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.first_n(_ta(spark, root))


def month_day(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.month_day_of(_ta(spark, root))


def season(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.season_of(_ta(spark, root))


def days_between(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.days_between_of(_sr(spark, root))


def name_key(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.name_key_of(_sr(spark, root))


def ratio(spark: SparkSession, root: str) -> DataFrame:
    return building_blocks.ratio(_sr(spark, root))
