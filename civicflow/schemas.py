"""Declared layout of the two stored tables and their CSV extracts.

Each table is described once here: column order (which is also the CSV field
order), Spark types, text length limits, the columns in which a quoted empty
CSV field means null ("force-null"), required columns and the merge key.
Everything else in the package reads these descriptions instead of repeating
column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Column layout and rules of one stored table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    max_length: dict[str, int]
    force_null: frozenset[str]
    required: frozenset[str]
    key: tuple[str, ...]
    extract_table: str
    not_null_in_schema: frozenset[str] = field(default_factory=frozenset)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.not_null_in_schema) for c, t in self.columns]
        )

    @property
    def nullable_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]


_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DoubleType()
_I = T.IntegerType()

SERVICE_REQUESTS = TableSpec(
    name="service_requests",
    columns=(
        ("case_summary", _S),
        ("case_status", _S),
        ("case_source", _S),
        ("case_created_date", _TS),
        ("case_created_dttm", _TS),
        ("case_closed_date", _TS),
        ("case_closed_dttm", _TS),
        ("first_call_resolution", _S),
        ("customer_zip_code", _S),
        ("incident_address_1", _S),
        ("incident_address_2", _S),
        ("incident_intersection_1", _S),
        ("incident_intersection_2", _S),
        ("incident_zip_code", _S),
        ("longitude", _D),
        ("latitude", _D),
        ("agency", _S),
        ("division", _S),
        ("major_area", _S),
        ("type", _S),
        ("topic", _S),
        ("council_district", _S),
        ("police_district", _S),
        ("neighborhood", _S),
    ),
    # VARCHAR limits of the stored table, in characters.
    max_length={
        "case_summary": 512,
        "case_status": 64,
        "case_source": 64,
        "first_call_resolution": 3,
        "customer_zip_code": 12,
        "incident_address_1": 256,
        "incident_address_2": 256,
        "incident_intersection_1": 256,
        "incident_intersection_2": 256,
        "incident_zip_code": 12,
        "agency": 64,
        "division": 128,
        "major_area": 128,
        "type": 64,
        "topic": 128,
        "council_district": 12,
        "police_district": 12,
        "neighborhood": 128,
    },
    # Columns where a quoted empty CSV field ("") loads as null.
    force_null=frozenset(
        {
            "case_created_date",
            "case_created_dttm",
            "case_closed_date",
            "case_closed_dttm",
            "longitude",
            "latitude",
            "neighborhood",
        }
    ),
    required=frozenset(),
    key=("case_summary", "case_created_dttm"),
    extract_table="request_extract",
)

TRAFFIC_ACCIDENTS = TableSpec(
    name="traffic_accidents",
    columns=(
        ("incident_id", _D),
        ("offense_id", _D),
        ("offense_code", _I),
        ("offense_code_extension", _I),
        ("offense_type_id", _S),
        ("offense_category_id", _S),
        ("first_occurrence_date", _TS),
        ("last_occurrence_date", _TS),
        ("reported_date", _TS),
        ("incident_address", _S),
        ("geo_x", _D),
        ("geo_y", _D),
        ("geo_lon", _D),
        ("geo_lat", _D),
        ("district_id", _I),
        ("precinct_id", _I),
        ("neighborhood_id", _S),
        ("bicycle_ind", _I),
        ("pedestrian_ind", _I),
    ),
    # VARCHAR limits of the stored table, in characters.
    max_length={
        "offense_type_id": 64,
        "offense_category_id": 64,
        "incident_address": 256,
        "neighborhood_id": 128,
    },
    # Columns where a quoted empty CSV field ("") loads as null.
    force_null=frozenset(
        {
            "first_occurrence_date",
            "last_occurrence_date",
            "reported_date",
            "geo_lon",
            "geo_lat",
        }
    ),
    required=frozenset({"incident_id"}),
    key=("incident_id", "reported_date", "offense_type_id"),
    extract_table="accident_extract",
    not_null_in_schema=frozenset({"incident_id"}),
)

TABLES: dict[str, TableSpec] = {
    SERVICE_REQUESTS.name: SERVICE_REQUESTS,
    TRAFFIC_ACCIDENTS.name: TRAFFIC_ACCIDENTS,
}

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _S, False),
        T.StructField("delivered_at", _TS, False),
        T.StructField("record_no", T.LongType(), False),
        T.StructField("record", _S, False),
    ]
)
