"""Encoding arbitrary field texts as CSV and splitting them again gives them back."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import csv_fields as cf

# Field texts with the characters that make CSV hard (made up for the test).
texts = st.one_of(st.none(), st.text(alphabet='ab ,"\n\r\t\\é-', max_size=12))


def encode(value, quote_all: bool) -> str:
    if value is None:
        return ""
    if quote_all or value == "" or any(c in value for c in ',"\n\r'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(texts, min_size=1, max_size=6), min_size=1, max_size=8), st.booleans())
def test_split_and_decode_round_trip(spark, records, quote_all):
    width = max(len(r) for r in records)
    rows = [r + [None] * (width - len(r)) for r in records]
    lines = [",".join(encode(v, quote_all) for v in r) for r in rows]
    df = spark.createDataFrame([(line,) for line in lines], "r string")
    fields = cf.parse_record("r", width)
    out = df.select(
        cf.has_width("r", fields, width).alias("ok"),
        *[cf.decode_field(cf.raw_field(fields, i), force_null=False).alias(f"c{i}") for i in range(width)],
    ).collect()
    for row, want in zip(out, rows):
        assert row["ok"] or (width == 1 and want == [None])
        assert [row[f"c{i}"] for i in range(width)] == want
