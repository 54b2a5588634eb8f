"""Profiles of stored tables: how complete, varied and wide each column is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schemas import TableSpec


def _kind(dtype: T.DataType) -> str:
    return "text" if isinstance(dtype, T.StringType) else "time" if isinstance(dtype, T.TimestampNTZType) else "number"


def column_profile(table: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column of ``spec``, also for an empty table.

    Counts, ranges and lengths come from one pass.  Values are counted per column in
    a second one, where equal values combine before the shuffle.  Text is compared
    exactly; 0.0 equals -0.0 and NaN equals NaN.
    """
    columns = [(number, name, _kind(dtype)) for number, (name, dtype) in enumerate(spec.columns)]

    def either(kind: str, wanted: str, value: Column, type_: str) -> Column:
        return (value if kind == wanted else F.lit(None)).cast(type_)

    totals = table.agg(F.struct(F.count("*").alias("total_rows")).alias("all"), *[
        F.struct(
            F.count(name).alias("values"),
            either(kind, "text", F.min(F.length(name)), "int").alias("min_length"),
            either(kind, "text", F.max(F.length(name)), "int").alias("max_length"),
            either(kind, "number", F.min(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))), "double").alias("min_number"),
            either(kind, "number", F.max(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))), "double").alias("max_number"),
            either(kind, "time", F.min(name), "timestamp_ntz").alias("earliest"),
            either(kind, "time", F.max(name), "timestamp_ntz").alias("latest"),
        ).alias(f"_{number}")
        for number, name, kind in columns
    ])
    rows = [F.struct(F.lit(number).alias("number"), F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), f"_{number}.*") for number, name, kind in columns]
    ranges = totals.select("all.total_rows", F.inline(F.array(*rows)))

    # Adding 0.0 turns -0.0 into 0.0; texts of numbers and times are equal if the values are.
    texts = [F.col(name) if kind == "text" else (F.col(name) + 0.0 if spec.type_of(name) == T.DoubleType() else F.col(name)).cast("string") for _, name, kind in columns]
    values = F.array(*[F.struct(F.lit(number).alias("number"), text.alias("value")) for (number, _, _), text in zip(columns, texts, strict=True)])
    counts = table.select(F.inline(values)).where("value is not null").groupBy("number", "value").agg(F.count("*").alias("n"))
    tops = counts.groupBy("number").agg(F.count("*").alias("distinct_values"), F.min(F.struct((-F.col("n")).alias("rank"), "value")).alias("top"))
    return ranges.join(tops, "number", "left").select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("values")).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_rows"),
        F.when(F.col("kind") == "text", F.col("top.value")).alias("top_text"),
        "min_length", "max_length", "min_number", "max_number", "earliest", "latest",
    )
