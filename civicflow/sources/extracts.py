"""Delivered CSV extracts: parse, validate and accept whole files.

An extract table holds one row per CSV record of each delivered file
(``file_name``, ``delivered_at``, ``record_no``, ``record``); record 0 is the
header and is ignored, because fields are bound by position.

The pipeline is a chain of narrow, code-generated projections followed by one
grouped aggregate per file:

``parse_records``  record text, read by Spark's CSV reader -> typed columns + ``failures`` (array of
                   ``column_name``/``reason`` structs, empty when good)
``file_status``    one row per file: records, bad records, accepted
``accepted_records`` typed rows of accepted files only

A file is accepted only when none of its records is bad, so a rejected file
changes nothing downstream.  The per-file status is a small aggregate (one
row per file), and accepted rows are selected with a semi join on it; Spark's
adaptive execution measures the status table at run time and broadcasts it
only when it really is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import csv_fields as cf
from civicflow.schemas import EXTRACT_SCHEMA, TableSpec

FILE_COLUMNS = ["file_name", "delivered_at", "record_no"]
FAILURES = T.ArrayType(T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("reason", T.StringType())]))
BAD_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType()),
    T.StructField("column_name", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("raw_record", T.StringType())])


def parsed_schema(spec: TableSpec) -> T.StructType:
    """Columns of :func:`parse_records`."""
    return T.StructType([*EXTRACT_SCHEMA.fields, *spec.nullable_schema.fields, T.StructField("failures", FAILURES)])


def data_records(extract: DataFrame) -> DataFrame:
    """Records after the header of each file."""
    return extract.where(F.col("record_no") > F.lit(0))


def spread(extract: DataFrame) -> DataFrame:
    """Spread records over the cluster by file and position before parsing.

    Parsing costs far more than moving raw text, and a large delivered file
    would otherwise be parsed by the one task that reads it.  More than a few
    tasks per core would only add small files where the records are staged.
    """
    session = extract.sparkSession
    tasks = min(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    return extract.repartition(tasks, "file_name", "record_no")


def split_records(extract: DataFrame, width: int, dealt: bool = False) -> DataFrame:
    """Data records with ``_fields`` (the record read as ``width`` CSV fields) and ``_fits``.

    ``_fits`` is true when the record is well-formed with exactly ``width``
    fields.  Records are spread over the cluster first, unless the caller has
    ``dealt`` them out already.
    """
    parsed = cf.parse_record("record", width)
    return data_records(extract if dealt else spread(extract)).select(*FILE_COLUMNS, "record", parsed.alias("_fields")) \
        .withColumn("_fits", cf.has_width("record", "_fields", width))


def _txt(i: int) -> str:
    return f"_txt{i}"


def _with_text(split: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """The text of each field, force-null applied."""
    return split.select(*keep, *[
        cf.decode_field(cf.raw_field("_fields", i), name in spec.force_null).alias(_txt(i))
        for i, name in enumerate(spec.names)])


def _with_values(df: DataFrame, spec: TableSpec, keep: list[str], check_limits: bool) -> DataFrame:
    """Typed value beside the text of each field; a text without a value breaks a rule.

    The conversion of timestamps runs as a few narrow steps (format, then the
    clock time as written, then the value), and each step refers to the
    previous one by column, so every piece is evaluated once per field and the
    generated code stays small.
    """
    ts = [i for i, (_, t) in enumerate(spec.columns) if isinstance(t, T.TimestampNTZType)]
    carry = [*keep, *[_txt(i) for i in range(len(spec.columns))]]

    step1 = df.select(*carry, *[cf.timestamp_format(F.col(_txt(i))).alias(f"_fmt{i}") for i in ts])
    step2 = step1.select(*carry, *[cf.written_clock(F.col(_txt(i)), F.col(f"_fmt{i}")).alias(f"_clock{i}") for i in ts])
    values = []
    for i, (name, dtype) in enumerate(spec.columns):
        text = F.col(_txt(i))
        if isinstance(dtype, T.IntegerType):
            value = cf.parse_int(text)
        elif isinstance(dtype, T.DoubleType):
            value = cf.parse_double(text)
        elif isinstance(dtype, T.TimestampNTZType):
            value = cf.clock_to_timestamp(text, F.col(f"_clock{i}"))
        else:
            value = cf.fit_text(text, spec.max_length.get(name) if check_limits else None)
        values.append(value.alias(name))
    return step2.select(*carry, *values)


def text_fields(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Each record with the right field count as text columns, force-null applied.

    No value is converted or checked; quoted empty fields become null in the
    table's force-null columns and empty strings elsewhere.
    """
    keep = ["file_name", "record_no"]
    split = split_records(extract, len(spec.columns)).where(F.col("_fits"))
    text = _with_text(split, spec, keep)
    return text.select(*keep, *[F.col(_txt(i)).alias(n) for i, n in enumerate(spec.names)])


def coerce_fields(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Each record with the right field count, converted to the declared types.

    A non-null field that does not convert becomes null and its column name
    is listed, in column order, in ``failed_columns`` (empty when all
    convert).  Length limits and required columns are not checked here.
    """
    keep = ["file_name", "record_no"]
    split = split_records(extract, len(spec.columns)).where(F.col("_fits"))
    staged = _with_values(_with_text(split, spec, keep), spec, keep, check_limits=False)
    none = F.array().cast(T.ArrayType(T.StringType()))
    failed = F.concat(*[
        F.when(F.col(_txt(i)).isNotNull() & F.col(n).isNull(), F.array(F.lit(n))).otherwise(none)
        for i, n in enumerate(spec.names)
    ])
    return staged.select(*keep, *spec.names, failed.alias("failed_columns"))


def parse_records(extract: DataFrame, spec: TableSpec, dealt: bool = False) -> DataFrame:
    """Typed rows of every data record with the list of its failures.

    Output: ``file_name``, ``delivered_at``, ``record_no``, ``record`` (the
    raw text, of bad records only), the table's columns in order, and ``failures``: an array of
    (``column_name``, ``reason``) structs in column order.  A record with the
    wrong number of fields has all values null and one failure with a null
    column name and reason ``field_count``.  ``dealt`` records are parsed where
    they lie (see :func:`split_records`).
    """
    keep = [*FILE_COLUMNS, "record", "_fits"]
    split = split_records(extract, len(spec.columns), dealt)
    split = split.withColumn("_fields", F.when(F.col("_fits"), F.col("_fields")))
    typed = _with_values(_with_text(split, spec, keep), spec, keep, check_limits=True)
    # Concatenating one-element arrays keeps the whole step in generated
    # code (a lambda filter would be evaluated row by row).  As SQL text the
    # list takes one call to build instead of hundreds.
    none = f"CAST(array() AS {FAILURES.simpleString()})"
    broken, reasons = [], []
    for i, (name, dtype) in enumerate(spec.columns):
        why = cf.TOO_LONG if isinstance(dtype, T.StringType) else cf.BAD_VALUE
        if name in spec.required:
            broken.append(f"{name} IS NULL")
            why = f"IF({_txt(i)} IS NULL, '{cf.MISSING}', '{why}')"
        else:
            broken.append(f"({_txt(i)} IS NOT NULL AND {name} IS NULL)")
            why = f"'{why}'"
        reasons.append(f"IF({broken[-1]}, array(named_struct('column_name', '{name}', 'reason', {why})), {none})")
    # Most records are good: their list is not put together from pieces.
    failures = F.expr(
        f"CASE WHEN NOT _fits THEN CAST(array(named_struct('column_name', NULL, 'reason', '{cf.FIELD_COUNT}')) "
        f"AS {FAILURES.simpleString()}) WHEN {' OR '.join(broken)} THEN concat({', '.join(reasons)}) ELSE {none} END")
    parsed = typed.select(*FILE_COLUMNS, "record", *spec.names, failures.alias("failures"))
    return parsed.withColumn("record", F.when(F.size("failures") > F.lit(0), F.col("record")))


def file_status(parsed: DataFrame) -> DataFrame:
    """One row per delivered file: delivered_at, records, bad_records, accepted."""
    bad = F.size("failures") > F.lit(0)
    return parsed.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(bad).alias("bad_records"),
    ).withColumn("accepted", F.col("bad_records") == F.lit(0))


def all_file_status(extract: DataFrame, parsed: DataFrame) -> DataFrame:
    """File status including files that hold only a header (no data records)."""
    files = extract.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    counts = file_status(parsed).drop("delivered_at")
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
        )
        .withColumn("accepted", F.col("bad_records") == F.lit(0))
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Typed records of accepted files only (failures column dropped)."""
    accepted = file_status(parsed).where("accepted").select("file_name")
    return parsed.join(accepted, "file_name", "left_semi").drop("failures")


def stage_records(parsed: DataFrame, location: str) -> DataFrame:
    """Write parsed records to a staging table at ``location`` and read it back.

    Parsing is the costly part of a load.  Staging it once lets the file
    status, the quarantine and the accepted rows all read the typed records
    instead of parsing again, cuts the lineage, and keeps later filters on
    typed columns from being pushed back into the parsing expressions.
    """
    parsed.write.mode("errorifexists").parquet(location)
    return parsed.sparkSession.read.parquet(location)


def bad_records(parsed: DataFrame) -> DataFrame:
    """One row per failure of every bad record, with the raw record text.

    Best applied to staged records (see :func:`stage_records`); good
    records have an empty failure list and give no rows.
    """
    return parsed.select(
        "file_name",
        "record_no",
        F.explode("failures").alias("failure"),
        F.col("record").alias("raw_record"),
    ).select(
        "file_name",
        "record_no",
        F.col("failure.column_name").alias("column_name"),
        F.col("failure.reason").alias("reason"),
        "raw_record",
    )


def load_extract(extract: DataFrame, spec: TableSpec, parsed: bool = False) -> DataFrame:
    """Typed rows of every accepted file with ``file_name`` and ``record_no``.

    This is the CSV load of a refresh: whole files are rejected when any of
    their records is bad.  Pass staged records (see :func:`stage_records`)
    as ``extract`` with ``parsed=True`` to skip parsing.
    """
    records = extract if parsed else parse_records(extract, spec)
    return accepted_records(records).select("file_name", "record_no", *spec.names)
