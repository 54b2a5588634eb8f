"""Relational database tables over JDBC.

Reads split the table into parallel partitions on a numeric column when
bounds are given (one query per partition), and ask the driver for
wall-clock ``timestamp_ntz`` values so no time-zone shift enters.  Writes
are fed from a finished snapshot and first land in a staging table; the
target is replaced only after the staging write succeeded, so readers never
see a half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from civicflow.schemas import TableSpec


@dataclass(frozen=True)
class Connection:
    """Connection settings; credentials come from the caller, never from code."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}


def scan(spark: SparkSession, conn: Connection, table: str, partition_column: str | None = None,
         lower: int | None = None, upper: int | None = None, partitions: int | None = None,
         fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table by name; split on ``partition_column`` when bounds are given.

    Bounds only shape the split: every row is read exactly once whatever
    they are, so the result is the same bag with or without splitting.
    """
    reader = (
        spark.read.format("jdbc").options(**conn.options())
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .option("fetchsize", str(fetch_size))
    )
    if None not in (partition_column, lower, upper):
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def column_types(spec: TableSpec) -> str:
    """``createTableColumnTypes`` text declaring each text column's length limit."""
    return ", ".join(f"{c} VARCHAR({n})" for c, n in spec.max_length.items())


def publish(df: DataFrame, conn: Connection, table: str, spec: TableSpec,
            batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df``: write a staging table, then swap it in.

    ``df`` should come from a complete snapshot.  The staging table is
    written in parallel; the final swap (drop and rename, in one
    transaction) runs only after it succeeded, so a failed staging write
    leaves ``table`` as it was.  The swap statements are PostgreSQL's.
    """
    staging = f"{table}_staging"
    (
        df.select(*spec.names).write.format("jdbc").options(**conn.options())
        .option("dbtable", staging)
        .option("createTableColumnTypes", column_types(spec))
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )
    # A table is renamed within its schema, so the new name has none.
    swap = [f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {staging} RENAME TO {table.rpartition('.')[2]}"]
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        # PostgreSQL runs DDL inside transactions, so readers see either the
        # old table or the new one.
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in swap:
            statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.close()
