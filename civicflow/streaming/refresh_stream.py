"""Continuous refresh of a stored table as delivered files arrive.

Each micro-batch only parses and stores the records of its own files, so its
cost does not grow with the table.  Readers apply the accepted files to the
stored table, exactly as the batch refresh does; :meth:`StreamedTable.compact`
writes the result out now and then, so that reads stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.plans import refresh
from civicflow.schemas import TableSpec
from civicflow.sources import extracts
from civicflow.sources.by_file import FileRows, file_by_file
from civicflow.sources.snapshots import SnapshotTable


class StreamedTable:
    """``foreachBatch`` handler that keeps a stored table and the files delivered since.

    The table starts as ``initial`` (default: empty) until it is first
    compacted.  Files are told apart by name: one that arrives again, as after
    a restart, adds nothing.  Records of rejected files are kept as well, so
    the bad records of every file stay readable.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec, mode: str = "merge",
                 initial: DataFrame | None = None):
        self.spec = spec
        self.mode = mode
        self.initial = initial if initial is not None else spark.createDataFrame([], spec.nullable_schema)
        self.delivered = FileRows(spark, f"{location}/delivered", extracts.parsed_schema(spec))
        self.compacted = SnapshotTable(spark, f"{location}/compacted")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = file_by_file(self.delivered.unseen(batch))
        self.delivered.keep(extracts.parse_records(records, self.spec, dealt=True))

    def read(self) -> DataFrame:
        """The stored table with every accepted file applied in delivery order."""
        if not self.compacted.exists():
            return refresh.refreshed_table(self.initial, self.delivered.read(), self.spec, self.mode)
        since = self.delivered.read().join(self.compacted.applied_files(), "file_name", "left_anti")
        return refresh.refreshed_table(self.compacted.read(), since.select(*self.delivered.schema.names), self.spec, self.mode)

    def bad_records(self) -> DataFrame:
        """The bad records of every rejected file so far."""
        return extracts.bad_records(self.delivered.read())

    def compact(self) -> None:
        """Write the present state out as a whole snapshot, from which later reads start."""
        taken_in = self.delivered.read().select("file_name").distinct()
        if self.compacted.exists():
            taken_in = taken_in.join(self.compacted.applied_files(), "file_name", "left_anti")
        self.compacted.write(self.read(), applied_files=taken_in)


def start_refresh_stream(records: DataFrame, handler: StreamedTable, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Start the continuous refresh; ``available_now`` processes what has landed, then stops."""
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
