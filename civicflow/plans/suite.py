"""The end-to-end job: refresh both stored tables, then produce every standard report.

Both refreshes publish new snapshots first; every report then reads those
two snapshots, so all reports describe the same state.  Each report is
written in full as its own Parquet folder, and the job returns one row per
report with the number of rows it produced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.plans import refresh, reports
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.sources.snapshots import SnapshotTable


def run_report_suite(requests_store: SnapshotTable, accidents_store: SnapshotTable,
                     request_extract: DataFrame, accident_extract: DataFrame, output: str,
                     initial_requests: DataFrame | None = None,
                     initial_accidents: DataFrame | None = None,
                     mode: str = "merge", quarantine: SnapshotTable | None = None) -> DataFrame:
    """Refresh, report, write; returns (report, rows) for the ten standard reports.

    The bad records of rejected files go to ``quarantine``, one snapshot per table.
    """
    sr = refresh.run_refresh(requests_store, request_extract, SERVICE_REQUESTS, mode=mode,
                             initial=initial_requests, quarantine=quarantine).table
    ta = refresh.run_refresh(accidents_store, accident_extract, TRAFFIC_ACCIDENTS, mode=mode,
                             initial=initial_accidents, quarantine=quarantine).table
    spark = sr.sparkSession
    counts = []
    for name, df in reports.standard_reports(sr, ta).items():
        path = f"{output.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), "rows")
        )
    return reduce(DataFrame.unionByName, counts)
