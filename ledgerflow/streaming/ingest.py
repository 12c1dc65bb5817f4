"""Continuous ingest of statement files as they land in intake folders.

Arrivals are announced as notice rows (one per file) in a notices folder; a
lister writes notices for files it has not announced before, so each file is
announced once however often folders are listed, and a file that arrives after
its folder was processed is simply announced later. A Structured Streaming
query reads the notices, parses the announced files (routing, parsing and
stacking are the same streaming-safe DataFrame steps as the batch ingest) and
writes landing rows with Spark's file sink, whose commit log makes every
micro-batch land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas as S
from ledgerflow.schemas import INTAKE_SCHEMA
from ledgerflow.plans import ingest as IN
from ledgerflow.sources import fs
from ledgerflow.sources import statements as ST


def announce_new_files(spark: SparkSession, folders: list[str], notices_dir: str,
                       modified_until_ms: int | None = None) -> int:
    """Write notices for statement files in ``folders`` not announced yet; returns how many.

    ``modified_until_ms`` holds back files modified later (e.g. still being written).
    """
    files = ST.list_statement_files(spark, folders)
    if modified_until_ms is not None:
        files = files.where(F.col("modified_ms") <= F.lit(modified_until_ms))
    if fs.exists(spark, notices_dir):
        seen = spark.read.schema(ST.FILE_SCHEMA).parquet(notices_dir).select("path")
        files = files.join(seen, "path", "left_anti")
    files = files.checkpoint(eager=True)
    n = files.count()
    if n:
        files.coalesce(1).write.mode("append").parquet(notices_dir)
    return n


def ingest_notices(notices: DataFrame, layouts: DataFrame) -> DataFrame:
    """Landing rows (with ``folder``) of the files a set of notices announces (batch or stream)."""
    routed = ST.route_by_file_name(notices, layouts)
    return IN.ingest_statements(routed, layouts, ["folder"])


def start_statement_ingest(spark: SparkSession, notices_dir: str, layouts: DataFrame, landing_path: str,
                           checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from notices to the landing table (Parquet, exactly once)."""
    registry = layouts.checkpoint(eager=True)
    notices = spark.readStream.schema(ST.FILE_SCHEMA).parquet(notices_dir)
    writer = (ingest_notices(notices, registry).writeStream.format("parquet")
              .option("path", landing_path).option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Everything the stream has landed (committed files only, through the sink's log)."""
    if not fs.exists(spark, landing_path):
        return spark.createDataFrame([], INTAKE_SCHEMA)
    return spark.read.parquet(landing_path).select("folder", *S.RAW_COLUMNS)
