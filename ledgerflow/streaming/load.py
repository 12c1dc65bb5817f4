"""Promoting landed batches into the ledger as a stream.

A producer writes a batch's rows to the landing folder in as many files as it likes and then announces the
batch with a notice. The stream reads the notices, so it never loads a batch that is only half there: each
announced batch is read whole from the landing folder and loaded with the rules of the incremental load, in
ascending ``batch_id``, all batches of a micro-batch as one commit.

Batches that the store has loaded are left out, so a batch announced twice, or a micro-batch that Spark replays
after a stop, loads once. A load that stopped before its log row was never committed and is done afresh. A batch
that does not type is reported as failed and the stream goes on; announcing it again tries it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas as S
from ledgerflow.operators.sizing import materialize_small, maybe_broadcast
from ledgerflow.plans import load as L
from ledgerflow.sources.store import LedgerStore

NOTICE_SCHEMA = "batch_id bigint"


def announce_batches(batches: DataFrame, notices_dir: str) -> None:
    """Write a notice for every ``batch_id`` whose rows have all landed."""
    batches.select("batch_id").distinct().coalesce(1).write.mode("append").parquet(notices_dir)


def load_announced(store: LedgerStore, landing_dir: str, notices: DataFrame, normalize: str = "after") -> None:
    """Load the announced batches that the store has not loaded yet, as one commit."""
    waiting, n = materialize_small(notices.select("batch_id").distinct().join(store.loads(), "batch_id", "left_anti"))
    if not n:
        return
    first, last = waiting.agg(F.min("batch_id"), F.max("batch_id")).first()
    landed = store.spark.read.schema(S.LANDING_SCHEMA).parquet(landing_dir).where(F.col("batch_id").between(first, last))
    L.load_batches(store, landed.join(maybe_broadcast(waiting, n), "batch_id", "left_semi"), normalize, clear_landing=False,
                   batches=waiting)


def start_ledger_stream(spark: SparkSession, landing_dir: str, notices_dir: str, store: LedgerStore, checkpoint_location: str,
                        normalize: str = "after", available_now: bool = True) -> StreamingQuery:
    """Start the stream that loads batches from a landing folder into ``store`` as they are announced."""
    notices = spark.readStream.schema(NOTICE_SCHEMA).parquet(notices_dir)
    writer = notices.writeStream.foreachBatch(lambda batch, _: load_announced(store, landing_dir, batch, normalize))
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
