"""Broadcast and shuffle decisions backed by a measured row count."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small lookup tables (one row per batch, per load or per file) are broadcast up to this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a small derived table and return it with its row count."""
    stable = df.checkpoint(eager=True)
    return stable, stable.count()


def maybe_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the counted size is within bound; otherwise let the planner shuffle."""
    return F.broadcast(df) if rows <= max_rows else df


ROWS_PER_TASK = 500_000
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs within is shuffled over so many tasks that none holds many more than ``ROWS_PER_TASK`` of ``rows``.

    The session's own number of tasks is the least; it holds again afterwards.
    """
    given = spark.conf.get(SHUFFLE_TASKS)
    spark.conf.set(SHUFFLE_TASKS, str(max(int(given), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_TASKS, given)
