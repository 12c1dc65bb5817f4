"""What the corpus operators share: stored intermediate tables, Arrow mapping, rows grouped inside a task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_library, work_path
from ledgerflow.sources import fs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read again: its lineage ends there.

    Once the table is complete nothing needs the shuffles behind it, so their files go at once.
    """
    spark = df.sparkSession
    path, before = work_path(spark, name), spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, when no later step reads them."""
    for table in tables:
        fs.delete(table.sparkSession, _written.pop(table))


_kept: dict[tuple, object] = {}


def kept(key: tuple, make: Callable[[], object]):
    """What this Python worker keeps from one task to the next: one thing at a time, until a task asks for another."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Drop what an earlier task of this worker kept, and return its memory before the next task takes new."""
    if _kept:
        _kept.clear()
        hand_back()


def hand_back() -> None:
    """Return freed memory to the system: Arrow's, and where the C library can do so, its own."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def arrow_map(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType,
              keeps: bool = False) -> DataFrame:
    """``mapInArrow`` with the library at hand in the executors' Python workers.

    Unless ``fn`` itself ``keeps`` things between tasks, what an earlier stage left in a worker goes first. A finished task
    hands the memory of its batches back to the system: the worker lives on beside those of other stages.
    """
    ship_library(df.sparkSession)

    def run(batches):
        if not keeps:
            forget()
        try:
            yield from fn(batches)
        finally:
            hand_back()

    return df.mapInArrow(run, schema)


def texts(docs: DataFrame, *extra: str) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and any further columns asked for; all others are left behind."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *extra)


def groups(batches: Iterator[pa.RecordBatch], key: str, at_once: int = 50_000) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; a group never spans two tables.

    Rows wait until ``at_once`` have come, so memory is bounded by that and the largest group.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < at_once:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).combine_chunks()
        last, cut = keys[-1], len(keys) - 1
        step = 1
        while cut > 0 and keys[cut - 1] == last:  # gallop back to where the last group begins
            cut = max(0, cut - step)
            step *= 2
        while cut < len(keys) and keys[cut] != last:
            cut += 1
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
