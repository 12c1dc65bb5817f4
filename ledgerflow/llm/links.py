"""Similarity links at scale: brute force within small cells, and the components that links form.

A group of similar rows can be as large as the data. It is dealt into blocks of a bounded number of rows, and each
pair of blocks is one cell that a task compares by itself, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import arrow_map, groups, stored

BLOCK = 1000
Compare = Callable[[pa.Table], np.ndarray]


def cells(rows: DataFrame, group: str, block: int = BLOCK) -> DataFrame:
    """Rows (with ``id`` and a group column) of groups of two and more, dealt to cells: ``cell``, ``part``, ``same``.

    ``same`` marks a cell that compares a block with itself; in others only rows of different ``part`` meet.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dealt = (rows.join(sizes, group)
             .withColumn("_blocks", F.ceil(F.col("_n") / block).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)"))))
    return dealt.withColumn("cell", F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other"))).withColumn(
        "same", F.col("part") == F.col("_other")).drop("_n", "_blocks", "_other", group)


def _each(batches, compare: Compare):
    """(table of one cell, which of its rows are linked)."""
    for table in groups(batches, "cell"):
        key = table.column("cell").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a < 2:
                continue
            own = table.slice(a, b - a)
            linked = compare(own)
            np.fill_diagonal(linked, False)
            if not own.column("same").to_numpy().all():
                part = own.column("part").to_numpy()
                linked &= part[:, None] != part[None, :]
            yield own, linked


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def edges(rows: DataFrame, compare: Compare) -> DataFrame:
    """``a``, ``b``: links that join the same rows as all links of each cell do, at most one a row."""
    def run(batches):
        for own, linked in _each(batches, compare):
            label, before = np.arange(len(linked)), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
                label = label[label]
            ids, moved = own.column("id").to_numpy(), np.flatnonzero(label != np.arange(len(label)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])

    return arrow_map(_sorted(rows), run, "a bigint, b bigint")


def degrees(rows: DataFrame, compare: Compare) -> DataFrame:
    """``id``, ``n_links``: the ``copies`` of all rows that each row is linked with."""
    def run(batches):
        for own, linked in _each(batches, compare):
            n = linked @ own.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays([own.column("id").combine_chunks(), pa.array(n.astype(np.int64))], names=["id", "n_links"])

    return arrow_map(_sorted(rows), run, "id bigint, n_links bigint").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def components(links: DataFrame) -> DataFrame:
    """``id``, ``component``: for every linked row but the smallest of its component, that smallest row.

    Neighbourhoods are folded onto their smallest member, towards larger and then towards smaller rows, until every
    component is a star. The number of passes grows with the logarithm of the longest chain.
    """
    now = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        seen = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if seen == mark:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        mark = seen
