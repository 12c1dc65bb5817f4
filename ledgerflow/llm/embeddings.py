"""Near-duplicate embeddings: p-stable hashing of normalised vectors, then exact cosines.

For vectors of length one, cosine and Euclidean distance say the same. A table hashes a vector by ``width``-wide
steps along random directions; vectors at the threshold fall together in one table with a known chance, and the number
of tables follows from the recall asked for. Vectors that meet are compared exactly, components are formed, and
within a component all pairs are compared, so a vector's links are complete there.

Defined cases: null, empty or zero vectors and those with a null or non-finite component link with nothing and stand for
themselves; equal vectors are compared once and counted each; vectors of different length never link; rows may repeat.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import links
from ledgerflow.llm.common import arrow_map, stored
from ledgerflow.llm.textarrays import mix

WIDTH = 1.0


def chance(distance: float, width: float = WIDTH) -> float:
    """The chance that one quantised Gaussian projection puts two vectors at this distance together."""
    r = width / distance
    normal = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def layout(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(projections in a hash, tables): few chance meetings for so many rows, and ``recall`` at the threshold."""
    size = max(2, round(math.log(max(rows, 2)) / -math.log(chance(math.sqrt(2)))))
    near = chance(math.sqrt(2 - 2 * cosine)) ** size
    return size, math.ceil(math.log(1 - recall) / math.log1p(-near))


def _matrix(column) -> np.ndarray:
    """The vectors of a list column, all of one length, in double precision and of length one."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hashes(vectors: DataFrame, size: int, tables: int, seed: int) -> DataFrame:
    """``id`` and ``bucket`` for every table."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dim in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dim))
                random = np.random.default_rng([seed, int(dim)])
                along, shift = random.standard_normal((int(dim), size * tables)), random.uniform(0, WIDTH, size * tables)
                steps = np.floor((_matrix(own.column("vector")) @ along + shift) / WIDTH).astype(np.int64).view(np.uint64)
                steps = steps.reshape(len(own), tables, size)
                bucket = np.broadcast_to(mix(np.arange(1, tables + 1, dtype=np.uint64) + np.uint64(int(dim) << 32)), steps.shape[:2])
                for k in range(size):
                    bucket = mix(bucket + steps[:, :, k])
                ids = np.repeat(own.column("id").to_numpy(), tables)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(bucket.ravel().view(np.int64))], names=["id", "bucket"])

    return arrow_map(vectors.select("id", "vector"), run, "id bigint, bucket bigint")


def near_duplicates(table: DataFrame, cosine: float = 0.95, recall: float = 0.97, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    keyed = stored(good.select("vec_id", F.col("embedding").alias("vector")), "vectors")
    distinct = stored(keyed.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    size, tables = layout(distinct.count(), cosine, recall)

    def compare(cell: pa.Table) -> np.ndarray:
        lengths = cell.column("vector").combine_chunks().value_lengths().to_numpy()
        if (lengths != lengths[0]).any():
            return np.zeros((len(lengths), len(lengths)), bool)
        x = _matrix(cell.column("vector"))
        return x @ x.T >= cosine

    met = links.cells(_hashes(distinct, size, tables, seed), "bucket")
    found = links.components(links.edges(met.join(distinct.select("id", "vector"), "id"), compare))
    member = found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
    member = stored(distinct.join(member, "id"), "linked-vectors")
    degree = links.degrees(links.cells(member, "component"), compare)
    classes = (distinct.join(member.select("id", "component"), "id", "left").join(degree, "id", "left")
               .select("vector", F.coalesce("component", "id").alias("component_id"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = keyed.join(classes, "vector").select("vec_id", "n_links", "component_id").distinct()
    return table.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
