"""Exact k-means over whole numbers, with most distances never worked out.

Vectors are turned into whole numbers once, so sums, centroids and distances are exact and do not depend on how rows are
dealt to tasks. Each vector keeps, for every centroid, its distance when last measured and in which round that was. All
centroids of all rounds stay known. A later round loosens a stored distance by how far that centroid has moved since, in
one straight line from then to now, which is never more than its single moves added up. While the loosened bounds still
tell which centroid is nearest, nothing is measured; other vectors are measured again, against those centroids only that
could be as near as their own.

Vectors stay on the executors from round to round; a lost part is worked out again from the stored table. Only sums by
centroid leave them.

Defined cases: a vector that is null, of another length, or holds a null, a non-finite number or one beyond ``MOST`` takes no part;
with fewer vectors than clusters there are as many clusters as vectors; equal distances go to the smaller number; repeated
rows count each; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import arrow_map, stored

MOST = 2.0**17  # of a component, so that squared distances of 64 components fit whole numbers of 64 bits
SCALE = 1024
SLICE = 1 << 19  # components measured at once


@dataclass
class Clustering:
    members: DataFrame  # vec_id, cluster, distance (squared, to its centroid)
    centroids: list[list[int]]


def whole_numbers(vectors: DataFrame, dims: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``SCALE``, rounded down."""
    good = F.coalesce((F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MOST)), F.lit(False))
    return vectors.where(good).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def assign(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, seen: np.ndarray, history: np.ndarray) -> int:
    """Bring ``own``, the number of each vector's nearest centroid, up to date; returns how many distances it took.

    ``near`` and ``seen``: each centroid's distance when last measured, and the round of that. ``history``: rounds x centroids x components.
    """
    now, k = len(history) - 1, history.shape[1]
    moved = np.sqrt(((history[now] - history).astype(float) ** 2).sum(axis=2))  # since each round
    at = np.arange(len(vectors))
    least, most = near - moved[seen, np.arange(k)], near + moved[seen, np.arange(k)]
    slack = 1e-9 * (1 + near.max(axis=1, initial=0))  # covers the rounding of roots
    rivals = least - slack[:, None] <= most[at, own][:, None]
    rivals[at, own] = False
    open_ = np.flatnonzero(rivals.any(axis=1))
    exact = squared(vectors[open_], history[now][own[open_]])
    near[open_, own[open_]], seen[open_, own[open_]] = np.sqrt(exact), now
    rivals = rivals[open_] & (least[open_] - slack[open_][:, None] <= near[open_, own[open_]][:, None])
    distances = np.full((len(open_), k), np.iinfo(np.int64).max)
    distances[np.arange(len(open_)), own[open_]] = exact
    row, rival = np.nonzero(rivals)
    distances[row, rival] = squared(vectors[open_[row]], history[now][rival])
    near[open_[row], rival], seen[open_[row], rival] = np.sqrt(distances[row, rival]), now
    own[open_] = distances.argmin(axis=1)  # the first of equal ones
    return len(open_) + len(row)


def _round(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The state after one assignment; ``sums`` stands in the first row of a batch for all of it."""
    k, dims = history.shape[1:]
    fresh = "own" not in state.columns

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, SLICE // dims)):
                part = batch.slice(start, max(1, SLICE // dims))
                n = part.num_rows
                vectors = _matrix(part.column("vector"), dims).astype(np.int64)
                if fresh:
                    own, near, seen = np.zeros(n, np.int32), np.zeros((n, k)), np.zeros((n, k), np.int32)
                else:
                    own, near, seen = part.column("own").to_numpy().copy(), _matrix(part.column("near"), k).copy(), _matrix(part.column("seen"), k).copy()
                measured = assign(vectors, own, near, seen, history)
                totals = [vectors[own == c].sum(axis=0) for c in range(k)]
                sums = [np.concatenate([*totals, np.bincount(own, minlength=k), [measured]]).tolist()] + [None] * (n - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("vector"), pa.array(own), _lists(near), _lists(seen), pa.array(sums, pa.list_(pa.int64()))],
                    names=["vec_id", "vector", "own", "near", "seen", "sums"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return arrow_map(state, run, f"vec_id {kind}, vector array<int>, own int, near array<double>, seen array<int>, sums array<bigint>")


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64) -> Clustering:
    """``k`` clusters after ``rounds`` of assigning vectors and moving centroids.

    They start as the vectors whose ids have the smallest hashes. A centroid without vectors stays where it is.
    """
    given = stored(whole_numbers(vectors, dims), "whole-vectors")
    picked = given.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    history = np.array([[r["vector"] for r in picked]], np.int64).reshape(1, len(picked), dims)
    state, before = given, None
    for number in range(rounds + 1 if picked else 0):
        state = _round(state, history).persist()
        found = {r["pos"]: int(r["total"]) for r in state.where("sums is not null").select(F.posexplode("sums").alias("pos", "part"))
                 .groupBy("pos").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect()}  # one number a component of each centroid
        if before is not None:
            before.unpersist()
        before = state
        if number < rounds:
            size = lambda c: found[len(picked) * dims + c]
            moved = [[found[c * dims + i] // size(c) for i in range(dims)] if size(c) else history[-1][c].tolist() for c in range(len(picked))]
            history = np.concatenate([history, np.array([moved], np.int64)])
    if not picked:
        return Clustering(given.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = history[-1].tolist()
    table = F.array(*(F.array(*map(F.lit, c)) for c in centroids))
    apart = F.zip_with("vector", F.element_at(table, F.col("own") + 1), lambda a, b: (a - b).cast("long") * (a - b))
    members = stored(state.select("vec_id", F.col("own").alias("cluster"), F.aggregate(apart, F.lit(0).cast("long"), lambda s, x: s + x).alias("distance")), "clusters")
    before.unpersist()
    return Clustering(members, centroids)
