"""Near-duplicate documents: a chosen-path join on word shingles by Jaccard similarity.

A document is its set of ``words``-word shingles; equal sets are one class. In every run a set follows random paths:
from each node it goes on with each shingle that the node's hash picks, about ``1 / threshold`` of them, so a set pair
at the threshold shares one choice a step on average and pairs below it part quickly. Sets that end a path
together are compared by sketch; the number of runs follows from the recall asked for. Groups that form this way are then
compared pair by pair on whole sets, in blocks, which gives every document's links and its component.

Defined cases: words are parted by ASCII white space; a text with fewer words than a shingle has all its words as its
only one; a null or empty text has none and links with nothing; rows that repeat count as copies; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import links
from ledgerflow.llm import textarrays as T
from ledgerflow.llm.common import arrow_map, stored, texts

DEPTH = 3
BINS = 64
SKETCH_LEAST = 0.55  # well below any estimate that a pair at the threshold gives


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with this chance (a branching process of mean one)."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log1p(-meet))


def shingles(values: pa.Array, words: int):
    """For each text its sorted distinct shingle hashes."""
    for _, _, data, offsets in T.slices(values):
        start, end, row = T.words(data, offsets)
        hashes = T.Stretches(data).hash(start, end)
        gram, at = T.grams(hashes, row, words)
        owner = row[at]
        counts = np.bincount(row, minlength=len(offsets) - 1)
        first = np.cumsum(counts) - counts
        bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
        for i, n in enumerate(counts):
            if n >= words:
                yield np.unique(gram[bounds[i]: bounds[i + 1]])
            elif n:
                yield T.grams(hashes[first[i]: first[i] + n], np.zeros(n, np.int64), int(n))[0]
            else:
                yield np.zeros(0, np.uint64)


def paths(tokens: np.ndarray, runs: int, threshold: float, depth: int = DEPTH) -> np.ndarray:
    """The ends of all paths that a set follows."""
    nodes = T.mix(np.arange(1, runs + 1, dtype=np.uint64))
    pick = np.uint64(min(2**64 - 1, int(2**64 / (threshold * len(tokens)))))
    for _ in range(depth):
        ends = []
        step = max(1, 1_000_000 // len(tokens))
        for k in range(0, len(nodes), step):
            own = nodes[k: k + step]
            node, token = np.nonzero(T.mix(own[:, None] ^ tokens[None, :]) <= pick)
            ends.append(T.mix(own[node] * np.uint64(3) + tokens[token]))
        nodes = np.concatenate(ends) if ends else nodes[:0]
    return np.unique(nodes)


def sketch(tokens: np.ndarray) -> bytes:
    """The smallest hash of each of ``BINS`` equal ranges, 16 bits each (0: none)."""
    edge = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 6)
    at = np.searchsorted(tokens, edge)
    filled = at < np.append(at[1:], len(tokens))
    out = np.zeros(BINS, np.uint16)
    out[filled] = (tokens[at[filled]] & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
    return out.tobytes()


def _by_sketch(cell: pa.Table) -> np.ndarray:
    s = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint16).reshape(-1, BINS)
    same, filled = np.zeros((len(s), len(s)), np.int16), np.zeros((len(s), len(s)), np.int16)
    for k in range(BINS):
        a, b = s[:, k][:, None], s[:, k][None, :]
        same += (a == b) & (a > 0)
        filled += (a > 0) | (b > 0)
    return same >= SKETCH_LEAST * filled


def _by_sets(threshold: float):
    def compare(cell: pa.Table) -> np.ndarray:
        lists = cell.column("tokens").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(size)), size)
        _, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        token = token.astype(np.int64)
        shared = np.bincount(token) > 1
        place = np.cumsum(shared) - 1
        keep = shared[token]
        row, token = row[keep], place[token[keep]]
        both = np.zeros((len(size), len(size)), np.float32)
        order = np.argsort(token, kind="stable")
        row, token = row[order], token[order]
        wide = max(64, 8_000_000 // len(size))
        for a in range(0, int(shared.sum()), wide):
            lo, hi = np.searchsorted(token, [a, a + wide])
            part = np.zeros((len(size), min(wide, int(shared.sum()) - a)), np.float32)
            part[row[lo:hi], token[lo:hi] - a] = 1
            both += part @ part.T
        union = size[:, None] + size[None, :] - both
        return both >= threshold * union - 1e-6 * union
    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.99) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its component) and ``n_links`` (other documents linked directly)."""
    runs = runs_needed(recall)

    def describe(batches):
        for batch in batches:
            low, high, sketches, ends = [], [], [], []
            for tokens in shingles(batch.column("text"), words):
                low.append(int(tokens.sum(dtype=np.uint64).view(np.int64)) if len(tokens) else None)
                high.append(int(T.mix(tokens ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else None)
                sketches.append(sketch(tokens))
                ends.append(paths(tokens, runs, threshold).view(np.int64) if len(tokens) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(ends, pa.list_(pa.int64()))], names=["doc_id", "low", "high", "sketch", "paths"])

    def sets(batches):
        for batch in batches:
            tokens = [x.view(np.int64) for x in shingles(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.list_(pa.int64()))], names=["id", "tokens"])

    given = texts(docs)
    described = stored(arrow_map(given, describe, "doc_id bigint, low bigint, high bigint, sketch binary, paths array<bigint>"), "shingle-sets")
    classes = stored(described.where("low is not null").groupBy("low", "high").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "set-classes")
    first = described.withColumnRenamed("doc_id", "id").join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])
    met = links.cells(first.select("id", F.explode("paths").alias("path")), "path")
    rough = links.components(links.edges(met.join(first.select("id", "sketch"), "id"), _by_sketch))
    rough = rough.unionByName(rough.select(F.col("component").alias("id"), "component").distinct())
    members = stored(classes.select("id", "copies").join(rough, "id"), "rough-groups")
    near = given.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    whole = stored(arrow_map(near, sets, "id bigint, tokens array<bigint>").dropDuplicates(["id"]), "near-sets")
    compare = _by_sets(threshold)
    placed = stored(links.cells(members, "component"), "near-cells").join(whole, "id")
    degree = links.degrees(placed, compare)
    found = links.components(links.edges(placed, compare))
    known = (classes.join(found, "id", "left").join(degree, "id", "left")
             .select("low", "high", F.coalesce("component", "id").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return described.select("doc_id", "low", "high").join(known, ["low", "high"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_first(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.99) -> DataFrame:
    """The documents without those that a document of smaller id in their component stands for."""
    dropped = near_duplicates(docs, threshold, words, recall).where("class_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
