"""Removing long passages that repeat, by sorting suffixes through a cover of sampled positions.

A string of ``size`` bytes that starts earlier in the corpus makes a later copy's bytes redundant. As in difference-cover
suffix sorting, only sampled positions are sorted first, and all other suffixes follow from them. The cover is chosen by
content: in every ``size``-byte string the ``GRAM``-byte part of smallest hash is its sample, so equal strings have equal
samples at equal places. All starts between that share one sample form one stretch, and its name is the hash of
the text they span:

1. stretches are named, and those whose sample occurs nowhere else drop out;
2. of stretches with equal names, all starts of every one but the first repeat;
3. where one sample has several names, the strings behind the first stretch of each name may still be equal. Those that
   reach far to the left of the sample all hold the same longer text around it, and so do the others to its right: a half
   whose longer text occurs once drops out, and the starts of the rest are compared string by string. Samples that repeat
   within a stretch are compared in full.

Spark groups names with partial sums before the shuffle, so a passage in a third of all documents is no hot spot.

Defined cases: a null or empty text has nothing to remove; texts shorter than ``size`` bytes neither repeat nor cause it;
documents are ordered by ``doc_id``; cut characters leave their remaining bytes; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import textarrays as T
from ledgerflow.llm.common import arrow_map, discard, stored, texts

GRAM = 40
LOW_HALF = np.uint64(0xFFFFFFFF)


def reach(size: int) -> int:
    """How far left of its sample a string must start to count as one of the left half."""
    return (size - GRAM) // 2


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(start, number of starts, sample's distance from the start, sample, name, longer texts around the sample) of every
    stretch of the texts that ``data`` joins; no stretch spans two texts. The distance is -1 if the sample comes twice."""
    hashed = T.Stretches(data)
    count = max(len(data) - size + 1, 0)
    span = size - GRAM + 1  # samples to choose from in a string
    least_of = [np.append(hashed.windows(GRAM), np.uint64(0))]  # smallest hash of 1, 2, 4 ... places; 0 marks the end
    width = 1
    while 2 * width <= span:
        wider = least_of[-1].copy()
        np.minimum(wider[:-width], least_of[-1][width:], out=wider[:-width])
        least_of.append(wider)
        width *= 2
    least = np.minimum(least_of[-1][:count], least_of[-1][span - width: span - width + count])
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = row[:count] == row[size - 1:]
    edge = np.ones(count + 1, bool)
    edge[1:count] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    edge = np.flatnonzero(edge) if count else np.zeros(1, np.int64)
    start, length = edge[:-1], np.diff(edge)
    start, length = start[whole[start]], length[whole[start]]
    sample = least[start]

    def find(at: np.ndarray, wide_steps: int) -> np.ndarray:
        """The next place from ``at`` whose hash is not above the stretch's sample."""
        top = len(least_of) - 1
        for level in [top] * wide_steps + list(range(top - 1, -1, -1)):
            at = at + np.where(least_of[level][at] > sample, 1 << level, 0)
        return at

    first = find(start, 1 + span // width)
    again = find(first + 1, 1 + 2 * span // width) < start + length + span - 1
    name = hashed.hash(start, start + length + size - 1)
    left = hashed.hash(np.maximum(first - reach(size), 0), first + GRAM)
    right = hashed.hash(first, np.minimum(first - reach(size) + 1 + size, len(data)))
    around = (left & ~LOW_HALF) | (right & LOW_HALF)
    return start, length, np.where(again, -1, first - start), sample, name, around


def _together(parts: Iterator[tuple], names: list[str], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Batches of many texts' rows from the columns that each text gives."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= most:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)
            held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)


def _by_text(values: pa.Array, size: int):
    """(row, bytes) of every text long enough to repeat."""
    data, offsets = T.column(values)
    for row in np.flatnonzero(np.diff(offsets) >= size):
        yield int(row), data[offsets[row]: offsets[row + 1]]


def _by_parity(make: Callable[[Column], DataFrame], name: str) -> list[DataFrame]:
    """What ``make`` gives for even and then for odd samples, stored apart: only one half's shuffle takes disk at a time."""
    return [stored(make(F.col("sample").bitwiseAND(1) == k), name) for k in (0, 1)]


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and end of every removed run) and ``kept`` (the remaining bytes)."""
    def find(batches):
        def each():
            for batch in batches:
                ids = batch.column("doc_id").to_numpy()
                for row, _, data, offsets in T.slices(batch.column("text"), 1 << 18):
                    start, length, at, sample, name, around = stretches(data, offsets, size)
                    own = T.owner(offsets, start)
                    yield (ids[row + own], (start - offsets[own]).astype(np.int32), (length * size + at + 1).astype(np.int32),
                           sample.view(np.int64), name.view(np.int64), around.view(np.int64))
        yield from _together(each(), ["doc_id", "start", "shape", "sample", "name", "around"])

    def compare(batches):
        def each():
            for batch in batches:
                ids, parts = batch.column("doc_id").to_numpy(), batch.column("parts")
                for row, data in _by_text(batch.column("text"), size):
                    own = parts[row].values
                    start, length, sample = (own.field(k).to_numpy().astype(np.int64) for k in range(3))
                    at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
                    string = T.Stretches(data).hash(at, at + size).view(np.int64)
                    sample = np.repeat(sample, length)
                    at, sample, string = (x[np.argsort(at, kind="stable")] for x in (at, sample, string))
                    new = np.zeros(len(at), bool)
                    new[np.unique(string, return_index=True)[1]] = True
                    # what the text itself has earlier repeats for certain: it is passed on as runs
                    old = np.flatnonzero(~new)
                    first = old[np.flatnonzero(np.diff(at[old], prepend=-2) != 1)]
                    ends = np.searchsorted(old, first)
                    long = np.diff(np.append(ends, len(old)))
                    yield (np.full(int(new.sum()) + len(first), ids[row]), np.concatenate([at[new], at[first]]).astype(np.int32),
                           np.concatenate([np.zeros(int(new.sum()), np.int32), long.astype(np.int32)]),
                           np.concatenate([sample[new], sample[first]]), np.concatenate([string[new], string[first]]))
        yield from _together(each(), ["doc_id", "start", "length", "sample", "string"])

    def cut(batches):
        for batch in batches:
            runs = batch.column("runs").fill_null([])
            first = runs.offsets.to_numpy()
            run_start, run_length = (runs.values.field(k).to_numpy().astype(np.int64) for k in range(2))
            for row, end, data, offsets in T.slices(batch.column("text")):
                own = slice(first[row], first[end])
                base = np.repeat(offsets[:-1], np.diff(first[row: end + 1])) + run_start[own]
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, base, 1)
                np.add.at(depth, base + run_length[own] + size - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                change = np.diff(gone.astype(np.int8), prepend=0, append=0) != 0
                inner = offsets[(offsets > 0) & (offsets < len(data))]
                split = np.unique(inner[gone[inner] & gone[inner - 1]])  # removed on both sides of a text's end: two runs
                edges = np.sort(np.concatenate([np.flatnonzero(change), split, split]))
                begin, stop = edges[::2], edges[1::2]
                text = T.owner(offsets, begin)
                spans = pa.StructArray.from_arrays([pa.array(begin - offsets[text]), pa.array(stop - offsets[text])], names=["start", "end"])
                counts = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                kept = offsets - np.append(0, np.cumsum(gone))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(counts), spans),
                     pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    given = texts(docs)
    found = stored(arrow_map(given, find, "doc_id bigint, start int, shape int, sample bigint, name bigint, around bigint"),
                   "stretches")
    length, at = (F.col("shape") / size).cast("int"), F.col("shape") % size - 1  # one column: every stretch is shuffled once
    common = found.groupBy("sample").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("at")).where("n > 1 or at < 0")
    common = stored(common.select("sample"), "common-samples")
    sharing = _by_parity(lambda half: found.where(half).join(common, "sample").select(
        "doc_id", "start", length.alias("length"), at.alias("at"), "sample", "name", "around"), "shared-stretches")
    discard(found, common)
    shared = sharing[0].unionByName(sharing[1])
    place = F.struct("doc_id", "start")
    names = stored(shared.groupBy("sample", "name", "length")
                   .agg(F.min(F.struct("doc_id", "start", "at", "around")).alias("first")), "stretch-names")
    earliest = names.select("sample", "name", "length", F.struct("first.doc_id", "first.start").alias("first"))
    whole = stored(shared.join(earliest, ["sample", "name", "length"]).where(place != F.col("first")).select("doc_id", "start", "length"),
                   "repeated-stretches")
    discard(*sharing)

    to_left = F.greatest(F.lit(0), F.least("length", F.col("first.at") - reach(size) + 1))
    half = lambda side, key, start, length: F.struct(F.lit(side).alias("side"), key.alias("key"), start.alias("start"), length.alias("length"))
    halves = names.select("sample", "first.doc_id", F.explode(F.array(
        half(0, F.shiftright("first.around", 32), F.col("first.start"), to_left),
        half(1, F.col("first.around").bitwiseAND(0xFFFFFFFF), F.col("first.start") + to_left, F.col("length") - to_left))).alias("h")).select("sample", "doc_id", "h.*").where("length > 0")
    alike = halves.groupBy("sample", "side", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    looped = names.where("first.at < 0").select("sample", F.lit(True).alias("looped")).distinct()
    open_ = halves.join(alike, ["sample", "side", "key"], "left").join(looped, "sample", "left").where("n is not null or looped")
    parts = stored(open_.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sample")).alias("parts")), "open-stretches")
    discard(names)
    strings = stored(arrow_map(given.join(parts, "doc_id"), compare,
                               "doc_id bigint, start int, length int, sample bigint, string bigint"), "strings")
    discard(parts)
    within, new = strings.where("length > 0").select("doc_id", "start", "length"), strings.where("length = 0")

    def later(half: Column) -> DataFrame:
        own = new.where(half)
        firsts = own.groupBy("sample", "string").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        return own.join(firsts, ["sample", "string"]).where(place != F.col("first")).select("doc_id", "start", F.lit(1).alias("length"))

    single = _by_parity(later, "repeated-strings")
    runs = whole.unionByName(single[0]).unionByName(single[1]).unionByName(within).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    runs = stored(runs, "repeated-runs")
    discard(whole, strings, *single)
    return arrow_map(given.join(runs, "doc_id", "left"), cut,
                     "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
