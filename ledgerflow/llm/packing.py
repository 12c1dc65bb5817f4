"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are encoded, closed with an end id and, only when longer than a sequence, cut. Which lengths share
a sequence is decided on the histogram of piece lengths (at most ``size`` numbers, whatever the corpus): the
configuration linear program, whose columns are sets of lengths that fit one sequence, is solved by
multiplicative weights. Each step prices lengths by how little they are covered so far, and a knapsack table
finds the dearest set that fits. The fractional solution is rounded down; what it leaves is filled largest length
first. Spark then numbers the pieces by length and every piece reads its place from the plan.

Defined cases: a null or empty text is one piece holding the end id alone; equal lengths are interchangeable and
take their places in order of ``doc_id`` and piece; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm import tokens
from ledgerflow.llm.common import arrow_map, stored, texts
from ledgerflow.operators.ids import assign_sequence

END_ID = 0


def pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every document's pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``."""
    model = docs.sparkSession.sparkContext.broadcast(tokens.read_model(tokenizer_file))  # a tokenizer file: a few MB
    end = np.asarray([END_ID], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches):
        encode = tokens.encoder("ids", model.value, tokens.WORDS, np.ndarray.tobytes)
        for batch in batches:
            row = 0
            for group, _ in tokens.by_bytes(batch.column("text")):
                owner, piece, length, crc, cut = [], [], [], [], []
                for i, parts in enumerate(encode.lists(group)):
                    ids = b"".join(parts) + end
                    for k, at in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[at: at + 4 * size]
                        owner.append(row + i)
                        piece.append(k)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                        if with_ids:
                            cut.append(np.frombuffer(own, "<u4").astype(np.int32))
                row += len(group)
                k = np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(k), pa.array(k.astype(np.int64) * size),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())] + [pa.array(cut, pa.list_(pa.int32()))] * with_ids,
                    names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(texts(docs), run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                     + ", ids array<int>" * with_ids, keeps=True)


def dearest(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """How often each length occurs in the set of greatest price that fits (unbounded knapsack)."""
    best, took = np.zeros(size + 1), np.full(size + 1, -1)
    fits = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        best[room] = best[room - 1]
        if fits[room]:
            worth = prices[: fits[room]] + best[room - lengths[: fits[room]]]
            k = int(worth.argmax())
            if worth[k] > best[room]:
                best[room], took[room] = worth[k], k
    counts, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if took[room] < 0:
            room -= 1
        else:
            counts[took[room]] += 1
            room -= int(lengths[took[room]])
    return counts


def plan(histogram: dict[int, int], size: int = 2048, steps: int = 300) -> list[tuple[int, dict[int, int]]]:
    """(how many sequences, {length: pieces of it in each}) so that every piece has exactly one place."""
    out = [(histogram[size], {size: 1})] if histogram.get(size) else []
    lengths = np.array(sorted(x for x in histogram if x < size and histogram[x]), np.int64)
    if not len(lengths):
        return out
    left = np.array([histogram[int(x)] for x in lengths], np.int64)
    covered, columns = np.zeros(len(lengths)), {}
    rate = 8.0 * (left * lengths).sum() / size / steps  # a step stands for this many sequences, eased
    for _ in range(steps):
        weights = np.exp(-(covered - covered.min()) * np.log(len(lengths) + 1) / 2)
        counts = dearest(lengths, weights / weights.sum() / left + 1e-9 * lengths / (left * lengths).sum(), size)
        key = tuple(np.flatnonzero(counts))
        key = tuple((int(k), int(counts[k])) for k in key)
        amount = max(1.0, min(rate, min(left[k] / n for k, n in key)))
        columns[key] = columns.get(key, 0) + amount
        covered += counts * amount / left
    scale = (left * lengths).sum() / size / sum(columns.values())
    for key, amount in sorted(columns.items(), key=lambda x: -sum(lengths[k] * n for k, n in x[0])):
        times = min(int(amount * scale), *(int(left[k] // n) for k, n in key))
        if times > 0 and sum(lengths[k] * n for k, n in key) == size:
            out.append((times, {int(lengths[k]): n for k, n in key}))
            for k, n in key:
                left[k] -= times * n
    while left.any():
        room, counts, free = size, {}, left.copy()
        while room > 0:
            fit = np.flatnonzero(free[: np.searchsorted(lengths, room, "right")])
            if not len(fit):
                break
            k = int(fit[-1])
            n = min(int(free[k]), room // int(lengths[k])) if not counts else 1
            counts[k] = counts.get(k, 0) + n
            free[k] -= n
            room -= n * int(lengths[k])
        times = min(int(left[k] // n) for k, n in counts.items())
        out.append((times, {int(lengths[k]): n for k, n in counts.items()}))
        for k, n in counts.items():
            left[k] -= times * n
    return out


def places(made: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (first piece number, first sequence, pieces per sequence, offset, length) by piece number, pieces counted by length."""
    rows, sequence = [], 0
    for times, counts in made:
        offset = 0
        for length, n in counts.items():
            rows.append((length, sequence, n, offset, times * n))
            offset += length * n
        sequence += times
    rows.sort()
    first = np.cumsum([0, *(r[4] for r in rows)])[:-1]
    return np.array([(f, r[1], r[2], r[3], r[0]) for f, r in zip(first, rows)], np.int64).reshape(-1, 5)


def pack(cut: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces (stored rows with ``doc_id``, ``piece``, ``length``) with their ``sequence_id`` and ``offset``."""
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``size`` rows
    table = places(plan(histogram, size))
    numbered = assign_sequence(cut, ["length", "doc_id", "piece"], -1, "_number")

    def run(batches):
        for batch in batches:
            number = batch.column(batch.num_columns - 1).to_numpy()
            first, sequence, per, offset, length = table[np.searchsorted(table[:, 0], number, "right") - 1].T
            turn = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn // per), pa.array(offset + turn % per * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return arrow_map(numbered, run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack all documents."""
    return pack(stored(pieces(docs, tokenizer_file, size, with_ids), "pieces"), size)
