"""Quality rules whose cutoffs carry a guarantee: limited false rejection of good documents.

Every rule gives a document a score between 0 and 1. The scores are joined into one, the evidence for junk: for each
rule, how much more often labelled junk scores as high as that than good documents do. At or above its stratum's cutoff
a document goes. A fifth of the labelled good documents serves to weigh the scores, the others to certify cutoffs, from
the mildest to the strictest: a cutoff passes while the exact binomial tail shows that, at this error level, the share of
good documents it rejects lies below ``risk``; testing stops at the first failure, so the sequence needs no correction.
The error level is divided by the number of strata. Of the cutoffs that passed, the one that best parts labelled junk
from good documents is taken. A stratum with too few labelled good documents certifies nothing and keeps all that the
fixed rules keep; with four strata at the usual levels, about 220 are enough.

Defined cases: a null or empty text has no words and fails the fixed rules; a null stratum is one of its own;
labels may repeat (the lowest quality counts) or be missing; with no labels only the fixed rules apply;
repeated documents are judged alike; other columns, whatever their names, pass through untouched.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as K

from ledgerflow.llm import textarrays as T
from ledgerflow.llm.common import arrow_map, stored
from ledgerflow.operators.sizing import maybe_broadcast

WINDOW = 5
STEPS = 200  # scores are compared in steps of 1/STEPS
RULES = ("symbols", "repeated_lines", "repeated_words", "capitals", "exclamations", "few_different_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FACTS = K.StructType([*(K.StructField(c, K.LongType()) for c in COUNTS), K.StructField("scores", K.ArrayType(K.IntegerType()))])


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_SYMBOLS, _MARKS = _table("#*$%&|<>"), _table("!?")
_CAPITALS, _LETTERS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts (one row per text) and the rule scores in steps of a slice of texts."""
    n = len(offsets) - 1
    start, end, row = T.words(data, offsets)
    stretches = T.Stretches(data)
    hashes = stretches.hash(start, end)
    n_words = np.bincount(row, minlength=n)
    solid = np.zeros(len(data) + 1, np.int8)
    solid[start] += 1
    solid[end] -= 1
    in_word = np.cumsum(solid[:-1]).astype(bool)
    # a word that ends where the next text's first word begins adds up to zero there and stays covered
    word_chars = T.sums(in_word & ((data & 0xC0) != 0x80), offsets)
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    line_start, line_end = breaks[:-1], breaks[1:]
    line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_row = T.owner(offsets, line_start)
    lines = T.mix(stretches.hash(line_start, line_end) + line_row.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_row, minlength=n)
    n_dup_lines = n_lines - np.bincount(line_row[first], minlength=n)
    gram, at = T.grams(hashes, row, WINDOW)
    at = at[T.seen_again(T.mix(gram + row[at].astype(np.uint64)))]
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    n_repeat = np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=n)
    _, first = np.unique(T.mix(hashes + row.astype(np.uint64)), return_index=True)
    different = np.bincount(row[first], minlength=n)
    n_symbols = T.sums(_SYMBOLS[data], offsets)
    some = np.maximum(n_words, 1)
    scores = np.stack([
        n_symbols / np.maximum(word_chars, 1),
        n_dup_lines / np.maximum(n_lines, 1),
        n_repeat / some,
        T.sums(_CAPITALS[data], offsets) / np.maximum(T.sums(_LETTERS[data], offsets), 1),
        T.sums(_MARKS[data], offsets) / some,
        np.where(n_words >= 20, 1 - different / some, 0),
    ], axis=1)
    return (np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], axis=1),
            np.floor(np.clip(scores, 0, 1) * STEPS).astype(np.int32))


def with_facts(docs: DataFrame, stratum: Column) -> DataFrame:
    """``row`` (all input columns), ``stratum`` and ``facts`` (counts and scores) per document."""
    def run(batches):
        for batch in batches:
            counts, scores = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(RULES)), np.int32)]
            for _, _, data, offsets in T.slices(batch.column("text")):
                c, s = measure(data, offsets)
                counts.append(c)
                scores.append(s)
            c, s = np.concatenate(counts), np.concatenate(scores)
            ends = pa.array(np.arange(0, s.size + 1, len(RULES), dtype=np.int32))
            facts = pa.StructArray.from_arrays(
                [*(pa.array(c[:, k]) for k in range(len(COUNTS))), pa.ListArray.from_arrays(ends, pa.array(s.ravel()))],
                names=[*COUNTS, "scores"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("stratum"), facts],
                                             names=["row", "stratum", "facts"])

    given = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                        F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"), docs["text"].alias("text"))
    return arrow_map(given, run, K.StructType([given.schema["row"], given.schema["stratum"], K.StructField("facts", _FACTS)]))


def tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_cutoff(good: np.ndarray, junk: np.ndarray, risk: float, error: float) -> int:
    """The cutoff (in steps) to use given counts of labelled documents by score; STEPS + 1 rejects nothing."""
    n, best, cutoff = int(good.sum()), 0.0, STEPS + 1
    rejected = caught = 0
    for step in range(STEPS, 0, -1):
        rejected += int(good[step])
        caught += int(junk[step])
        if rejected > n * risk or not n or tail(rejected, n, risk) > error:
            break
        gain = caught / max(1, junk.sum()) - rejected / n
        if gain > best:
            best, cutoff = gain, step
    return cutoff


def evidence(scores: Column, weights: list[list[float]]) -> Column:
    """One score, in steps, from those of all rules; ``weights``: for each rule what each of its steps adds."""
    tables = [F.split(F.lit(",".join(f"{x:.4f}" for x in w)), ",").cast("array<double>") for w in weights]
    return F.least(F.lit(STEPS), F.floor(sum((F.element_at(t, scores[k] + 1) for k, t in enumerate(tables)), F.lit(0.0)))).cast("int")


def weigh(judged: DataFrame) -> list[list[float]]:
    """What each step of each rule adds to the evidence, from labelled documents (``quality``, ``scores``)."""
    seen = np.zeros((2, len(RULES), STEPS + 1))
    counts = judged.select((F.col("quality") > 0).cast("int").alias("good"), F.posexplode("scores").alias("rule", "step"))
    for r in counts.groupBy("good", "rule", "step").agg(F.count(F.lit(1)).alias("n")).collect():  # bounded by rules times steps
        seen[r["good"], r["rule"], r["step"]] = r["n"]
    above = np.cumsum(seen[:, :, ::-1], axis=2)[:, :, ::-1]
    junk, good = (above + 0.5) / (above[:, :, :1] + 1)
    gain = np.maximum.accumulate(np.maximum(np.log(junk / good), 0), axis=1)
    gain[:, 0] = 0
    return (gain * STEPS / max(gain[:, -1].sum(), 1e-9)).tolist()


def cutoffs(facts: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> tuple[list[list[float]], DataFrame]:
    """The rules' weights, and per stratum the cutoff with the labelled documents it was tested on and rejects.

    ``facts``: doc_id, stratum and scores; ``labels``: doc_id, quality.
    """
    judged = stored(facts.join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"), "quality-labelled")
    learnt = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(5)) == 0
    weights = weigh(judged.where((F.col("quality") <= 0) | learnt))
    counted = stored(
        judged.where((F.col("quality") <= 0) | ~learnt).groupBy("stratum", evidence(F.col("scores"), weights).alias("step"))
        .agg(F.sum((F.col("quality") > 0).cast("long")).alias("good"), F.sum((F.col("quality") <= 0).cast("long")).alias("junk")),
        "quality-counts")
    strata = counted.select("stratum").distinct().count()

    def choose(frame):
        import pandas as pd

        good, junk = np.zeros(STEPS + 1, np.int64), np.zeros(STEPS + 1, np.int64)
        good[frame["step"]] = frame["good"]
        junk[frame["step"]] = frame["junk"]
        cutoff = certified_cutoff(good, junk, risk, error / max(1, strata))
        return pd.DataFrame({"stratum": [frame["stratum"].iloc[0]], "cutoff": [cutoff], "good": [good.sum()], "good_rejected": [good[cutoff:].sum()],
                             "junk": [junk.sum()], "junk_caught": [junk[cutoff:].sum()]})

    kind = "stratum string, cutoff int, good long, good_rejected long, junk long, junk_caught long"
    return weights, stored(counted.groupBy("stratum").applyInPandas(choose, kind), "quality-cutoffs")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``row`` (the document as given), ``facts``, ``base_failed`` and ``kept`` for every document."""
    by = docs[stratum] if stratum in docs.columns else F.lit("")
    facts = stored(with_facts(docs.select("doc_id", "text", by.alias("by")), F.col("by"))
                   .select("row.doc_id", "stratum", "facts.scores"), "quality-facts")
    weights, found = cutoffs(facts, labels, risk, error)
    limits = found.select("stratum", "cutoff")
    n_words, repeated = F.col("facts.n_words"), F.col("facts.n_repeat_words")
    over = evidence(F.col("facts.scores"), weights) >= F.col("cutoff")
    return (with_facts(docs, by).join(maybe_broadcast(limits, limits.count()), "stratum", "left")
            .withColumn("base_failed", (n_words < 10) | (100 * repeated > 20 * n_words))
            .select("row", "facts", "base_failed", (~F.col("base_failed") & ~F.coalesce(over, F.lit(False))).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs, labels, stratum, risk, error).where("kept").select("row.*")
