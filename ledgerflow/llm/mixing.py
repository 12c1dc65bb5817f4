"""Mixing a corpus to target weights by domain, with soft membership.

A classifier over words and the marks between them, learnt from labelled documents, gives every document its chance of
belonging to each domain. How many of the telling words it uses is decided by documents held out from learning. Every
document then gets a rate, zero at least, such that the expected tokens of every domain come as near to their targets as
they can: least squares, solved by projected gradient steps that start from a rate of one. A document's step depends on
its chances alone, so the steps run over tokens summed up by chances, which are given in thousandths; the cluster sends
back a few sums for each step.

Defined cases: tokens are words parted by white space; a null or empty text has none and keeps a rate of one; a
document with no known word has the domains' shares among the labels; labels may repeat or be missing; with no labels
every document belongs to the target domains alike; targets that cannot all be met are approached as near as least
squares can; where no domain lacks tokens, no document is taken more than once;
repeated rows share a rate; input columns stay in ``row``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

SLOTS = 8192
WHITE = r"[\x09-\x0D\x20]+"
MARKS = r"[^\p{L}\p{N}\s]+"
WORD_COUNTS = (125, 250, 500, 1000, 2000, 4000)  # numbers of telling words to choose from


@dataclass(frozen=True)
class Classifier:
    """Word weights by domain, each word in a slot of its own.

    ``missing`` is what a text of ``usual`` words says by holding none of them; a shorter one says less.
    """

    domains: tuple[str, ...]
    prior: tuple[float, ...]
    missing: tuple[float, ...]
    usual: float
    words: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]


def signs(text: Column) -> Column:
    """What the classifier looks at: a text's different words and marks, and one sign for its length and how much it repeats."""
    words = F.split(text, WHITE)
    different = F.floor(8 * F.size(F.array_distinct(words)) / F.size(words))
    shape = F.concat_ws(" ", F.lit("shape"), F.floor(F.log2(F.size(words).cast("double"))), different)  # no word holds a blank
    return F.array_distinct(F.concat(words, F.regexp_extract_all(text, F.lit(MARKS), F.lit(0)), F.array(shape)))


def train(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...], most_docs: int = 20_000) -> Classifier:
    """Learn from at most ``most_docs`` labelled documents (``labels``: doc_id, domain).

    The documents are those with the smallest hashes of their ids. Of documents with the same smallest hash of three words in
    a row, copies mostly, one is learnt from: words of a text copied often would else pass for telling ones. A fifth is
    held out; of ``WORD_COUNTS`` the one that tells most of these right, with each domain counting alike, is taken.
    """
    known = (labels.where(F.col("domain").isin(*domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs))
    words = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # bounded by most_docs
             .select("doc_id", "domain", F.split("text", WHITE).alias("words"), signs(F.col("text")).alias("signs")))
    threes = F.expr("transform(sequence(1, greatest(size(words) - 2, 1)), i -> xxhash64(slice(words, i, 3)))")
    chosen = stored(words.withColumn("alike", F.array_min(threes)).groupBy("alike").agg(F.min_by(F.struct("domain", "signs"), "doc_id").alias("d"))
                    .select("d.*", (F.pmod(F.xxhash64("alike", F.lit("held out")), F.lit(5)) == 0).alias("held")), "labelled-words")
    learnt = chosen.where("not held")
    size = {r["domain"]: (r["docs"], r["signs"]) for r in learnt.groupBy("domain").agg(
        F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.size("signs")), F.lit(0)).alias("signs")).collect()}
    n_docs, n_signs = (sum(x[k] for x in size.values()) for k in range(2))
    counts = learnt.select("domain", F.explode("signs").alias("word")).where("word <> ''").groupBy("word").agg(
        *(F.sum((F.col("domain") == d).cast("long")).alias(f"n{k}") for k, d in enumerate(domains)), F.count(F.lit(1)).alias("n"))
    shares = [(F.col(f"n{k}") + 0.5) / (size.get(d, (0, 0))[0] + 1) for k, d in enumerate(domains)]
    # how much better the word's documents are told by each domain's share than by the overall one
    gain = sum((F.col(f"n{k}") * (F.log(x) - F.log((F.col("n") + 0.5) / (n_docs + 1))) for k, x in enumerate(shares)), F.lit(0.0))
    # shapes come first: short texts have little else to tell them by
    top = (counts.where("n >= 5").select("word", F.array(*shares).alias("p"), gain.alias("gain"), F.pmod(F.hash("word"), F.lit(SLOTS)).alias("slot"))
           .orderBy(F.desc(F.col("word").startswith("shape ")), F.desc("gain"), "word").limit(WORD_COUNTS[-1]).collect())
    prior = tuple(math.log((size.get(d, (0, 0))[0] + 0.5) / (n_docs + 0.5 * len(domains))) for d in domains)
    models = [_classifier(domains, prior, n_signs / max(1, n_docs), top[:n]) for k, n in enumerate(WORD_COUNTS) if k == 0 or len(top) > WORD_COUNTS[k - 1]]
    if len(models) == 1:
        return models[0]
    right = _share_told_right(chosen.where("held").select("domain", "signs"), models, top)
    return models[max(range(len(models)), key=lambda k: (right[k], -k))]


def _share_told_right(held: DataFrame, models: list[Classifier], top: list[Row]) -> list[float]:
    """For each model the share of held-out documents that it tells right, summed over the domains.

    A model's words are the first of ``top``, so all models are tried in one pass over the words that the documents share with it.
    """
    last = models[-1]
    used = [(r["word"], n, [math.log(p / (1 - p)) for p in r["p"]]) for n, r in enumerate(top) if last.words[r["slot"]] == r["word"]]
    table = held.sparkSession.createDataFrame(used, "word string, rank int, w array<double>")
    said = lambda n, k: F.coalesce(F.sum(F.when(F.col("rank") < n, F.col("w")[k])), F.lit(0.0))
    numbered = held.withColumn("doc", F.monotonically_increasing_id())  # before the words are spread over rows
    docs = numbered.select("doc", "domain", F.size("signs").alias("size"), F.explode_outer("signs").alias("word"))
    sums = docs.join(F.broadcast(table), "word", "left").groupBy("doc", "domain", "size").agg(  # at most WORD_COUNTS[-1] words
        *(F.array(*(said(n, k) for k in range(len(last.domains)))).alias(f"s{i}") for i, n in enumerate(WORD_COUNTS[: len(models)])))
    truth = F.array_position(F.array(*map(F.lit, last.domains)), F.col("domain"))
    right = []
    for i, m in enumerate(models):
        length = F.least(F.lit(1.0), F.col("size") / m.usual)
        chances = F.array(*(F.col(f"s{i}")[k] + p + length * x for k, (p, x) in enumerate(zip(m.prior, m.missing))))
        right.append(F.avg((F.array_position(chances, F.array_max(chances)) == truth).cast("double")).alias(f"m{i}"))
    by_domain = sums.groupBy("domain").agg(*right).collect()
    return [sum(r[f"m{i}"] for r in by_domain) for i in range(len(models))]


def _classifier(domains: tuple[str, ...], prior: tuple[float, ...], usual: float, top: list[Row]) -> Classifier:
    """The classifier that uses the words of ``top``, the most telling first; each slot takes one."""
    words, weights, missing = ["\x00"] * SLOTS, [[0.0] * SLOTS for _ in domains], [0.0] * len(domains)
    for r in top:
        if words[r["slot"]] == "\x00":
            words[r["slot"]] = r["word"]
            for k, p in enumerate(r["p"]):
                weights[k][r["slot"]] = math.log(p / (1 - p))
                missing[k] += math.log(1 - p)  # each telling word counts as missing until it is found
    return Classifier(domains, prior, tuple(missing), max(1.0, usual), tuple(words), tuple(map(tuple, weights)))


def posteriors(words: Column, model: Classifier) -> Column:
    """The chance of each domain for an array of different words."""
    known = F.split(F.lit("\n".join(model.words)), "\n")  # folded to constants, like the weights
    table = [F.split(F.lit(",".join(f"{x:.3g}" for x in w)), ",").cast("array<double>") for w in model.weights]
    slot = lambda w: F.pmod(F.hash(w), F.lit(SLOTS)) + 1
    hits = F.filter(words, lambda w: F.element_at(known, slot(w)) == w)
    length = F.least(F.lit(1.0), F.size(words) / model.usual)
    sums = F.aggregate(hits, F.array(*(F.lit(p) + length * m for p, m in zip(model.prior, model.missing))),
                       lambda s, w: F.array(*(s[k] + F.element_at(t, slot(w)) for k, t in enumerate(table))))
    raised = _with(sums, lambda x: _with(F.array_max(x), lambda top: F.transform(x, lambda v: F.exp(F.greatest(v - top, F.lit(-50.0))))))
    return _with(raised, lambda x: _with(F.aggregate(x, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(x, lambda v: F.round(v / total, 3))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def measured(docs: DataFrame, model: Classifier, columns: list[str] | None = None) -> DataFrame:
    """``row`` (the document as given, or the ``columns`` asked for), ``n_tokens`` and ``posteriors``."""
    parts = docs.select(F.struct(*(docs[f"`{c}`"] for c in columns or docs.columns)).alias("row"),
                        F.split(F.coalesce(docs["text"], F.lit("")), WHITE).alias("words"), signs(F.coalesce(docs["text"], F.lit(""))).alias("signs"))
    return parts.select("row", (F.size("words") - F.when(F.element_at("words", 1) == "", 1).otherwise(0)
                                - F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)).cast("long").alias("n_tokens"),
                        posteriors(F.col("signs"), model).alias("posteriors"))


@dataclass(frozen=True)
class Steps:
    """The way from a rate of one to the fitted rates: by step, what each domain takes off and how far the step carries on."""

    taken: list[tuple[float, ...]]
    onward: list[float]
    most: float  # no rate is greater

    def rates(self, chances: Column) -> Column:
        """``now``, a document's rate after all steps, and ``ahead``, where the next step starts."""
        one = F.struct(F.lit(1.0).alias("now"), F.lit(1.0).alias("ahead"))
        if not self.taken:
            return one
        width = len(self.taken[0])
        # one constant, named once: a plan spells it out wherever it stands, and Spark keeps the plans of past queries
        numbers = F.from_json(F.lit(json.dumps([[*g, on] for g, on in zip(self.taken, self.onward)])), "array<array<double>>")

        def step(at: Column, by: Column) -> Column:
            down = sum(by[k] * chances[k] for k in range(width))
            return _with(F.least(F.lit(self.most), F.greatest(F.lit(0.0), at["ahead"] - down)),
                         lambda now: F.struct(now.alias("now"), (now + by[width] * (now - at["now"])).alias("ahead")))
        return F.aggregate(numbers, one, step)


def fit(facts: DataFrame, weights: dict[str, float], tokens: float | None = None, most_steps: int = 60, miss: float = 1e-6) -> Steps:
    """Steps to the rates at which every domain is within ``miss`` of its target, or as near as least squares brings it.

    ``facts``: n_tokens and posteriors, in the order of ``weights``. ``tokens`` is the size of the mixture; by default
    the domain with the greatest weight keeps what it has. Errors are measured against how the domains' tokens vary
    together, which makes one the right length for every step; each carries on a little in the direction of the last.
    """
    share = np.array(list(weights.values()), float) / sum(weights.values())
    n, p = len(share), [F.col("posteriors")[k] for k in range(len(share))]
    groups = facts.groupBy("posteriors").agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()

    def sums(rows: DataFrame, *values: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in rows.agg(*(F.sum(F.col("n_tokens") * v) for v in values)).first()])

    given = sums(groups, *p, *(x * y for x in p for y in p))
    have, together = given[:n], np.linalg.pinv(given[n:].reshape(n, n), rcond=1e-9)
    target = share * (tokens if tokens is not None else have[share.argmax()] / share.max())
    best = steps = Steps([], [], 1.0 if (target <= have * (1 + 1e-9)).all() else math.inf)
    ahead, pace, nearest, stuck = have, 1.0, math.inf, 0
    for _ in range(most_steps):
        size = tokens if tokens is not None else have.sum()
        off = float(np.abs(have - share * size).max() / size) if size > 0 else 0.0
        stuck = 0 if off < 0.999 * nearest else stuck + 1
        if off < nearest:
            best, nearest = steps, off
        if off <= miss or stuck == 10:
            break
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        steps = Steps([*steps.taken, tuple(map(float, together @ (ahead - target)))], [*steps.onward, (pace - 1) / faster], steps.most)
        pace, at = faster, groups.withColumn("at", steps.rates(F.col("posteriors")))
        moved = sums(at, *(F.col("at.now") * x for x in p), *(F.col("at.ahead") * x for x in p))
        have, ahead = moved[:n], moved[n:]
    return best


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], tokens: float | None = None,
        columns: list[str] | None = None) -> DataFrame:
    """``row``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` (the rate made whole by a hash of the id).

    ``row`` holds the document as given, or only the ``columns`` asked for, ``doc_id`` among them.
    """
    facts = stored(measured(docs, train(docs, labels, tuple(weights)), columns), "mixing-facts")
    steps = fit(facts, weights, tokens)
    chance = F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    out = facts.withColumn("rate", F.when(F.col("n_tokens") > 0, steps.rates(F.col("posteriors"))["now"]).otherwise(1.0))
    return out.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float], tokens: float | None = None) -> DataFrame:
    """The mixture itself: every document as often as its ``copies`` say."""
    return mix(docs, labels, weights, tokens).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
