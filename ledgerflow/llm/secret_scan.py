"""Finding credentials in texts with Spark's own functions.

Fixed patterns find passwords assigned in text, access keys and long hexadecimal strings. Two Markov models
over characters then judge the other long strings that hold letters and digits: one learnt from strings that
the patterns caught, one from all other words, identifiers, dates and numbers. A string more likely under the first, by
``margin`` nats a character, is reported as ``random``.

Positions come from what lies between matches: ``split`` gives the gaps, their lengths add up to the starts.

Defined cases: a null or empty text has no spans; without any labelled secret the models start even and report
nothing; repeated rows are each scanned; input columns, whatever their names, stay together in ``row``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=0-9-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzA0-"  # any capital counts as A, any digit as 0, anything else as -
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
Model = list[float]


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Every match of a pattern with its place; those whose group is shorter than ``least`` are left out."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))

    def add(done, part):
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        keep = part["hit"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda x: x["spans"])).otherwise(F.array().cast(_SPANS))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``row`` (the document as given) with the spans of the patterns (``base``) and the strings to judge (``long``)."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
        F.concat(_matches(text, ASSIGN, 0, 2, 6), _matches(text, ACCESS, 1), _matches(text, HEX, 2)).alias("base"),
        _matches(text, LONG, 3).alias("long"))


def _folded(value: Column) -> Column:
    folded = F.regexp_replace(F.regexp_replace(value, "[A-Z]", "A"), "[0-9]", "0")
    return F.regexp_replace(folded, "[^a-zA0]", "-")


def _signs(value: Column) -> Column:
    """The symbols of a string, one by one: looked at in order, a string of any length takes time in proportion."""
    return F.filter(F.split(_folded(value), ""), lambda x: x != "")


def train(samples: DataFrame) -> Model:
    """Log-likelihood ratios of symbol pairs from rows of ``value``, ``is_secret`` and ``n``, how often it stands.

    Only counts leave the executors, at most two for each pair of symbols.
    """
    n = len(SYMBOLS)
    pairs = F.zip_with(_signs(F.col("value")), F.slice(_signs(F.col("value")), F.lit(2), F.length("value")), lambda a, b: F.concat(a, b))  # the last one is null
    counts = (samples.where("length(value) > 1").select("is_secret", "n", F.explode(pairs).alias("pair")).where("pair is not null")
              .groupBy("is_secret", "pair").agg(F.sum("n").alias("n")).collect())
    seen = {True: [[0.5] * n for _ in range(n)], False: [[0.5] * n for _ in range(n)]}
    for r in counts:
        seen[bool(r["is_secret"])][SYMBOLS.index(r["pair"][0])][SYMBOLS.index(r["pair"][1])] += r["n"]
    return [math.log(seen[True][a][b] / sum(seen[True][a])) - math.log(seen[False][a][b] / sum(seen[False][a]))
            for a in range(n) for b in range(n)]


def score(value: Column, model: Model) -> Column:
    """Mean log-likelihood ratio a character of a string being random rather than an ordinary identifier."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")  # folded to a constant
    n = len(SYMBOLS)

    def add(done, sign):
        place = F.instr(F.lit(SYMBOLS), sign)
        pair = F.when(done["before"] > 0, F.element_at(ratios, (done["before"] - 1) * n + F.greatest(place, F.lit(1)))).otherwise(0.0)
        return F.struct((done["total"] + pair).alias("total"), place.alias("before"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("before"))
    return F.aggregate(_signs(value), start, add, lambda done: done["total"]) / (F.length(value) - 1)


def samples(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Labelled strings and how often each stands: the values that the patterns caught, and what else all documents hold.

    Strings with digits count as ordinary too. One that is itself to be judged does so only if another value has the same
    shape, as dates and part numbers have: a random string's shape hardly ever comes again.
    """
    caught = spans.select(F.explode("base.value").alias("value"), F.lit(True).alias("is_secret"), F.lit(1).cast("long").alias("n"))
    rest = docs["text"]
    for pattern in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, pattern, " ")
    words = docs.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("word"))
    own = F.xxhash64("word")
    shapes = (words.select(_folded(F.col("word")).alias("value"), own.alias("own"), F.col("word").rlike(LONG).alias("judged"))
              .groupBy("value", "judged").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("least"), F.max("own").alias("most")))
    return caught.unionByName(shapes.where("not judged or least < most").select("value", F.lit(False).alias("is_secret"), "n"))


def scan(docs: DataFrame, model: Model | None = None, margin: float = 0.5) -> DataFrame:
    """``row`` (the document as given) and ``spans``: start, kind (place in ``KINDS``), end and value, in order."""
    if model is None:
        spans = stored(_with_spans(docs.select("doc_id", "text")).where("size(base) > 0").select("base"), "secret-spans")
        model = train(samples(docs, spans))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    found = F.filter("long", lambda x: apart(x) & (score(x["value"], model) > margin))
    return _with_spans(docs).select("row", F.array_sort(F.concat("base", found)).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", model: Model | None = None) -> DataFrame:
    """The documents with every span replaced by ``mark`` and ``n_chars``, where there is one, counted anew."""
    found = scan(docs, model)
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(x["start"] >= done["at"], F.concat(done["text"], F.substring(F.col("row.text"), done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
            .otherwise(done["text"]).alias("text")),
        lambda done: F.concat(done["text"], F.substring(F.col("row.text"), done["at"] + 1, F.length("row.text"))))
    text = F.when(F.size("spans") > 0, cut).otherwise(F.col("row.text"))
    clean = found.select("row", text.alias("clean"))
    columns = {"text": F.col("clean"), "n_chars": F.when(F.col("row.text").eqNullSafe(F.col("clean")), F.col("row.n_chars")).otherwise(F.length("clean")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return clean.select(*(columns[c].alias(c) if c in columns else F.col(f"row.`{c}`") for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
