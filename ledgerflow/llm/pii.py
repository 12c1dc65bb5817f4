"""Personal data in texts by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers; these are always reported. Looser patterns
propose further spans (national ids, account numbers, local phone numbers). Five labelers, none of them sure, vote on
every proposal: its shape, a checksum or range, a gazetteer of known prefixes and domains, words nearby, and
what it is attached to. Expectation-maximisation over the vote patterns estimates how reliable each labeler is, without
labels. A logistic classifier over votes and kind, fitted to those estimates, decides on the proposals.

Only counts of vote patterns leave the executors: at most 3**5 for each kind, whatever the size of the corpus.

Defined cases: a null or empty text has no spans; of overlapping proposals the first stays, and fixed spans come before
any; repeated rows are each scanned; other columns are ignored.
"""

from __future__ import annotations

import bisect
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import arrow_map, stored, texts

KINDS = ("email", "ip", "card", "phone", "national_id", "account", "local_phone")
FIXED = 4
LABELERS = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_PROPOSED = (
    (4, re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    (5, re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])")),
    (6, re.compile(r"(?<![0-9A-Za-z+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
)
# Words that speak for and against personal data close before a span.
_FOR = re.compile(r"(?i)\b(?:mail|e-?mail|contact|call|phone|tel|mobile|fax|card|visa|ssn|iban|account|address|ip|host|reach)\b")
_AGAINST = re.compile(r"(?i)\b(?:version|isbn|page|section|figure|table|order|invoice|total|sum|price|chapter|part)\b")
# Issuer prefixes of payment cards, calling codes, top-level domains and country codes of account numbers.
_KNOWN = {0: re.compile(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us)$"), 1: re.compile(r"^(?!0|255|127)"),
          2: re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"), 3: re.compile(r"^\+(?:1|2[07]|3\d|4\d|5\d|6\d|7|8\d|9\d)"),
          4: re.compile(r"^(?!000|666|9)"), 5: re.compile(r"^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH|PT|IE|PL)"), 6: re.compile(r"^\(?[2-9]")}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail addresses, IP addresses, cards and phone numbers, in order."""
    out = []
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            out.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out)


def votes(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes on a span as one number in base 3: 0 against, 1 silent, 2 for."""
    span, before = text[start:end], text[max(0, start - 40): start]
    digits = re.sub(r"\D", "", span)
    near = 2 if _FOR.search(before) else 0 if _AGAINST.search(before) else 1
    checked = {0: 1, 1: 2, 2: 2 if luhn(digits or "1") else 0, 3: 2 if len(digits) >= 10 else 1, 4: 0 if "-00-" in span or digits.endswith("0000") else 2,
               5: 2 if kind == 5 and _account_valid(span) else 0, 6: 2 if len(digits) == 10 else 0}[kind]
    loose = (start == 0 or text[start - 1] in " \n\t(<[\"':,") and (end == len(text) or text[end] in " \n\t)>]\"'.,;:!?")
    shape = 2 if len(set(digits)) > 2 or kind == 0 else 0
    out = 0
    for vote in (shape, checked, 2 if _KNOWN[kind].search(span) else 0, near, 2 if loose else 0):
        out = out * 3 + vote
    return out


def _account_valid(span: str) -> bool:
    """The check digits of an international account number."""
    s = span.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def proposals(text: str) -> list[tuple[int, int, int]]:
    if not _DIGIT.search(text):
        return []
    return sorted((m.start(), kind, m.end()) for kind, pattern in _PROPOSED for m in pattern.finditer(text))


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern (rows of 0, 1, 2) marks personal data, by expectation-maximisation."""
    # starts from the majority: labelers are taken to be right more often than not
    truth = np.clip(0.5 + 0.12 * (patterns - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((len(counts), 2))
        for k, weight in enumerate((1 - truth, truth)):
            total = (weight * counts).sum()
            logs[:, k] = np.log(total + 1)
            for j in range(patterns.shape[1]):
                seen = np.bincount(patterns[:, j], weight * counts, 3) + (np.array([2, 1, 1]) if k == 0 else np.array([1, 1, 2]))
                logs[:, k] += np.log(seen / seen.sum())[patterns[:, j]]
        truth = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -30, 30)))
    return truth


def classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by gradient descent."""
    w, share = np.zeros(features.shape[1]), counts / max(1, counts.sum())
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        w -= 2.0 * (features.T @ (share * (p - truth)) + 1e-4 * w)
    return w


def accepted(seen: list[tuple[int, int, int]]) -> list[int]:
    """Codes (kind * 3**5 + votes) that the classifier takes for personal data, from (kind, votes, count)."""
    if not seen:
        return []
    kind, vote, count = np.array(seen, np.int64).T
    patterns = np.stack([vote // 3 ** (LABELERS - 1 - j) % 3 for j in range(LABELERS)], axis=1)
    truth = reliabilities(patterns, count)
    features = np.concatenate([np.ones((len(kind), 1)), patterns - 1, (kind[:, None] == np.arange(len(KINDS))) * 0.5], axis=1)
    keep = features @ classifier(features, truth, count) > 0
    return [int(x) for x in (kind * 3**LABELERS + vote)[keep]]


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("votes", pa.int32())])
_SPANS = "array<struct<start:int,kind:int,end:int,votes:int>>"


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (fixed spans) and ``spans`` (those and what the classifier adds), each in order."""
    def run(batches):
        for batch in batches:
            base, more = [], []
            for text in batch.column("text").to_pylist():
                fixed = fixed_spans(text)
                ends = [e for _, _, e in fixed]
                free, added = 0, []
                for s, k, e in proposals(text):
                    i = bisect.bisect_right(ends, s)
                    if s >= free and not any(a < e and s < b for a, _, b in fixed[max(0, i - 3): i + 3]):
                        added.append((s, k, e))
                        free = e
                base.append([(s, k, e, votes(text, s, k, e)) for s, k, e in fixed])
                more.append([(s, k, e, votes(text, s, k, e)) for s, k, e in added])
            as_list = lambda rows: pa.array([[dict(zip(("start", "kind", "end", "votes"), x)) for x in r] for r in rows], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_list(base), as_list(more)], names=["doc_id", "base", "more"])

    found = stored(arrow_map(texts(docs), run, f"doc_id bigint, base {_SPANS}, more {_SPANS}"), "personal-data")
    each = found.select(F.explode(F.concat("base", "more")).alias("s"))
    codes = accepted([tuple(r) for r in each.groupBy("s.kind", "s.votes").count().collect()])
    extra = F.filter("more", lambda x: (x["kind"] * 3**LABELERS + x["votes"]).isin(codes)) if codes else F.slice("more", 1, 0)
    return found.select("doc_id", "base", F.array_sort(F.concat("base", extra)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
