"""Token ids and counts of whole texts from tokenizer files, each different word encoded once per worker.

White space is a safe boundary: the tokenizers used here split a text there before they merge anything, so
a text's ids are those of its stretches put together. Texts are cut before each run of white space, whatever
their length; a worker keeps the result for stretches it has met and hands the tokenizer the new ones
in batches. What is kept is bounded by a number of short stretches; when full, those that came up once only go first.

Defined cases: a null or empty text has no tokens; special strings inside a text become what the tokenizer
makes of them by default; the tokenizer's own truncation and padding are switched off; rows that repeat are
counted each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.common import arrow_map, kept, texts

CACHED = 300_000
LONGEST_CACHED = 64
_WHITE = "\t-\r \x85\xa0  -     　"
WITH_SPACE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")  # for tokenizers that keep white space
WORDS = re.compile(f"[^{_WHITE}]+")  # for those that drop it
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, not to the tokenizers
_GLUED = re.compile(r"(?:[^\w\s]|_)[.,] ")  # a stop that may form one piece with the character before it


class Encoder:
    """What a tokenizer gave for the stretches of text met so far."""

    def __init__(self, encode: Callable[[list[str]], Iterable], pieces: re.Pattern, most: int = CACHED, stops_apart: bool = False):
        self.encode, self.pieces, self.most, self.known = encode, pieces, most, {}
        self.again: set[str] = set()  # known stretches that a later batch held as well
        self.stops_apart = stops_apart

    def cut(self, text: str) -> list[str]:
        if self.pieces is WORDS and not any(x in text for x in _SEPARATORS):
            if self.stops_apart and not _GLUED.search(text):  # a word is then the same with a stop as without
                text = text.replace(". ", " . ").replace(", ", " , ")
            return text.split()
        return self.pieces.findall(text)

    def make_room(self, here: set[str], wanted: int) -> None:
        """Forget stretches until ``wanted`` more fit: those met in one batch only, then all that are not ``here``."""
        for worth in (here | self.again, here):
            if len(self.known) + wanted > self.most:
                self.known = {piece: value for piece, value in self.known.items() if piece in worth}
        self.again = set()

    def lists(self, batch: list[str]) -> list[list]:
        """For each text the values of its stretches, in order."""
        cut = [self.cut(text) for text in batch]
        here = set().union(*cut)
        new = [piece for piece in here if piece not in self.known]
        self.again |= here.difference(new)
        if len(self.known) + len(new) > self.most:
            self.make_room(here, len(new))
        self.known.update(zip(new, self.encode(new)))
        out = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST_CACHED:
                del self.known[piece]
        return out


MARK = "\0"
TOGETHER = 500  # words in a line


def closing_ids(tokenizer) -> np.ndarray | None:
    """For every id whether its token closes a word, if the tokenizer marks such tokens with a suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    closing = np.zeros(tokenizer.get_vocab_size(), bool)
    closing[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
    return closing


def splits_off_stops(tokenizer) -> bool:
    """Whether a full stop or comma behind a letter or digit is a piece of its own before anything is merged."""
    split = getattr(tokenizer.pre_tokenizer, "pre_tokenize_str", None)
    return split is not None and all(len(split(before + stop)) == 2 for before in "aZ\u00e9\u65e59" for stop in ".,")


def joined(tokenizer, value: Callable, words: list[str], closing: np.ndarray | None = None) -> list:
    """The ``value`` of every word's ids, for a tokenizer that drops white space.

    Encoding a word by itself costs more than its tokens do. Words are therefore joined to lines. Those of letters only
    are cut apart where a token closes a word (``closing``), which is sure when a line has as many such tokens as words.
    The others get a mark between them that becomes one id of its own; where it stands the ids are cut. Words that hold
    the mark are encoded alone.
    """
    out = [None] * len(words)

    def encoded(line: list[int], between: str) -> np.ndarray:
        [found] = tokenizer.encode_batch_fast([between.join([words[i] for i in line])], add_special_tokens=False)
        return np.asarray(found.ids, "<u4")

    def share(line: list[int], ids: np.ndarray, ends: list[int], gap: int) -> None:
        start = 0
        for i, end in zip(line, ends, strict=True):
            out[i] = value(ids[start:end])
            start = end + gap

    plain = [i for i, word in enumerate(words) if word.isalpha()] if closing is not None else []
    for at in range(0, len(plain), TOGETHER):
        line = plain[at: at + TOGETHER]
        ids = encoded(line, " ")
        ends = np.flatnonzero(closing[ids]) + 1
        if len(ends) == len(line):
            share(line, ids, ends.tolist(), 0)
    rest = [i for i, found in enumerate(out) if found is None]
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    alone = [i for i in rest if MARK in words[i]] if len(mark) == 1 else rest
    for i, found in zip(alone, tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)):
        out[i] = value(np.asarray(found.ids, "<u4"))
    apart = set(alone)
    rest = [i for i in rest if i not in apart] if apart else rest
    for at in range(0, len(rest), TOGETHER):
        line = rest[at: at + TOGETHER]
        ids = encoded(line, f" {MARK} ")
        share(line, ids, np.flatnonzero(ids == mark[0]).tolist() + [len(ids)], 1)
    return out


def encoder(kind: str, model: str, pieces: re.Pattern, value: Callable) -> Encoder:
    """This worker's encoder for a tokenizer; kept for the next tasks of the same stage.

    ``value`` makes of a stretch's encoding what is kept; with ``WORDS`` it is given the ids alone, as an array.
    """
    def make():
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if pieces is WORDS:
            closing = closing_ids(tokenizer)
            return Encoder(lambda new: joined(tokenizer, value, new, closing), pieces, stops_apart=splits_off_stops(tokenizer))
        return Encoder(lambda new: map(value, tokenizer.encode_batch_fast(new, add_special_tokens=False)), pieces)

    return kept((kind, model), make)


def by_bytes(values: pa.Array, most: int = 1 << 20):
    """Lists of whole texts of about ``most`` bytes together."""
    from ledgerflow.llm.textarrays import slices

    for row, end, _, offsets in slices(values, most):
        yield [x or "" for x in values.slice(row, end - row).to_pylist()], offsets


def read_model(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``, for every document."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_file))  # a tokenizer file: a few MB

    def run(batches):
        count = encoder("count", model.value, WITH_SPACE, len)
        for batch in batches:
            for row, (group, offsets) in _numbered(by_bytes(batch.column("text"))):
                n = np.fromiter(map(sum, count.lists(group)), np.int64, len(group))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(group)), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(texts(docs), run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean", keeps=True)


def _numbered(parts):
    row = 0
    for group, offsets in parts:
        yield row, (group, offsets)
        row += len(group)
