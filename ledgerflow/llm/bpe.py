"""Byte-level BPE encoding by a trie of words, and decoding.

Instead of merging every word by itself, the encoder walks a trie of all different words. Each node stands for a
prefix and holds one number: the last token of that prefix's encoding. A node's token is the one that ends there and
may follow the token held by the node where it begins; two tokens may follow each other when merging their joined
text gives just these two. So a prefix that many words share is encoded once, and a word's tokens are read backwards
from its end. Sorted words visit the trie depth first, with only the current path in memory.

Every Python worker does this for the words new to it, cut from whole texts at white space (see ``tokens``).

Ids are kept as bytes, four for each in little-endian order, which is also how training files hold them.

Defined cases: a null or empty text has no ids and decodes as an empty text; the text of a special token becomes its id
and is written out again; truncation and padding settings of the file are ignored; ids that the file lacks are left out
on decoding, and bytes that are no valid UTF-8 become U+FFFD; rows that repeat are encoded each; other columns stay.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerflow.llm import tokens
from ledgerflow.llm.common import arrow_map, kept

SPACE = "Ġ"  # how the byte alphabet writes a blank
STRETCHES_KEPT = 600_000  # by a worker: about 140 MB
START, NO_TOKEN = -1, -2  # before a word's first token; the end of some token, but none itself


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it can be seen, else the next free one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Trie:
    """Encodes words, written in the byte alphabet, with the merges of a tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.texts = {i: t for t, i in vocabulary.items()}
        self.sizes = {i: len(t) for t, i in vocabulary.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.endings = {t[k:]: NO_TOKEN for t in vocabulary for k in range(1, len(t))} | vocabulary
        self.may_follow: dict[int, bool] = {}  # by both ids
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one side of a token while it is merged, each with the merge that ends it.

        ``side`` is 0 for the left and 1 for the right; the smallest part comes first.
        """
        if (token, side) not in self.edges:
            parts, ended = [], math.inf
            part = token
            while True:
                parts.append((part, ended))
                if part not in self.halves:
                    break
                ended = self.ranks[self.halves[part]]
                part = self.halves[part][side]
            self.edges[token, side] = parts[::-1]
        return self.edges[token, side]

    def _follows(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their joined text is merged: no merge across their border comes first."""
        if before == START:
            return True
        left, right = self._edge(self.texts[before], 1), self._edge(self.texts[token], 0)
        a = b = 0
        while True:
            (end, end_over), (start, start_over) = left[a], right[b]
            across = self.ranks.get((end, start), math.inf)
            if across < end_over and across <= start_over and across < math.inf:
                return False  # of equal merges the left one comes first
            if end_over == start_over == math.inf:
                return True
            if end_over <= start_over:
                a += 1
            else:
                b += 1

    def encode(self, words: set[str]) -> dict[str, list[int]]:
        """The ids of every word."""
        endings, known, sizes = self.endings, self.may_follow, self.sizes
        last, path, out = [START], "", {}  # last[n]: the token that ends the path's first n characters
        for word in sorted(words):
            same = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                start = end - 1
                while start >= 0 and (token := endings.get(word[start:end])) is not None:
                    if token != NO_TOKEN:
                        pair = last[start] << 32 | token
                        fits = known.get(pair)
                        if fits is None:
                            fits = known[pair] = self._follows(last[start], token)
                        if fits:
                            last.append(token)
                            break
                    start -= 1
                else:
                    raise ValueError(f"the tokenizer file has no token for {word[end - 1]!r}")
            path, at, found = word, len(word), []
            while at:
                found.append(last[at])
                at -= sizes[last[at]]
            out[word] = found[::-1]
        return out


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    alphabet = byte_alphabet()
    out = {i: bytes(map(alphabet.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
    return out | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class Words:
    """Cuts texts into the words of a byte-level BPE tokenizer file and encodes them."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        spec = json.loads(model)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without normalisation")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.trie = Trie(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words = Tokenizer.from_str(model).pre_tokenizer.pre_tokenize_str

    def _cut(self, stretch: str) -> list[str | int]:
        """A stretch's words in the byte alphabet, and the ids of special tokens between them."""
        if stretch.isascii():
            if stretch.isalpha():
                return [stretch]
            if stretch[0] == " " and stretch[1:].isalpha():
                return [SPACE + stretch[1:]]
        out, at = [], 0
        for match in self.parts.finditer(stretch):
            out += [w for w, _ in self.words(stretch[at: match.start()])]
            out.append(self.special[match[0]])
            at = match.end()
        return out + [w for w, _ in self.words(stretch[at:])]

    def encode(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch as bytes."""
        cut = [self._cut(s) for s in stretches]
        found = self.trie.encode({w for words in cut for w in words if isinstance(w, str)})
        packed = {w: b"".join([i.to_bytes(4, "little") for i in ids]) for w, ids in found.items()}
        return [b"".join([packed[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in words]) for words in cut]


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The frame's columns with ``name`` as the last one."""
    return T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, row: int, values: list, kind: pa.DataType, used: str, name: str) -> pa.RecordBatch:
    """A batch's rows from ``row`` on without the column ``used``, and with the new ``values`` under ``name``."""
    part = batch.slice(row, len(values)).drop_columns([used])
    return pa.RecordBatch.from_arrays([*part.columns, pa.array(values, kind)], names=[*part.schema.names, name])


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows with the ids of ``text`` as ``ids`` in its place."""
    model = docs.sparkSession.sparkContext.broadcast(tokens.read_model(tokenizer_file))  # a tokenizer file: a few MB

    def run(batches):
        known = kept(("trie", model.value), lambda: tokens.Encoder(Words(model.value).encode, tokens.WITH_SPACE, STRETCHES_KEPT))
        for batch in batches:
            row = 0
            for group, _ in tokens.by_bytes(batch.column("text")):
                yield _replaced(batch, row, [b"".join(x) for x in known.lists(group)], pa.binary(), "text", "ids")
                row += len(group)

    given = docs.drop("ids")
    return arrow_map(given, run, _with(given.drop("text"), "ids", T.BinaryType()), keeps=True)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows with the text that ``ids`` stand for as ``text`` in their place."""
    model = encoded.sparkSession.sparkContext.broadcast(tokens.read_model(tokenizer_file))

    def run(batches):
        table = kept(("bytes", model.value), lambda: token_bytes(json.loads(model.value)))
        for batch in batches:
            ids = batch.column("ids")
            for row in range(0, len(ids), 100):
                texts = [b"".join([table.get(i, b"") for i in np.frombuffer(x.as_py() or b"", "<u4").tolist()]).decode("utf-8", "replace")
                         for x in ids.slice(row, 100)]
                yield _replaced(batch, row, texts, pa.string(), "ids", "text")

    given = encoded.drop("text")
    return arrow_map(given, run, _with(given.drop("ids"), "text", T.StringType()), keeps=True)
