"""Transcripts of chats brought to one form: who speaks is recovered by a hidden Markov model.

A transcript is text in which turns follow each other, with markers such as ``User:`` or ``Q.``, with unknown names, or
with none. Every line shows a marker class and a few features (a blank line before it, its length, a question, code). The hidden state
is the role and whether the line opens a turn. Chances are counted from labelled lines; the Viterbi path through a
transcript gives its turns, which are written with one marker a role. Blank lines inside a turn stay. Where neither users
nor assistants are marked as such, names that open several lines are taken for speakers: such a marker says that a turn
opens but not whose, so the model decides, and a name keeps the role that most of its turns have.

Defined cases: a null or empty transcript has no turns and renders as empty; lines of white space belong to the turn around
them, and those between two turns to neither; transcripts that repeat are each parsed; without labelled lines all features count alike and markers decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import arrow_map

ROLES = ("system", "user", "assistant")
MARKER = re.compile(r"^\s*(?:\*\*|<\|?|\[|#+ )?\s*([A-Za-z][A-Za-z ]{0,19}?)\s*(?:\|?>|\]|\*\*)?\s*[:.>](?:\*\*)?(?:\s+|$)")
# What speakers of each role are commonly called in transcripts.
NAMES = {"system": 1, "instructions": 1, "context": 1, "user": 2, "human": 2, "q": 2, "question": 2, "customer": 2, "me": 2, "prompter": 2,
         "assistant": 3, "ai": 3, "bot": 3, "a": 3, "answer": 3, "agent": 3, "model": 3, "gpt": 3}
MARKERS = 5  # none, one for each role, a name
NAMED = 4
SYMBOLS = MARKERS * 2 * 3 * 2  # marker class, blank line before, length class, question
_MARKED = np.log(np.array([[.1, .8, .05, .05, 1e-9], [.1, .05, .8, .05, 1e-9], [.1, .05, .05, .8, 1e-9]]))


def name_of(line: str) -> str | None:
    """The name with which a line opens, if it has the form of a speaker's."""
    match = MARKER.match(line)
    return match[1] if match and match[1][0].isupper() and match[0].rstrip(" *\t").endswith(":") else None


def speakers(lines: list[str]) -> set[str]:
    """The names of a transcript's speakers, if it marks neither users nor assistants and a name opens it."""
    names = [name_of(x) for x in lines if x.strip()]
    roles = [NAMES.get(x.lower(), 0) if x else 0 for x in names]
    opening = next((x for x, role in zip(names, roles) if role != 1), None)
    if opening is None or max(roles) > 1:
        return set()
    return {x for x, n in Counter(names).items() if x and n > 1 and x.lower() not in NAMES}


def line_symbol(line: str, after_blank: bool, named: Collection[str] = ()) -> tuple[int, int]:
    """(symbol, where the text behind a known marker or one of the names starts)."""
    match = MARKER.match(line)
    marker = NAMES.get(match[1].lower(), 0) or NAMED * (name_of(line) in named) if match else 0
    length = 0 if len(line) < 40 else 1 if len(line) < 200 else 2
    return ((marker * 2 + after_blank) * 3 + length) * 2 + line.rstrip().endswith("?"), match.end() if marker else 0


def lines_of(text: str) -> list[tuple[str, int, int, int]]:
    """(line, symbol, start of its text, blank lines before it) of every line that is not blank."""
    out, blanks = [], 0
    lines = text.split("\n")
    named = speakers(lines)
    for line in lines:
        if line.strip():
            out.append((line, *line_symbol(line, blanks > 0 or not out, named), blanks))
            blanks = 0
        else:
            blanks += 1
    return out


class Model:
    """Log chances of the states role * 2 + (0: opens a turn, 1: goes on)."""

    def __init__(self, starts: np.ndarray, moves: np.ndarray, shows: np.ndarray):
        scale = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
        self.start, self.move, self.show = scale(starts), scale(moves), scale(shows)

    def path(self, symbols: list[int]) -> list[int]:
        """The likeliest states behind a transcript's lines."""
        best, back = self.start + self.show[:, symbols[0]], []
        for s in symbols[1:]:
            reach = best[:, None] + self.move
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + self.show[:, s]
        out = [int(best.argmax())]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]


def train(labelled: DataFrame) -> Model:
    """Count from transcripts whose turns are known: ``turns``, an array of (role, text as it stands, marker included)."""
    def run(batches):
        for batch in batches:
            seen: dict[tuple[str, int, int], int] = {}
            for turns in batch.column("turns").to_pylist():
                before = None
                blank = True
                for turn in turns or []:
                    if turn["role"] not in ROLES:
                        continue
                    first = True
                    for line in (turn["text"] or "").split("\n"):
                        if line.strip():
                            state = 2 * ROLES.index(turn["role"]) + (not first)
                            symbol, _ = line_symbol(line, blank)
                            for key in (("show", state, symbol), ("start", state, 0) if before is None else ("move", before, state)):
                                seen[key] = seen.get(key, 0) + 1
                            before, first = state, False
                        blank = not line.strip()
            rows = list(zip(*[(*k, n) for k, n in seen.items()])) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), *(pa.array(r, pa.int64()) for r in rows[1:])], names=["what", "a", "b", "n"])

    states = 2 * len(ROLES)
    starts, moves, shows = np.full(states, 0.1), np.full((states, states), 0.1), np.full((states, SYMBOLS), 0.1)
    starts[1::2] = 1e-6
    moves[:, 1::2] = 1e-6
    for state in range(states):
        moves[state, state | 1] = 0.1  # only the same role's turn can go on
        marker = np.arange(SYMBOLS) // (SYMBOLS // MARKERS)
        shows[state] += np.exp(_MARKED[state // 2])[marker] if state % 2 == 0 else (marker == 0) * 1.0
    counted = arrow_map(labelled.select("turns"), run, "what string, a bigint, b bigint, n bigint")
    for r in counted.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect():  # at most one row for each pair of states or symbols
        if r["what"] == "start":
            starts[r["a"]] += r["n"]
        else:
            (moves if r["what"] == "move" else shows)[r["a"], r["b"]] += r["n"]
    by_marker = shows.reshape(states, MARKERS, -1)
    by_marker[0::2, NAMED] = by_marker[0::2, 1:NAMED].sum(axis=1)  # a name opens a turn as often as any role's marker
    by_marker[1::2, NAMED] = 1e-6  # and never goes on with one: people may speak twice in a row
    return Model(starts, moves, shows)


def parse(text: str, model: Model) -> list[tuple[str, str]]:
    """(role, text without its marker) of every turn."""
    lines = lines_of(text)
    turns: list[tuple[str, list[str]]] = []
    speaker: list[str | None] = []
    for (line, symbol, start, blanks), state in zip(lines, model.path([x[1] for x in lines]) if lines else []):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], [line[start:].strip()]))
            speaker.append(name_of(line) if symbol // (SYMBOLS // MARKERS) == NAMED else None)
        else:
            turns[-1][1].extend([""] * blanks + [line.rstrip()])
    played = Counter((name, role) for name, (role, _) in zip(speaker, turns) if name)
    role_of = {name: role for (name, role), _ in reversed(played.most_common())}  # of equals, the one played first
    return [(role_of.get(name, role), "\n".join(part).lstrip("\n")) for name, (role, part) in zip(speaker, turns)]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: a marker line for each turn, then its text."""
    return "".join(f"<|{role}|>\n{text}\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """``conv_id``, ``turns`` (role, text) and ``formatted`` for every transcript (``conv_id``, ``transcript``)."""
    def run(batches):
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            parsed = [parse(t or "", model) for t in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([[{"role": r, "text": t} for r, t in p] for p in parsed], kind), pa.array([render(p) for p in parsed], pa.string())],
                names=["conv_id", "turns", "formatted"])

    return arrow_map(transcripts.select("conv_id", "transcript"), run, "conv_id bigint, turns array<struct<role:string,text:string>>, formatted string")
