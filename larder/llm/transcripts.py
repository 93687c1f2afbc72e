"""Recovering speaker roles from raw chat transcripts, and rendering them.

A hidden Markov model reads a transcript line by line. Its hidden states say
who speaks and whether the line begins a turn; what it sees of a line is the
kind of speaker mark, whether a blank line or nothing precedes it, whether it
asks something, and its length. The most probable sequence of states
(Viterbi) gives the turns, which are written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple((role, begins) for role in ROLES for begins in (True, False))
# Names that transcripts use for each role in front of a colon.
MARKS = {"system": "system", "instructions": "system", "user": "user", "human": "user", "customer": "user",
         "q": "user", "question": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant",
         "agent": "assistant", "a": "assistant", "answer": "assistant"}
_MARK = re.compile(r"^\s*[\[*#<]{0,3}([^\W\d_]{1,16})[\]*>]{0,3}\s*:[*]{0,2}\s?")
_KINDS = ("none", "other", *ROLES)
# Number of values of each thing seen of a line.
_SIZES = (len(_KINDS), 3, 2, 4)


def see(lines: list[str]) -> np.ndarray:
    """What the model sees: mark, what precedes, question, length; one row per line."""
    rows, before = [], 2
    for line in lines:
        mark = _MARK.match(line)
        kind = MARKS.get(mark[1].lower(), "other") if mark else "none"
        words = len(line.split())
        rows.append((_KINDS.index(kind), before, int(line.rstrip().endswith("?")),
                     0 if not words else 1 if words < 6 else 2 if words < 25 else 3))
        before = 0 if words else 1
    return np.array(rows, np.int64).reshape(-1, len(_SIZES))


def learn_roles(labelled: DataFrame, text_col: str = "text", states_col: str = "states") -> dict[str, float]:
    """Counts that define the model, from transcripts whose lines' states are known.

    ``states_col`` holds, for each line, an index into ``STATES``. Rows whose
    states do not match their lines, or with nulls, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for text, states in zip(*(c.to_pylist() for c in batch.columns)):
                lines = text.split("\n") if text is not None else []
                if not states or len(states) != len(lines) or None in states:
                    continue
                seen = see(lines)
                keys = [f"start {states[0]}", *(f"next {a} {b}" for a, b in zip(states, states[1:])),
                        *(f"see {i} {s} {v}" for s, row in zip(states, seen) for i, v in enumerate(row))]
                for key in keys:
                    counts[key] = counts.get(key, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["key", "n"])

    counts = labelled.select(text_col, states_col).mapInArrow(run, "key string, n bigint").groupBy("key").agg(F.sum("n"))
    return {key: float(n) for key, n in counts.collect()}  # bounded by the number of states and values


class RoleModel:
    """Log probabilities from counts, each count raised by a half."""

    def __init__(self, counts: dict[str, float]):
        def table(name: str, shape: tuple) -> np.ndarray:
            values = np.array([counts.get(f"{name} {' '.join(map(str, at))}", 0) for at in np.ndindex(shape)]) + 0.5
            values = values.reshape(shape)
            return np.log(values / values.sum(axis=-1, keepdims=True))

        n = len(STATES)
        self.start, self.next = table("start", (n,)), table("next", (n, n))
        self.seen = [table(f"see {i}", (n, size)) for i, size in enumerate(_SIZES)]

    def states(self, lines: list[str]) -> list[int]:
        """The most probable state of every line."""
        seen = see(lines)
        fit = sum(t[:, seen[:, i]] for i, t in enumerate(self.seen)).T
        best, back = self.start + fit[0], np.zeros(fit.shape, np.int8)
        for i in range(1, len(lines)):
            paths = best[:, None] + self.next
            back[i] = paths.argmax(axis=0)
            best = paths.max(axis=0) + fit[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """(role, text) of every turn, without speaker marks and outer blank lines."""
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, self.states(lines)):
            role, begins = STATES[state]
            mark = _MARK.match(line)
            if mark and mark[1].lower() in MARKS and begins:
                line = line[mark.end():]
            if begins or not turns or turns[-1][0] != role:
                turns.append((role, [line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(part).strip("\n")) for role, part in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: a role line, then the turn's text, for every turn."""
    return "".join(f"<|{role}|>\n{text}\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, counts: dict[str, float], id_col: str = "conv_id",
                       text_col: str = "text") -> DataFrame:
    """Turns and canonical form of every transcript.

    Returns (id, n_turns, roles joined by commas, rendered) for every row. A
    null transcript, or one without words, has no turns and an empty form.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RoleModel(counts)
        for batch in batches:
            turns = [model.turns(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, turns), pa.int64()),
                 pa.array([",".join(r for r, _ in t) for t in turns], pa.string()),
                 pa.array(map(render, turns), pa.string())], ["id", "n_turns", "roles", "rendered"])

    slim = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, n_turns bigint, roles string, rendered string").withColumnRenamed("id", id_col)
