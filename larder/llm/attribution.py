"""Token counts per section of a text, from encoding the whole text once.

Encoding sections one by one gives other tokens than encoding the text they
stand in. Here the whole text is encoded, each token's span of bytes follows
from the lengths of the tokens before it, and tokens are joined to sections
by these spans. A token that crosses a boundary counts for the section that
holds most of its bytes, the earlier one if two hold equally many.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from larder.llm.words import to_bytes, valid_text

# How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


# The splitting pattern tries every end of a run of white space, and its engine
# gives up on runs of a million. Longer ones than this are cut out beforehand.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def _split_long_blanks(text: str) -> Iterator[tuple[str, bool]]:
    """(part, whether it is one run of white space) where the pattern splits anyway.

    The pattern takes such a run whole at the end of a text and otherwise
    leaves its last character to what follows.
    """
    at = 0
    for run in _LONG_BLANK.finditer(text):
        stop = run.end() - (run.end() < len(text))
        yield text[at:run.start()], False
        yield text[run.start():stop], True
        at = stop
    yield text[at:], False


class SpanEncoder:
    """A byte-level encoder that also gives each token's span of bytes."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.unsplit = tiktoken.Encoding("whole", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)

    def ends(self, text: str) -> np.ndarray:
        """Byte position behind each token of the text."""
        tokens = [self.unsplit.encode_to_numpy(part, disallowed_special=()) if blank
                  else self.encoding.encode_to_numpy(part, disallowed_special=()) for part, blank in _split_long_blanks(text)]
        return np.cumsum(self.sizes[np.concatenate(tokens)])


def allot(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens per section; both arguments are the ends of stretches that cover the text."""
    if not len(section_ends):
        return np.zeros(0, np.int64)
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for i in np.flatnonzero(first != last):
        inner = np.arange(first[i], last[i] + 1)
        edges = np.clip(np.concatenate([[starts[i]], section_ends[inner]]), starts[i], token_ends[i])
        owner[i] = inner[np.argmax(np.diff(edges))]
    return np.bincount(owner, minlength=len(section_ends))


def line_ends(raw: bytes) -> np.ndarray:
    """Ends of the lines of a text; each line includes its line break."""
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
    return breaks if len(breaks) and breaks[-1] == len(raw) or not raw else np.append(breaks, len(raw))


def section_token_counts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every text.

    Returns (id, section, start, stop, n_tokens): sections are lines, numbered
    from 0, with their span of UTF-8 bytes. The counts of a text add up to its
    token count. A null or empty text has no sections and gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ends, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for text in part.column(1):
                    ends.append(line_ends(to_bytes(text.as_py())))
                    counts.append(allot(encoder.ends(text.as_py() or ""), ends[-1]))
                lines = [len(e) for e in ends[1:]]
                begins = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]
                section = [np.arange(n) for n in lines]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), lines))),
                     *[pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64)) for c in (section, begins, ends, counts)]],
                    ["id", "section", "start", "stop", "n_tokens"])

    slim = docs.select(F.col(id_col).alias("id"), valid_text(F.col(text_col)).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, section bigint, start bigint, stop bigint, n_tokens bigint"
                           ).withColumnRenamed("id", id_col)
