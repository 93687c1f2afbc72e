"""Packing documents into training sequences of a fixed number of tokens.

Every partition packs its share of the items by best fit, largest first. Bins
that are nearly full are final. The others become items themselves and are
dealt anew over fewer groups, round by round, until one group holds the rest
or a round no longer helps. Bins stay whole on the way, so an item's place
only moves by where its bin is put.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from larder.llm.recent import Recent
from larder.llm.words import parts_for, stored

_ROWS_PER_GROUP = 400_000
# A bin filled to this share leaves no room worth another round.
_NEARLY_FULL = 0.998
# A round that leaves more than this share of its bins was the last.
_LITTLE_GAIN = 0.97
_MEMORY = 260_000_000
# How the vocabulary marks tokens that end a word.
_WORD_END = "</w>"
_WORDS_AT_ONCE = 500
# Marks that are tokens of their own behind a word, whatever the word is. An
# apostrophe can start an ending, and angle brackets and bars a special token.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


# ------------------------------------------------------------------- packing

def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for every item, by best fit, largest first.

    Each item goes to the fullest bin that still has room for it. A bit per
    amount of free space finds that bin without a search.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, opened
            opened += 1
        bins[item], offsets[item] = bin_, capacity - room
        left = room - size
        if left:
            with_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def pack(items: DataFrame, length_col: str = "length", capacity: int = 4096) -> DataFrame:
    """Items with sequence_id and offset: their sequence and place in it.

    Lengths lie between 1 and ``capacity``; other rows fail the job. Places
    have no gaps and start at 0. All columns of ``items`` travel along, so
    pass narrow rows. Rows may repeat. No items give no rows.
    """
    rows = stored(items.select(F.struct("*").alias("item"), F.col(length_col).cast("long").alias("fill"),
                               F.monotonically_increasing_id().alias("bin"), F.lit(0).cast("long").alias("offset")), "items")
    if not rows.filter(F.coalesce(~F.col("fill").between(1, capacity), F.lit(True))).isEmpty():
        raise ValueError(f"packing: an item's length is not between 1 and {capacity}")

    def place(table: pa.Table) -> pa.Table:
        names, first, member = np.unique(table["bin"].to_numpy(), return_index=True, return_inverse=True)
        fills = table["fill"].to_numpy()[first]
        bins, moved = best_fit(fills, capacity)
        totals = np.bincount(bins, fills).astype(np.int64)
        named = np.empty(len(totals), np.int64)
        named[bins] = names
        return pa.table({"item": table["item"], "fill": totals[bins][member], "bin": named[bins][member],
                         "offset": table["offset"].to_numpy() + moved[member]})

    enough = math.ceil(capacity * _NEARLY_FULL)
    done, left = [rows.filter(F.col("fill") >= enough)], rows.filter(F.col("fill") < enough)
    turn = 0
    while True:
        n_rows, n_bins = left.agg(F.count(F.lit(1)), F.count_if(F.col("offset") == 0)).first()
        groups = parts_for(n_rows, _ROWS_PER_GROUP)
        if not n_rows or (turn and n_bins > _LITTLE_GAIN * before):
            break
        share = F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)).alias("group")
        packed = stored(left.select("*", share).groupBy("group").applyInArrow(place, left.schema), "packed")
        before, turn = n_bins, turn + 1
        done.append(packed.filter(F.col("fill") >= enough))
        left = packed.filter(F.col("fill") < enough)
        if groups == 1:
            break
    whole = left
    for part in done:
        whole = whole.unionByName(part)
    return whole.select("item.*", F.col("bin").alias("sequence_id"), "offset")


def sequences(placed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The packed sequences: (sequence_id, ids), from placed items that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(ids_col).alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


# ------------------------------------------------------------------ encoding

class WordEncoder:
    """Ids of texts under a vocabulary that drops white space, worked out once a word."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(model)
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_last[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(_WORD_END)]] = True
        self.recent = Recent(_MEMORY, entry_bytes=220)

    def _ids(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids. Words of letters alone are encoded many at a time and told apart by their last tokens."""
        plain, other = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            (plain if text.isalpha() else other).append((word, text))
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            part = plain[at:at + _WORDS_AT_ONCE]
            ids = self._encoded([" ".join([text for _, text in part])])[0]
            ends = (np.flatnonzero(self.is_last[ids]) + 1).tolist()
            if len(ends) == len(part):
                raw = ids.astype("<u4").tobytes()
                yield from ((word, raw[4 * a:4 * b]) for (word, _), a, b in zip(part, [0, *ends], ends))
            else:
                other += part
        found = self._encoded([text for _, text in other])
        yield from ((word, ids.astype("<u4").tobytes()) for (word, _), ids in zip(other, found))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of every text, as little-endian 32-bit numbers."""
        recent = self.recent
        recent.turn()
        split = [t.split() for t in texts]
        # Words are looked up once; most of them are known, and only gaps are filled later.
        found = [list(map(recent.known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(f) if ids is None] if None in f else [] for f in found]
        marked = []
        for word in recent.unknown(words[i] for words, gap in zip(split, gaps) for i in gap):
            core = word.rstrip(_MARKS)
            marks = word[len(core):] if core else b""
            # The vocabulary ignores case, but for special tokens, which hold bars.
            marked.append((word, core.lower() if core and b"|" not in core else core or word, marks))
        for word, ids in self._ids(recent.unknown({part for _, *parts in marked for part in parts if part})):
            recent.keep(word, ids)
        known = recent.known
        for word, core, marks in marked:
            if marks or core != word:
                recent.keep(word, known[core] + known[marks] if marks else known[core])
        for words, f, gap in zip(split, found, gaps):
            for i in gap:
                f[i] = known[words[i]]
        return [b"".join(f) for f in found]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(model)


def token_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                 longest: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens, ended by ``end_id`` and cut into pieces that fit a sequence.

    Returns (id, piece, start, length, ids_crc32) and, with ``keep_ids``, the
    ids. Only documents of more than ``longest`` tokens are cut. A null or
    empty text has the end token alone, so every row gives a piece. Bytes that
    are not UTF-8 count as U+FFFD. ``model`` is a vocabulary file's content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for row, ids in enumerate(encoder.encode([t or b"" for t in part.column(1).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * longest)):
                        cut = ids[start:start + 4 * longest]
                        rows.append((row, piece, start // 4, len(cut) // 4, zlib.crc32(cut), cut))
                owner, *numbers, cuts = zip(*rows)
                columns = [part.column(0).take(pa.array(owner)), pa.array(numbers[0], pa.int32()),
                           *[pa.array(n, pa.int64()) for n in numbers[1:]]]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(c, "<i4") for c in cuts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = (f"id {slim.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * keep_ids)
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)
