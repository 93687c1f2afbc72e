"""Aligning the tokens that two tokenisers make of the same texts.

Texts are shuffled by their full content, so that every distinct text is
tokenised and aligned once, however many documents hold it; its counts weigh
as much as it has copies, and its measures are joined back to their ids.

Each text leaves its measures and the pairs of token ids that overlap in it.
Counting the documents of every pair, and joining the counts back, gives the
rest. The most frequent pairs, up to a fixed number, are sent to every task;
those beyond it are joined by a shuffle.

A text is cut in front of white space, where tokens of both vocabularies
always end, and each piece is aligned once in a while instead of every time.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from larder.llm.recent import Recent
from larder.llm.words import stored

# Cutting at single spaces will do where no two white-space characters meet.
_MIXED_SPACE = re.compile(r"\s\s")
_CUTS = re.compile(r"(?<=\S)(?=[ \n])")
# Marks that never share a token with a letter before them. An apostrophe may.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_MEMORY = 130_000_000
_SHARED_PAIRS = 1_000_000
_ID_BITS = 32
_MEASURES = ("key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<long>, links array<int>")


class Aligner:
    """Aligned pieces of text: (groups, overlapping id pairs, number of tokens of the first tokeniser).

    ``byte_model`` is a byte-level BPE file's content and ``piece_model`` that
    of a SentencePiece file. A piece that either of them does not give back
    byte for byte is None.
    """

    def __init__(self, byte_model: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bytewise = Tokenizer.from_buffer(byte_model)
        self.bytewise.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        shown = _byte_symbols()
        self.bytes_a = [bytes(shown[c] for c in self.bytewise.id_to_token(i) if c in shown)
                        for i in range(self.bytewise.get_vocab_size())]
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.pieces.is_byte(i) else t.replace("▁", " ").encode()
                        for i, t in enumerate(texts)]
        special = (self.pieces.is_byte, self.pieces.is_control, self.pieces.is_unknown)
        if any(x.isalpha() and y in _MARKS or x != "▁" and y in "▁\n" for i, t in enumerate(texts)
               if not any(f(i) for f in special) for x, y in zip(t, t[1:])):
            raise ValueError("the piece vocabulary joins words, or words and marks")
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Every id as written before the next of its side, at the end of a first side, and at the end of a group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.lead = len(self.pieces.encode("x"))
        self.recent = Recent(_MEMORY, entry_bytes=450)
        self.marks: dict[str, tuple] = {}

    def aligned(self, keys: Iterable[str]) -> dict[str, tuple | None]:
        """Results for all ``keys`` (see ``keys_of``), until the next call."""
        recent = self.recent
        recent.turn()
        if len(self.marks) > 50_000:
            self.marks = {}
        marked, cores, marks = [], set(), set()
        for key in recent.unknown(keys):
            core = key.rstrip(_MARKS)
            if core[-1:].isalpha() and core != key:
                marked.append((key, core, key[len(core):]))
                marks.add(key[len(core):])
                cores.add(core)
            else:
                cores.add(key)
        new = recent.unknown(cores)
        for key, result in zip(new, self._align([k if k[:1].isspace() else " " + k for k in new])):
            recent.keep(key, result)
        new = list(marks.difference(self.marks))
        self.marks.update(zip(new, self._align(new)))
        for key, core, mark in marked:
            a, b = recent.known[core], self.marks[mark]
            recent.keep(key, a and b and (f"{a[0]};{b[0]}", a[1] + b[1], a[2] + b[2]))
        return recent.known

    def _align(self, texts: list[str]) -> list[tuple | None]:
        if not texts:
            return []
        ids_a = [e.ids for e in self.bytewise.encode_batch_fast(texts, add_special_tokens=False)]
        # The library puts a space in front; other beginnings are set behind a letter.
        ids_b = self.pieces.encode([t[1:] if t[0] == " " else "x" + t for t in texts], num_threads=1)
        ids_b = [(b if t[0] == " " else b[self.lead:]) or [self.pieces.piece_to_id("▁")] for t, b in zip(texts, ids_b)]
        whole = [i for i, t in enumerate(texts) if b"".join([self.bytes_a[x] for x in ids_a[i]]) == t.encode()
                 == b"".join([self.bytes_b[x] for x in ids_b[i]])]
        results: list[tuple | None] = [None] * len(texts)
        if whole:
            for i, result in zip(whole, self._compared([ids_a[i] for i in whole], [ids_b[i] for i in whole])):
                results[i] = result
        return results

    def _compared(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> Iterator[tuple]:
        """Results for texts that both give back, compared as if they were one long text."""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Between two neighbouring ends lies the overlap of exactly one token of each.
        ends = np.union1d(ends_a, ends_b)
        pairs = (a[np.searchsorted(ends_a, ends)] << _ID_BITS | b[np.searchsorted(ends_b, ends)]).tobytes()
        # Tokens in the order of writing: those of a group's first side, then those of its second.
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        until_a, until_b = np.searchsorted(ends_a, common, "right"), np.searchsorted(ends_b, common, "right")
        written = np.empty(len(a) + len(b), np.int64)
        n = len(self.written) // 3
        written[np.arange(len(a)) + np.concatenate([[0], until_b])[group_a]] = a + n * (ends_a == common[group_a])
        written[np.arange(len(b)) + until_a[group_b]] = b + 2 * n * (ends_b == common[group_b])
        written, names = written.tolist(), self.written
        counts_a, counts_b = list(map(len, ids_a)), list(map(len, ids_b))
        links = np.searchsorted(ends, ends_a[np.cumsum(counts_a) - 1], "right").tolist()
        token = link = 0
        for n_a, n_b, last in zip(counts_a, counts_b, links):
            groups = "".join([names[i] for i in written[token:token + n_a + n_b]])[:-1]
            yield groups, pairs[8 * link:8 * last], n_a
            token, link = token + n_a + n_b, last


def _byte_symbols() -> dict[str, int]:
    """The byte behind each character in which byte-level vocabularies are written.

    Printable bytes stand for themselves, the others for U+0100 onwards.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    symbols = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    if set(symbols) != set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError("the tokenizers library writes bytes in another way")
    return symbols


def keys_of(text: str) -> list[str]:
    """The pieces of a text, in order. A piece stands behind a space unless its key starts with white space."""
    if not (text[0].isspace() or text[-1].isspace() or _MIXED_SPACE.search(text)):
        return text.replace("\n", " \n").split(" ")
    return [c[1:] if c[0] == " " and not c[1:2].isspace() and len(c) > 1 else c for c in _CUTS.split(" " + text)]


@lru_cache(maxsize=1)
def _aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(byte_model, piece_model)


def alignment_measures(docs: DataFrame, byte_model: bytes, piece_model: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """How two tokenisers cut every document, and how usual its pairs of tokens are.

    Both encode a space and the text. Returns per row of ``docs`` its id; n_a
    and n_b, the tokens of either; n_groups, the stretches between places
    where tokens of both end; n_links, pairs of overlapping tokens; count_sum,
    where a link counts the documents that hold its pair of ids; n_best, links
    whose count is the highest of their first id; and groups_sha256, a digest
    of the groups, written ``a1,a2|b1;a3|b2``. Null and empty texts, and texts
    that one vocabulary does not give back byte for byte, have zeros and an
    empty digest. Bytes that are not UTF-8 count as U+FFFD.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col)).alias("text"))
    texts = slim.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    measures = stored(texts.select(_text_key(), "text", "copies").mapInArrow(_measurer(byte_model, piece_model), _MEASURES),
                      "alignment")
    found = slim.select("id", _text_key()).join(
        measures.drop("copies", "pairs", "links").join(_counts_of_links(measures), "key"), "key", "left")
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return found.select(F.col("id").alias(id_col), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _text_key() -> Column:
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("key")


def _measurer(byte_model: bytes, piece_model: bytes):
    """The task that aligns distinct texts; ``pairs`` holds each linked pair once, ``links`` how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_model, piece_model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                split = [keys_of(t) for t in part["text"].to_pylist()]
                known = aligner.aligned(chain.from_iterable(split))
                rows = []
                for key, copies, keys in zip(part["key"].to_pylist(), part["copies"].to_pylist(), split):
                    results = [known[k] for k in keys]
                    if None in results:
                        continue
                    groups, pairs, counts = zip(*results)
                    groups, linked = ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)
                    n_a, n_groups = sum(counts), groups.count(";") + 1
                    rows.append((key, copies, n_a, len(linked) + n_groups - n_a, n_groups, len(linked),
                                 hashlib.sha256(groups.encode()).hexdigest(), *np.unique(linked, return_counts=True)))
                if rows:
                    *plain, pairs, links = zip(*rows)
                    ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    types = [pa.binary(), *[pa.int64()] * 5, pa.string()]
                    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(t)))
                             for x, t in ((pairs, np.int64), (links, np.int32))]
                    yield pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip(plain, types)], *lists],
                                                     [c.split()[0] for c in _MEASURES.split(", ")])

    return run


def _counts_of_links(measures: DataFrame) -> DataFrame:
    """(key, count_sum, n_best) of every distinct text.

    A pair counts the documents that hold it linked; it is best if no other
    pair of its first id counts more.
    """
    counts = stored(measures.select("copies", F.explode("pairs").alias("pair"))
                            .groupBy("pair").agg(F.sum("copies").alias("count")), "counts")
    first_id = F.shiftright("pair", _ID_BITS)
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), first_id == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    linked = measures.select("key", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select(
        "key", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
    if counts.count() <= _SHARED_PAIRS:
        counted = linked.join(F.broadcast(counts), "pair")
    else:
        counts = stored(counts, "counts")
        usual = stored(counts.orderBy(F.desc("count"), "pair").limit(_SHARED_PAIRS), "counts")
        rare = linked.join(F.broadcast(usual.select("pair")), "pair", "left_anti")
        counted = linked.join(F.broadcast(usual), "pair").unionByName(rare.join(counts, "pair"))
    return counted.groupBy("key").agg(F.sum(F.col("links") * F.col("count")).alias("count_sum"),
                                      F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"))
