"""Encoding and decoding with SentencePiece merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they would form, and always merges the best pair, the leftmost
among equals. A word and the space marks in front of it are encoded
together: no piece of such a vocabulary continues past a word into the next
space mark, so words never influence each other and repeated words are
encoded once per task. Every word's ids are compared with those of the
sentencepiece library, batch by batch, before they are used, and the library
decodes them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from larder.llm.words import tidy, valid_text

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
_NEVER = float("inf")
# Up to this many symbols, finding the best pair in a list beats a heap.
_SHORT = 80
# Distinct words in one generation of a task's memory. Words not met for a
# whole generation are forgotten and encoded anew, which costs time only.
_GENERATION = 350_000
_GENERATION_BYTES = 14_000_000


def read_model(path: str) -> bytes:
    """The vocabulary file's content, which tasks receive instead of a path."""
    with open(path, "rb") as f:
        return f.read()


class PieceCodec:
    """Encoder for one vocabulary, built from its file's content, beside the library that decodes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        lib = self.library
        self.text_of = [lib.id_to_piece(i) for i in ids]
        self.byte_ids = frozenset(i for i in ids if lib.is_byte(i))
        self.id_of_byte = {int(self.text_of[i][3:5], 16): i for i in self.byte_ids}
        self.pieces = {self.text_of[i]: (-lib.get_score(i), i) for i in ids
                       if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        self.rank_of = {p: rank for p, (rank, _) in self.pieces.items()}.get
        if len(self.id_of_byte) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the vocabulary needs byte pieces and must not join words")

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of one word with its leading space marks."""
        merge = self._merge_short if len(chunk) <= _SHORT else self._merge_long
        out: list[int] = []
        for s in merge(chunk):
            found = self.pieces.get(s)
            if found:
                out.append(found[1])
            else:
                out.extend(self.id_of_byte[b] for b in s.encode("utf-8", "surrogatepass"))
        return out

    def _merge_short(self, chunk: str) -> list[str]:
        """Merge with the agenda as a list: entry i is the rank of symbols i and i + 1."""
        rank = self.rank_of
        symbols = list(chunk)
        agenda = [rank(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda:
            best = min(agenda)
            if best == _NEVER:
                break
            i = agenda.index(best)
            symbols[i] = piece = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(piece + symbols[i + 1], _NEVER)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + piece, _NEVER)
        return symbols

    def _merge_long(self, chunk: str) -> list[str]:
        """Merge with the agenda as a heap, for words of any length."""
        rank = self.rank_of
        symbols: list[str | None] = list(chunk)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank(chunk[i:i + 2], _NEVER), i, i + 1, 2) for i in range(n - 1)]
        heapify(agenda)
        while agenda:
            best, left, right, size = heappop(agenda)
            if best == _NEVER:
                break
            first, second = symbols[left], symbols[right]
            if first is None or second is None or after[left] != right or len(first) + len(second) != size:
                continue  # one side has been merged since
            symbols[left], symbols[right] = first + second, None
            after[left] = follow = after[right]
            if follow < n:
                before[follow] = left
            for a, b in ((before[left], left), (left, follow)):
                if 0 <= a and b < n:
                    joined = symbols[a] + symbols[b]
                    heappush(agenda, (rank(joined, _NEVER), a, b, len(joined)))
        return [s for s in symbols if s is not None]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Text of every list of ids, without the space that the encoder puts in front."""
        return self.library.decode(ids, num_threads=1) if ids else []

    def encode_checked(self, chunks: list[str]) -> list[list[int]]:
        """Ids of every chunk, compared with the library in one batch.

        The library puts one space mark in front of a text, so each chunk is
        passed without its first one.
        """
        own = [self.encode_chunk(c) for c in chunks]
        bare = [c[1:].replace(SPACE, " ") for c in chunks]
        if own != [ids or self.encode_chunk(SPACE) for ids in self.library.encode(bare, num_threads=1)]:
            raise ValueError("ids differ from those of the sentencepiece library")
        return own


def chunks_of(text: str | None) -> list[str]:
    """The words of a text, each with the space marks in front of it."""
    return _CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: (id, ids as an array of int, n_tokens) for every row.

    A null or empty text has no tokens and an empty array. Ids have no begin
    or end marks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _encoded(batches, model, lambda ids: np.array(ids, np.int32).tobytes()):
            parts = [b"".join([ids for ids, _ in words]) for words in texts]
            sizes = np.array([len(p) // 4 for p in parts], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            yield pa.RecordBatch.from_arrays([keys, ids, pa.array(sizes)], ["id", "ids", "n_tokens"])

    return _mapped(docs, run, id_col, text_col, "ids array<int>, n_tokens bigint")


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every row's ids: (id, text). Null ids, or none, give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = codec.decode([ids or [] for ids in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return _mapped(encoded, run, id_col, ids_col, "text string")


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text, keeping digests instead of the texts.

    Returns (id, n_tokens, ids_sha256 of the decimal ids joined by commas,
    decoded_sha256 of the decoded text) for every row, hashed within the task
    so that neither long id lists nor decoded texts leave it. A null or empty
    text has no tokens and decodes to an empty text.
    """
    names = [str(i) for i in range(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _encoded(batches, model, lambda ids: ",".join([names[i] for i in ids])):
            counts, digests = [], ([], [])
            for words in texts:
                ids, decoded = ",".join([w[0] for w in words]), "".join([w[1] for w in words])[1:]
                counts.append(ids.count(",") + 1 if ids else 0)
                for found, value in zip(digests, (ids, decoded)):
                    found.append(hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(counts, pa.int64()), *[pa.array(d, pa.string()) for d in digests]],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _mapped(docs, run, id_col, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _mapped(docs: DataFrame, run, id_col: str, value_col: str, columns: str) -> DataFrame:
    value = F.col(value_col)
    is_text = isinstance(docs.schema[value_col].dataType, StringType)
    slim = docs.select(F.col(id_col).alias("id"), (valid_text(value) if is_text else value).alias("value"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(tidy(run), f"id {id_type}, {columns}").withColumnRenamed("id", id_col)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes, form: Callable, rows: int = 256) -> Iterator[tuple]:
    """Per slice of rows: the keys and, for each text, (form(ids), decoded) of its words."""
    codec = PieceCodec(model)
    known: dict[str, tuple] = {}
    older: dict[str, tuple] = {}
    held = 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            split = [chunks_of(t.as_py()) for t in part.column(1)]
            if len(known) > _GENERATION or held > _GENERATION_BYTES:
                older, known, held = known, {}, 0
            new = set().union(*split).difference(known)
            known.update((c, older[c]) for c in new.intersection(older))
            fresh = list(new.difference(older))
            encoded = codec.encode_checked(fresh)
            for chunk, ids, decoded in zip(fresh, encoded, codec.decode(encoded)):
                known[chunk] = form(ids), " " + decoded
                held += len(chunk)
            yield part.column(0), ([known[c] for c in chunks] for chunks in split)
