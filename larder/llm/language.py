"""Scoring texts with an interpolated bigram model (deleted interpolation).

The probability of a word mixes three estimates: how often it follows the
word before it, how often it occurs at all, and one over the vocabulary. The
weights depend on how often the word before was seen: contexts fall into
buckets by powers of two of their count, and those never seen form a bucket of
their own. Weights are learned by expectation-maximisation: each half of the
training texts is predicted from the counts of the other half.

Every word is a context, however rare, and no table of words or pairs has to
fit into one place. Texts are packed into lots. A lot counts its own words and
pairs and sends each of them once, with its counts, to the group that its hash
falls into. Groups add the counts up and return the totals to the lots, which
then hold all that their texts' scores need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.words import parts_for, stored, tidy, to_bytes, valid_text

_TOGETHER = 12 << 20      # bytes of text whose tokens are packed together
_GROUP_BYTES = 10 << 20   # bytes of text behind one group
_END = xxhash.xxh64_intdigest(b"\n")  # no word contains a line break
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(1)      # lowest bit of a key: set for pairs, clear for words
# Log ratios to the uniform estimate are rounded to quarters of a power of two.
_STEPS, _CELLS = 4, 256


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value, byte by byte of their numbers, as high bytes are mostly alike."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes() for a in arrays]
    raw = b"".join([np.array([len(a) for a in arrays], np.int64).tobytes(), *planes])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(value: bytes, *kinds: type) -> list[np.ndarray]:
    raw = pa.decompress(value[8:], decompressed_size=int.from_bytes(value[:8], "little"), codec="zstd", asbytes=True)
    sizes, at, out = np.frombuffer(raw, np.int64, len(kinds)), 8 * len(kinds), []
    for n, kind in zip(sizes.tolist(), kinds):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += n * width
    return out


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(id, half, bytes) in lots; half is 0 or 1 in training, 2 if held out."""
    lot, filled = [], 0
    for batch in batches:
        for id_, half, text in zip(*batch.columns):
            raw = to_bytes(text.as_py())
            lot.append((id_.as_py(), half.as_py(), raw))
            filled += len(raw) + 100
            if filled >= _TOGETHER:
                yield lot
                lot, filled = [], 0
    if lot:
        yield lot


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the number of every token's word, and tokens per text.

    Every text closes with an end. Frequent words have low numbers.
    """
    number: dict[bytes, int] = {}
    parts = []
    for raw in texts:
        words = raw.lower().split()
        parts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
    end = np.array([len(number)], np.int32)
    word = np.concatenate([x for p in parts for x in (p, end)])
    hashes = np.array([*map(xxhash.xxh64_intdigest, number), _END], np.uint64)
    order = np.argsort(-np.bincount(word, minlength=len(hashes)), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return hashes[order], rank[word], np.array([len(p) + 1 for p in parts], np.int32)


def _pack_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lot = TaskContext.get().partitionId() << 32
    for rows in _texts(batches):
        ids, halves, texts = zip(*rows)
        hashes, word, lengths = _tokens(texts)
        packed = _pack(word, lengths, np.array(halves, np.int8))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lot]), pa.array([ids], pa.list_(pa.int64())), pa.array([_pack(hashes)], pa.binary()),
             pa.array([packed], pa.binary())], ["lot", "ids", "hashes", "tokens"])
        lot += 1


class _Lot:
    """Tokens of some texts and the distinct pairs of neighbours among them.

    The word before a text's first is the end of another text.
    """

    def __init__(self, word: np.ndarray, lengths: np.ndarray, halves: np.ndarray):
        self.word, self.lengths, self.halves = word, lengths, halves
        self.n_words = int(word.max()) + 1
        pairs, self.pair = np.unique(np.roll(word, 1).astype(np.int64) * self.n_words + word, return_inverse=True)
        self.before, self.after = np.divmod(pairs, self.n_words)

    def pair_counts(self) -> np.ndarray:
        """How often each pair occurs in either half."""
        half = np.repeat(self.halves, self.lengths)
        return np.stack([np.bincount(self.pair[half == h], minlength=len(self.before)) for h in (0, 1)], axis=1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of all words, then of all pairs, that are the same in every lot."""
        return np.concatenate([hashes & ~_PAIR, (hashes[self.before] * _MIX + hashes[self.after]) | _PAIR])

    def by_group(self, hashes: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(group, sorted keys, counts by half); each word and pair is in one group, once."""
        pairs = self.pair_counts()
        words = np.stack([np.bincount(self.after, pairs[:, h], self.n_words) for h in (0, 1)], axis=1).astype(np.int64)
        keys = self.keys(hashes)
        order = np.argsort(keys)
        keys, counts = keys[order], np.concatenate([words, pairs])[order]
        group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        for first, last in zip(cuts, [*cuts[1:], len(keys)]):
            yield int(group[first]), keys[first:last], counts[first:last]


def _send(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, hashes, tokens in zip(*batch.columns):
                lot = _Lot(*_unpack(tokens.as_py(), np.int32, np.int32, np.int8))
                rows = [(g, _pack(np.diff(keys, prepend=np.uint64(0)), *counts.T.astype(np.int32, order="C")))
                        for g, keys, counts in lot.by_group(*_unpack(hashes.as_py(), np.uint64), groups)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in rows], pa.int64()), pa.array([number.as_py()] * len(rows), pa.int64()),
                     pa.array([p for _, p in rows], pa.binary())], ["group", "lot", "packed"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return to every lot the totals of the keys it sent, in their order.

    Words of training texts are counted once, with the first lot of the group.
    """
    for batch in batches:
        for group, sent in zip(*batch.columns):
            sent = sent.as_py()
            lots = [_unpack(x["packed"], np.uint64, np.int32, np.int32) for x in sent]
            keys, number = np.unique(np.concatenate([np.cumsum(x[0]) for x in lots]), return_inverse=True)
            totals = [np.bincount(number, np.concatenate([x[1 + h] for x in lots]), len(keys)).astype(np.int64) for h in (0, 1)]
            known = int(((keys & _PAIR == 0) & (totals[0] + totals[1] > 0)).sum())
            cuts = np.cumsum([len(x[0]) for x in lots])[:-1]
            packed = [_pack(*[t[mine] for t in totals]) for mine in np.split(number, cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x["lot"] for x in sent], pa.int64()), pa.array([group.as_py()] * len(sent), pa.int64()),
                 pa.array([known] + [0] * (len(sent) - 1), pa.int64()), pa.array(packed, pa.binary())],
                ["lot", "group", "known", "packed"])


def _take_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the totals that came back from the groups in the order of the lot's words and pairs."""
    for batch in batches:
        for ids, hashes, tokens, known, answers in zip(*batch.columns):
            lot = _Lot(*_unpack(tokens.as_py(), np.int32, np.int32, np.int8))
            order = np.argsort(lot.keys(*_unpack(hashes.as_py(), np.uint64)))
            parts = [_unpack(x["packed"], np.int64, np.int64) for x in sorted(answers.as_py(), key=lambda x: x["group"])]
            totals = np.empty((2, len(order)), np.int64)
            totals[:, order] = np.concatenate(parts, axis=1)
            trained = [int(lot.lengths[lot.halves == h].sum()) for h in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.as_py()], pa.list_(pa.int64())), pa.array([known.as_py()], pa.int64()),
                 *[pa.array([n], pa.int64()) for n in trained], pa.array([tokens.as_py()], pa.binary()),
                 pa.array([_pack(*totals)], pa.binary())], ["ids", "known", "n0", "n1", "tokens", "totals"])


@dataclass
class _Model:
    """What every task knows: training tokens by half, distinct training words, and weights."""

    totals: np.ndarray
    vocabulary: int
    weights: np.ndarray | None = None


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, _Lot, np.ndarray, np.ndarray]]:
    """Ids, lot, and the totals by half of its words and of its pairs."""
    for batch in batches:
        for ids, tokens, totals in zip(*batch.columns):
            lot = _Lot(*_unpack(tokens.as_py(), np.int32, np.int32, np.int8))
            both = np.stack(_unpack(totals.as_py(), np.int64, np.int64), axis=1)
            yield ids.as_py(), lot, both[:lot.n_words], both[lot.n_words:]


def _estimates(model: _Model, lot: _Lot, words: np.ndarray, pairs: np.ndarray,
               use: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket, and word and pair estimates as multiples of the uniform one, from the halves in ``use``."""
    count = words[:, use].sum(axis=1)
    context = count[lot.before]
    word = count[lot.after] / max(1, model.totals[use].sum())
    pair = pairs[:, use].sum(axis=1) / np.maximum(1, context)
    # 0 for a context never seen, then one bucket for 1, 2-3, 4-7 ... occurrences.
    bucket = np.frexp(context.astype(np.float64))[1]
    return bucket, word * (model.vocabulary + 1), pair * (model.vocabulary + 1)


def _cell(ratio: np.ndarray) -> np.ndarray:
    """0 for zero, else a rounded logarithm."""
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.clip(np.round(np.log2(ratio) * _STEPS) + _CELLS // 4, 1, _CELLS - 1), 0).astype(np.int64)


def _held_out_counts(model: _Model):
    """Count how often each pair of estimates from one half met a token of the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lot, words, pairs in _counted(batches):
            met = lot.pair_counts()
            for half in (0, 1):
                bucket, word, pair = _estimates(model, lot, words, pairs, [1 - half])
                cells, number = np.unique((bucket * _CELLS + _cell(word)) * _CELLS + _cell(pair), return_inverse=True)
                n = np.bincount(number, met[:, half], len(cells)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cells[n > 0]), pa.array(n[n > 0])], ["cell", "n"])

    return run


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights (uniform, word, pair) per context bucket, by expectation-maximisation."""
    def ratio(cell: np.ndarray) -> np.ndarray:
        return np.where(cell > 0, 2.0 ** ((cell - _CELLS // 4) / _STEPS), 0.0)

    bucket = cells // _CELLS**2
    estimates = np.stack([np.ones(len(cells)), ratio(cells // _CELLS % _CELLS), ratio(cells % _CELLS)], axis=1)
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        part = estimates * weights[bucket]
        part *= (counts / part.sum(axis=1))[:, None]
        # One more token of each kind keeps every weight above zero.
        sums = np.stack([np.bincount(bucket, part[:, i], 64) for i in range(3)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights

def _scores(model: _Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = model.totals.sum()
        for ids, lot, words, pairs in _counted(batches):
            bucket, word, pair = _estimates(model, lot, words, pairs, [0, 1])
            w = model.weights[bucket]
            score = np.log10((w[:, 0] + w[:, 1] * word + w[:, 2] * pair) / (model.vocabulary + 1))
            count = words.sum(axis=1)
            base = np.log10((count + 0.5) / (total + 0.5 * (model.vocabulary + 1)))
            first = np.cumsum(lot.lengths) - lot.lengths
            sums = [np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64)[lot.word], base[lot.word], score[lot.pair])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lot.halves == 2), pa.array(lot.lengths.astype(np.int64)),
                 *map(pa.array, sums)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts not held out.

    Tokens are words with A-Z lower-cased, then one end. Returns id, held_out,
    n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (words alone, each count raised by a half) and score. A null or
    empty text is an end alone. Rows that share an id are scored each by
    itself. Without training texts every word is equally unlikely. Training
    texts are scored under a model that has seen them.
    """
    half = F.when(held_out, 2).otherwise(F.pmod(F.xxhash64(F.col(id_col), F.lit(9)), F.lit(2))).cast("tinyint")
    slim = docs.select(F.col(id_col).alias("id"), half.alias("half"), valid_text(F.col(text_col)).alias("text"))
    total_bytes = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = _with_totals(slim, parts_for(total_bytes, _GROUP_BYTES))
    n0, n1, vocabulary = lots.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n0", "n1", "known")]).first()
    model = _Model(np.array([n0, n1]), vocabulary)
    counted = lots.select("ids", "tokens", "totals")
    met = (counted.mapInArrow(tidy(_held_out_counts(model)), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
                  .toPandas())  # bounded by the number of cells
    model.weights = learn_weights(met["cell"].to_numpy(np.int64), met["n"].to_numpy(np.float64))
    scores = counted.mapInArrow(tidy(_scores(model)), "id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                "base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(n0 + n1).cast("bigint").alias("train_tokens"), "base_score", "score")


def _with_totals(slim: DataFrame, groups: int) -> DataFrame:
    """All texts in lots, with the corpus totals of each lot's words and pairs."""
    lots = stored(slim.mapInArrow(tidy(_pack_lots), "lot bigint, ids array<bigint>, hashes binary, tokens binary"), "lots")
    sent = lots.select("lot", "hashes", "tokens").mapInArrow(tidy(_send(groups)), "group bigint, lot bigint, packed binary")
    totals = (sent.groupBy("group").agg(F.collect_list(F.struct("lot", "packed")).alias("sent"))
                  .mapInArrow(tidy(_add_up), "lot bigint, group bigint, known bigint, packed binary")
                  .groupBy("lot").agg(F.sum("known").alias("known"), F.collect_list(F.struct("group", "packed")).alias("answers")))
    return stored(lots.join(totals, "lot").select("ids", "hashes", "tokens", "known", "answers")
                      .mapInArrow(tidy(_take_in), "ids array<bigint>, known bigint, n0 bigint, n1 bigint, tokens binary, totals binary"),
                  "counted")
