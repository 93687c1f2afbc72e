"""Removing passages that an earlier document already holds.

A byte goes if some ``length``-byte string that covers it also starts in a
document with a smaller id. All such strings are suffixes of the corpus cut
at ``length`` bytes, so sorting the suffixes brings equal ones together.

To sort in parallel, each string is sent where its rarest-looking short
substring says (its key: the smallest hash among its substrings of ``_KEY``
bytes). Equal strings have equal keys and meet in one group. Neighbouring
strings mostly share their key and travel as one fragment of text. Substrings
that are common in the corpus are a last choice for a key, and strings that
hold nothing else are spread by their own hash, so a passage that many
documents share does not gather its surroundings in one group.

Within a group, a hash-compared suffix sort finds the equal strings, and
equal hashes count only after their bytes have been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.suffixsort import SubstringHash, same_bytes, sort_suffixes
from larder.llm.words import parts_for, tidy, tidy_group, to_bytes, valid_text

_KEY = 12
_BLOCK = 1 << 19           # bytes hashed at a time
_SENT_TOGETHER = 8 << 20   # bytes of text whose fragments are packed together
_GROUP_BYTES = 8 << 20     # bytes of text behind one group
_SUBGROUPS = 32            # parts of a group that are searched one after another
_SAMPLE_PARTS = 4          # tasks that share the hashes of the sample
_LEVEL = 6                 # of compression
_COMMON = np.uint64(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A span is one number, start * _REACH + stop: many millions of them are shuffled.
_REACH = 1 << 31
_SPAN = "id bigint, mark bigint, span bigint"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return (h ^ (h >> np.uint64(32))) >> np.uint64(1)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each stretch, one after another."""
    shift = np.cumsum(sizes) - sizes
    return np.repeat(starts - shift, sizes) + np.arange(int(sizes.sum()))


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _fragments(data: np.ndarray, valid: np.ndarray, length: int, common: np.ndarray) -> tuple:
    """(start, number of strings, key, hash) of the fragments of one block.

    ``valid`` marks where a string may start. A fragment is a stretch of
    neighbouring strings with one key.
    """
    hashes = SubstringHash(data)
    keys = _mixed(hashes.of_all(_KEY))
    if len(common):
        near = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        keys = np.where(common[near] == keys, keys | _COMMON, keys)
    keys = _smallest_in_window(keys, length - _KEY + 1)
    alone = keys >= _COMMON
    edge = np.ones(len(keys) + 1, bool)
    edge[1:-1] = (keys[1:] != keys[:-1]) | alone[1:] | (valid[1:] != valid[:-1])
    cuts = np.flatnonzero(edge)
    starts, counts = cuts[:-1], np.diff(cuts)
    kept = valid[starts]
    starts, counts = starts[kept], counts[kept]
    whole = hashes.of(starts, counts + (length - 1))
    return starts, counts, np.where(alone[starts], _mixed(whole), keys[starts]), whole


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(id, mark, offset, bytes): texts cut into stretches that overlap by a string."""
    for batch in batches:
        for key, mark, text in zip(*batch.columns):
            raw = to_bytes(text.as_py())
            if key.is_valid:
                for at in range(0, len(raw) - length + 1, _BLOCK):
                    yield key.as_py(), mark.as_py(), at, raw[at:at + _BLOCK + length - 1]


def _blocks(segments: Iterator, size: int) -> Iterator[list]:
    block, filled = [], 0
    for s in segments:
        block.append(s)
        filled += len(s[3])
        if filled >= size:
            yield block
            block, filled = [], 0
    if block:
        yield block


def _pack(subgroups, ids, marks, starts, sizes, text: np.ndarray) -> bytes:
    """One compressed value for many fragments, ordered by subgroup.

    A negative size stands for a fragment without text.
    """
    parts = [np.bincount(subgroups, minlength=_SUBGROUPS), np.diff(ids, prepend=0), marks, starts.astype(np.int32),
             sizes.astype(np.int32), text]
    raw = b"".join([p.tobytes() for p in parts])
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", _LEVEL).compress(raw, asbytes=True)


def _unpack(value: bytes) -> list[tuple]:
    """(ids, marks, starts, sizes, text) of every subgroup."""
    raw = pa.decompress(value[8:], decompressed_size=int.from_bytes(value[:8], "little"), codec="zstd", asbytes=True)
    counts = np.frombuffer(raw, np.int64, _SUBGROUPS)
    n, at = int(counts.sum()), 8 * _SUBGROUPS
    ids, marks = np.frombuffer(raw, np.int64, 2 * n, at).reshape(2, n)
    starts, sizes = np.frombuffer(raw, np.int32, 2 * n, at + 16 * n).reshape(2, n).astype(np.int64)
    text = np.frombuffer(raw, np.uint8, offset=at + 24 * n)
    cuts = np.cumsum(counts)[:-1]
    text_cuts = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))])[cuts]
    return list(zip(*(np.split(x, cuts) for x in (np.cumsum(ids), marks, starts, sizes)), np.split(text, text_cuts)))


def _earliest(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each row the place of the row with the smallest id in its group."""
    order = np.lexsort((ids, groups))
    placed = groups[order]
    heads = np.flatnonzero(np.concatenate([np.ones(min(1, len(ids)), bool), placed[1:] != placed[:-1]]))
    first = np.empty(len(ids), np.int64)
    first[order] = np.repeat(order[heads], np.diff(np.append(heads, len(ids))))
    return first


def _known_copies(data, ids, starts, sizes, whole) -> np.ndarray:
    """Which fragments also occur, byte for byte, in a document with a smaller id."""
    first = _earliest(ids, whole ^ (sizes.astype(np.uint64) * _MIX))
    later = np.flatnonzero((ids[first] < ids) & (sizes[first] == sizes))
    found = np.zeros(len(ids), bool)
    found[later] = same_bytes(data, starts[later], starts[first[later]], sizes[later])
    return found


def _send(length: int, groups: int, common: np.ndarray):
    """Cut documents into fragments and pack those of each group together."""
    def flush(parts: list) -> Iterator[pa.RecordBatch]:
        data = np.concatenate([p[0] for p in parts])
        ids, marks, starts, offsets, sizes, keys, whole = (np.concatenate([p[i] for p in parts]) for i in range(1, 8))
        text_sizes = np.where(_known_copies(data, ids, starts, sizes, whole), -sizes, sizes)
        group = (keys % np.uint64(groups)).astype(np.int64)
        subgroup = (keys // np.uint64(groups) % np.uint64(_SUBGROUPS)).astype(np.int64)
        order = np.lexsort((ids, subgroup, group))
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        rows = []
        for mine in np.split(order, cuts[1:]):
            sent = mine[text_sizes[mine] > 0]
            rows.append((group[mine[0]], _pack(subgroup[mine], ids[mine], marks[mine], offsets[mine], text_sizes[mine],
                                               data[_ragged(starts[sent], sizes[sent])])))
        yield pa.RecordBatch.from_arrays([pa.array([int(r[0]) for r in rows], pa.int64()),
                                          pa.array([r[1] for r in rows], pa.binary())], ["group", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, filled = [], 0
        for block in _blocks(_segments(batches, length), _BLOCK):
            data = np.frombuffer(b"".join(s[3] for s in block), np.uint8)
            lengths = np.array([len(s[3]) for s in block])
            begins = np.cumsum(lengths) - lengths
            valid = np.ones(len(data) - length + 1, bool)
            valid[_ragged(begins[1:] - length + 1, np.full(len(block) - 1, length - 1))] = False
            starts, counts, keys, whole = _fragments(data, valid, length, common)
            of = np.searchsorted(begins, starts, "right") - 1
            ids, marks, at = (np.array([s[i] for s in block], np.int64)[of] for i in range(3))
            parts.append((data, ids, marks, starts + filled, starts - begins[of] + at, counts + length - 1, keys, whole))
            filled += len(data)
            if filled >= _SENT_TOGETHER:
                yield from flush(parts)
                parts, filled = [], 0
        if parts:
            yield from flush(parts)

    return run


def _repeats(length: int):
    """Find, among the fragments of a group, the strings that an earlier document holds."""
    def search(table: pa.Table) -> pa.Table:
        packed = [_unpack(v.as_py()) for v in table.column("packed")]
        found = [_search(list(parts), length) for parts in zip(*packed)]
        ids, marks, starts, stops = (np.concatenate([f[i] for f in found]) for i in range(4))
        return pa.table({"id": ids, "mark": marks, "span": starts * _REACH + stops})

    return search


def _search(packed: list[tuple], length: int) -> list[np.ndarray]:
    """Ids, marks, starts and stops of the spans to remove from some fragments."""
    ids, marks, offsets, sizes = (np.concatenate([p[i] for p in packed]) for i in range(4))
    data = np.concatenate([p[4] for p in packed])
    sent = sizes > 0
    spans = [(ids[~sent], marks[~sent], offsets[~sent], offsets[~sent] - sizes[~sent])]
    ids, marks, offsets, sizes = ids[sent], marks[sent], offsets[sent], sizes[sent]
    starts = np.cumsum(sizes) - sizes
    hashes = SubstringHash(data)
    copied = _known_copies(data, ids, starts, sizes, hashes.of(starts, sizes))
    spans.append((ids[copied], marks[copied], offsets[copied], offsets[copied] + sizes[copied]))
    ids, marks, offsets, sizes, starts = (x[~copied] for x in (ids, marks, offsets, sizes, starts))
    counts = sizes - (length - 1)
    suffixes = _ragged(starts, counts)
    owner = np.repeat(np.arange(len(ids)), counts)
    gone = _held_earlier(hashes, suffixes, ids[owner], length)
    # Neighbouring strings that go, within one fragment, make one span.
    run = np.where(gone, owner, -1)
    run_start = np.flatnonzero(gone & (np.diff(run, prepend=-1) != 0))
    run_stop = np.flatnonzero(gone & (np.diff(run, append=-1) != 0))
    of = owner[run_start]
    begin = offsets[of] + suffixes[run_start] - starts[of]
    spans.append((ids[of], marks[of], begin, begin + run_stop - run_start + length))
    return [np.concatenate([s[i] for s in spans]) for i in range(4)]


def _held_earlier(hashes: SubstringHash, suffixes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, whether one with a smaller id agrees in ``length`` bytes.

    Suffixes whose hash is unique agree with none and are not sorted.
    """
    gone = np.zeros(len(suffixes), bool)
    own = hashes.of(suffixes, length)
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return gone
    at = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
    chosen = np.flatnonzero(twice[at] == own)
    order, same = sort_suffixes(hashes, suffixes[chosen], length)
    placed = suffixes[chosen[order]]
    again = np.flatnonzero(same)
    if not same_bytes(hashes.data, placed[again], placed[again - 1], np.full(len(again), length)).all():
        return _held_earlier(SubstringHash(hashes.data, int(own[0]) & 0xFFFF | 1 << 16), suffixes, ids, length)
    classes = np.cumsum(~same)
    placed_ids = ids[chosen[order]]
    smallest = np.minimum.reduceat(placed_ids, np.flatnonzero(~same))
    gone[chosen[order]] = smallest[classes - 1] < placed_ids
    return gone


def _frequent(values: np.ndarray, often: int) -> np.ndarray:
    """Distinct values found ``often`` times or more; sorts in place, as ``np.unique`` would copy several times."""
    values.sort()
    last = max(0, len(values) - often + 1)
    return np.unique(values[:last][values[:last] == values[often - 1:]])


def _common_keys(docs: DataFrame, total: int, sample_bytes: int, often: int) -> np.ndarray:
    """Hashes of short substrings found ``often`` times or more in a bounded sample of texts.

    They only steer where strings are compared; results do not depend on them.
    """
    share = max(1, total // sample_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = bytearray()
        # The second column, passed on as the mark, names the part of all hashes that a copy of the text stands for.
        for block in _blocks(_segments(batches, _KEY), _BLOCK):
            for part, texts in groupby(sorted(block, key=itemgetter(1)), itemgetter(1)):
                hashes = _mixed(SubstringHash(np.frombuffer(b"".join(s[3] for s in texts), np.uint8)).of_all(_KEY))
                found += hashes[hashes % np.uint64(_SAMPLE_PARTS) == np.uint64(part)].data
        hashes = np.frombuffer(found, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(_frequent(hashes, often).view(np.int64))], ["key"])

    sample = docs.filter(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(share)) == 0)
    parts = F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(_SAMPLE_PARTS)])).alias("part")
    sample = sample.select("id", parts, "text").repartition(_SAMPLE_PARTS, "part")
    keys = sample.mapInArrow(tidy(run), "key bigint").toPandas()["key"].to_numpy(np.int64)
    return np.sort(keys.view(np.uint64))


def removed_spans(docs: DataFrame, length: int = 50, sample_bytes: int = 8 << 20, often: int = 12) -> DataFrame:
    """Spans of UTF-8 bytes to remove, as (id, mark, span); they may overlap.

    ``docs`` has the columns id (bigint), mark (bigint) and text. ``mark`` is
    passed on to tell rows apart that share an id.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = _common_keys(docs, total, sample_bytes, often)
    sent = docs.mapInArrow(tidy(_send(length, parts_for(total, _GROUP_BYTES), common)), "group bigint, packed binary")
    return sent.groupBy("group").applyInArrow(tidy_group(_repeats(length)), _SPAN)


def _joined_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch."""
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    gap = np.flatnonzero(starts[1:] > stops[:-1])
    return starts[np.concatenate([[0], gap + 1])], stops[np.append(gap, len(stops) - 1)]


def _pressed(texts: pa.Array) -> pa.Array:
    """Texts as compressed bytes behind their length: the join with the spans shuffles every text."""
    press = pa.Codec("zstd", 1).compress
    raws = (raw.as_py() for raw in texts.cast(pa.binary()))
    return pa.array([None if raw is None else len(raw).to_bytes(8, "little") + press(raw, asbytes=True) for raw in raws],
                    pa.binary())


def _unpressed(value: bytes | None) -> bytes:
    if value is None:
        return b""
    return pa.decompress(value[8:], decompressed_size=int.from_bytes(value[:8], "little"), codec="zstd", asbytes=True)


def _cut(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, bytes, int]]:
    """(text, what stays of it, number of removed runs) for every compressed text, as bytes."""
    for text, found in zip(texts, spans):
        raw = _unpressed(text.as_py())
        if not found.is_valid or not len(found.values):
            yield raw, raw, 0
            continue
        starts, stops = _joined_spans(*np.divmod(found.values.to_numpy(), _REACH))
        edges = zip([0, *stops.tolist()], [*starts.tolist(), len(raw)])
        yield raw, b"".join([raw[a:b] for a, b in edges]), len(starts)


def _summary(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [(len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest()) for raw, kept, n in _cut(texts, spans)]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names)


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = [rest.decode("utf-8", "ignore") if text.is_valid else None
            for text, (_, rest, _) in zip(texts, _cut(texts, spans))]
    return pa.array(kept, pa.string())


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every row of ``docs``: its compressed text, its other columns (doc) and its removed spans, null where nothing goes."""
    key = F.col(id_col).cast("bigint")
    ids = docs.select(key.alias("id")).groupBy("id").count()
    unique = ids.filter("id is not null and count > 1").isEmpty()
    mark = F.lit(0).cast("bigint") if unique else F.xxhash64(F.col(text_col))
    same_row = ["id"] if unique else ["id", "mark"]
    slim = docs.select(key.alias("id"), mark.alias("mark"), valid_text(F.col(text_col)).alias("text"))
    spans = removed_spans(slim, length).groupBy(*same_row).agg(F.collect_list("span").alias("spans"))
    text = F.arrow_udf(_pressed, "binary")(valid_text(F.col(text_col)))
    whole = docs.select(key.alias("id"), mark.alias("mark"), text.alias("text"), F.struct("*").dropFields(text_col).alias("doc"))
    return whole.join(spans, same_row, "left").select("text", "doc", "spans")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """What removing repeated passages does to every row of ``docs``.

    Returns id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes. Strings are judged on the input, never
    across documents, and a string repeated within one document only stays.
    Null texts count as empty. Rows that share an id never remove from each
    other; rows with a null id lose nothing and remove nothing.
    """
    judged = _with_spans(docs.select(id_col, text_col), id_col, text_col, length)
    summary = F.arrow_udf(_summary, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return (judged.select(F.col("doc")[id_col].alias("id"), summary("text", "spans").alias("summary"))
                  .select(F.col("id").alias(id_col), "summary.*"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50) -> DataFrame:
    """The rows of ``docs`` without passages that an earlier document holds.

    Characters that lose some of their bytes go too. Texts that lose nothing
    stay as they are, null included; those that lose everything become empty.
    """
    judged = _with_spans(docs, id_col, text_col, length)
    kept_text = F.arrow_udf(_kept_text, "string")
    kept = kept_text("text", "spans")
    return judged.select(*[(kept if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
