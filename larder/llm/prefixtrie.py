"""The trie of all conversation openings, built from sorted shards.

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns and cut into shards, so that the members of a node lie side by
side. A node whose members all lie in one shard is finished there. The others
are the skeleton: the prefixes shared by the two conversations at a cut, that
is, the trie of the paths that split the range. Each shard gives partial sums
for the skeleton nodes it meets, and a reduction adds them up.

The skeleton reaches the shards in its shortest form, two numbers a shard: how
many turns its first conversation shares with the one before it, and with its
own last. The shard where a skeleton node starts and its depth name the node.

Every figure is a plain sum over shards. A node that spans shards counts as a
child, and takes back one copy of its text, where it starts; it counts as a
leaf where it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.words import parts_for, stored
from larder.session import shared_dir

# A turn is compared by this many bytes of a SHA-256 digest of role and text.
_STEP = 16
_TURNS_PER_SHARD = 400_000
_MOST_BROADCAST_NODES = 500_000
_ROWS_OUT = 50_000
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_ROWS = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
               "ends_sha256 string, parent_conv_id long, start int, parent_start int, shard int, ends string")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conversations`` has a whole-number id and an array of turns, each with
    ``role`` and ``text``, in order. Returns per node conv_id, its smallest
    member; depth, its number of turns; parent_conv_id (null for the root);
    n_convs, the conversations that start with it; n_children; n_leaves, the
    childless nodes below it, itself included; saved_tokens, the bytes of text
    that storing each node of its subtree once saves; ends_sha256, a digest of
    the ids, in order and joined by commas, of conversations that end here.

    A null array, like an empty one, is a conversation without turns, which
    belongs to the root alone. Null turns, roles and texts count as empty. An
    id given twice counts twice, a row without an id not at all, and without
    conversations there are no nodes. One conversation has to fit into a task.
    """
    ordered, shared = _sorted_shards(_paths(conversations, id_col, turns_col))
    nodes = stored(ordered.mapInArrow(_walker(shared), _SHARD_ROWS), "trie")
    names = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.filter("start is null")
    spanning = _joined_skeleton(nodes)
    above = spanning.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("above"))
    # At most this many nodes lie on both sides of a cut.
    if sum(turns + 1 for _, turns, _ in shared) <= _MOST_BROADCAST_NODES:
        above = F.broadcast(above)
    below = whole.filter("parent_start is not null").select("parent_start", "depth", "conv_id", *_SUMS, "ends_sha256")
    hanging = below.unionByName(spanning.drop("start")).join(above, ["parent_start", "depth"], "left")
    return (whole.filter("parent_start is null").select(*names)
                 .unionByName(hanging.withColumnRenamed("above", "parent_conv_id").select(*names)))


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Per conversation its id, the joined digests of its turns, and their sizes in bytes."""
    def said(turn, name):
        return F.coalesce(turn[name].cast("string"), F.lit(""))

    def digest(turn):
        role = said(turn, "role")
        return F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, said(turn, "text")), 256),
                           1, 2 * _STEP)

    turns = F.coalesce(F.col(turns_col), F.array())
    return (conversations.filter(F.col(id_col).isNotNull())
                         .select(F.col(id_col).cast("long").alias("id"),
                                 F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
                                 F.transform(turns, lambda t: F.octet_length(said(t, "text"))).alias("sizes")))


def _sorted_shards(paths: DataFrame) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Conversations sorted across shards, and the skeleton.

    The skeleton lists (shard, number of turns that its first conversation
    shares with the last one before the shard, and with the last one in it)
    for shards with rows. The first shard shares -1 turns with those before,
    as not even the root reaches it from there.
    """
    shared_dir(paths.sparkSession)
    paths = stored(paths, "paths")
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    # The id is part of the order: copies of one conversation may fill many shards.
    ordered = (paths.repartitionByRange(parts_for(turns, _TURNS_PER_SHARD), "path", "id")
                    .sortWithinPartitions("path", "id").checkpoint())
    ordered = ordered.select(F.spark_partition_id().alias("shard"), "id", "path", "sizes")

    @F.pandas_udf("int")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None else _shared_turns(x, y) for x, y in zip(a, b)], dtype="int32")

    edges = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))
    cuts = edges.select("shard", "first", "last", before.alias("before")).select(
        "shard", common("before", "first").alias("at"), common("first", "last").alias("through"))
    return ordered, sorted(map(tuple, cuts.collect()))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _STEP
    differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differs.argmax()) // _STEP


def _walker(shared: list[tuple[int, int, int]]):
    """The task that turns one sorted shard into node rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            for shard, id_, path, sizes in zip(*[c.to_pylist() for c in batch.columns]):
                walk = walk or _Shard(shard, shared)
                walk.add(id_, path, sizes)
        if walk:
            rows = walk.finish()
            types = [pa.int64()] * 6 + [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
            names = [part.split()[0] for part in _SHARD_ROWS.split(", ")]
            for i in range(0, len(rows), _ROWS_OUT):
                columns = zip(*rows[i:i + _ROWS_OUT])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


class _Node:
    __slots__ = ("above", "depth", "size", "start", "low", "convs", "children", "leaves", "saved", "inner", "ends")

    def __init__(self, above: _Node | None, depth: int, size: int, start: int | None):
        self.above, self.depth, self.size, self.start = above, depth, size, start
        self.low, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.inner, self.ends = False, []


class _Shard:
    """Nodes of one shard, met in order; ``open`` is the path of the latest conversation."""

    def __init__(self, shard: int, shared: list[tuple[int, int, int]]):
        self.shard = shard
        # Where each skeleton node that reaches this shard from before starts, by depth.
        self.starts: list[int] = []
        earlier = None
        for at, turns, through in shared:
            self.starts += [earlier] * (turns + 1 - len(self.starts))
            del self.starts[turns + 1:]
            if at == shard:
                break
            del self.starts[through + 1:]
            earlier = at
        self.onward = next((turns for at, turns, _ in shared if at > shard), -1)
        self.open: list[_Node] = []
        self.done: list[_Node] = []
        self.path = b""

    def add(self, id_: int, path: bytes, sizes: list[int]) -> None:
        if not self.open:
            came = len(self.starts)
            for depth in range(len(sizes) + 1):
                self._enter(depth, sizes, self.starts[depth] if depth < came else None)
        elif path != self.path:
            keep = _shared_turns(self.path, path) + 1
            while len(self.open) > keep:
                self._leave(ends_here=True)
            for depth in range(keep, len(sizes) + 1):
                self._enter(depth, sizes, None)
        self.path = path
        node = self.open[-1]
        node.ends.append(id_)
        node.convs += 1

    def _enter(self, depth: int, sizes: list[int], start: int | None) -> None:
        above = self.open[-1] if depth else None
        if above:
            above.inner = True
            above.children += start is None
        self.open.append(_Node(above, depth, sizes[depth - 1] if depth else 0, start))

    def _leave(self, ends_here: bool) -> None:
        node = self.open.pop()
        started_here = node.start is None
        if not ends_here and started_here:
            node.start = self.shard
        if ends_here and not node.inner:
            node.leaves += 1
        node.saved += (node.convs - started_here) * node.size
        if node.ends and (node.low is None or node.ends[0] < node.low):
            node.low = node.ends[0]
        above = node.above
        if above:
            above.low = node.low if above.low is None else min(above.low, node.low)
            above.convs += node.convs
            above.leaves += node.leaves
            above.saved += node.saved
        self.done.append(node)

    def finish(self) -> list[tuple]:
        while self.open:
            self._leave(ends_here=len(self.open) - 1 > self.onward)
        rows = []
        for node in self.done:
            ends, above = ",".join(map(str, node.ends)), node.above
            spans = node.start is not None
            known = above is not None and above.start is None
            rows.append((node.depth, node.low, node.convs, node.children, node.leaves, node.saved,
                         None if spans else _sha256(ends), above.low if known else None, node.start,
                         above.start if above else None, self.shard, ends if spans and ends else None))
        return rows


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _joined_skeleton(nodes: DataFrame) -> DataFrame:
    """Skeleton nodes with the partial sums of all shards added up."""
    parts = nodes.filter("start is not null")
    sums = parts.groupBy("start", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_start").alias("parent_start"),
        *[F.sum(c).alias(c) for c in _SUMS])
    # The ids of one node come as one text a shard and pass through a task in order.
    lists = (parts.filter("ends is not null").select("start", "depth", "shard", "ends")
                  .repartition("start", "depth").sortWithinPartitions("start", "depth", "shard"))
    digests = lists.mapInArrow(_digest_lists, "start int, depth long, ends_sha256 string")
    return (sums.join(digests, ["start", "depth"], "left")
                .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_sha256("")))))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, at, digest = [], None, None
    for batch in batches:
        for start, depth, ends in zip(batch["start"].to_pylist(), batch["depth"].to_pylist(), batch["ends"]):
            if at == (start, depth):
                digest.update(b",")
            else:
                if at:
                    found.append((*at, digest.hexdigest()))
                at, digest = (start, depth), hashlib.sha256()
            digest.update(ends.as_py().encode())
    if at:
        found.append((*at, digest.hexdigest()))
        types = (pa.int32(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                         ["start", "depth", "ends_sha256"])
