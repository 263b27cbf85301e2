"""Trees of shared conversation beginnings, with what each shared turn saves.

Conversations are sorted by their turns and cut into shards of neighbours, so
conversations with equal beginnings meet in one shard, and a very common
beginning is spread over several.  Each shard packs its conversations into a
double-array trie: turns get dense numbers, ``base[node] + turn`` is the place of
the node that follows, and ``check`` there names the node it follows.  Walking
all conversations through the arrays gives the figures of every node.

Only nodes on a shard's first or last conversation can occur in other shards
too.  Their figures are merged afterwards: all are sums over shards, less what
two neighbouring shards both counted, which follows from how many turns the last
conversation of one shares with the first of the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import stored

_TURN = 16  # bytes that stand for a turn: 12 of a digest, then its text's length
_SHARD_BYTES = 4 << 20  # turns of a shard, _TURN bytes each
_SHARD_ROWS = 1 << 17  # conversations
_IDS_PER_ROW = 1 << 12  # conversation ids in one row of a list that goes on in other shards
_TRIED_PLACES = 256  # free places tried for a node's children before the arrays grow
NO_ENDS = hashlib.sha256().hexdigest()

_FIGURES = {"n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()}
_NODES = pa.schema({
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), **_FIGURES, "ends_sha256": pa.string(),
    "key": pa.binary(), "parent_key": pa.binary(),  # of nodes that other shards may have too
    "ids": pa.string(), "part": pa.int32(), "place": pa.int64(),  # ids that end at such a node, and their order
    "first": pa.binary(), "last": pa.binary()})  # a shard's first and last conversation
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
_SHARED = pa.schema([_NODES.field(n) for n in ("key", "parent_key", "conv_id", "depth", *_FIGURES)])
_ENDS = pa.schema([_NODES.field("key"), _NODES.field("ends_sha256")])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SQL[f.type]}" for f in schema)


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                            for f in schema], schema)


class DoubleArrayTrie:
    """``base`` and ``check`` over dense turn numbers; node 0 is the root."""

    def __init__(self, turns: int):
        self.base = np.zeros(turns + 1, np.int64)
        self.check = np.full(turns + 1, -1, np.int64)
        self.check[0] = 0
        self._free_from = 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        while True:
            free = np.flatnonzero(self.check[self._free_from:] < 0)[:count] + self._free_from
            if len(free) == count:
                return free
            self._grow(len(self.check) + count)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the children of some nodes, all at once for each: distinct (parent, turn), in order."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            children = turns[start:start + size]
            spread = children - children[0]
            at = self._free(_TRIED_PLACES)
            self._grow(int(at[-1] + spread[-1]) + 1)
            fits = np.flatnonzero((self.check[at[:, None] + spread[None, :]] < 0).all(axis=1)) if size < 1 << 12 else []
            if len(fits):
                place = int(at[fits[0]])
            else:
                place = int(np.flatnonzero(self.check >= 0)[-1]) + 1
                self._grow(place + int(spread[-1]) + 1)
            self.base[parents[start]] = place - children[0]
            self.check[place + spread] = parents[start]
            self._free_from = int(self._free(1)[0])
        alone = starts[sizes == 1]
        if len(alone):
            places = self._free(len(alone))
            self.base[parents[alone]] = places - turns[alone]
            self.check[places] = parents[alone]
            self._free_from = int(places[-1]) + 1

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node that follows each node by a turn, -1 where there is none."""
        places = self.base[nodes] + turns
        known = (places > 0) & (places < len(self.check))
        return np.where(known & (self.check[np.where(known, places, 0)] == nodes), places, -1)


def _dense_turns(flat: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each turn, and text length by number; turns are numbered as they appear, level by level.

    So the children of a node mostly get neighbouring numbers and pack densely.
    """
    order = np.argsort(level, kind="stable")
    distinct, first, inverse = np.unique(flat[order], return_index=True, return_inverse=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(first)] = np.arange(len(distinct))
    numbers = np.empty(len(flat), np.int64)
    numbers[order] = rank[inverse]
    lengths = np.empty(len(distinct), np.int64)
    lengths[rank] = np.ascontiguousarray(distinct).view(">u4").reshape(-1, _TURN // 4)[:, -1]
    return numbers, lengths


def _keys(path: bytes) -> list[bytes]:
    """Digest of every beginning of a conversation, from none of its turns to all."""
    digest, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, _TURN):
        keys.append(digest.digest())
        digest.update(path[at:at + _TURN])
    return keys


def _shard(paths: list[bytes], ids: np.ndarray, part: int, place: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard: conversations sorted by turns, then id."""
    sizes = np.array([len(p) for p in paths], np.int64) // _TURN
    starts = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(paths), f"S{_TURN}")
    numbers, lengths = _dense_turns(flat, np.arange(len(flat)) - np.repeat(starts, sizes))

    trie = DoubleArrayTrie(len(lengths))
    at = np.zeros(len(paths), np.int64)
    levels, walks = [], {0: [0], len(paths) - 1: [0]}
    text = np.zeros(1, np.int64)
    for depth in range(int(sizes.max(initial=0))):
        on = np.flatnonzero(sizes > depth)
        turns = numbers[starts[on] + depth]
        parents, new = np.divmod(np.unique(at[on] * len(lengths) + turns), len(lengths))
        trie.add(parents, new)
        nodes = trie.step(parents, new)
        if len(text) < len(trie.check):
            text = np.r_[text, np.zeros(len(trie.check) - len(text), np.int64)]
        text[nodes] = lengths[new]
        levels.append(nodes)
        at[on] = trie.step(at[on], turns)
        for conversation, walk in walks.items():
            if sizes[conversation] > depth:
                walk.append(int(at[conversation]))

    count = len(trie.check)
    visits, smallest, depths = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.int64)
    np.add.at(visits, at, 1)
    np.minimum.at(smallest, at, ids)
    children, leaves, saved = (np.zeros(count, np.int64) for _ in range(3))
    for depth, nodes in reversed(list(enumerate(levels, 1))):
        parents = trie.check[nodes]
        depths[nodes] = depth
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (visits[nodes] - 1) * text[nodes]
        np.add.at(children, parents, 1)
        for figure in (visits, leaves, saved):
            np.add.at(figure, parents, figure[nodes])
        np.minimum.at(smallest, parents, smallest[nodes])
    leaves[0] += children[0] == 0

    shared = {}
    for conversation, walk in walks.items():
        shared |= dict(zip(walk, _keys(paths[conversation])))
    ends = np.full(count, NO_ENDS, object)
    runs = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    names = ids.astype(str).tolist()
    for start, stop in zip(runs.tolist(), [*runs[1:].tolist(), len(at)]):
        node = int(at[start])
        if node not in shared:
            ends[node] = hashlib.sha256(",".join(names[start:stop]).encode()).hexdigest()
            continue
        for i in range(start, stop, _IDS_PER_ROW):
            yield _rows(_NODES, key=[shared[node]], ids=[",".join(names[i:min(stop, i + _IDS_PER_ROW)])],
                        part=[part], place=[place + i])

    figures = lambda nodes: {"conv_id": smallest[nodes], "depth": depths[nodes], "n_convs": visits[nodes],
                             "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes]}
    common = np.array(list(shared))
    yield _rows(_NODES, **figures(common), key=list(shared.values()),
                parent_key=[shared[int(trie.check[n])] if n else None for n in common])
    own = np.setdiff1d(np.concatenate([np.zeros(0, np.int64), *levels]), common)
    parents = trie.check[own]
    outside = np.isin(parents, common)
    yield _rows(_NODES, **figures(own), ends_sha256=ends[own], parent_conv_id=pa.array(smallest[parents], mask=outside),
                parent_key=[shared[p] if o else None for p, o in zip(parents.tolist(), outside.tolist())])
    yield _rows(_NODES, first=[paths[0]], last=[paths[-1]], part=[part], place=[place])


def _shards(shard_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, paths, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for path, conversation in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
                paths.append(path)
                ids.append(conversation)
                size += len(path)
                if size >= _SHARD_BYTES or len(paths) >= shard_rows:
                    yield from _shard(paths, np.array(ids, np.int64), part, place)
                    place, paths, ids, size = place + len(paths), [], [], 0
        if paths:
            yield from _shard(paths, np.array(ids, np.int64), part, place)
    return run


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that a shard's first conversation shares with the last one before it."""
    for batch in batches:
        for before, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist()):
            n = min(len(before), len(first)) // _TURN
            turns = [np.frombuffer(p[:n * _TURN], f"S{_TURN}") for p in (before, first)]
            differ = np.flatnonzero(turns[0] != turns[1])
            common = int(differ[0]) if len(differ) else n
            path = first[:common * _TURN]
            text = np.r_[0, np.frombuffer(path, ">u4").reshape(-1, _TURN // 4)[:, -1]].astype(np.int64)
            # The last conversation ended in a leaf of its shard, but the next one ends there too or goes on.
            leaf = len(before) == len(path)
            yield _rows(_SHARED, key=_keys(path), n_convs=[0] * (common + 1), n_children=[-1] * common + [0],
                        n_leaves=[-int(leaf)] * (common + 1), saved_tokens=np.cumsum(text[::-1])[::-1])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's ids; rows come sorted by key and place."""
    key = digest = None
    for batch in batches:
        for own, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if own != key:
                if key is not None:
                    yield _rows(_ENDS, key=[key], ends_sha256=[digest.hexdigest()])
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if key is not None:
        yield _rows(_ENDS, key=[key], ends_sha256=[digest.hexdigest()])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = _SHARD_ROWS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text, ...)``.

    Returns ``conv_id``, the smallest conversation that begins so; ``depth``, its
    turns; ``parent_conv_id``, that of the beginning with one turn less (NULL for
    the root, which has no turns); ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves``, the beginnings without children in the subtree,
    itself included; ``saved_tokens``, the characters that storing the subtree's
    texts once saves; and ``ends_sha256``, the digest of the comma-joined ids, in
    ascending order, of the conversations that end here.

    ``conversations (conv_id)`` adds conversations without turns.  NULL turn
    numbers come first; rows of a conversation that share a number are ordered
    by a digest of role and text.  NULL roles and texts are empty.  Rows without
    a ``conv_id`` belong to no conversation and are left out.  Without any
    conversation there are no nodes.  Other columns are ignored.

    Of each turn 16 bytes are kept; a single conversation's are held in one row.
    A shard holds at most ``shard_rows`` conversations; the result does not depend on it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    code = F.concat(F.left(digest, F.lit(24)), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), code.alias("code")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long"), F.lit(None).cast("struct<turn: bigint, code: string>").alias("at")))
    paths = stored(rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at")).select(
        "conv_id", F.unhex(F.array_join("at.code", "")).alias("path")), "conversation-paths")

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ordered.mapInArrow(_shards(shard_rows), _ddl(_NODES)), "trie-nodes")
    # One row per shard, so this window stays small.
    before = F.lag("last").over(Window.orderBy("part", "place"))
    borders = found.where("first IS NOT NULL").select(before.alias("before"), "first").where("before IS NOT NULL")
    parts = found.where("key IS NOT NULL AND ids IS NULL").select(_SHARED.names).unionByName(
        borders.mapInArrow(_counted_twice, _ddl(_SHARED)))
    merged = parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(f).alias(f) for f in _FIGURES])
    ends = found.where("ids IS NOT NULL").select("key", "part", "place", "ids").repartition("key").sortWithinPartitions(
        "key", "part", "place").mapInArrow(_joined_ids, _ddl(_ENDS))
    shared = stored(merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    own = found.where("key IS NULL AND first IS NULL")
    below = own.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key").select(columns)
    return (own.where("parent_key IS NULL").select(columns).unionByName(below)
            .unionByName(shared.join(parents, "parent_key", "left").select(columns)))
