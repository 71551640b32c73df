"""The tree of all conversation beginnings, from double-array tries over sorted shards.

1. Each conversation becomes its path: for every turn, a digest of role and text and the text's length.
   Equal conversations are one path from here on, with their ids in small sorted blocks.
2. Paths are range-partitioned and sorted, so those with the same beginning are neighbours, and cut into
   shards of about SHARD_TURNS turns. However many conversations share a beginning, no shard grows.
3. A shard numbers its distinct turns densely and packs its paths into a double-array trie: the child of
   node s over turn c is slot BASE[s] + c, and CHECK of that slot is s. Following all paths through the
   two arrays gives the nodes and what they count.
4. Only the nodes along a shard's first and last path can also occur in other shards. These few are
   merged by the digest of their path, and their subtree sums are taken over the merged nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.session import freeze

#: Turns of a shard, unless one conversation is longer.
SHARD_TURNS = 200_000

#: Equal conversations whose ids lie in the same range of this length travel as one row.
ID_BLOCK = 256

#: One turn of a path: two halves of its digest, and the characters of its text.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("chars", ">u4")])

_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, edge binary, key binary, next binary, chars long"


class DoubleArray:
    """A trie over sequences of dense codes, in two integer arrays. Slot 0 is the root."""

    def __init__(self, codes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        """Pack the sequences codes[begin:begin + length], which come sorted: equal beginnings are neighbours."""
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        at, self._start = np.zeros(len(begin), np.int64), 1
        for depth in range(int(length.max(initial=0))):
            rows = np.flatnonzero(length > depth)
            parent, code = at[rows], codes[begin[rows] + depth]
            new = np.append(True, (parent[1:] != parent[:-1]) | (code[1:] != code[:-1]))
            at[rows] = self._place(parent[new], code[new])[np.cumsum(new) - 1]

    def _place(self, parent: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Slots for the children of several parents; each parent's children are neighbours."""
        slots = np.empty(len(parent), np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, parent[1:] != parent[:-1])), len(parent))
        single = np.diff(cuts) == 1
        for a, b in zip(cuts[:-1][~single], cuts[1:][~single]):
            away = code[a:b] - code[a:b].min()
            slots[a:b] = self._fit(away) + away
            self.check[slots[a:b]] = parent[a]
        only = cuts[:-1][single]
        free = np.flatnonzero(self.check < 0)[: len(only)]
        slots[only] = np.append(free, len(self.check) + np.arange(len(only) - len(free)))
        self._grow(int(slots.max()) + 1)
        self.check[slots] = parent
        self.base[parent] = slots - code
        return slots

    def _fit(self, away: np.ndarray) -> int:
        """First slot from which all slots at these distances are free."""
        tried = max(1, (1 << 16) // len(away))
        while True:
            self._grow(self._start + tried + int(away.max()) + 1)
            fits = (self.check[self._start + np.arange(tried)[:, None] + away] < 0).all(1)
            if fits.any():
                self._start += int(fits.argmax())
                return self._start
            self._start += tried

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def step(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node over each code, or -1."""
        slots = self.base[at] + codes
        known = (slots > 0) & (slots < len(self.check))
        return np.where(known & (self.check[np.where(known, slots, 0)] == at), slots, -1)


def turn_codes(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense numbers for distinct turns, in the order in which a walk by depth meets them first."""
    by_depth = np.argsort(depth, kind="stable")
    _, first, code = np.unique(turns[by_depth], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    codes = np.empty(len(turns), np.int64)
    codes[by_depth] = rank[code]
    return codes


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path, from the empty one to the whole."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for a in range(0, len(path), TURN.itemsize):
        digest.update(path[a : a + TURN.itemsize])
        keys.append(digest.digest())
    return keys


def shard_nodes(paths: list[bytes], convs: list[int], lowest: list[int], ends: list[str]) -> pa.RecordBatch:
    """Nodes of the trie over sorted distinct paths.

    Nodes off the first and last path are whole. Those on them have a key, and hold what the rest of
    this shard adds to them; the key of the next node on the path leads on.
    """
    turns = np.frombuffer(b"".join(paths), TURN)
    length = np.array([len(p) // TURN.itemsize for p in paths])
    begin = np.cumsum(length) - length
    codes = turn_codes(turns, np.arange(len(turns)) - np.repeat(begin, length))
    trie = DoubleArray(codes, begin, length)

    size = len(trie.check)
    n, low, chars, depth = (np.zeros(size, np.int64) for _ in range(4))
    low[:] = np.iinfo(np.int64).max
    at, levels, sides = np.zeros(len(paths), np.int64), [np.zeros(1, np.int64)], [[0], [0]]
    np.add.at(n, at, convs)
    np.minimum.at(low, at, lowest)
    for d in range(int(length.max())):
        rows = np.flatnonzero(length > d)
        at[rows] = trie.step(at[rows], codes[begin[rows] + d])
        np.add.at(n, at[rows], np.array(convs)[rows])
        np.minimum.at(low, at[rows], np.array(lowest)[rows])
        chars[at[rows]], depth[at[rows]] = turns["chars"][begin[rows] + d], d + 1
        levels.append(np.unique(at[rows]))
        for side, row in zip(sides, (0, len(paths) - 1)):
            if length[row] > d:
                side.append(int(at[row]))
    digest = {int(slot): sha for slot, sha in zip(at, ends)}

    edge_of = np.full(size, -1)
    for i in (1, 0):
        edge_of[sides[i]] = i
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for slots in reversed(levels):
        inner = slots[edge_of[slots] < 0]
        leaves[inner] += children[inner] == 0
        saved[inner] += (n[inner] - 1) * chars[inner]
        for total, part in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(total, trie.check[inner], part)

    inner = np.concatenate(levels)
    inner = inner[edge_of[inner] < 0]
    up = trie.check[inner]
    keys = [prefix_keys(paths[0]), prefix_keys(paths[-1])]
    rows = [low[inner], depth[inner], np.where(edge_of[up] < 0, low[up], -1), n[inner], children[inner], leaves[inner], saved[inner]]
    table = [pa.array(x) for x in rows]
    table[2] = pa.array(rows[2], mask=edge_of[up] >= 0)
    table += [pa.array([digest.get(s) for s in inner.tolist()], pa.string()), pa.array([keys[i][-1] if i >= 0 else None for i in edge_of[up].tolist()], pa.binary())]
    table += [pa.nulls(len(inner), pa.binary()), pa.nulls(len(inner), pa.binary()), pa.array(chars[inner])]

    names = [x.split()[0] for x in _NODES.split(", ")]
    edges = []
    for i in range(min(2, len(paths))):
        for d, slot in enumerate(sides[i]):
            first = int(edge_of[slot] == i)  # what both paths share is counted once
            counts = (int(x[slot]) * first for x in (n, children, leaves, saved))
            edges.append((int(low[slot]), d, None, *counts, digest.get(slot), keys[i][-1], keys[i][d], keys[i][d + 1] if d + 1 < len(keys[i]) else None, int(chars[slot])))
    types = [x.type for x in table]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([a, pa.array(list(b), t)]) for a, b, t in zip(table, zip(*edges), types)], names)


def trie_nodes(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (path, ids, n, low), sorted by path and id, to the nodes of one trie per shard of most turns."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, convs, lowest, ends, turns = [], [], [], [], 0
        for batch in batches:
            for path, ids, n, low in zip(*(batch[c].to_pylist() for c in ("path", "ids", "n", "low"))):
                if paths and paths[-1] == path:
                    ends[-1].update(b"," + ids.encode())
                    convs[-1] += n
                    continue
                if turns >= most:
                    yield shard_nodes(paths, convs, lowest, [x.hexdigest() for x in ends])
                    paths, convs, lowest, ends, turns = [], [], [], [], 0
                paths.append(path)
                convs.append(n)
                lowest.append(low)
                ends.append(hashlib.sha256(ids.encode()))
                turns += len(path) // TURN.itemsize
        if paths:
            yield shard_nodes(paths, convs, lowest, [x.hexdigest() for x in ends])

    return build


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct beginnings of conversations, one row for each node of their tree.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)

    A node of depth d is a distinct sequence of d first turns (role and text); the root has none. n_convs
    conversations begin with it; conv_id is the smallest of their ids, parent_conv_id that of the node above.
    n_leaves counts the nodes without children in its subtree, itself included. saved_tokens is what
    storing each node of the subtree once saves, in characters. ends_sha256 is the SHA-256 digest of the
    ids of conversations that end here, ascending and joined by commas.

    conversations may name further ids in id_col, of conversations without turns; they end at the root. Turns are
    ordered by turn_col, null first; those with equal numbers get a fixed order, and repeated rows are
    turns of their own. A null role or text counts as empty. Rows without a conversation id are left
    out. Other columns are ignored. Without conversations there are no nodes, not even a root.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    key = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    steps = turns.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(turn_col).alias("turn"), key.alias("key")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    steps = steps.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = steps.select("id", F.unhex(F.array_join("steps.key", "")).alias("path"))
    ids = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    blocks = paths.groupBy("path", F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("id").alias("low"))
    nodes = freeze(blocks.repartitionByRange("path").sortWithinPartitions("path", "block").select("path", "ids", "n", "low").mapInArrow(trie_nodes(shard_turns), _NODES))

    edges = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")]
    merged = edges.groupBy("key").agg(*sums, (F.sum("n_children") + F.count_distinct("next")).alias("n_children"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256"), F.min("edge").alias("owner"))
    merged = merged.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"))
    # Each merged node counts on one of the paths through it, so sums along paths add up to those of subtrees.
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth"))
    own = [F.sum(F.when(F.col("edge") == F.col("owner"), F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("n_leaves", "saved_tokens")]
    along = freeze(edges.select("key", "edge", "depth").join(merged, "key").select("key", "edge", "depth", "conv_id", F.lead("conv_id").over(upwards).alias("parent_conv_id"), "n_convs", "n_children", *own, "ends_sha256"))
    same = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "ends_sha256")]
    upper = along.groupBy("key").agg(*same, *sums[1:])

    inner = nodes.where("key is null")
    above = along.select("edge", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    hung = inner.where("edge is not null").join(above, ["edge", "depth"]).withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return inner.where("edge is null").select(*columns).union(hung.select(*columns)).union(upper.select(*columns))
