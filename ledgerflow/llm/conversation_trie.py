"""The prefix tree of a table of conversations: which openings they share, and what sharing them saves.

A conversation is a path of turn keys. Paths are cut into sorted shards at splitters, which are
paths of the table themselves, so a shard gets its share of rows even if a third of all
conversations begin with the same turns or are equal. Only beginnings of splitters can lie in
several shards. These few nodes are the skeleton of the tree; every task knows it. All other
nodes are finished within their shard, and of the skeleton the shards return partial sums,
which are combined at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialized

#: Bytes of a turn key, and turns of a splitter; conversations that agree in more turns share a shard.
KEY, SPLITTER_TURNS = 16, 1000
#: Paths sampled for each shard, and most bytes of paths in one.
SAMPLE, SHARD_BYTES = 20, 64 << 20
#: Ids of conversations in one piece of the list that ends at a skeleton node.
PIECE = 50_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_FOUND = _NODE + ", above long, node long, words long, shard long, piece long, ends string"
_NAMES = [column.split()[0] for column in _FOUND.split(", ")]


@dataclass
class Node:
    """An opening of conversations while its subtree is read."""

    depth: int
    words: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    pieces: int = 0
    children: list[list] = field(default_factory=list)

    def add(self, other: Node) -> None:
        """Count a finished child."""
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += 1
        self.n_leaves += other.n_leaves
        self.saved += other.saved

    def finish(self) -> None:
        """Count the node itself, when all its members are known."""
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved += (self.n_convs - 1) * self.words


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """Numbers of all beginnings of the splitters, by the number of the node above and the turn; the root is 0."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        at = 0
        for i in range(0, len(path), KEY):
            at = nodes.setdefault((at, path[i : i + KEY]), len(nodes) + 1)
    return nodes


class ShardReader:
    """Builds the part of the tree that lies in one shard from its sorted paths."""

    def __init__(self, shard: int, skeleton: dict[tuple[int, bytes], int]):
        self.shard, self.skeleton = shard, skeleton
        self.open, self.path, self.out = [Node(0, 0, 0)], b"", []

    def _end(self, node: Node) -> None:
        """Move the ids of conversations that end at a node into its hash, or out as a piece of its list."""
        text = ",".join(map(str, node.ends))
        if node.skeleton is not None:
            self.out.append([None] * 9 + [node.skeleton, None, self.shard, node.pieces, text])
        else:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(("," * bool(node.pieces) + text).encode())
        node.ends, node.pieces = [], node.pieces + 1

    def _close(self) -> None:
        """Finish the deepest open node."""
        node = self.open.pop()
        if node.ends:
            self._end(node)
        if node.skeleton is not None:
            self.out.append([node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None, None, node.skeleton, node.words, None, None, None])
            return
        node.finish()
        for row in node.children:
            row[2] = node.conv_id
        self.out += node.children
        above = self.open[-1]
        digest = (node.digest or hashlib.sha256()).hexdigest()
        row = [node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, digest, above.skeleton, *[None] * 5]
        (self.out if above.skeleton is not None else above.children).append(row)
        above.add(node)

    def read(self, path: bytes, conv_id: int, words: list[int]) -> None:
        """Take the next conversation; paths ascend, and equal ones come by ascending id."""
        shared, most = 0, min(len(path), len(self.path))
        while shared < most and path[shared : shared + KEY] == self.path[shared : shared + KEY]:
            shared += KEY
        while len(self.open) > shared // KEY + 1:
            self._close()
        for i in range(shared, len(path), KEY):
            above = self.open[-1].skeleton
            number = None if above is None else self.skeleton.get((above, path[i : i + KEY]))
            self.open.append(Node(len(self.open), words[i // KEY], number))
        last = self.open[-1]
        last.conv_id = conv_id if last.conv_id is None else min(last.conv_id, conv_id)
        last.n_convs += 1
        last.ends.append(conv_id)
        if len(last.ends) == PIECE:
            self._end(last)
        self.path = path

    def close(self) -> None:
        """Finish all nodes; no conversation follows."""
        while self.open:
            self._close()


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path (a key for each turn) and words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("of")).unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    own = rows.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("of")).alias("turns"))
    return own.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Paths that cut the table into shards of about equal size."""
    rows, size = paths.agg(F.count(F.lit(1)), F.sum(F.length("path"))).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + (size or 0) // SHARD_BYTES)
    sample = paths.sample(min(1.0, shards * SAMPLE / max(1, rows)), seed=1).select(F.substring("path", 1, KEY * SPLITTER_TURNS), "conv_id").collect()
    ordered = sorted((bytes(path), conv_id) for path, conv_id in sample)
    return sorted({ordered[len(ordered) * n // shards] for n in range(1, shards)}) if ordered else []


def _finished(partial: DataFrame, ends: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> list[list]:
    """The skeleton nodes with their totals, as rows with their number behind them."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *sums).collect()
    nodes = {p["node"]: Node(p["depth"], p["words"], p["node"], p["conv_id"], p["n_convs"], p["n_children"], p["n_leaves"], p["saved_tokens"]) for p in parts}
    above = {number: parent for (parent, _), number in skeleton.items()}
    for number in sorted(nodes, key=lambda n: -nodes[n].depth):
        nodes[number].finish()
        if number:
            nodes[above[number]].add(nodes[number])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for node, pieces in groupby(rows, lambda row: row[0]):
            found, comma = hashlib.sha256(), ""
            for _, text in pieces:
                found.update((comma + text).encode())
                comma = ","
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([found.hexdigest()])], ["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "shard", "piece").select("node", "ends")
    digests = {row["node"]: row["ends_sha256"] for row in ordered.mapInArrow(digest, "node long, ends_sha256 string").collect()}
    empty = hashlib.sha256().hexdigest()
    return [
        [n.conv_id, n.depth, nodes[above[i]].conv_id if i else None, n.n_convs, n.n_children, n.n_leaves, n.saved, digests.get(i, empty), i] for i, n in nodes.items()
    ]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct openings of the conversations in ``turns``, one row each.

    A conversation is its turns (role and text) ordered by ``turn``, missing numbers first. An
    opening of ``depth`` turns is a node; its members are the conversations that begin with it.
    Returns conv_id (smallest member), depth, parent_conv_id (that of the opening one turn
    shorter, null for the root), n_convs (members), n_children, n_leaves (childless nodes from
    here on), saved_tokens (words that need not be stored again from here on, if each opening is
    stored once) and ends_sha256 (of the ids that end here, ascending, joined by commas).

    ``conversations`` may list further conv_ids; those without turns end at the root. A missing
    role or text is empty; turns without a conv_id are part of no conversation. A table without
    conversations has no nodes.
    """
    paths = materialized(_paths(turns, turns if conversations is None else conversations), "paths")
    splitters = _splitters(paths)
    skeleton = skeleton_of(splitters)
    shared = paths.sparkSession.sparkContext.broadcast((splitters, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(shared.value[0], key) for key in keys], pa.int64()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(out: list[list]) -> pa.RecordBatch:
            kinds = [pa.string() if name in ("ends", "ends_sha256") else pa.int64() for name in _NAMES]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], _NAMES)

        reader = None
        for batch in batches:
            for conv_id, path, words, shard in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if reader is None or reader.shard != shard:
                    if reader is not None:
                        reader.close()
                        yield rows(reader.out)
                    reader = ShardReader(shard, shared.value[1])
                reader.read(path, conv_id, words)
                if len(reader.out) >= 10_000:
                    yield rows(reader.out)
                    reader.out = []
        if reader is not None:
            reader.close()
            yield rows(reader.out)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, words array<int>, shard long")
    found = dealt.repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(build, _FOUND)
    found = materialized(found, "tree")
    partial, ends = found.filter("node IS NOT NULL AND ends IS NULL"), found.filter("ends IS NOT NULL")
    top = paths.sparkSession.createDataFrame(_finished(partial, ends, skeleton), _NODE + ", node long")
    names = _NAMES[:8]
    parents = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("of_above")))  # no larger than the splitters
    rest = found.filter("node IS NULL").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "of_above"))
    return rest.select(*names).unionByName(top.select(*names))
