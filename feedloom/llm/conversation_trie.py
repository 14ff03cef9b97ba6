"""The trie of shared conversation beginnings, built in range shards.

Turns are encoded as numbers by a dictionary of distinct turns. Equal conversations become
one, and the sequences are dealt out by ranges, so that a beginning shared by many of them
lies in neighbouring shards. Each shard builds a ternary search tree. A node can reach into
another shard only if it lies on the path of the shard's first or last sequence; such boundary
nodes are merged afterwards, all others are complete.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small

#: a shard holds about this many turns at most, besides those of one long conversation
SHARD_TURNS = 1 << 20
#: conversation ids are joined to text in spans of this width before they are hashed
ID_SPAN = 1024

#: what a shard tells about each of its nodes
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended_by", "bytes", "place", "above", "path"]
NODE_SCHEMA = ", ".join(f"{name} {'binary' if name in ('place', 'above') else 'long'}" for name in NODES)


class Tree:
    """A ternary search tree of number sequences with one node per distinct beginning.

    ``low`` and ``high`` lead to the siblings with smaller and larger numbers, ``down`` to the
    first child met; 0 (the root, which is nobody's child) means none. Children come after their parents.
    """

    def __init__(self):
        names = ("turn", "bytes", "low", "high", "down", "parent", "depth", "members", "least", "ended_by", "children", "leaves", "saved")
        self.columns = {name: array("q") for name in names}
        self.__dict__.update(self.columns)
        self._add(0, 0, -1)

    def _add(self, turn: int, size: int, parent: int) -> int:
        node = len(self.turn)
        for column in self.columns.values():
            column.append(0)
        self.turn[node], self.bytes[node], self.parent[node] = turn, size, parent
        self.depth[node] = self.depth[parent] + 1 if node else 0
        self.least[node], self.ended_by[node] = 2 ** 63 - 1, -1
        return node

    def _child(self, parent: int, turn: int, size: int) -> int:
        """The child with this turn, added if it is new."""
        links, at = self.down, parent
        while node := links[at]:
            if turn == self.turn[node]:
                return node
            links, at = (self.low if turn < self.turn[node] else self.high), node
        links[at] = node = self._add(turn, size, parent)
        return node

    def path(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a sequence from the root on, added where they are new."""
        nodes = [0]
        for turn, size in zip(turns, sizes):
            nodes.append(self._child(nodes[-1], turn, size))
        return nodes

    def insert_sorted(self, rows: list[tuple]) -> None:
        """Insert sorted rows (turns, sizes, smallest id, number of conversations). The middle row
        goes first, then those of both halves, which keeps all sibling trees balanced."""
        spans = [(0, len(rows))]
        while spans:
            start, end = spans.pop()
            if start < end:
                middle = (start + end) // 2
                turns, sizes, least, n = rows[middle]
                node = self.path(turns, sizes)[-1]
                self.members[node], self.least[node], self.ended_by[node] = n, least, least
                spans += [(start, middle), (middle + 1, end)]

    def accumulate(self, boundary: Container[int]) -> None:
        """Sum up members, children, leaves and savings from the last node to the root. What hangs
        on a boundary node stays there, since the node's own part is not complete."""
        for node in range(len(self.turn) - 1, 0, -1):
            up = self.parent[node]
            self.members[up] += self.members[node]
            self.least[up] = min(self.least[up], self.least[node])
            if node not in boundary:
                self.leaves[node] += not self.children[node]
                self.saved[node] += (self.members[node] - 1) * self.bytes[node]
                self.children[up] += 1
                self.leaves[up] += self.leaves[node]
                self.saved[up] += self.saved[node]


def _places(tree: Tree, path: list[int]) -> list[bytes]:
    """A name for every node of a path that is the same in all shards."""
    names = [b""]
    for node in path[1:]:
        names.append(hashlib.blake2b(names[-1] + tree.turn[node].to_bytes(8, "little"), digest_size=16).digest())
    return names


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sequences. Boundary nodes have a ``place`` and the ``path`` they
    lie on; the part that both paths share is counted on the first of them only."""
    rows = []
    for batch in batches:
        rows += zip(*(batch.column(c).to_pylist() for c in ("turns", "sizes", "least", "n")))
    if not rows:
        return
    rows.sort()
    tree = Tree()
    tree.insert_sorted(rows)
    paths = [tree.path(*row[:2]) for row in (rows[0], rows[-1])]
    places = {node: place for path in paths for node, place in zip(path, _places(tree, path))}
    tree.accumulate(places.keys())
    column = {name: np.frombuffer(values, dtype=np.int64) for name, values in tree.columns.items()}

    def table(nodes: np.ndarray, path: int | None = None, counted: np.ndarray | bool = True) -> pa.RecordBatch:
        up = column["parent"][nodes]
        above = [places.get(x) for x in up.tolist()]
        ended = column["ended_by"][nodes]
        return pa.RecordBatch.from_arrays([
            pa.array(column["least"][nodes]), pa.array(column["depth"][nodes]),
            pa.array(column["least"][up], mask=np.array([x is not None for x in above]) | (up < 0)),
            *(pa.array(column[name][nodes] * counted) for name in ("members", "children", "leaves", "saved")),
            pa.array(ended, mask=ended < 0), pa.array(column["bytes"][nodes]),
            pa.array([None if path is None else places[x] for x in nodes.tolist()], pa.binary()),
            pa.array(above, pa.binary()), pa.array([path] * len(nodes), pa.int64())], names=NODES)

    for side, path in enumerate(paths):
        yield table(np.array(path), 2 * rows[0][2] + side, ~np.isin(path, paths[0]) if side else True)
    inner = np.setdiff1d(np.arange(len(tree.turn)), list(places))
    for start in range(0, len(inner), 10_000):
        yield table(inner[start:start + 10_000])


def _merged(parts: DataFrame) -> DataFrame:
    """Boundary nodes with the parts of all shards put together.

    A node's own values are laid on one of the paths that run through it. Summing up each path
    from its end, and then all paths through a node, counts everything below the node once.
    """
    nodes = parts.groupBy("place").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.first("above", True).alias("above"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.max("ended_by").alias("ended_by"), F.max("bytes").alias("bytes"), F.min("path").alias("path"))
    nodes = saved(nodes, "conversation_trie")
    below = nodes.groupBy(F.col("above").alias("place")).agg(F.count("*").alias("on_boundary"))
    nodes = saved(nodes.join(below, "place", "left").withColumn("n_children", F.col("inner") + F.coalesce("on_boundary", F.lit(0))), "conversation_trie")

    own = nodes.select("place", "path", (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                       (F.col("saved") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    up = Window.partitionBy("path").orderBy(F.col("depth").desc())
    sums = parts.select("place", "path", "depth").join(own, ["place", "path"], "left").select(
        "place", F.sum(F.coalesce("leaves", F.lit(0))).over(up).alias("leaves"), F.sum(F.coalesce("saved", F.lit(0))).over(up).alias("saved"))
    totals = sums.groupBy("place").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("place").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return saved(nodes.drop("leaves", "saved", "path").join(totals, "place").join(parents, "above", "left"), "conversation_trie")


def _encoded(turns: DataFrame) -> DataFrame:
    """Turns with their number in the dictionary of distinct turns. Rows without a turn stay."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    # the role's length keeps role and text apart
    key = F.when(F.col("position").isNotNull(), F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)))
    rows = saved(turns.select("conv_id", "position", key.alias("key"), F.octet_length(text).cast("long").alias("size")), "conversation_trie")
    numbers = rows.where("key is not null").groupBy("key").agg(F.max("size")).select("key", F.monotonically_increasing_id().alias("turn"))
    return rows.join(broadcast_if_small(saved(numbers, "conversation_trie")), "key", "left").select(
        "conv_id", "position", F.xxhash64("key").alias("tie"), "turn", "size")


def _sequences(turns: DataFrame) -> DataFrame:
    """The turn numbers and sizes of every conversation, in order."""
    steps = F.array_sort(F.collect_list(F.when(F.col("turn").isNotNull(), F.struct("position", "tie", "turn", "size"))))
    return saved(_encoded(turns).groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.col("steps.turn").alias("turns"), F.col("steps.size").alias("sizes")), "conversation_trie")


def conversation_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, as a table of nodes and one of where conversations end.

    ``turns`` has the columns ``conv_id`` (a whole number from 0 on), ``position`` (of any type
    that sorts), ``role`` and ``text``; others are ignored. A null role or text counts as empty.
    A row with a null position stands for no turn: it makes conversations without turns known.
    Turns at the same position are put in an order that depends on their content alone. Rows without ``conv_id`` are left out; an empty table has no nodes.

    A node is a beginning that at least one conversation has; the root, of depth 0, is in all.
    Nodes: ``conv_id`` (smallest id of the conversations that begin so; with ``depth`` it names the
    node), ``depth`` (number of turns), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children, at or below it), ``saved_tokens`` (UTF-8 bytes
    of text, at or below it, that need not be processed again if each node is processed once) and
    ``ended_by`` (smallest id of the conversations that end here, or null). Ends: ``conv_id`` and its ``ended_by``.

    One conversation's turn numbers are held together in a row, 16 bytes a turn.
    """
    spark = turns.sparkSession
    sequences = _sequences(turns.where("conv_id is not null"))
    groups = saved(sequences.groupBy("turns", "sizes").agg(F.min("conv_id").alias("least"), F.count("*").alias("n")), "conversation_trie")
    n_turns = groups.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // SHARD_TURNS))
    parts = saved(groups.repartitionByRange(shards, "turns").mapInArrow(_shard, NODE_SCHEMA), "conversation_trie")

    boundary = _merged(parts.where("place is not null"))
    columns = NODES[:8]
    inner = parts.where("place is null")
    parents = boundary.select(F.col("place").alias("above"), F.col("conv_id").alias("merged_parent"))
    hanging = inner.where("above is not null").join(broadcast_if_small(parents), "above").withColumn("parent_conv_id", F.col("merged_parent"))
    nodes = boundary.select(columns).union(hanging.select(columns)).union(inner.where("above is null").select(columns))

    repeated = groups.where("n > 1").select("turns", "sizes", F.col("least").alias("ended_by"))
    ends = sequences.join(broadcast_if_small(repeated), ["turns", "sizes"], "left").select(
        "conv_id", F.coalesce("ended_by", "conv_id").alias("ended_by"))
    return nodes, ends


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's joined ids; the groups' pieces come in order."""
    group, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("ended_by").to_pylist(), batch.column("piece").to_pylist()):
            if key == group:
                digest.update(b"," + piece.encode())
            else:
                done.append((group, digest))
                group, digest = key, hashlib.sha256(piece.encode())
        done = [(k, d.hexdigest()) for k, d in done if d]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                         names=["ended_by", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), pa.array([digest.hexdigest()])], names=["ended_by", "ends_sha256"])


def end_checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at the same node.
    Ids are joined in bounded spans and hashed as a stream, so a very large group fits in memory."""
    pieces = ends.groupBy("ended_by", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    return pieces.repartition("ended_by").sortWithinPartitions("ended_by", "span").select("ended_by", "piece").mapInArrow(
        _hashed, "ended_by long, ends_sha256 string")


def trie_report(turns: DataFrame) -> DataFrame:
    """All nodes of the trie with the checksum of the conversations that end at each."""
    nodes, ends = conversation_trie(turns)
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(end_checksums(ends), "ended_by", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
