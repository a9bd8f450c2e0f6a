"""Prefix trie of conversations: which ones begin with the same turns, and what that saves.

Conversations become paths of turn digests and are sorted by path over shards.
The paths at the shard borders are known beforehand; their trie, the skeleton,
goes to every task.  Only skeleton nodes can have members in several shards.  All
other nodes lie in one shard, where a single pass over the sorted paths finishes
them with a stack as deep as one conversation.  The shards' shares of the skeleton
nodes are summed up and then folded from the leaves to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored

DIGEST_BYTES = 16
SPLITTER_TURNS = 256  # longer splitter paths are cut, which bounds the skeleton
SAMPLES_PER_SHARD = 8
IDS_PER_ROW = 8192
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()
LEAST_ID = -2 ** 63

VISITED = ("shard long, number long, parent long, known long, parent_known long, part long, ids binary, "
           "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "chars long, ends_sha256 string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256"]


class Skeleton:
    """The trie of the splitter paths; a parent's number is less than its children's."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.parents, self.children = [-1], [{}]
        for path, _ in splitters:
            node = 0
            for start in range(0, len(path), DIGEST_BYTES):
                digest = path[start:start + DIGEST_BYTES]
                if digest not in self.children[node]:
                    self.children[node][digest] = len(self.parents)
                    self.parents.append(node)
                    self.children.append({})
                node = self.children[node][digest]

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def child(self, node: int, digest: bytes) -> int:
        """Number of a skeleton node's child, -1 if it is not part of the skeleton."""
        return self.children[node].get(digest, -1) if node >= 0 else -1


class Node:
    """An open node on the stack: what its members seen so far add up to."""

    __slots__ = ("number", "known", "chars", "least", "members", "children", "leaves", "saved", "ends",
                 "waiting")

    def __init__(self, number: int, known: int, chars: int):
        self.number, self.known, self.chars = number, known, chars
        self.least = None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends, self.waiting = None, []


class ShardWalk:
    """One pass over the sorted paths of a shard, emitting each node when its last member is past."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.skeleton, self.shard = skeleton, shard
        self.path, self.next_number, self.parts = b"", 1, 0
        self.stack = [Node(0, 0, 0)]
        self.rows: list[tuple] = []

    def visit(self, path: bytes, chars: list[int], conv_id: int) -> None:
        if path != self.path:
            shared = self._shared_turns(path)
            self.close_below(shared)
            for depth in range(shared, len(path) // DIGEST_BYTES):
                digest = path[depth * DIGEST_BYTES:(depth + 1) * DIGEST_BYTES]
                known = self.skeleton.child(self.stack[-1].known, digest)
                self.stack.append(Node(self.next_number, known, chars[depth]))
                self.next_number += 1
            self.path = path
        node = self.stack[-1]
        node.members += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.known >= 0:
            node.waiting.append(conv_id)
            if len(node.waiting) == IDS_PER_ROW:
                self._hand_over_ids(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def _shared_turns(self, path: bytes) -> int:
        """Turns that ``path`` has in common with the path before it."""
        low, high = 0, min(len(path), len(self.path)) // DIGEST_BYTES
        while low < high:
            middle = (low + high + 1) // 2
            start, end = low * DIGEST_BYTES, middle * DIGEST_BYTES
            if path[start:end] == self.path[start:end]:
                low = middle
            else:
                high = middle - 1
        return low

    def _hand_over_ids(self, node: Node) -> None:
        """Pass on the members that end at a skeleton node, for a digest over all shards."""
        if node.waiting:
            ids = b",".join(b"%d" % conv_id for conv_id in node.waiting)
            self.rows.append((self.shard, None, None, node.known, None, self.parts, ids, *[None] * 8))
            self.parts += 1
            node.waiting = []

    def close_below(self, depth: int) -> None:
        """Finish all open nodes deeper than ``depth`` (-1: the root too)."""
        while len(self.stack) > depth + 1:
            node = self.stack.pop()
            parent = self.stack[-1] if self.stack else None
            if node.known < 0:
                node.leaves = node.leaves or 1
                node.saved += (node.members - 1) * node.chars
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
            else:
                self._hand_over_ids(node)
            if parent:
                parent.members += node.members
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
            self.rows.append((
                self.shard, node.number, parent.number if parent else None, node.known,
                parent.known if parent else None, None, None, node.least, len(self.stack), node.members,
                node.children, node.leaves, node.saved, node.chars,
                node.ends.hexdigest() if node.ends else EMPTY_DIGEST))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of role and text.

    Turns go by number, null first; equal numbers by role and text.  Null roles and
    texts become empty.  Rows without a conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.expr("transform(turns, t -> named_struct('role', t.role, 'text', t.text))")))


def _turn_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as the joined digests and the lengths of its turns."""
    digests = F.expr("transform(turns, t -> md5(cast(concat("
                     "char_length(t.role), ':', t.role, t.text) as binary)))")
    return conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.unhex(F.array_join(digests, "")).alias("path"),
        F.expr("transform(turns, t -> char_length(t.text))").alias("chars"))


def _choose_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Borders that cut the sorted paths into about equal shards, from a sample of fixed size."""
    longest = SPLITTER_TURNS * DIGEST_BYTES
    sample = (paths.select(F.col("path").substr(1, longest).alias("path"), "conv_id",
                           (F.length("path") > longest).alias("cut"))
              .orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES_PER_SHARD * shards).collect())
    borders = sorted((bytes(row.path), LEAST_ID if row.cut else row.conv_id) for row in sample)
    step = max(1, -(-len(borders) // shards))
    return sorted(set(borders[step::step]))


def _walk_shards(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    def add_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shards = pa.array([skeleton.shard(*key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], names=["conv_id", "path", "chars", "shard"])

    names = [column.split()[0] for column in VISITED.split(", ")]
    schema = pa.schema([(name, {"ids": pa.binary(), "ends_sha256": pa.string()}.get(name, pa.int64()))
                        for name in names])

    def emit(walk: ShardWalk) -> pa.RecordBatch:
        columns = list(zip(*walk.rows)) or [()] * len(names)
        walk.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            for shard, path, chars, conv_id in zip(*[
                    batch.column(name).to_pylist() for name in ("shard", "path", "chars", "conv_id")]):
                if walk is None or walk.shard != shard:
                    if walk:
                        walk.close_below(-1)
                        yield emit(walk)
                    walk = ShardWalk(skeleton, shard)
                walk.visit(path, chars, conv_id)
                if len(walk.rows) > 10_000:
                    yield emit(walk)
        if walk:
            walk.close_below(-1)
            yield emit(walk)

    placed = paths.mapInArrow(add_shard, "conv_id long, path binary, chars array<int>, shard int")
    return (placed.repartitionById(len(skeleton.splitters) + 1, F.col("shard"))
            .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(visit, VISITED))


def _end_digests(visited: DataFrame) -> dict[int, str]:
    """Digest of the members ending at each skeleton node, streamed in order of their ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for known, ids in zip(batch.column("known").to_pylist(), batch.column("ids").to_pylist()):
                if known == node:
                    state.update(b",")
                    state.update(ids)
                else:
                    if state:
                        yield pa.RecordBatch.from_pydict({"known": [node], "digest": [state.hexdigest()]})
                    node, state = known, hashlib.sha256(ids)
        if state:
            yield pa.RecordBatch.from_pydict({"known": [node], "digest": [state.hexdigest()]})

    parts = visited.where("ids is not null").select("known", "shard", "part", "ids")
    rows = (parts.repartition("known").sortWithinPartitions("known", "shard", "part")
            .mapInArrow(digest, "known long, digest string"))
    return {row.known: row.digest for row in rows.collect()}


def _fold_skeleton(visited: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Skeleton nodes from the shards' shares: (number, then the columns of NODE)."""
    shares = visited.where("known >= 0 and ids is null").groupBy("known").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"),
        F.sum("saved_tokens"), F.max("chars"))
    nodes = {row[0]: list(row[1:]) for row in shares.collect()}
    ends = _end_digests(visited)
    for number in sorted(nodes, reverse=True):
        _, _, members, children, leaves, saved, chars = nodes[number]
        nodes[number][4] = leaves = leaves if children else 1
        nodes[number][5] = saved = saved + (members - 1) * chars
        if number:
            parent = nodes[skeleton.parents[number]]
            parent[3], parent[4], parent[5] = parent[3] + 1, parent[4] + leaves, parent[5] + saved
    return [(number, least, depth, nodes[skeleton.parents[number]][0] if number else None, members, children,
             leaves, saved, ends.get(number, EMPTY_DIGEST))
            for number, (least, depth, members, children, leaves, saved, _) in nodes.items()]


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of all conversations' turns.

    ``conversations`` has one row per ``conv_id`` with ``turns`` as ``gather_turns``
    makes them; a conversation may have no turns.  A node stands for one distinct
    sequence of first turns; the root for none.  Its members are the conversations
    that start with it.  Columns: conv_id (least member), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless nodes
    below it or itself), saved_tokens (characters of last turns that sharing spares,
    summed over the subtree) and ends_sha256 (of the ids, in order and joined by
    commas, of members without further turns).

    An empty table has no nodes.  Copies of one conversation may spread over many
    shards.  A conversation's path, 16 bytes a turn, must fit into one row.  Other
    columns are not read.
    """
    spark = conversations.sparkSession
    paths = stored(_turn_paths(conversations), "turn-paths")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(_choose_splitters(paths, shards))
    visited = stored(_walk_shards(paths, skeleton), "trie-nodes")

    top = spark.createDataFrame(_fold_skeleton(visited, skeleton),
                                "known long, " + ", ".join(
                                    f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in NODE))
    inner = visited.where("known < 0")
    parents = inner.where("n_children > 0").select(
        "shard", F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    under_top = top.select(F.col("known").alias("parent_known"), F.col("conv_id").alias("parent_conv_id"))
    return (top.select(NODE)
            .unionByName(inner.where("parent_known >= 0").join(F.broadcast(under_top), "parent_known").select(NODE))
            .unionByName(inner.where("parent_known < 0").join(parents, ["shard", "parent"]).select(NODE)))
