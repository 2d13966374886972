"""A tree of the beginnings that conversations share.

Every task builds a z-fast trie of its conversations: a compacted trie whose nodes are found
by hash. A node is filed under the beginning of its text whose length is the most even number
(that with the highest power of two) on the edge above it. A search halves the range of lengths
with every lookup, so a conversation of n turns takes about log n lookups to find where it leaves
the trie. Expanding the edges then gives one row per distinct beginning and task, and Spark adds
these up over all tasks. A beginning that very many conversations share is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.scratch import saved
from tidemark.llm.streams import map_rows

#: Bytes of the key of a beginning: a hash chained over its turns.
KEY = 16
ROOT = bytes(KEY)

PATHS = StructType().add("conv_id", "long").add("keys", "binary").add("chars", "binary")
NODES = (
    StructType()
    .add("key", "binary")
    .add("parent", "binary")
    .add("depth", "long")
    .add("chars", "long")
    .add("n_convs", "long")
    .add("first", "long")
)
ENDS = StructType().add("key", "binary").add("ends_sha256", "string")


def most_even(low: int, high: int) -> int:
    """The number above `low` and up to `high` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the first `end` turns of one conversation, below the node that ends at `start`."""

    __slots__ = ("chars", "count", "end", "first", "keys", "parent")

    def __init__(self, keys: bytes, chars: bytes, end: int, parent: Node | None):
        self.keys, self.chars, self.end, self.parent = keys, chars, end, parent
        self.count, self.first = 0, None

    @property
    def start(self) -> int:
        return self.parent.end if self.parent else 0

    def key(self, depth: int) -> bytes:
        return self.keys[depth * KEY - KEY : depth * KEY] if depth else ROOT

    def handle(self) -> bytes:
        return self.key(most_even(self.start, self.end))


class ZFastTrie:
    """Conversations given as the keys of all their beginnings, one after the other."""

    def __init__(self) -> None:
        self.root = Node(b"", b"", 0, None)
        self.handles: dict[bytes, Node] = {}  # by the beginning that a node is filed under
        self.branches: dict[bytes, Node] = {}  # by the first turn on the edge above a node
        self.size = 0

    def exit_node(self, keys: bytes) -> tuple[Node, Node | None]:
        """The deepest node that the conversation passes whole, and the one on whose edge it leaves, if any."""
        low, high = 0, len(keys) // KEY
        passed = self.root
        while low < high:
            length = most_even(low, high)
            node = self.handles.get(keys[length * KEY - KEY : length * KEY])
            if node is None:
                high = length - 1
            elif node.end * KEY <= len(keys) and node.key(node.end) == keys[node.end * KEY - KEY : node.end * KEY]:
                passed, low = node, node.end
            else:
                return node.parent, node
        turn = keys[passed.end * KEY : passed.end * KEY + KEY]
        return passed, self.branches.get(turn) if turn else None

    def insert(self, batch: dict[bytes, tuple[bytes, int, int]]) -> None:
        """Add conversations, equal ones together: keys to (chars, how many, smallest id)."""
        for keys, (chars, count, first) in batch.items():
            node, edge = self.exit_node(keys)
            length = len(keys) // KEY
            if edge is not None:
                node = self._split(edge, keys, length)
            if node.end < length:
                leaf = Node(keys, chars, length, node)
                self.branches[leaf.key(node.end + 1)] = self.handles[leaf.handle()] = node = leaf
                self.size += length
            node.count += count
            node.first = first if node.first is None else min(node.first, first)

    def _split(self, edge: Node, keys: bytes, length: int) -> Node:
        """A new node on the edge above `edge`, where the conversation leaves it."""
        same, different = edge.start + 1, min(edge.end, length) + 1
        while different - same > 1:
            middle = (same + different) // 2
            if edge.key(middle) == keys[middle * KEY - KEY : middle * KEY]:
                same = middle
            else:
                different = middle
        upper = Node(edge.keys, edge.chars, same, edge.parent)
        del self.handles[edge.handle()]
        self.branches[upper.key(upper.start + 1)] = upper
        edge.parent = upper
        self.branches[edge.key(same + 1)] = edge
        self.handles[upper.handle()], self.handles[edge.handle()] = upper, edge
        return upper

    def expanded(self) -> Iterator[tuple]:
        """One row per beginning: (key, key of the parent, depth, chars of the last turn, conversations, smallest id)."""
        nodes = sorted({id(n): n for n in self.handles.values()}.values(), key=lambda n: -n.end)
        for node in nodes:
            above = node.parent
            above.count += node.count
            above.first = node.first if above.first is None else min(above.first, node.first)
            for depth in range(node.end, above.end, -1):
                chars = int.from_bytes(node.chars[depth * 8 - 8 : depth * 8], "little")
                yield node.key(depth), node.key(depth - 1), depth, chars, node.count, node.first
        if self.root.first is not None:
            yield ROOT, None, 0, 0, self.root.count, self.root.first


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Every conversation as the keys of its beginnings and the lengths of its texts, 24 bytes a turn."""

    def paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, started, key, keys, chars = None, False, ROOT, [], []
        for conv_id, present, role, text in rows:
            if not started or conv_id != current:
                if started:
                    yield current, b"".join(keys), b"".join(chars)
                current, started, key, keys, chars = conv_id, True, ROOT, [], []
            if present:
                said = [part.encode("utf-8", "surrogatepass") for part in (role, text)]
                key = hashlib.blake2b(key + len(said[0]).to_bytes(8, "little") + b"".join(said), digest_size=KEY).digest()
                keys.append(key)
                chars.append(len(text).to_bytes(8, "little"))
        if started:
            yield current, b"".join(keys), b"".join(chars)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return map_rows(ordered.select("conv_id", "present", "role", "text"), paths, PATHS)


def _ends(paths: DataFrame) -> DataFrame:
    """For every beginning at which conversations end, the SHA-256 of their ids in ascending order."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, ids = None, None
        for key, conv_id in rows:
            if key != current:
                if current is not None:
                    yield current, ids.hexdigest()
                current, ids = key, hashlib.sha256(str(conv_id).encode())
            else:
                ids.update(f",{conv_id}".encode())
        if current is not None:
            yield current, ids.hexdigest()

    last = F.when(F.length("keys") > 0, F.substring("keys", -KEY, KEY)).otherwise(F.lit(ROOT))
    ends = paths.where("conv_id IS NOT NULL").select(last.alias("key"), "conv_id")
    return map_rows(ends.repartition("key").sortWithinPartitions("key", "conv_id"), digests, ENDS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, batch: int = 1000, size: int = 500_000) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (the root) on.

    Takes conv_id, turn, role and text, and optionally all conv_ids, for conversations without
    turns. Returns `conv_id` (the smallest with that beginning), `depth` (its turns), `parent_conv_id`
    (null for the root), `n_convs`, `n_children`, `n_leaves` (beginnings in its subtree that nothing
    continues), `saved_tokens` (code points that need not be read again if every beginning in the
    subtree is read once: for each, its last text times the conversations beyond the first) and
    `ends_sha256` (of the ids that end there, in ascending order, joined by commas).

    Turns are ordered by number, nulls first, equal numbers by role and text; repeated rows are turns
    of their own. A null role or text counts as empty. Turns without a conv_id are left out. Without any
    conversation there is no root. A task starts a new trie when its own holds `size` turns.
    """
    given = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(True).alias("present"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        given = given.unionByName(named.distinct().withColumn("present", F.lit(False)), allowMissingColumns=True)
    paths = saved(conversation_paths(given), "conversation-paths")

    def local(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie, held = ZFastTrie(), {}
        for conv_id, keys, chars in rows:
            _, count, first = held.get(keys, (chars, 0, conv_id))
            held[keys] = chars, count + 1, min(first, conv_id)
            if len(held) >= batch:
                trie.insert(held)
                held = {}
                if trie.size >= size:
                    yield from trie.expanded()
                    trie = ZFastTrie()
        trie.insert(held)
        yield from trie.expanded()

    nodes = map_rows(paths, local, NODES).groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "chars")],
        F.sum("n_convs").alias("n_convs"),
        F.min("first").alias("conv_id"),
    )
    nodes = saved(nodes, "prefix-nodes")
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    leaves = nodes.join(below, "key", "left_anti").select(F.col("conv_id").alias("leaf"))

    # Every leaf's conversation passes all nodes above it. A node's own share goes to the smallest leaf
    # below it, and each node adds up what the leaves below it hold from there down.
    passing = F.expr(f"sequence(1, int(length(keys) / {KEY}))")
    key_at = F.expr(f"substring(keys, (depth - 1) * {KEY} + 1, {KEY})")
    steps = (
        paths.join(leaves, F.col("conv_id") == F.col("leaf"), "left_semi")
        .where(F.length("keys") > 0)
        .select(F.col("conv_id").alias("leaf"), "keys", F.explode(passing).alias("depth"))
        .select("leaf", "depth", key_at.alias("key"))
    )
    steps = saved(steps, "leaf-paths")
    owners = steps.groupBy("key").agg(F.min("leaf").alias("leaf"))
    shares = nodes.join(owners, "key").select("leaf", "key", ((F.col("n_convs") - 1) * F.col("chars")).alias("share"))
    down = Window.partitionBy("leaf").orderBy(F.desc("depth"))
    held = steps.join(shares, ["leaf", "key"], "left").withColumn("share", F.sum(F.coalesce("share", F.lit(0))).over(down))
    sums = held.groupBy("key").agg(F.count(F.lit(1)).alias("n_leaves"), F.sum("share").alias("saved_tokens"))
    top = held.where("depth = 1").agg(F.count(F.lit(1)).alias("n_leaves"), F.sum("share").alias("saved_tokens"))
    sums = sums.unionByName(top.select(F.lit(ROOT).alias("key"), "n_leaves", "saved_tokens"))

    # The root may have any number of children; they take its id as a constant.
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root_id = F.when(F.col("depth") == 1, F.lit(root["conv_id"] if root else None)).cast("long")
    placed = (
        nodes.where("depth > 1")
        .join(parents, "parent")
        .unionByName(nodes.where("depth <= 1").withColumn("parent_conv_id", root_id))
    )
    return (
        placed.join(below, "key", "left")
        .join(sums, "key", "left")
        .join(_ends(paths), "key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.greatest("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
