"""The tree of all beginnings that conversations share, with sizes and savings.

A node stands for one sequence of first turns. Its key is a hash of all of
them, so equal beginnings have equal keys wherever they are computed. Tasks
insert their conversations into z-fast tries: a trie holds a node only where
conversations part or end, and finds it by the key at its handle, the depth on
its edge that the highest power of two divides. A conversation's exit from the
trie is then found by a binary search over these depths. The edges of full
tries are expanded to a node for each turn, and equal nodes of all tries are added up.

What lies below a node is summed without walking the tree level by level:
every node belongs to the smallest conversation id that passes it, the nodes of
one conversation are the end of its path, and its sum goes to the nodes before these.

Defined cases: a conversation with no turns, or NULL ones, ends at the root. NULL roles and
texts count as empty. Of rows with equal ids one counts, the same in every
run. Rows without an id take no part. Extra columns are ignored. An empty table
gives no nodes. One conversation's turns and their keys must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitweave.llm.text import staged

ROOT = b""
# Turns of the conversations that one trie refers to, after which it is written out and a new one begun.
TRIE_TURNS = 500_000
# Ids with all but these bits in common are listed together before a node's digest is computed.
ID_BITS = 12


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """An edge of the trie, from below depth ``start`` to ``end``, and the conversations that end there."""

    __slots__ = ("path", "sizes", "start", "end", "parent", "ends", "members", "first")

    def __init__(self, path: list[bytes], sizes: list[int], start: int, end: int, parent: Node | None):
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.ends, self.members, self.first = 0, 0, None


class ZFastTrie:
    """A trie of paths: lists of keys, one for each beginning, from the root's on."""

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.nodes, self.turns = [self.root], 0
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}  # by the first key below the parent's end

    def _place(self, node: Node) -> None:
        self.handles[node.path[fattest(node.start, node.end)]] = node
        self.edges[node.path[node.start + 1]] = node

    def exit(self, path: list[bytes]) -> tuple[Node, int]:
        """The last node whose edge ``path`` enters, and the depth to which both agree."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node, low = found, found.end
            else:
                node = found
                break
        if node.end < len(path) - 1 and node.path[node.end] == path[node.end]:
            node = self.edges.get(path[node.end + 1], node)
        low, high = max(node.start, 0), min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return node, low

    def insert(self, path: list[bytes], sizes: list[int], count: int, first: int) -> None:
        """Add ``count`` equal conversations, the smallest id being ``first``."""
        node, depth = self.exit(path)
        if depth < node.end:  # the edge is left half-way: its upper part becomes a node
            upper = Node(node.path, node.sizes, node.start, depth, node.parent)
            node.start, node.parent = depth, upper
            self._place(upper)
            self._place(node)
            self.nodes.append(upper)
            node = upper
        if depth < len(path) - 1:
            node = Node(path, sizes, depth, len(path) - 1, node)
            self._place(node)
            self.nodes.append(node)
            self.turns += len(path)
        node.ends += count
        node.first = first if node.first is None else min(node.first, first)

    def expanded(self) -> Iterator[tuple]:
        """key, parent, depth, size, members, ends and smallest id of every beginning."""
        for node in sorted(self.nodes, key=lambda node: -node.end):
            node.members += node.ends
            if node.parent:
                node.parent.members += node.members
                node.parent.first = min(node.first, node.first if node.parent.first is None else node.parent.first)
            for d in range(node.start + 1, node.end + 1):
                ends = node.ends if d == node.end else 0
                yield node.path[d], node.path[d - 1] if d else None, d, node.sizes[d], node.members, ends, node.first


def conversation_paths(conversations: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """conv_id, path (the key of every beginning, the root's first) and sizes (code points of each last text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(1)
            texts = pc.struct_field(turns.flatten(), "text")
            roles = pc.struct_field(turns.flatten(), "role")
            sizes = iter(pc.utf8_length(texts).to_pylist())
            parts = zip(roles.cast(pa.large_binary()).to_pylist(), texts.cast(pa.large_binary()).to_pylist())
            paths, lengths = [], []
            for count in pc.list_value_length(turns).to_pylist():
                state, path = hashlib.blake2b(digest_size=16), [ROOT]
                for _ in range(count):
                    role, text = next(parts)
                    state.update(b"%d:%d:" % (len(role), len(text)) + role + text)
                    path.append(state.digest())
                paths.append(path)
                lengths.append([0, *(next(sizes) for _ in range(count))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(lengths, pa.list_(pa.int64()))],
                ["conv_id", "path", "sizes"],
            )

    empty = F.lit("")
    turn = lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text"))
    turns = F.coalesce(F.transform(turns_column, turn), F.array().cast("array<struct<role:string,text:string>>"))
    rows = conversations.select(F.col(id_column).cast("long").alias("conv_id"), turns.alias("turns"))
    rows = rows.where(F.col("conv_id").isNotNull())
    hashes = rows.mapInArrow(hashed, "conv_id long, path array<binary>, sizes array<long>")
    return hashes.groupBy("conv_id").agg(F.min(F.struct("path", "sizes")).alias("one")).select("conv_id", "one.*")


def shared_beginnings(paths: DataFrame) -> DataFrame:
    """All nodes: key, parent, depth, size, n_convs, ends and conv_id (the smallest that passes)."""

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "parent", "depth", "size", "n_convs", "ends", "conv_id"]
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 5]

        def rows(trie: ZFastTrie) -> pa.RecordBatch:
            columns = zip(*trie.expanded())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        trie = None
        for batch in batches:
            equal: dict[bytes, list] = {}  # conversations of one batch that have all turns in common
            for conv_id, path, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                equal.setdefault(path[-1], [path, sizes, []])[2].append(conv_id)
            for path, sizes, ids in equal.values():
                trie = trie or ZFastTrie()
                trie.insert(path, sizes, len(ids), min(ids))
                if trie.turns > TRIE_TURNS:
                    yield rows(trie)
                    trie = None
        if trie:
            yield rows(trie)

    schema = "key binary, parent binary, depth long, size long, n_convs long, ends long, conv_id long"
    found = paths.mapInArrow(tries, schema)
    return found.groupBy("key", "parent", "depth", "size").agg(
        F.sum("n_convs").alias("n_convs"), F.sum("ends").alias("ends"), F.min("conv_id").alias("conv_id")
    )


def end_digests(paths: DataFrame) -> DataFrame:
    """key of a node and SHA-256 of the ascending, comma-joined ids of the conversations that end there."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == end:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((end, state.hexdigest()))
                end, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": end, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    ends = paths.select(F.element_at("path", -1).alias("end"), "conv_id", F.shiftright("conv_id", ID_BITS).alias("range"))
    # Ids come in short lists of one range each, which are hashed in turn: no list grows with a node's conversations.
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    lists = ends.groupBy("end", "range").agg(ids)
    return lists.withColumnRenamed("end", "key").repartition("key").sortWithinPartitions("key", "range").mapInArrow(
        digests, "key binary, ends_sha256 string"
    )


def prefix_tree(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations (id, array of role and text).

    conv_id (the smallest id among its members), depth, parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes at or below it),
    saved_tokens (code points at or below it that need no second computation,
    once a beginning is shared) and ends_sha256 (of the ids that end there).
    """
    paths = staged(conversation_paths(conversations, id_column, turns_column), "conversation_paths")
    nodes = staged(shared_beginnings(paths), "beginnings")

    saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    leaf = (F.col("n_convs") == F.col("ends")).cast("long").alias("leaf")
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    own = nodes.select("*", saved, leaf).select(
        "key", "parent", "depth", "n_convs", "ends", "conv_id",
        F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaves"),
        F.min("depth").over(whole).alias("top"), F.max("depth").over(whole).alias("last"),
    )
    own = staged(own.withColumn("children", (F.col("depth") < F.col("last")).cast("long")), "own_beginnings")

    # The sums of one conversation's own nodes go to every node before them.
    tops = own.where("depth = top and depth > 0")
    passed = tops.select("conv_id", "top", "saved", "leaves").join(paths, "conv_id").select(
        F.posexplode(F.slice("path", 1, F.col("top").cast("int"))).alias("at", "key"), "top", "saved", "leaves"
    )
    passed = passed.select("key", "saved", "leaves", (F.col("at") == F.col("top") - 1).cast("long").alias("children"))
    parents = own.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = tops.select("key", "parent").join(parents, "parent").select("key", "parent_conv_id")
    ends = end_digests(paths)

    rows = own.select("key", "conv_id", "depth", "top", "n_convs", "saved", "leaves", "children")
    for part in (passed, parents, ends):
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("saved", "leaves", "children")]
    only = [F.max(c).alias(c) for c in ("conv_id", "depth", "top", "n_convs", "parent_conv_id", "ends_sha256")]
    return rows.groupBy("key").agg(*sums, *only).select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
