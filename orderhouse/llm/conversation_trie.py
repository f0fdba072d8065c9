"""The trie of conversations: which beginnings are shared, by how many, and what sharing them saves.

Built as a burst trie. Conversations lie as sorted suffixes in containers, each
under a head, the node that its conversations have in common. A container that
holds too many bursts: its head becomes a node of the upper trie, and its
conversations are dealt by their next turn to new containers. Only conversations
in oversized containers are touched again, several turns at a time. What is left
is sorted by Spark, and a sweep over the neighbours in each container yields its
nodes. The upper trie then adds up what its containers hold.

A turn is known by a hash of its role and text with the text's length, so a
conversation is a string of 24 bytes a turn. Texts are never gathered. Equal
conversations count as one with copies, so they never fill a container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .storage import saved

#: Bytes of a turn: 20 of its hash, and its text's length in the last 4.
WIDTH = 24
LEVELS = "first long, copies long, depth int, key binary, parent binary, chars long"
SWEPT = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, path_sha256 string, top binary"
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "path_sha256"]


def conversation_paths(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as one string of bytes: conv_id, path and path_sha256."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * WIDTH - 8)
    turn = F.struct("turn", F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("id"))
    whole = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = whole.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("path"))
    if without_turns is not None:
        paths = paths.unionByName(without_turns.select("conv_id", F.lit(b"").alias("path")))
    return saved(paths.withColumn("path_sha256", F.sha2("path", 256)), "conversation-paths")


def _keys(path: bytes, start: int, end: int) -> Iterator[bytes]:
    """The hashes of the path's first ``start`` turns, and of each longer beginning up to ``end`` turns."""
    running = sha256(path[: start * WIDTH])
    yield running.digest()
    for depth in range(start, end):
        running.update(path[depth * WIDTH : (depth + 1) * WIDTH])
        yield running.digest()


def _levels(start: int, steps: int):
    """The nodes that each path passes in the next ``steps`` turns, from depth ``start`` on."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, first, copies in zip(*(batch[c].to_pylist() for c in ("path", "first", "copies"))):
                end = min(start + steps - 1, len(path) // WIDTH)
                keys = [*_keys(path, start - 1, end)]
                for depth, parent, key in zip(range(start, end + 1), keys, keys[1:]):
                    rows.append((first, copies, depth, key, parent, int.from_bytes(path[depth * WIDTH - 4 : depth * WIDTH], "big")))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 6, types)], ["first", "copies", "depth", "key", "parent", "chars"])

    return each


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers, whose paths come in sorted order.

    Open nodes lie on a stack. A node that closes hands its sums to its parent,
    and waits there until the parent's least conversation is known.
    """
    out: list[tuple] = []
    stack: list[list] = []  # of nodes: least conv_id, conversations, leaves, saved, closed children, depth, characters, hash of the path if one ends here
    last, head = b"", 0

    def close() -> None:
        least, convs, leaves, kept, children, depth, chars, ends = stack.pop()
        node = (least, depth, convs, len(children), leaves or 1, kept + (convs - 1) * chars, ends)
        out.extend((c[0], c[1], least, *c[2:], None) for c in children)
        if stack:
            up = stack[-1]
            up[0], up[1], up[2], up[3] = min(up[0], least), up[1] + convs, up[2] + node[4], up[3] + node[5]
            up[4].append(node)
        else:
            out.append((node[0], node[1], None, *node[2:], last[: head * WIDTH]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 9, types)], [*NODE, "top"])

    for batch in batches:
        for path, first, copies, top in zip(*(batch[c].to_pylist() for c in ("path", "first", "copies", "head"))):
            shared = 0
            if stack and top == head and path.startswith(last[: head * WIDTH]):
                shared = top
                while shared < head + len(stack) - 1 and path[shared * WIDTH : (shared + 1) * WIDTH] == last[shared * WIDTH : (shared + 1) * WIDTH]:
                    shared += 1
            while stack and (not shared or stack[-1][5] > shared):
                close()
            last, head = path, top
            for depth in range(shared + 1 if shared else top, len(path) // WIDTH + 1):
                stack.append([first, 0, 0, 0, [], depth, int.from_bytes(path[depth * WIDTH - 4 : depth * WIDTH], "big"), None])
            node = stack[-1]
            node[0], node[1], node[7] = min(node[0], first), node[1] + copies, sha256(path).hexdigest()
        if len(out) > 10_000:
            yield batch_of(out)
            out.clear()
    while stack:
        close()
    yield batch_of(out)


def _upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a node adds to each node above it and, in the upper trie, to itself."""
    for batch in batches:
        rows = []
        for path, leaves, kept, upper in zip(*(batch[c].to_pylist() for c in ("path", "leaves", "saved", "upper"))):
            depth = len(path) // WIDTH
            for above, key in enumerate(_keys(path, 0, depth if upper else depth - 1)):
                rows.append((key, leaves, kept, int(above == depth - 1)))
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 4, types)], ["key", "leaves", "saved", "children"])


def conversation_trie(paths: DataFrame, most: int = 4096) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``paths``, the empty one included.

    ``paths`` comes from ``conversation_paths``, which reads conv_id, turn, role
    and text, null role and text as empty, and rows by turn, null first; the order
    of rows with the same turn depends on their role and text alone. Returns conv_id
    (the least that begins so), depth (turns), parent_conv_id, n_convs (conversations
    that begin so), n_children, n_leaves (longest beginnings below), saved (characters
    in turns that need not be stored again, for this node and all below) and, where a
    conversation ends, its path_sha256. A container holds ``most`` different
    conversations at most. Without conversations the result is empty.
    """
    distinct = saved(paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-paths")
    turns = (F.length("path") / WIDTH).cast("int")
    upper = distinct.agg(F.min("first").alias("conv_id"), F.sum("copies").alias("n_convs")).where("conv_id IS NOT NULL")
    upper = upper.select("conv_id", "n_convs", F.lit(0).alias("depth"), F.lit(sha256().digest()).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"))
    filed = None
    waiting, start, steps = distinct.where(turns >= 1), 1, 4
    while filed is None or not waiting.isEmpty():
        levels = waiting.select("path", "first", "copies").mapInArrow(_levels(start, steps), LEVELS)
        sizes = levels.groupBy("key", "parent", "depth", "chars").agg(F.min("first").alias("conv_id"), F.sum("copies").alias("n_convs"), F.count(F.lit(1)).alias("size"))
        burst = saved(sizes.where(F.col("size") > most).drop("size"), "burst-nodes")
        heads = levels.join(burst.select("key"), "key", "left_anti").groupBy("first").agg(F.min("depth").alias("head"))
        dealt = saved(waiting.select("path", "first", "copies").join(heads, "first", "left"), "dealt-paths")
        done = dealt.where("head IS NOT NULL")
        filed, upper = done if filed is None else filed.unionByName(done), upper.unionByName(burst)
        start, steps = start + steps, 2 * steps
        waiting = dealt.where(F.col("head").isNull() & (turns >= start))

    container = F.substring("path", F.lit(1), F.col("head") * WIDTH)
    swept = saved(filed.repartition(container).sortWithinPartitions("path").mapInArrow(_sweep, SWEPT), "swept-nodes")
    tops = swept.where("top IS NOT NULL")

    # The path of an upper node is the beginning of its least conversation's.
    upper = saved(upper, "upper-nodes")
    begun = upper.where("depth > 0").join(distinct, F.col("conv_id") == F.col("first"))
    begun = begun.select(F.substring("path", F.lit(1), F.col("depth") * WIDTH).alias("path"), F.lit(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.lit(True).alias("upper"))
    below = tops.select(F.col("top").alias("path"), F.col("n_leaves").alias("leaves"), "saved", F.lit(False).alias("upper"))
    sums = below.unionByName(begun).mapInArrow(_upwards, "key binary, leaves long, saved long, children long").groupBy("key")
    sums = sums.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.sum("children").alias("n_children"))
    parents = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(0).cast("long")
    upper = upper.join(sums, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", none).alias("saved"), F.lower(F.hex("key")).alias("path_sha256"),
    )
    parent = F.unhex(F.sha2(F.substring("top", F.lit(1), (F.col("depth") - 1) * WIDTH), 256))
    tops = tops.drop("parent_conv_id").withColumn("parent", parent).join(parents, "parent", "left")
    return swept.where("top IS NULL").select(NODE).unionByName(tops.select(NODE)).unionByName(upper.select(NODE))
