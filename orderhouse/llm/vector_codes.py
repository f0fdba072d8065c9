"""Compress vectors to a few bytes each with codebooks fitted by dual-tree k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook for its position. The codebooks are fitted by
rounds of Lloyd's method: assign every part to its nearest entry, then move
each entry to the mean of its parts.

To assign parts, a tree over a block's parts and a tree over the entries are
walked down together. A pair of nodes is dropped as soon as a bound on the
distances between their boxes shows that another entry is nearer to every part
in the box. A node with one entry left is assigned whole, and its stored sum
goes to the entry. Only in leaves that stay open are distances computed, in
whole numbers. The trees over the parts are built once, kept in storage and
used in every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .storage import saved


class Tree:
    """Points in the order of a balanced tree; the nodes of a level are equal stretches of them."""

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        n = len(points)
        depth = max(0, (n // leaf).bit_length() - 1)
        self.starts = [np.arange((1 << d) + 1) * n >> d for d in range(depth + 1)]
        if order is None:
            order = np.arange(n)
            for starts in self.starts[:-1]:
                inside = points[order]
                low, high = np.minimum.reduceat(inside, starts[:-1]), np.maximum.reduceat(inside, starts[:-1])
                node = np.repeat(np.arange(len(low)), np.diff(starts))
                widest = (high - low).argmax(axis=1)
                order = order[np.lexsort((inside[np.arange(n), widest[node]], node))]
        self.order, self.points = order, points[order]
        self.low = [np.minimum.reduceat(self.points, s[:-1]) for s in self.starts]
        self.high = [np.maximum.reduceat(self.points, s[:-1]) for s in self.starts]


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point; ties go to the first. Exact for whole numbers below 2**22."""
    return ((entries * entries).sum(axis=1) - 2 * points @ entries.T).argmin(axis=1)


def _box_farther(low: np.ndarray, high: np.ndarray, entry_low: np.ndarray, entry_high: np.ndarray, rival: np.ndarray) -> np.ndarray:
    """Whether all entries in a box are farther than the rival from every point in the other box.

    The difference of the two squared distances is least in a corner of the
    points' box, and each coordinate can be taken by itself.
    """
    least = None
    for x in (low, high):
        gap = np.maximum(np.maximum(entry_low - x, x - entry_high), 0)
        term = gap * gap - (rival - x) ** 2
        least = term if least is None else np.minimum(least, term)
    return least.sum(axis=1) > 0


def _entry_farther(low: np.ndarray, high: np.ndarray, node: np.ndarray, entries: np.ndarray, entry: np.ndarray, rival: np.ndarray) -> np.ndarray:
    """The same for single entries, where the difference is linear in the point: its value in the middle less its reach."""
    middle, half = (low + high) / 2, (high - low) / 2
    squares = (entries * entries).sum(axis=1) - 2 * middle @ entries.T
    reach = np.einsum("ij,ij->i", half[node], np.abs(entries[entry] - rival[node]))
    return squares[node, entry] - (rival * (rival - 2 * middle)).sum(axis=1)[node] - 2 * reach > 0


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest entry of each point in tree order, and how many distances were computed for it."""
    groups = Tree(entries, 16)
    out = np.zeros(len(tree.points), int)
    node, group = np.zeros(1, int), np.zeros(1, int)
    level, last, single = 0, len(tree.low) - 1, False
    while True:
        low, high = (x[min(level, last)] for x in (tree.low, tree.high))
        rival = entries[_nearest((low + high) / 2, entries)]
        if single:
            kept = ~_entry_farther(low, high, node, groups.points, group, rival)
        else:
            kept = ~_box_farther(low[node], high[node], groups.low[level][group], groups.high[level][group], rival[node])
        node, group = node[kept], group[kept]
        if single:
            alone = np.bincount(node, minlength=len(low))[node] == 1
            starts = tree.starts[min(level, last)]
            for n, g in zip(node[alone], group[alone]):
                out[starts[n] : starts[n + 1]] = groups.order[g]
            node, group = node[~alone], group[~alone]
            if level >= last:
                break
        if level < last:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([group, group])
        if not single:
            # To the two halves of each group or, from the last level, to its entries.
            single = level == len(groups.low) - 1
            inner = groups.starts[level] if single else np.arange(len(groups.low[level]) + 1) * 2
            count = np.diff(inner)[group]
            node, group = np.repeat(node, count), np.repeat(inner[group] - np.cumsum(count) + count, count) + np.arange(count.sum())
        level += 1
    work = 0
    sort = np.lexsort((groups.order[group], node))
    node, group = node[sort], groups.order[group[sort]]
    edges = np.flatnonzero(np.diff(node, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(node)]):
        start, end = tree.starts[-1][node[a] : node[a] + 2]
        out[start:end] = group[a:b][_nearest(tree.points[start:end], entries[group[a:b]])]
        work += int(end - start) * int(b - a)
    return out, work


def totals(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per entry, the sum and the number of its points; nodes assigned whole add sums of their stretch."""
    owner, _ = assign(tree, entries)
    running = np.zeros((len(owner) + 1, entries.shape[1] + 1), np.int64)
    np.cumsum(tree.points, axis=0, out=running[1:, :-1], dtype=np.int64)
    running[1:, -1] = np.arange(1, len(owner) + 1)
    ends = np.append(np.flatnonzero(np.diff(owner)) + 1, len(owner))
    sums = np.diff(running[np.append(0, ends)], axis=0)
    out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    np.add.at(out, owner[ends - 1], sums)
    return out


def _blocks(rows: DataFrame, parts: int, block_rows: int, leaf: int) -> DataFrame:
    """Blocks of rows with their parts in the order of their trees."""
    kept = [c for c in rows.columns if c != "vector"]
    schema = T.StructType([T.StructField("rows", T.ArrayType(T.StructType([rows.schema[c] for c in kept]))), T.StructField("order", T.BinaryType()), T.StructField("points", T.BinaryType())])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                points = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), parts, -1)
                trees = [Tree(points[:, p], leaf) for p in range(parts)]
                inner = pa.StructArray.from_arrays([part[c] for c in kept], fields=[part.schema.field(c) for c in kept])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), inner),
                        pa.array([np.stack([t.order for t in trees]).astype(np.int32).tobytes()], pa.binary()),
                        pa.array([np.stack([t.points for t in trees]).tobytes()], pa.binary()),
                    ],
                    ["rows", "order", "points"],
                )

    return saved(rows.mapInArrow(block, schema), "vector-trees")


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, block_rows: int = 8192, leaf: int = 16
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as whole numbers by part, entry and position.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down. Returns vec_id,
    label, code (entry numbers in the order of the parts) and error (the squared
    distances of the parts to their entries, summed).

    A codebook begins as the parts of the rows with the least vec_ids; each
    round replaces an entry by its parts' mean, rounded down, and leaves one
    without parts as it is. Ties go to the lower entry. Vectors that are null or
    hold a null or a component that is not finite take no part, nor do those
    whose length differs from that of the least vec_id. Results are exact for
    components below 4096 in size. Without vectors the result is empty.

    Only the codebooks and their sums, of a fixed size, pass through the driver.
    """
    if entries > 256:
        raise ValueError("an entry's number must fit in a byte")
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    clean = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", scaled.alias("vector"))
    least = clean.orderBy("vec_id", "vector").limit(1).collect()
    width = len(least[0].vector) if least else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    clean = clean.where(F.size("vector") == width)
    first = [r.vector for r in clean.orderBy("vec_id", "vector").limit(entries).collect()] if width else []
    books = np.array(first, float).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    schema = T.StructType([vectors.schema["vec_id"], vectors.schema["label"]]).add("code", "binary").add("error", "long")
    if not width:
        return vectors.sparkSession.createDataFrame([], schema), books.astype(int)
    blocks = _blocks(clean, parts, block_rows, leaf)

    def trees(row: dict) -> list[Tree]:
        order = np.frombuffer(row["order"], np.int32).reshape(parts, -1)
        points = np.frombuffer(row["points"], float).reshape(parts, order.shape[1], -1)
        # The stored points are in tree order, so the tree is built over them as they are.
        return [Tree(p, leaf, np.arange(len(p))) for p in points]

    def summed(books: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    total += np.stack([totals(t, b) for t, b in zip(trees(row), books)])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "total"])

        return add

    for _ in range(rounds):
        found = blocks.select("order", "points").mapInArrow(summed(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.ravel()[[r.place for r in found]] = [r.total for r in found]
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books).astype(float)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                inner = row["rows"].flatten()
                order = np.frombuffer(row["order"][0].as_py(), np.int32).reshape(parts, -1)
                code, error = np.zeros((len(inner), parts), np.uint8), np.zeros(len(inner), np.int64)
                for p, tree in enumerate(trees({"order": row["order"][0].as_py(), "points": row["points"][0].as_py()})):
                    owner = assign(tree, books[p])[0]
                    code[order[p], p] = owner
                    error[order[p]] += ((tree.points - books[p][owner]) ** 2).sum(axis=1).astype(np.int64)
                codes = pa.array([c.tobytes() for c in code], pa.binary())
                yield pa.RecordBatch.from_arrays([inner.field("vec_id"), inner.field("label"), codes, pa.array(error)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, schema), books.astype(int)
