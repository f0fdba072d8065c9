"""Exact search for the highest inner products with a pivot table.

Some vectors serve as pivots. The distances of every vector to all pivots
are computed once and stored. By the triangle inequality they bound the
distance of a query to a vector from below, and so their inner product from
above. Vectors near the same pivot are stored together, so that a query can
rule out a whole block by the range of its distances. In the other blocks,
vectors are evaluated from the highest bound down, until no bound reaches the
scores already found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import saved

BLOCK = "ids binary, vectors binary, squares binary, to_pivots binary"


def whole_numbers(lists: pa.Array, scale: int, width: int) -> np.ndarray:
    """Vectors scaled and rounded down to whole numbers; shorter ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def distances(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths, and distances to the pivots."""
    x, p = vectors.astype(float), pivots.astype(float)
    squares = (x * x).sum(axis=1)
    return squares, np.sqrt(np.maximum(squares[:, None] + (p * p).sum(axis=1) - 2 * x @ p.T, 0))


def bounded_scores(squares_q: float, squares: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Upper bounds of inner products, given by how much distances at least are, widened by more than their rounding."""
    return (squares_q + squares - gaps * gaps) / 2 + 1e-6 * (squares_q + squares) + 1


def block_bounds(squares_q: np.ndarray, to_pivots_q: np.ndarray, squares: np.ndarray, to_pivots: np.ndarray) -> np.ndarray:
    """For each query, an upper bound of its inner products with all vectors of a block."""
    below, above = to_pivots.min(axis=0) - to_pivots_q, to_pivots_q - to_pivots.max(axis=0)
    return bounded_scores(squares_q, squares.max(), np.maximum(below, above).max(axis=1, initial=0))


def highest(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int, least: int, step: int = 64) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a block that are not below ``least``; ties go to the smaller id."""
    order = np.flatnonzero((bounds >= least) & (ids != query_id))
    order = order[np.argsort(-bounds[order], kind="stable")]
    best: list[tuple[int, int]] = []
    at = 0
    while at < len(order):
        part = order[at : at + step]
        if len(best) == k and bounds[part[0]] < -best[-1][0]:
            break
        scores = vectors[part] @ query
        high = scores >= (-best[-1][0] if len(best) == k else least)
        best = sorted([*best, *zip((-scores[high]).tolist(), ids[part[high]].tolist())])[:k]
        # The longer the search, the less a few vectors too many cost.
        at, step = at + step, 2 * step
    return [(-s, i) for s, i in best if -s >= least]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 32, block_rows: int = 4096, query_rows: int = 512
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding; other columns are ignored.
    Components are scaled and rounded down to whole numbers. Vectors that are
    null or hold a null or a component that is not finite take no part, nor do
    rows without a vec_id; a shorter vector counts as filled up with zeros. A row is never its own
    partner, nor is another row with the same vec_id. An empty table gives an
    empty result.

    Queries and vectors meet in blocks, so a task holds one block of each.
    Pivots are a fixed number of rows, sent to all tasks.
    """
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    width = clean.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vec_id", "vector").toArrow().combine_chunks()
    pivot_ids = chosen["vec_id"].to_numpy()
    pivot = whole_numbers(pa.concat_arrays(chosen["vector"].chunks), scale, width) if len(chosen) else np.zeros((0, width), np.int64)

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = distances(whole_numbers(batch["vector"], scale, width), pivot)[1].argmin(axis=1) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], [*batch.schema.names, "nearest"])

    def in_blocks(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), rows):
                    part = batch.slice(at, rows)
                    x = whole_numbers(part["vector"], scale, width)
                    columns = part["vec_id"].to_numpy(), x, *distances(x, pivot)
                    yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "vectors", "squares", "to_pivots"])

        return block

    def opened(row: dict, prefix: str = "") -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
        table = (np.frombuffer(row[prefix + c], t).reshape(len(ids), -1) for c, t in (("vectors", np.int64), ("squares", float), ("to_pivots", float)))
        x, squares, to_pivots = table
        return ids, x, squares[:, 0], to_pivots

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[tuple[int, bytes], int] = {}  # the k-th best score that a query has found so far
        for batch in batches:
            for row in batch.to_pylist():
                ids, block, squares, to_pivots = opened(row)
                query_ids, queries, squares_q, to_pivots_q = opened(row, "query_")
                found = []
                best_here = block_bounds(squares_q, to_pivots_q, squares, to_pivots)
                for query_id, query, sq, to, most in zip(query_ids.tolist(), queries, squares_q, to_pivots_q, best_here):
                    key = query_id, query.tobytes()
                    if key not in reached:
                        # Pivots are rows too: a vector must reach the k-th best of them.
                        known = np.sort((pivot @ query)[pivot_ids != query_id])
                        reached[key] = int(known[-k]) if len(known) >= k else -(2**62)
                    if most < reached[key]:
                        continue
                    bounds = bounded_scores(sq, squares, np.abs(to_pivots - to).max(axis=1))
                    best = highest(query, query_id, ids, block, bounds, k, reached[key])
                    if len(best) == k:
                        reached[key] = max(reached[key], best[-1][0])
                    found += [(query_id, i, s) for s, i in best]
                columns = [*zip(*found)] or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    # Ranges of pivot and id keep neighbours together, yet split a pivot that has a large share of all rows.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "vec_id long, vector array<double>, is_query boolean, nearest int"
    grouped = clean.mapInArrow(find_nearest, schema).repartitionByRange(parts, "nearest", "vec_id").sortWithinPartitions("nearest", "vec_id")
    blocks = saved(grouped.mapInArrow(in_blocks(block_rows), BLOCK), "vector-blocks")
    queries = saved(clean.where("is_query").mapInArrow(in_blocks(query_rows), BLOCK), "query-blocks")
    pairs = blocks.crossJoin(queries.select(*[F.col(c).alias(f"query_{c}") for c in queries.columns]))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
