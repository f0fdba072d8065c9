"""Join texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one node. Each node has a signature of
MinHash values; nodes that agree in a band of four values are candidates.
Their values are then compared a few at a time, and a pair is dropped as
soon as the posterior probability that its similarity reaches the threshold
is negligible. What remains falls into small groups, in which similarities
are computed exactly from the shingle sets.

Pairs are compared inside a task and never become rows: a task returns how
many partners each node has, and just enough links to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .arrow_text import mixed, shingles, text_slices
from .components import components
from .membership import with_hits
from .storage import in_small_batches, saved

VALUES, BAND, STEP = 128, 4, 16
TILE_NODES, TILE_SHINGLES = 1024, 1 << 21
_FACTORS = np.random.default_rng(11).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bits of each text's least hash under every hash function."""
    out = np.empty((len(bounds) - 1, VALUES), np.uint16)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(keys * factor, bounds[:-1]) & np.uint64(0xFFFF)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step of values: the fewest matches that leave a chance above ``tolerance`` of reaching ``threshold``.

    With a uniform prior, similarity has a beta posterior; its tail above the
    threshold equals that of a binomial distribution.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely_links(signature: np.ndarray, least: list[int]) -> list[tuple[int, int]]:
    """Links that connect all nodes joined by pairs that pass every step."""
    links, waiting = [], np.arange(len(signature))
    while len(waiting):
        found, waiting = [int(waiting[0])], waiting[1:]
        while found and len(waiting):
            own = found.pop()
            left, matches = np.arange(len(waiting)), np.zeros(len(waiting), np.int64)
            for step, enough in enumerate(least):
                part = slice(step * STEP, (step + 1) * STEP)
                matches = matches + (signature[waiting[left], part] == signature[own, part]).sum(axis=1)
                left, matches = left[matches >= enough], matches[matches >= enough]
            links += [(own, int(other)) for other in waiting[left]]
            found += waiting[left].tolist()
            waiting = np.delete(waiting, left)
    return links


def common_shingles(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two sets share."""
    node = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # a shingle of one set only is shared by none
    shared = count[shingle] > 1
    node, column = node[shared], number[shingle[shared]]
    order = np.argsort(column, kind="stable")
    node, column = node[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [at, at + columns])
        has = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - at)), np.float32)
        has[node[low:high], column[low:high] - at] = 1
        common += has @ has.T
    return common


def _tiles(members: DataFrame, group: list[str], blocks: Column) -> DataFrame:
    """Repeat members so that any two of a group meet in one tile; a group of one block has one tile."""
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.withColumn("blocks", blocks.cast("long"))
        .withColumn("block", own)
        .withColumn("other", other)
        .withColumn("tile", F.struct(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    )


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, node (the key of the shingle set), n (its size) and the signature of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, bounds = shingles(part["text"])
            node = mixed(np.add.reduceat(mixed(keys), bounds[:-1])).view(np.int64)
            rows = [s.tobytes() for s in signatures(keys, bounds)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(node), pa.array(np.diff(bounds)), pa.array(rows, pa.binary())], ["doc_id", "node", "n", "signature"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(sign, "doc_id long, node long, n long, signature binary")


def _likely(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links between nodes that are likely similar."""
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)), lambda i: F.substring(F.col("signature"), i * 2 * BAND + 1, F.lit(2 * BAND))))
    banded = saved(nodes.select("node", band.alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket")), "bands")
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")).where("size > 1")
    # Many buckets hold the very same nodes; one of them is enough.
    buckets = saved(buckets.groupBy("size", "members").agg(F.min("bucket").alias("bucket")), "buckets")
    members = _tiles(banded.join(buckets, "bucket"), ["bucket"], F.ceil(F.col("size") / TILE_NODES))
    tiles = members.select("node", "tile").join(nodes.select("node", "signature"), "node").groupBy("tile").agg(F.collect_list(F.struct("node", "signature")).alias("members"))
    least = least_matches(threshold, tolerance)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                node = members.values.field("node").to_numpy()
                signature = np.frombuffer(b"".join(members.values.field("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
                found += [(node[a], node[b]) for a, b in likely_links(signature, least)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return tiles.select("members").mapInArrow(link, "a long, b long")


def _verified(docs: DataFrame, nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """For nodes of each group: the documents similar to them, and a link to the least node that their tile connects them with."""
    members = saved(nodes.join(groups, "node").select("node", "n", "copies", F.col("first_doc").alias("doc_id"), F.col("component").alias("group")), "members")
    sizes = saved(members.groupBy("group").agg(F.count("*").alias("size"), F.sum("n").alias("shingles")), "group-sizes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, bounds = shingles(part["text"])
            # A document that shares its id with another text is not the one looked for.
            same = mixed(np.add.reduceat(mixed(keys), bounds[:-1])).view(np.int64) == part["node"].to_numpy()
            rows = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part["node"], part["copies"], part["group"], pa.array(rows, pa.binary())], ["node", "copies", "group", "shingles"]).filter(pa.array(same))

    # Most documents are in no group; their texts stay where they are.
    likely = with_hits(docs.select("doc_id", "text"), members, "_hit").where("_hit").drop("_hit")
    sets = likely.join(members, "doc_id").mapInArrow(read, "node long, copies long, group long, shingles binary")
    blocks = F.ceil(F.greatest(F.col("size") / TILE_NODES, F.col("total") / TILE_SHINGLES))
    tiles = (
        _tiles(sets.join(sizes.withColumnRenamed("shingles", "total"), "group"), ["group"], blocks)
        .groupBy("tile")
        .agg(F.collect_list(F.struct("node", "copies", "block", "shingles")).alias("members"))
        .select("tile.low", "tile.high", "members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, members in zip(batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]):
                fields = [members.values.field(k) for k in ("node", "copies", "block")]
                node, first = np.unique(fields[0].to_numpy(), return_index=True)
                copies, block = (f.to_numpy()[first] for f in fields[1:])
                packed = members.values.field("shingles")
                sets = [np.frombuffer(packed[int(i)].as_buffer(), np.uint64) for i in first]
                common, size = common_shingles(sets), np.array([len(s) for s in sets], np.float32)
                similar = common >= threshold * (size[:, None] + size - common) - 1e-3
                np.fill_diagonal(similar, False)
                if low != high:  # pairs within a block belong to that block's own tile
                    similar &= block[:, None] != block
                links, label = similar @ copies, np.full(len(node), -1)
                for i in range(len(node)):  # nodes are in order, so a label is the least of its part
                    reach = [i] if label[i] < 0 else []
                    while reach:
                        new = np.flatnonzero(similar[reach.pop()] & (label < 0))
                        label[new] = i
                        reach += new.tolist()
                    label[i] = i if label[i] < 0 else label[i]
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64)), pa.array(node[label])], ["node", "links", "least"])

    return tiles.mapInArrow(verify, "node long, links long, least long")


def similar_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The class of every document and how many others it is similar to: doc_id, class_id, n_links.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are
    compared by their distinct runs of five words; a text of fewer words is
    one run, and texts without words equal each other. Documents linked by a
    similarity of at least ``threshold``, directly or through others, form a
    class named by its least doc_id. Copies count as links. A null text is
    empty; repeated rows count as copies. An empty table gives an empty result.

    The chance of missing a pair is below 1e-7 for its bands and about
    ``tolerance`` for its values.
    """
    signed = saved(_signed(docs), "signed")
    nodes = saved(
        signed.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.max("n").alias("n"), F.max("signature").alias("signature")), "nodes"
    )
    groups = components(_likely(nodes, threshold, tolerance))
    verified = saved(_verified(docs, nodes, groups, threshold), "verified")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = saved(components(verified.select(F.col("node").alias("a"), F.col("least").alias("b"))), "classes")
    named = nodes.select("node", "copies", "first_doc").join(links, "node", "left").join(classes, "node", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "node")), "named")
    firsts = saved(named.groupBy("component").agg(F.min("first_doc").alias("class_id")), "firsts")
    of_node = saved(named.join(firsts, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "node-classes")
    return signed.select("doc_id", "node").join(of_node, "node").select("doc_id", "class_id", "n_links")
