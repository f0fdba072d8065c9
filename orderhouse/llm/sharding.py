"""Shard documents by size, keeping equal texts together (best-fit decreasing)."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window, functions as F

from .storage import saved


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; an item enters the fullest bin that still has room for it.

    Bins stand in an ordered index of their remaining room, searched by
    halving. An item larger than ``capacity`` gets a bin of its own.
    """
    bins, room = [0] * len(sizes), []
    for n, i in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        at = bisect_left(room, (sizes[i], -1))
        left, number = room.pop(at) if at < len(room) else (max(capacity, sizes[i]), len(room))
        bins[i] = number
        insort(room, (left - sizes[i], number))
    return bins


def even_bins(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins, as even as the items allow.

    An item above the even share of what is left gets a bin of its own; the
    others go into the remaining bins, of the smallest capacity that suffices.
    """
    order, rest, alone = sorted(range(len(sizes)), key=lambda i: -sizes[i]), sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[order[alone]] * (shards - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    bins = [0] * len(sizes)
    for number, i in enumerate(order[:alone]):
        bins[i] = number
    others = sorted(order[alone:])
    for i, number in zip(others, _least_capacity([sizes[i] for i in others], shards - alone)):
        bins[i] = alone + number
    return bins


def _least_capacity(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins of the smallest capacity that suffices."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    high = low + max(sizes)
    best = best_fit_decreasing(sizes, high)
    while max(best) >= shards:
        high *= 2
        best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        low, high, best = (low, middle, bins) if max(bins) < shards else (middle + 1, high, best)
    return best


def shard_documents(docs: DataFrame, shards: int = 8, bundles: int = 4096, slot_rows: int = 4096) -> DataFrame:
    """Assign every document a shard and a slot in it: doc_id, size, text_crc32, shard, slot.

    ``docs`` needs doc_id and text; other columns are ignored. Size is the
    UTF-8 bytes of the text plus one (1 for a null text). Equal texts form a
    group that stays in one shard (null texts another), so shards are as even
    as the groups allow: one above the even share has a shard to itself. Repeated rows count one by one; an empty
    table gives an empty result.

    Groups above a ``bundles``-th of a shard are packed one by one, of which
    there are at most ``shards * bundles``; the others are first hashed into
    ``shards * bundles`` bundles. So the list packed on the driver has a fixed
    bound at any input size.
    """
    spark = docs.sparkSession
    sized = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(F.col("text").isNull(), "text").alias("text_key"),
        ),
        "shard-sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * (shards * bundles) > total).select(F.col("text_key").alias("item"), "bytes", F.lit(True).alias("alone"))
    bundle = F.pmod("text_key", F.lit(shards * bundles))
    small = groups.where(F.col("bytes") * (shards * bundles) <= total).groupBy(bundle.alias("item")).agg(F.sum("bytes").alias("bytes")).withColumn("alone", F.lit(False))
    items = sorted(large.unionByName(small).collect(), key=lambda r: (-r.bytes, r.alone, r.item))
    bins = even_bins([r.bytes for r in items], shards)
    schema = "item long, shard int"
    alone = spark.createDataFrame([(r.item, b) for r, b in zip(items, bins) if r.alone], schema).withColumnRenamed("shard", "own_shard")
    bundled = spark.createDataFrame([(r.item, b) for r, b in zip(items, bins) if not r.alone], schema)
    placed = saved(
        sized.join(F.broadcast(alone), sized.text_key == alone.item, "left")
        .drop("item")
        .join(F.broadcast(bundled), bundle == bundled.item, "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard")),
        "shard-rows",
    )
    # Slots are numbered within small sections of a shard, each starting where the sections before it end.
    sections = max(1, placed.count() // (shards * slot_rows))
    section = F.pmod(F.xxhash64("doc_id"), F.lit(sections))
    rows = placed.withColumn("section", section)
    before = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "section").agg(F.count("*").alias("n")).select("shard", "section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "section").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "section"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )
