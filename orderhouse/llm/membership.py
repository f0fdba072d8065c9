"""Tell which documents are on a list of ids without exchanging their texts.

A join with a long list sends every row, text included, across the cluster.
Here the list becomes a bitmap of fixed size, small enough to broadcast
whatever the length of the list, in which every document looks up its id.
An id that is not on the list may share its bit with one that is. Those are
found by a join of ids alone and get a bitmap of their own; only documents
that both bitmaps name, a few, are settled by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import saved

#: Bits of a bitmap (16 MB), and of each of its rows, which Spark's bitmap functions fix.
BITS, ROW_BITS = 1 << 27, 1 << 15


def _place(seed: int) -> tuple:
    bit = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BITS))
    return F.shiftright(bit, 15), bit.bitwiseAND(F.lit(ROW_BITS - 1))


def with_hits(rows: DataFrame, ids: DataFrame, name: str, seed: int = 1) -> DataFrame:
    """``rows`` with a boolean column: true for every doc_id in ``ids`` and, by chance, for a few others."""
    part, bit = _place(seed)
    # Dealt by bitmap row first, so that ids are exchanged and not partly filled bitmaps.
    dealt = ids.select(part.alias("_part"), bit.alias("_bit")).repartition("_part")
    bitmap = saved(dealt.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")), "bitmap")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", part).join(F.broadcast(bitmap), "_part", "left").select(*rows.columns, hit.alias(name))


def marked(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column that tells whether their doc_id is in ``ids``; a null id is in no list."""
    ids = saved(ids.select("doc_id").distinct(), "ids")
    hits = with_hits(rows, ids, "_hit")
    chance = saved(hits.where("_hit").select("doc_id").join(ids, "doc_id", "left_anti"), "chance-hits")
    both = with_hits(hits, chance, "_doubt", seed=2)
    clear = both.where("NOT (_hit AND _doubt)").select(*rows.columns, F.col("_hit").alias(name))
    listed = ids.withColumn("_listed", F.lit(True))
    settled = both.where("_hit AND _doubt").join(listed, "doc_id", "left").select(*rows.columns, F.coalesce("_listed", F.lit(False)).alias(name))
    return clear.unionByName(settled)
