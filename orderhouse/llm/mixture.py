"""Mix sources to target weights by balanced (cube-method) sampling.

Every source gets a target number of words. A document of a source whose
target is ``f`` times its size is taken ``floor(f)`` times for certain and
once more with probability ``f - floor(f)``. Which documents get the extra
copy is decided by the cube method: probabilities move along directions
that keep both the number of documents and the number of words constant,
until each is 0 or 1. Blocks of documents are settled side by side; the
two or fewer documents a block leaves open meet in the next, much smaller
pass, and the last few are settled by trying every choice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Words and documents are balanced, so a step needs this many open documents.
STEP = 3


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeat: int) -> dict[str | None, float]:
    """Target words per source: shares by weight, none above ``max_repeat`` times its source.

    Sources take the weights in code point order (None last), repeating. What
    a source cannot take is shared out again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_weight = float(sum(sizes.values())), float(sum(weight.values()))
    # The source that reaches its limit first has the least limit per weight.
    for s in sorted(order, key=lambda s: max_repeat * sizes[s] / weight[s]):
        share = left * weight[s] / open_weight if open_weight > 0 else 0.0
        targets[s] = min(share, float(max_repeat * sizes[s]))
        left -= targets[s]
        open_weight -= weight[s]
    return targets


def _step(items: list[list[float]], random: Random) -> None:
    """Move the probabilities of up to three open items until one is 0 or 1; items are [size, probability, row]."""
    a, b = items[0], items[1]
    if len(items) == STEP:
        c = items[2]
        move = [b[0] - c[0], c[0] - a[0], a[0] - b[0]]
        if not any(move):
            move = [1.0, -1.0, 0.0]
    else:
        move = [1.0, -1.0]
    up = min(((1 - x[1]) / m if m > 0 else x[1] / -m) for x, m in zip(items, move) if m)
    down = min((x[1] / m if m > 0 else (1 - x[1]) / -m) for x, m in zip(items, move) if m)
    length = up if random.random() * (up + down) < down else -down
    for x, m in zip(items, move):
        p = x[1] + length * m
        x[1] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p


def flight(sizes: Sequence[int], probabilities: Sequence[float], random: Random) -> list[float]:
    """Settle all but two of the items (or fewer), keeping the expected count and words."""
    out = list(probabilities)
    active: list[list[float]] = []
    for row, (size, p) in enumerate(zip(sizes, probabilities)):
        if not 0 < p < 1:
            continue
        active.append([size, p, row])
        while len(active) == STEP:
            _step(active, random)
            for x in active:
                out[int(x[2])] = x[1]
            active = [x for x in active if 0 < x[1] < 1]
    if len(active) == 2 and active[0][0] == active[1][0]:
        _step(active, random)
        for x in active:
            out[int(x[2])] = x[1]
    return out


def landing(sizes: Sequence[int], probabilities: Sequence[float]) -> list[float]:
    """Settle the last open items with the choice that comes nearest the expected words."""
    rows = [i for i, p in enumerate(probabilities) if 0 < p < 1]
    aim = sum(sizes[i] * probabilities[i] for i in rows)
    best = min(product((0.0, 1.0), repeat=len(rows)), key=lambda take: abs(sum(sizes[i] * t for i, t in zip(rows, take)) - aim))
    out = list(probabilities)
    for i, t in zip(rows, best):
        out[i] = t
    return out


def _settle(open_docs: DataFrame, last: bool, seed: int) -> DataFrame:
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "doc_id", "size"], kind="stable")
        sizes = rows["size"].tolist()
        chance = flight(sizes, rows["chance"].tolist(), Random(seed * 1_000_003 + int(rows["draw"].iloc[0])))
        return rows.assign(chance=landing(sizes, chance) if last else chance)

    return open_docs.groupBy("source_no", "block").applyInPandas(block, open_docs.schema)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3, block_rows: int = 8192, seed: int = 1
) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target, whole, repeats, taken.

    ``docs`` needs doc_id, text and source; other columns are ignored. Size is
    the number of words (0 for a null or blank text). Null sources form a
    source of their own. Rows are judged one by one, so repeated rows may be
    taken differently. ``whole`` is how often every document of the source is
    taken; ``repeats`` is that or one more. An empty table gives an empty
    result. Reruns agree.

    One row per source passes through the driver: sources are a catalogue
    that the weights refer to one by one.
    """
    spark = docs.sparkSession
    sized = saved(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes"
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    targets = source_targets({r.source: r.words for r in totals}, weights, max_repeat)
    plan, most = [], 0
    for no, r in enumerate(totals):
        factor = targets[r.source] / r.words if r.words else 0.0
        whole = int(min(factor + 1e-9, max_repeat))
        blocks = -(-r.docs // block_rows)
        most = max(most, blocks)
        plan.append((no, r.source, r.words, float(targets[r.source]), whole, max(0.0, factor - whole) if factor - whole > 1e-9 else 0.0, blocks))
    sources = spark.createDataFrame(
        plan, "source_no int, name string, source_size long, target double, whole int, chance double, blocks long"
    )
    draw = F.xxhash64("doc_id", F.lit(seed))
    state = sized.join(sources, sized.source.eqNullSafe(sources.name)).select(
        "doc_id", "source", "size", "source_no", "source_size", "target", "whole", "chance", draw.alias("draw"), F.pmod(draw, "blocks").alias("block")
    )
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1) & (F.col("size") > 0)
    settled = []
    while True:
        settled.append(state.where(~is_open))
        state = saved(_settle(state.where(is_open), most <= 1, seed), "mix-pass")
        if most <= 1:
            break
        # A block leaves two documents open at most; the next pass holds only those.
        most = -(-2 * most // block_rows)
        state = state.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(most)), F.lit(most)))
    settled.append(state)
    done = settled[0]
    for part in settled[1:]:
        done = done.unionByName(part)
    repeats = F.col("whole") + F.when(F.col("size") > 0, F.col("chance")).otherwise(0).cast("int")
    return done.select("doc_id", "source", "size", "source_size", "target", "whole", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"))
