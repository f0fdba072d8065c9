"""Score texts with a context-tree weighting model of their bytes, beside a word model.

Each byte is eight binary decisions. For every context of 0 to 5 preceding
bytes, each decision has a Krichevsky-Trofimov (KT) estimate from the bits
seen there in the training texts. The estimates of all depths are mixed
with the weights that context-tree weighting gives them: at each node, how
well its own estimate codes the training bits against the nodes below it.

Every context seen in training counts, however rare it is. Contexts that
end in the same SUFFIX bytes are weighed together in one task, so the tree's
size is not bound by the memory of any process; only the decisions after
shorter contexts, whose number has a fixed bound, are weighed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from .arrow_text import LOWER, Spans, sums, text_slices, texts, words
from .storage import saved

DEPTH = 5
SUFFIX = 3
CHUNK = 100_000
FREQUENT_SHARE = 1 << 20
MOST_SENT = (1 << 20) - 1
PAD = "\0" * DEPTH
WORD, GRAM, OTHER_GRAM = 0, 1, 2
END = 0
BITS = np.arange(8)
DECISIONS = (1 << BITS) | (np.arange(256)[:, None] >> (8 - BITS))  # the eight decisions of each byte
IS_ONE = (np.arange(256)[:, None] >> (7 - BITS)) & 1 == 1
COUNTS = "kind int, key long, n long"
SCORED = "row long, doc_id long, kind int, key long, n long, n_tokens long, n_known long, base double, score double"


class Table:
    """Values of 64-bit keys, looked up for whole arrays; ``missing`` for other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float | int):
        self.levels, self.missing = [], missing
        shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 2))
        multiplier = 0x9E3779B97F4A7C15
        keys = keys.astype(np.uint64)
        while len(keys) or not self.levels:
            size = 1 << (64 - int(shift))
            slots = ((keys * np.uint64(multiplier)) >> shift).astype(np.int64)
            own = np.full(size, -1, np.int64)
            own[slots] = np.arange(len(keys))
            filled = own >= 0
            level_keys, level_values = np.zeros(size, np.uint64), np.full(size, missing, values.dtype)
            level_keys[filled], level_values[filled] = keys[own[filled]], values[own[filled]]
            self.levels.append((np.uint64(multiplier), shift, level_keys, level_values))
            left = own[slots] != np.arange(len(keys))
            keys, values = keys[left], values[left]
            multiplier = multiplier * 0xD6E8FEB86659FD93 % 2**64 | 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), self.missing, self.levels[0][3].dtype), slice(None)
        for multiplier, shift, level_keys, level_values in self.levels:
            slots = (keys[left] * multiplier) >> shift
            out[left] = np.where(level_keys[slots] == keys[left], level_values[slots], self.missing)
            left = np.flatnonzero(out == self.missing)
        return out


def _gram_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the DEPTH bytes before it, and the bytes before each text.

    A zero byte ends each text, and contexts reach back into zero bytes only.
    """
    data, offsets = texts(pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), pa.scalar(PAD, pa.large_string()), pa.scalar("", pa.large_string())))
    keys = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        keys[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    scored = np.ones(len(data), bool)
    for back in range(1, DEPTH):
        scored[offsets[1:] - back] = False
    return keys[scored], offsets - (DEPTH - 1) * np.arange(len(offsets))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 4."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the KT probability of that many zeros and ones."""
    value = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return np.where(zeros + ones > 0, value, 0.0)


def _summed(at: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sums of each key's values."""
    keys, place = np.unique(at, return_inverse=True)
    return keys, *(np.bincount(place.ravel(), v.ravel(), len(keys)) for v in values)


def _up(depths: range, at: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray) -> tuple[list, tuple]:
    """From the leaves up: how much of each decision's weight its own estimate has, and the sums for the next depth.

    A decision's key is its context, then the bits of the byte decided before
    it; without its first byte, it is that of the same decision one depth higher.
    """
    levels = []
    for depth in depths:
        own, below = np.ones(len(at)), _kt(zeros, ones)
        if depth < DEPTH:
            both = np.logaddexp(below, split)
            own, below = np.exp(below - both), both - np.log(2)
        levels.append((depth, at, zeros, ones, own))
        at, zeros, ones, split = _summed(at & ((1 << 8 * depth) - 1), zeros, ones, below)
    return levels, (at, zeros, ones, split)


def _down(levels: list, above: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """From the root down: mix the estimates of all depths. What is unseen has the chance it has one depth higher."""
    for depth, at, zeros, ones, own in reversed(levels):
        up = np.searchsorted(above[0], at & ((1 << 8 * depth) - 1))
        mixed, left, chance = (x[up] for x in above[1:])
        estimate = (ones + 0.5) / (zeros + ones + 1)
        chance = np.where(zeros + ones > 0, mixed + left * estimate, chance)
        above = at, mixed + left * own * estimate, left * (1 - own), chance
    return above


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted grams in chunks that hold all grams of each suffix."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK:
            table = pa.Table.from_batches(held)
            suffix = table["suffix"].to_numpy()
            cut = int(np.searchsorted(suffix, suffix[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            rows -= cut
    if rows:
        yield pa.Table.from_batches(held)


def _deep_levels(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, list, tuple]:
    """The decisions of each gram and their bits, and the levels whose contexts hold a whole suffix."""
    key, trained = chunk["key"].to_numpy(), chunk["trained"].to_numpy()
    symbol = key & 255
    at, one = (key - symbol)[:, None] | DECISIONS[symbol], IS_ONE[symbol]
    at5, zeros, ones = _summed(at, np.where(one, 0, trained[:, None]), np.where(one, trained[:, None], 0))
    return at, one, *_up(range(DEPTH, SUFFIX - 1, -1), at5, zeros, ones, zeros)


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log10 probability of each gram's last byte after the others: key, n, log10.

    ``grams`` needs distinct keys, n, and how often each occurs in training
    (``trained``, which may be 0).
    """
    suffix = F.shiftright("key", 8).bitwiseAND((1 << 8 * SUFFIX) - 1)
    dealt = grams.select("key", "n", "trained", suffix.alias("suffix")).repartition("suffix").sortWithinPartitions("suffix")

    def shallow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _deep_levels(chunk)[3]], ["at", "zeros", "ones", "split"])

    sums_above = dealt.mapInArrow(shallow, "at long, zeros double, ones double, split double").groupBy("at")
    found = sums_above.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "split"))).orderBy("at").toArrow()
    levels, _ = _up(range(SUFFIX - 1, -1, -1), *(found[c].to_numpy() for c in ("at", "zeros", "ones", "split")))
    root = np.zeros(1, np.int64), np.zeros(1), np.ones(1), np.full(1, 0.5)
    above = grams.sparkSession.sparkContext.broadcast(_down(levels, root))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            at, one, levels, _ = _deep_levels(chunk)
            keys, _, _, chance = _down(levels, above.value)
            chance = chance[np.searchsorted(keys, at)]
            log10 = np.log10(np.where(one, chance, 1 - chance)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(chunk[c].to_numpy()) for c in ("key", "n")] + [pa.array(log10)], ["key", "n", "log10"])

    return dealt.mapInArrow(score, "key long, n long, log10 double")


def _counted(docs: DataFrame, training: Column) -> DataFrame:
    """How often each word, and each byte after its DEPTH preceding bytes, occurs in the training texts.

    The other texts' bytes are counted apart, as OTHER_GRAM.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in held[kind]])).astype(np.int64)

        def rows(kind: int) -> Iterator[pa.RecordBatch]:
            keys, n = merged(kind)
            held[kind] = []
            for at in range(0, len(keys), 100_000):
                part = keys[at : at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(n[at : at + 100_000])], ["kind", "key", "n"])

        for part in text_slices(batches):
            learned = part.filter(part["training"])["text"]
            end = (np.array([END], np.uint64), np.array([len(learned)]))
            if len(learned):
                held[WORD] += [np.unique(_word_keys(learned)[0], return_counts=True), end]
                held[GRAM].append(np.unique(_gram_keys(learned)[0], return_counts=True))
            if len(learned) < len(part):
                other = part.filter(pc.invert(part["training"]))["text"]
                held[OTHER_GRAM].append(np.unique(_gram_keys(other)[0], return_counts=True))
            for kind in (WORD, GRAM, OTHER_GRAM):
                if sum(len(k) for k, _ in held[kind]) > 3_000_000:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > 1_500_000:
                        yield from rows(kind)
        for kind in (WORD, GRAM, OTHER_GRAM):
            if held[kind]:
                yield from rows(kind)

    marked = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    return marked.mapInArrow(count, COUNTS).groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with A to Z in lower case, and the words before each text."""
    data, offsets = texts(column)
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    return Spans(data).hashes(starts, ends), bounds


def _most_frequent(grams: DataFrame) -> Column:
    """Whether a gram is so frequent that it and all that are more frequent are at most MOST_SENT."""
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(grams.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > MOST_SENT:
            break
        least = row["size"]
    return F.lit(False) if least is None else size >= least


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text under a word model and the byte model.

    ``docs`` needs doc_id and text; other columns are ignored. The models
    learn from the rows where ``training`` holds. Returns doc_id, n_tokens
    (words and one end), n_known (those seen in training), train_tokens,
    base_score (smoothed word frequencies) and score (the context tree). A
    null text is empty. Repeated rows are scored one by one. Without training
    rows nothing is known and every byte gets the same chance.

    Words are told apart by 64-bit hashes. Words that make up at least one in
    ``2 ** 20`` training tokens, so at most that many, are sent to all tasks,
    and so are the ``2 ** 20`` most frequent bytes with their contexts; the
    others are looked up by a join.
    """
    counts = saved(_counted(docs, training), "text-counts")
    known_words = counts.where(F.col("kind") == WORD)
    tokens, distinct = known_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = (F.col("n") * FREQUENT_SHARE >= tokens) | (F.col("key") == END)
    frequent = known_words.where(often).select("key", "n").toArrow()
    trained = F.sum(F.when(F.col("kind") == GRAM, F.col("n")).otherwise(0))
    grams = counts.where(F.col("kind") != WORD).groupBy("key").agg(F.sum("n").alias("n"), trained.alias("trained"))
    grams = saved(gram_scores(grams), "gram-scores")
    sent = _most_frequent(grams)
    common = grams.where(sent).select("key", F.col("log10").cast("float")).toArrow()
    # Sent as plain arrays: the lookup tables made of them are several times larger.
    model = docs.sparkSession.sparkContext.broadcast((
        (frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy().astype(np.int64), 0),
        (common["key"].to_numpy().view(np.uint64), common["log10"].to_numpy(), 1),
    ))
    whole = tokens + 0.1 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts, gram_log10 = (Table(*values) for values in model.value)
        ends = int(word_counts[np.array([END], np.uint64)][0])
        for part in text_slices(batches):
            hashes, bounds = _word_keys(part["text"])
            seen = word_counts[hashes]
            log10 = np.where(seen > 0, np.log10((seen + 0.1) / whole) if whole else 0.0, 0.0)
            keys, edges = _gram_keys(part["text"])
            chance = gram_log10[keys].astype(float)
            row = part["row"].to_numpy()
            base = sums(log10, bounds) + (np.log10((ends + 0.1) / whole) if whole else 0.0)
            none = np.zeros(len(row), np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["doc_id"], *(pa.array(x) for x in (none.astype(np.int32), row, none, np.diff(bounds) + 1, sums(seen > 0, bounds) + (ends > 0), base, sums(np.where(chance > 0, 0.0, chance), edges)))], NAMES
            )
            # Words and bytes that are not frequent: one row for each text and key.
            for kind, keys, at, bounds in ((WORD, hashes, np.flatnonzero(seen == 0), bounds), (GRAM, keys, np.flatnonzero(chance > 0), edges)):
                text_no = np.searchsorted(bounds, at, "right") - 1
                order = np.lexsort((keys[at], text_no))
                key, text_no = keys[at][order], text_no[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (text_no[1:] != text_no[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(key)))
                zero = np.zeros(len(first), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[text_no[first]]), part["doc_id"].take(pa.array(text_no[first])), *(pa.array(x) for x in (np.full(len(first), kind, np.int32), key[first].view(np.int64), n, zero, zero, zero.astype(float), zero.astype(float)))], NAMES
                )

    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, SCORED)
    rare = known_words.where(~often).select("kind", "key", F.col("n").alias("seen"), F.lit(0.0).alias("log10"))
    rare = rare.unionByName(grams.where(~sent).select(F.lit(GRAM).alias("kind"), "key", F.lit(None).cast("long").alias("seen"), "log10"))
    log10 = F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / F.lit(whole)) if whole else F.lit(0.0)
    return (
        parts.join(rare, ["kind", "key"], "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("seen").isNull(), 0).otherwise(F.col("n"))).alias("n_known"),
            F.sum(F.col("base") + F.when(F.col("kind") == WORD, F.col("n") * log10).otherwise(0.0)).alias("base_score"),
            F.sum(F.col("score") + F.when(F.col("kind") == GRAM, F.col("n") * F.col("log10")).otherwise(0.0)).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )


NAMES = [c.split()[0] for c in SCORED.split(", ")]
