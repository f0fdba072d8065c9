"""Quality rules judged for documents and for their hosts.

Each document is judged by its own words and lines. Each rule's failures are
then added up by host; each host's failure rate is shrunk towards the rate
usual among hosts, so a host with few documents is not condemned by one or
two. What speaks against a document is its own failures and its host's rates.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


def _repeated_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, given the windows' sorted (key, start) pairs."""
    same = lambda x, i: (F.get(windows, i - 1)["key"] == x["key"]) | (F.get(windows, i + 1)["key"] == x["key"])
    starts = F.sort_array(F.transform(F.filter(windows, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["start"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    # A window adds the words that the one before it does not already cover.
    add = lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last"))
    return F.aggregate(starts, start, add, lambda seen: seen["words"])


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of each text."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(*keep, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    keys = words.withColumn(
        "_keys",
        F.when(
            F.size("_words") >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
        ).otherwise(F.array().cast("array<long>")),
    )
    # Most texts repeat no window, which a set tells sooner than a sort.
    pairs = F.transform("_keys", lambda k, i: F.struct(k.alias("key"), i.alias("start")))
    windows = keys.withColumn("_windows", F.when(F.size(F.array_distinct("_keys")) < F.size("_keys"), F.sort_array(pairs)))
    lines = windows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
    return lines.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_windows").isNull(), 0).otherwise(_repeated_words(F.col("_windows"))).cast("long").alias("n_repeat_words"),
    )


def host_rates(judged: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Each host's failure rate under each rule, shrunk by a beta prior fitted to all hosts' rates under that rule.

    The prior's mean and variance are those of the hosts' own rates. Hosts
    that all agree leave no variance to fit; their rates then stay as they are.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules))
    rates = [F.col(r) / F.col("docs") for r in rules]
    fitted = hosts.agg(*(f(rate) for rate in rates for f in (F.avg, F.var_samp))).first()
    shrunk = []
    for rule, mean, variance in zip(rules, fitted[::2], fitted[1::2]):
        strength = max(mean * (1 - mean) / variance - 1, 0.0) if variance else 0.0
        shrunk.append(((F.col(rule) + strength * (mean or 0.0)) / (F.col("docs") + strength)).alias(rule))
    return hosts.select(host, *shrunk)


def judge_documents(
    docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30, max_host_rate: float = 0.5,
    max_symbol_percent: int = 10, max_dup_line_percent: int = 30, word_length: tuple[int, int] = (3, 10),
) -> DataFrame:
    """Measures of each document with base_failed and kept.

    ``docs`` needs doc_id, text and the host column; other columns are
    ignored. A document fails the base rule with fewer than ``min_words``
    words, or with more than ``max_repeat_percent`` percent of them in
    repeated windows. Three more rules limit the symbols per 100 words, the
    percentage of lines that repeat an earlier one, and the mean word length.
    A null or empty text has no words and fails. Documents without a host
    count as one host. A document is kept if its failures and its host's
    shrunk failure rates, summed over all rules, are at most
    ``max_host_rate``: one failure is enough to drop it, and so is a host that
    fails too often. Repeated rows count one by one.
    """
    n_words, shortest, longest = F.col("n_words"), *word_length
    rules = {
        "base_failed": (n_words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        "symbols_failed": 100 * F.col("n_symbols") > max_symbol_percent * n_words,
        "lines_failed": 100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines"),
        "length_failed": (F.col("word_chars") < shortest * n_words) | (F.col("word_chars") > longest * n_words),
    }
    measured = text_measures(docs.select("doc_id", "text", F.col(host).alias("host")), ["doc_id", "host"])
    judged = saved(measured.withColumns(rules), "judged")
    total = lambda columns: sum((F.col(c).cast("double") for c in columns), F.lit(0.0))
    rates = host_rates(judged, "host", list(rules)).select(F.col("host").alias("rated_host"), total(rules).alias("host_rate"))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated_host"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (total(rules) + F.col("host_rate") <= max_host_rate).alias("kept"),
    )
