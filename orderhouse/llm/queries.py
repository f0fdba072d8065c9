"""One function per corpus report, each taking (spark, folder) and reading the folder's whole tables."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .chat_windows import chat_windows, read_turns, unescaped
from .context_tree import score_texts
from .conversation_trie import conversation_paths, conversation_trie
from .host_rules import judge_documents
from .language import identify_languages
from .mixture import mix_sources
from .packing import pack_documents
from .repeats import remove_repeats
from .sharding import shard_documents
from .similar_texts import similar_texts
from .site_style import extract_main_text
from .storage import saved
from .top_inner_products import top_inner_products
from .vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens: one row per piece."""
    return pack_documents(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to source weights 1, 2, 3: how many words of each the mix takes."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged by quality rules, for themselves and for their source."""
    return judge_documents(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    shards = shard_documents(_table(spark, folder, "documents"))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id; without an id, fold 0, which is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in five is never learned from."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(_fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; one fold in ten is never learned from."""
    scored = score_texts(_table(spark, folder, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many others it is similar to."""
    return similar_texts(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    return remove_repeats(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as four bytes each, with what that loses by vector and by label, and a checksum of the codebooks."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"))
    codes = saved(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    books_sha256 = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_sha256).alias("codebooks_sha256")
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say, and what is learned from them, as read back from their text."""
    windows = read_turns(chat_windows(turns))
    said = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring("text", s["start"] + 1, s["length"]))), "")
    parts = windows.select("conv_id", F.struct("window", said.alias("said"), learned.alias("learned")).alias("part"), F.size("said").alias("n"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    whole = whole.select("conv_id", "n_turns", "formatted_chars", joined("said").alias("said"), joined("learned").alias("learned"))
    return whole.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"
    )


def _joined_sha256(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each path, the hash of its sorted chunks of ids, taken one after the other."""
    path, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["path_sha256"].to_pylist(), batch["ids"].to_pylist()):
            if key == path:
                running.update(b"," + ids.encode())
            else:
                done += [(path, running.hexdigest())] if running else []
                path, running = key, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path_sha256", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (path, running.hexdigest())], ["path_sha256", "ends_sha256"])


def shared_beginnings(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, how many share it, what that saves, and a hash of the ids that end there."""
    paths = conversation_paths(turns, without_turns)
    # Ids are joined in chunks of a fixed range, so those of very common conversations never meet in one row.
    chunk = F.shiftright("conv_id", 12).alias("chunk")
    chunks = paths.groupBy("path_sha256", chunk).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = chunks.repartition("path_sha256").sortWithinPartitions("path_sha256", "chunk").mapInArrow(_joined_sha256, "path_sha256 string, ends_sha256 string")
    nodes = saved(conversation_trie(paths), "trie-nodes")
    # Apart, because nodes where nothing ends would all meet in one task of the join.
    ended = nodes.where("path_sha256 IS NOT NULL").join(ends, "path_sha256", "left")
    both = ended.unionByName(nodes.where("path_sha256 IS NULL").withColumn("ends_sha256", F.lit(None).cast("string")))
    return both.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
