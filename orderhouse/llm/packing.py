"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost
(the sum of squared piece lengths). Pieces are placed longest first. Each
goes into the open sequence that it leaves with the smallest weighted
residual norm, among those where it fits under every capacity.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .storage import in_small_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each capacity weighs when sequences are compared."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """The byte-level BPE vocabulary stored at ``path``, loaded once per process.

    The file lists tokens in merge order, so ids serve as merge ranks. Its
    printable alphabet stands for the 256 byte values.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    alphabet = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_bpe(path: str):
    """The same vocabulary in a tokenizer that is slower but takes any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The text's token ids; a million blanks in a row are too many for the fast tokenizer's pattern."""
    try:
        return byte_bpe(path).encode(text, allowed_special="all")
    except ValueError:
        return _patient_bpe(path).encode(text, add_special_tokens=False).ids


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are of full length."""
    first = (n_tokens - 1) % limit + 1
    return [(0, first), *((s, limit) for s in range(first, n_tokens, limit))]


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece."""
    n = len(lengths)
    sequence, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity.tokens).sum())
    sequence[order[:full]] = np.arange(full)  # a piece of full length fills a sequence
    caps = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.sqrt(np.array(capacity.weights)) / caps
    left = np.zeros((n - full + 1, 3))
    low, used = 0, 0
    shortest = int(lengths.min()) if n else 0
    numbers = np.arange(full, n + 1)
    for i in order[full:]:
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        rest = left[low:used] - need
        norm = ((rest * scale) ** 2).sum(axis=1)
        norm[(rest < 0).any(axis=1)] = np.inf
        k = int(norm.argmin()) + low if used > low else used
        if k == used or norm[k - low] == np.inf:
            k = used
            left[k] = caps
            used += 1
        sequence[i], offset[i] = numbers[k], capacity.tokens - left[k, 0]
        left[k] -= need
        if left[k, 0] < shortest or left[k, 1] < 1:  # closed: swap it out of the searched range
            left[[k, low]] = left[[low, k]]
            numbers[[k, low]] = numbers[[low, k]]
            low += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: Capacity = Capacity(), chunk_docs: int = 8192) -> DataFrame:
    """Place every document in training sequences: one row per piece.

    ``docs`` needs doc_id and text; other columns are ignored. A document is
    its text's token ids followed by ``end_id``; a null text is empty. Only
    documents longer than a sequence are cut. ``tokenizer`` is the path of a
    byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names. Repeated rows are packed as documents of their own;
    an empty table gives no pieces.

    Texts are tokenised where they are read. Only the pieces' lengths are
    shuffled, into chunks of about ``chunk_docs`` documents; each chunk is
    packed on its own and wastes part of one sequence at most.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks = max(1, round(docs.count() / chunk_docs))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*token_ids(text or "", path), end_id], "<u4")
                rows += [(doc_id, k, s, n, crc32(ids[s : s + n].tobytes()), chunk) for k, (s, n) in enumerate(cut(len(ids), capacity.tokens))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))], PIECE_NAMES
            ) if rows else pa.RecordBatch.from_pylist([], PIECE_SCHEMA)

    def pack(chunk: pa.Table) -> pa.Table:
        chunk = chunk.combine_chunks()
        sequence, offset = best_fit(chunk["length"].to_numpy(), capacity)
        number = (np.int64(chunk["chunk"][0].as_py()) << 32) + sequence
        return chunk.drop_columns(["chunk"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
    return in_small_batches(rows).mapInArrow(tokenize, PIECES).groupBy("chunk").applyInArrow(pack, PACKED)


PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("chunk", pa.int32())])
PIECE_NAMES = PIECE_SCHEMA.names
