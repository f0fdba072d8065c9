"""Remove passages that occur earlier in the corpus, by sorting suffixes bucket by bucket.

Two suffixes that agree in their first ``length`` bytes are a repeat. To sort
all suffixes would take many times the corpus, so most are ruled out first.
A difference cover D of the residues modulo V has, for any two positions i
and j, an offset d below V such that i + d and j + d both fall on D. So if
the suffixes at i and j agree in ``length`` bytes, then the strings of
``length - V + 1`` bytes at these two cover positions agree as well. These
cover samples, a fifth of all positions, are ranked first; a suffix with no
tied sample within V bytes has no equal and is left out.

Both the samples and the remaining suffixes are dealt to buckets by ranges of
their keys. A task sorts one bucket at a time, so its memory does not depend
on the size of the corpus. Keys are 64-bit hashes of the strings (32 bits and
the bucket's number for samples, whose false ties cost only time). Within a
block of texts equal keys are sent once, so no bucket fills up with one
frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from .arrow_text import PatternSafeSpans, text_slices, texts
from .storage import in_small_batches

#: Every residue modulo 31 is a difference of two of these.
COVER, PERIOD = np.array([1, 5, 11, 24, 25, 27]), 31
SAMPLE, TEXT, SUFFIX = 0, 1, 2
BLOCK = "block long, doc_ids binary, lengths binary, data binary, others binary"
DEALT = "block long, kind int, bucket int, keys binary, docs binary"
ANSWER = "block long, kind int, bucket int, n int, tied binary"
#: Stands for a null doc_id, which so comes after all others.
NO_ID = np.iinfo(np.int64).max
NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers stored byte by byte, so that their nearly equal high bytes compress."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _restored(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _stored(column: pa.Array) -> bytes:
    """A column of any type as compressed bytes."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([column], ["column"])
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 1)


def _loaded(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()["column"]


def _pack(sorted_keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which are small."""
    return _squeezed(np.diff(sorted_keys, prepend=sorted_keys.dtype.type(0)))


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(_restored(data, dtype), dtype=dtype)


class Block:
    """Some texts, in the order of their ids, with their samples and suffixes."""

    def __init__(self, row: dict, length: int, bits: int):
        self.number, self.length, self.bits = row["block"], length, bits
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["lengths"], np.int64))])
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        self.spans = PatternSafeSpans(self.data)
        self.others = row["others"]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover samples and their keys."""
        size = self.length - PERIOD + 1
        room = np.maximum(np.diff(self.offsets) - size + 1, 0)
        count = room // PERIOD * len(COVER) + np.searchsorted(COVER, room % PERIOD)
        text_no = np.repeat(np.arange(len(count)), count)
        k = np.arange(len(text_no)) - np.repeat(np.cumsum(count) - count, count)
        at = self.offsets[text_no] + k // len(COVER) * PERIOD + COVER[k % len(COVER)]
        keys = self.spans.hashes(at, at + size)
        return at, keys >> np.uint64(32 - self.bits) << np.uint64(32 - self.bits)

    def text_keys(self) -> np.ndarray:
        """Whole texts are known by their SHA-256."""
        digests = b"".join(sha256(self.data[a:b]).digest()[:8] for a, b in zip(self.offsets[:-1], self.offsets[1:]))
        return np.frombuffer(digests, np.uint64)

    def suffixes(self, ties: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys of suffixes that may have an equal, given the tied samples and the texts that are copies."""
        at, keys = self.samples()
        unique, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        tied = at[((count > 1) | ties[SAMPLE])[where]]
        near = np.zeros(len(self.data) + 1, np.int32)
        near += np.bincount(np.maximum(tied - PERIOD + 1, 0), minlength=len(near)).astype(np.int32)
        near -= np.bincount(tied + 1, minlength=len(near)).astype(np.int32)
        open_at = np.cumsum(near)[:-1] > 0
        for a, b, copy in zip(self.offsets[:-1], self.offsets[1:], self.copies(ties)):
            open_at[a if copy else max(a, b - self.length + 1) : b] = False
        at = np.flatnonzero(open_at)
        return at, self.spans.hashes(at, at + self.length)

    def copies(self, ties: dict[int, np.ndarray]) -> np.ndarray:
        """Which texts occur earlier as a whole."""
        unique, first, where = np.unique(self.text_keys(), return_index=True, return_inverse=True)
        return ties[TEXT][where] | (self.doc_ids[first][where] < self.doc_ids)

    def deal(self, kind: int, keys: np.ndarray, docs: np.ndarray | None, bits: int) -> Iterator[tuple]:
        """Distinct keys by bucket, each with the first document that has it."""
        unique, first = (np.unique(keys), None) if docs is None else np.unique(keys, return_index=True)
        ends = np.searchsorted(unique >> np.uint64(64 - bits) if bits else np.zeros(len(unique)), np.arange(1 << bits), "right")
        for bucket, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
            if a < b:
                part = unique[a:b]
                if docs is None:
                    part = (part >> np.uint64(32 - bits)).astype(np.uint32)
                yield self.number, kind, bucket, _pack(part), b"" if docs is None else _squeezed(docs[first[a:b]])

    def covered(self, ties: dict[int, np.ndarray]) -> np.ndarray:
        """Which bytes lie in a string of ``length`` bytes that starts earlier too."""
        at, keys = self.suffixes(ties)
        unique, first, where = np.unique(keys, return_index=True, return_inverse=True)
        again = at[ties[SUFFIX][where] | (first[where] != np.arange(len(at)))]
        edge = np.zeros(len(self.data) + self.length + 1, np.int32)
        edge[again] += 1
        edge[again + self.length] -= 1
        out = np.cumsum(edge)[: len(self.data)] > 0
        for a, b, copy in zip(self.offsets[:-1], self.offsets[1:], self.copies(ties)):
            if copy and b - a >= self.length:
                out[a:b] = True
        return out


def _ties(answers: list[dict] | None) -> dict[int, np.ndarray]:
    """The buckets' answers for a block's distinct keys, in the order of the keys."""
    out = {SAMPLE: [], TEXT: [], SUFFIX: []}
    for a in sorted(answers or [], key=lambda a: a["bucket"]):
        out[a["kind"]].append(np.unpackbits(np.frombuffer(a["tied"], np.uint8), count=a["n"]).astype(bool))
    return {kind: np.concatenate([np.zeros(0, bool), *parts]) for kind, parts in out.items()}


def _sort_bucket(bucket: pa.Table) -> pa.Table:
    """For each block's keys in one bucket: whether another block has the key too (from an earlier document, if documents are given)."""
    rows = bucket.to_pylist()
    kind = rows[0]["kind"]
    parts = [_unpack(r["keys"], np.uint32 if kind == SAMPLE else np.uint64) for r in rows]
    _, where, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    if kind == SAMPLE:
        tied = count[where] > 1
    else:
        docs = np.concatenate([_restored(r["docs"], np.int64) for r in rows])
        least = np.full(len(count), np.iinfo(np.int64).max)
        np.minimum.at(least, where, docs)
        tied = docs > least[where]
    ends = np.cumsum([len(p) for p in parts])
    packed = [np.packbits(x).tobytes() for x in np.split(tied, ends[:-1])]
    return pa.table(
        [bucket["block"], bucket["kind"], bucket["bucket"], pa.array([len(p) for p in parts], pa.int32()), pa.array(packed, pa.binary())],
        names=["block", "kind", "bucket", "n", "tied"],
    )


def remove_repeats(docs: DataFrame, length: int = 100, bucket_keys: int = 1 << 20, with_text: bool = False) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are
    UTF-8 bytes, a null text is empty, and strings never span documents.
    Earlier means a smaller doc_id, or the same document and a smaller start;
    strings are judged on the input. Returns doc_id, n_bytes, n_removed,
    n_spans (runs removed), kept_sha256 of the remaining bytes and, on request,
    these as text, without characters of which only a part remains, with a
    struct ``others`` of the row's columns besides text. Rows that share a
    doc_id are not earlier than each other; those without one come last. An empty table gives an empty result.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    bits = min(32, max(3, (size * len(COVER) // PERIOD // bucket_keys).bit_length()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            number = part["row"][0]
            part = part.sort_by("doc_id")
            data, offsets = texts(part["text"])
            others = _stored(part["others"]) if with_text else None
            row = (part["doc_id"].fill_null(NO_ID).to_numpy().tobytes(), np.diff(offsets).tobytes(), zstandard.compress(data.tobytes(), 1), others)
            yield pa.RecordBatch.from_arrays([pa.array([number.as_py()]), *(pa.array([x], pa.binary()) for x in row)], ["block", "doc_ids", "lengths", "data", "others"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, dict[int, np.ndarray]]]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield Block(row, length, bits), _ties([*(row.get("answers") or []), *(row.get("more") or [])])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 5, types)], ["block", "kind", "bucket", "keys", "docs"])

    def deal_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in each(batches):
            yield batch_of([*block.deal(SAMPLE, block.samples()[1], None, bits), *block.deal(TEXT, block.text_keys(), block.doc_ids, bits - 3)])

    def deal_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ties in each(batches):
            at, keys = block.suffixes(ties)
            owner = block.doc_ids[np.searchsorted(block.offsets, at, "right") - 1]
            yield batch_of([*block.deal(SUFFIX, keys, owner, bits)])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ties in each(batches):
            gone = block.covered(ties)
            rows = []
            for doc_id, a, b in zip(block.doc_ids.tolist(), block.offsets[:-1], block.offsets[1:]):
                own = gone[a:b]
                kept = block.data[a:b][~own].tobytes()
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((None if doc_id == NO_ID else doc_id, int(b - a), int(b - a) - len(kept), spans, sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            if with_text:
                yield pa.RecordBatch.from_arrays([*columns, _loaded(block.others)], [*NAMES, "text", "others"])
            else:
                yield pa.RecordBatch.from_arrays(columns[:-1], NAMES)

    def answers(dealt: DataFrame, name: str) -> DataFrame:
        sorted_buckets = dealt.groupBy("kind", "bucket").applyInArrow(_sort_bucket, ANSWER)
        return sorted_buckets.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "n", "tied")).alias(name))

    # One exchange of the texts serves all three steps, and takes the rows' other columns along.
    rows = in_small_batches(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", *([others.alias("others")] if with_text else []))
    blocks = rows.mapInArrow(gather, BLOCK).repartition("block")
    ranked = blocks.join(answers(blocks.mapInArrow(deal_samples, DEALT), "answers"), "block", "left")
    sorted_suffixes = answers(ranked.mapInArrow(deal_suffixes, DEALT), "more")
    schema = T.StructType.fromDDL(CLEANED)
    if with_text:
        schema = schema.add("text", "string").add("others", docs.select(others.alias("others")).schema["others"].dataType)
    return ranked.join(sorted_suffixes, "block", "left").mapInArrow(clean, schema)
