"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams; a linear
softmax over it gives the language. Both are trained by stochastic gradient
descent on a bounded sample of labelled texts. Probabilities are calibrated
on sampled texts left out of training, which also set the limit below which
a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .arrow_text import LOWER, SPACE, sums, text_slices, texts
from .storage import in_small_batches

SIZES = (1, 2, 3, 4)
BUCKETS = 1 << 16
UNDETERMINED = "und"
PREDICTED = "doc_id long, lang_pred string, score double, rejected boolean"
_FOLD = np.where(SPACE, 32, LOWER).astype(np.uint32)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram at each byte; BUCKETS where a text ends before it does."""
    data = _FOLD[data]
    key = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        key[: len(data) - size + 1] |= data[size - 1 :] << np.uint32(8 * (size - 1))
        if size in SIZES:
            bucket = ((key ^ np.uint32(size * 0x3C6EF372 % 2**32)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
            for back in range(1, size):
                at = offsets[1:] - back
                bucket[at[at >= offsets[:-1]]] = BUCKETS
            yield bucket


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one text and their shares."""
    found = np.concatenate(list(subwords(np.frombuffer(text, np.uint8), np.array([0, len(text)]))))
    buckets, counts = np.unique(found[found < BUCKETS], return_counts=True)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class Classifier:
    """Learned languages, each bucket's share in their logits, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, grams = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for bucket in subwords(data, offsets):
            grams += sums(bucket < BUCKETS, offsets)
            for k in range(len(self.languages)):
                total[:, k] += sums(self.weights[k][bucket].astype(np.float64), offsets)
        return total / np.maximum(grams, 1)[:, None]


def _excerpts(text: bytes, random: np.random.Generator, count: int) -> list[bytes]:
    """The text and some short stretches of it, so that short texts are learned too."""
    out = [text]
    for _ in range(count):
        at = int(random.integers(0, max(1, len(text) - 20)))
        out.append(text[at : at + int(random.integers(15, 300))])
    return out


def train(rows: list[tuple[str, str]], dimensions: int = 16, epochs: int = 4, rate: float = 4.0, rejected_share: float = 0.001, seed: int = 5) -> Classifier | None:
    """Fit a classifier to (text, language) pairs; None without any."""
    languages = sorted({lang for _, lang in rows})
    if not languages:
        return None
    random = np.random.default_rng(seed)
    number = {lang: k for k, lang in enumerate(languages)}
    examples = [[(_bag(part), number[lang]) for part in _excerpts(text.encode(), random, 3)] for text, lang in rows]
    random.shuffle(examples)
    apart = examples[: len(examples) // 5]
    learned = [x for own in examples[len(apart) :] for x in own]
    embeddings = random.normal(0, 1, (BUCKETS, dimensions)).astype(np.float32)
    output = np.zeros((len(languages), dimensions), np.float32)
    for step in range(epochs * len(learned)):
        if step % len(learned) == 0:
            random.shuffle(learned)
        (buckets, shares), lang = learned[step % len(learned)]
        pace = np.float32(rate * (1 - step / (epochs * len(learned))))
        hidden = shares @ embeddings[buckets]
        z = output @ hidden
        error = np.exp(z - z.max())
        error /= error.sum()
        error[lang] -= 1
        back = error @ output
        output -= pace * np.outer(error, hidden)
        embeddings[buckets] -= pace * np.outer(shares, back)
    weights = np.concatenate([embeddings @ output.T, np.zeros((1, len(languages)), np.float32)]).T.copy()
    model = Classifier(languages, weights)
    if apart:
        held = [x for own in apart for x in own]
        logits = np.array([shares @ weights.T[buckets] for (buckets, shares), _ in held])
        truth = np.array([lang for _, lang in held])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        p = model.probabilities(logits)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.limit = float(min(0.5, np.quantile(right, rejected_share))) if len(right) else 0.5
    return model


def sampled_texts(labelled: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` whole texts of each language, the same ones each time."""
    counts = labelled.groupBy("lang").count().collect()
    keep = F.lit(False)
    for r in counts:
        keep |= (F.col("lang") == r["lang"]) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, per_language / r["count"])))
    return sorted((r.text, r.lang) for r in labelled.where(keep).select("text", "lang").collect())


def _judged(part: pa.RecordBatch, model: Classifier | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected, of each text."""
    lettered = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names, scores = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
    if model is None:
        return names, scores, np.ones(len(part), bool)
    p = model.probabilities(model.logits(*texts(part["text"])))
    names[lettered] = np.array(model.languages, object)[p.argmax(axis=1)][lettered]
    scores[lettered] = p.max(axis=1)[lettered]
    return names, scores, ~lettered | (scores < model.limit)


def fitted(labelled: DataFrame, per_language: int) -> Classifier | None:
    """A classifier fitted to about ``per_language`` labelled texts of each language at most."""
    return train(sampled_texts(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), per_language))


def drop_unidentified(docs: DataFrame, labelled: DataFrame, per_language: int = 1000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language ``identify_languages`` would not reject."""
    model = fitted(labelled, per_language)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(~_judged(part, model)[2]))

    return in_small_batches(docs).mapInArrow(keep, docs.schema)


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 1000) -> DataFrame:
    """The language of every document: doc_id, lang_pred, score, rejected.

    ``docs`` needs doc_id and text, ``labelled`` also lang; other columns are
    ignored. The score is the calibrated probability of the language. Null
    texts and texts without a letter are undetermined with a score of 0, and
    rejected; so is everything when there are no labelled texts. The
    classifier is fitted to about ``per_language`` labelled texts of each
    language at most; every document is judged by its whole text.
    """
    model = fitted(labelled, per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, scores, rejected = _judged(part, model)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTED)
