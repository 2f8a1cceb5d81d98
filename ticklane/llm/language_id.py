"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model includes a background class with a uniform n-gram distribution. It is never predicted,
but absorbs the probability mass for texts that resemble none of the trained languages.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.columns import expand_struct
from ticklane.llm.batches import (
    as_strings,
    lengths_to_offsets,
    map_text_slices,
    iter_slices,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Together with the bucket count, this limits the broadcast matrix to about 64 MiB.
MAX_LANGUAGES = 256

_SMOOTHING = 0.1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log probabilities for ``languages``, then the background class."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast


class _NgramMatrix(NamedTuple):
    """A sparse matrix of texts by buckets: text i has ``buckets[:, starts[i]:starts[i + 1]]``."""

    buckets: np.ndarray
    starts: np.ndarray
    has_letter: np.ndarray


def fit(documents: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Train a model on the full text of every row with non-null ``text`` and ``lang``.

    Rows are not deduplicated. Raises ValueError if there are more than ``max_languages`` languages.
    """
    labelled = documents.select("lang", "text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = sorted(doc_counts)

    bucket_counts = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS + 1))
    row_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[row_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()

    # Unseen n-grams favour the background class rather than the language with the least data.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + _SMOOTHING
    log_probs = np.zeros((len(languages) + 1, len(seen)), np.float32)
    log_probs[:-1, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_probs[-1, :-1] = -np.log(np.where(seen[:-1], 2**BUCKET_BITS, _SMOOTHING))
    log_priors = np.log([*(doc_counts[language] for language in languages), 1])
    return LanguageModel(
        languages, log_priors, documents.sparkSession.sparkContext.broadcast(log_probs)
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``, using only ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Texts in an unknown script get the closest language with a score near 0. Ties
    are broken by language sort order. Texts are never truncated, every row gets a prediction, and
    other columns pass through.
    """

    def predict(texts: pa.Array) -> pa.Array:
        class_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if model.languages and len(texts):
            ngrams = _hash_ngrams(texts)
            log_joint = _log_joint(ngrams, model)[:, ngrams.has_letter]
            odds = np.exp(log_joint - log_joint.max(axis=0))
            class_indices[ngrams.has_letter] = log_joint[:-1].argmax(axis=0)
            scores[ngrams.has_letter] = odds[:-1].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([UNDETERMINED, *model.languages]).take(class_indices + 1)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    result_type = "struct<lang_pred: string, score: double>"
    return expand_struct(
        documents, map_text_slices(predict, result_type, "text", _SLICE_BYTES)
    )


def _log_joint(ngrams: _NgramMatrix, model: LanguageModel) -> np.ndarray:
    """Return log joint scores (classes by texts), scaling down likelihoods for n-gram overlap."""
    log_likelihoods = [
        np.add.reduceat(
            row.take(ngrams.buckets).sum(axis=0), ngrams.starts, dtype=np.float64
        )
        for row in model.log_probabilities.value
    ]
    return np.array(log_likelihoods) / MAX_NGRAM_LENGTH + model.log_priors[:, None]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and hash bucket within one partition."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(2**BUCKET_BITS + 1, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts, _SLICE_BYTES):
                counts += np.bincount(
                    _hash_ngrams(chunk).buckets.ravel(), minlength=len(counts)
                )
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def _hash_ngrams(texts: pa.Array) -> _NgramMatrix:
    """Hash lowercase character n-grams, collapsing each run of non-letters into one separator."""
    pad_offsets = np.arange(MAX_NGRAM_LENGTH - 1)
    padded = [f"{' ' * len(pad_offsets)}{text} " for text in as_strings(texts)]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )

    lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_map.take(code_points)
    mask = letters > 0
    mask[1:] |= letters[:-1] > 0
    mask[starts[:, None] + pad_offsets] = True
    letters = letters[mask]
    starts = lengths_to_offsets(np.add.reduceat(mask, starts, dtype=np.intp))[:-1]

    buckets = np.empty((MAX_NGRAM_LENGTH, len(letters)), np.intp)
    hashes = np.zeros_like(letters)
    for row in buckets:
        hashes = (np.roll(hashes, 1) + letters + 1) * _HASH_MULTIPLIER
        row[:] = hashes >> (32 - BUCKET_BITS)
    # N-grams ending in the leading padding can overlap the previous text, so use a sentinel bucket.
    buckets[:, starts[:, None] + pad_offsets] = 2**BUCKET_BITS
    return _NgramMatrix(
        buckets, starts, np.array([any(map(str.isalpha, text)) for text in padded])
    )
