"""Language identification using a nearest-centroid classifier over TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tables import bounded_sample, with_fields

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
FEATURE_BITS = 16
MAX_CENTROIDS = 1024

_NUM_FEATURES = 1 << FEATURE_BITS
_BLOCK_BYTES = 1 << 18
_NORMALIZATION_TABLE = tx.make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha()), lower=True
)
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, several per language, over hashed n-grams of lowercase letter bytes.

    Attributes:
        idf: Inverse document frequency of each feature.
        centroids: Matrix of shape ``(num_features, num_centroids)``.
        languages: Language label of each centroid.
        radii: Cosine distance from each centroid above which a text is rejected.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document from its ``text`` column.

        Adds or replaces four columns:

        - ``lang_pred``: language of the nearest centroid, with ties broken alphabetically.
        - ``score``: cosine similarity to that centroid.
        - ``margin``: difference between ``score`` and the best score of any other language.
        - ``rejected``: whether the text is outside the centroid's radius, e.g. an unseen language.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are
        all texts if the model has no centroids. Each row is scored independently on its full text,
        so duplicate rows get the same prediction and empty input produces empty output.
        """
        prediction = tx.make_text_udf(self._nearest, _PREDICTION_SCHEMA, _BLOCK_BYTES)(
            "text"
        )
        return with_fields(
            docs, prediction, ("lang_pred", "score", "margin", "rejected")
        )

    def _nearest(self, texts: pa.Array) -> dict:
        offsets, features, weights = _tfidf_vectors(texts, self.idf)
        similarities = np.zeros((len(texts), len(self.languages) + 1))
        for row, (start, end) in zip(similarities, pairwise(offsets.tolist())):
            row[:-1] = weights[start:end] @ self.centroids.take(
                features[start:end], axis=0
            )
        has_letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        similarities *= has_letters.to_numpy(zero_copy_only=False)[:, None]
        nearest = np.where(
            has_letters, similarities.argmax(axis=1), len(self.languages)
        )
        labels = np.append(self.languages, UNDETERMINED)
        score = np.clip(similarities.max(axis=1), 0, 1)
        runner_up_score = np.where(
            labels == labels[nearest, None], 0, similarities
        ).max(axis=1)
        return {
            "lang_pred": labels[nearest].tolist(),
            "score": score,
            "margin": np.maximum(score - runner_up_score, 0),
            "rejected": 1 - score > np.append(self.radii, 0)[nearest],
        }


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.75,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Up to ``centroids`` centroids per language
    are fitted by spherical k-means on at most ``sample_per_language`` distinct texts. Every
    language with at least one valid text is included in the model.

    Args:
        tolerance: Rejection threshold, as a fraction of the first-percentile cosine similarity
            between a centroid and its training texts.

    Raises:
        ValueError: If the languages would need more than ``MAX_CENTROIDS`` centroids.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.where(is_valid).select(F.col("lang").cast("string"), "text")
    max_langs = MAX_CENTROIDS // centroids
    languages = (
        docs.select(F.col("lang").cast("string"))
        .dropna()
        .distinct()
        .take(max_langs + 1)
    )
    if len(languages) > max_langs:
        raise ValueError(
            f"More than {max_langs} languages; a model has {MAX_CENTROIDS} centroids."
        )
    idf = _compute_idf(labelled)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        clusters = _spherical_kmeans(
            sample.sort_by("draw")["vector"].combine_chunks(), centroids
        )
        return pa.table(
            {
                "lang": sample["lang"][:1].to_pylist() * len(clusters),
                "centroid": [centroid.tobytes() for centroid, _ in clusters],
                "radius": [1 - tolerance * similarity for _, similarity in clusters],
            }
        )

    def vectorize(texts: pa.Array) -> dict:
        offsets, features, weights = _tfidf_vectors(texts, idf)
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return {
            "vector": tx.lists(row_ids, len(texts), feature=features, weight=weights)
        }

    rows = []
    if languages:
        vector_udf = tx.make_text_udf(
            vectorize, "vector array<struct<feature: int, weight: float>>"
        )
        sample = bounded_sample(labelled, "lang", sample_per_language)
        sample = sample.select(
            "lang", "draw", vector_udf("text").vector.alias("vector")
        )
        fitted = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid binary, radius double"
        )
        rows = sorted(fitted.collect())
    matrix = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    return LanguageModel(
        idf,
        np.ascontiguousarray(matrix.reshape(len(rows), _NUM_FEATURES).T),
        np.array([row.lang for row in rows], dtype=str),
        np.array([row.radius for row in rows]),
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning ``(offsets, features, counts)`` in CSR layout."""
    data, offsets = tx.to_flat_buffer(tx.padded(pc.utf8_lower(texts), b"  "))
    data = tx.translate_bytes(data, _NORMALIZATION_TABLE)
    ngrams = np.array(tx.byte_grams(data, np.dtype("<u4")))
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    # Skip n-grams with consecutive spaces: they carry no signal and may cross a text boundary.
    is_gap = np.append(
        (data[:-1] == tx.SPACE) & (data[1:] == tx.SPACE), np.ones(4, bool)
    )
    keys, is_invalid = [], np.zeros(len(data), bool)
    for order in range(2, max(NGRAM_ORDERS) + 1):
        is_invalid |= is_gap[order - 2 :][: len(data)]
        if order in NGRAM_ORDERS:
            hashes = (ngrams & np.uint32((1 << 8 * order) - 1)) * np.uint32(0x9E3779B1)
            packed_keys = row_bits | hashes >> (32 - FEATURE_BITS)
            keys.append(np.where(is_invalid, np.uint32(0xFFFFFFFF), packed_keys))
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(tx.run_starts(keys))
    unique_keys = keys[starts[:-1]]
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    features = (unique_keys & _NUM_FEATURES - 1).astype(np.int64)
    return np.searchsorted(unique_keys, row_start_keys), features, np.diff(starts)


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sparse, L2-normalized TF-IDF vectors with sublinear (log) term frequencies."""
    offsets, features, counts = _ngram_counts(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    for start, end in pairwise(offsets.tolist()):
        row_weights = weights[start:end]
        row_weights /= np.sqrt(row_weights @ row_weights)
    return offsets, features, weights


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for block in tx.blocks(batches, limit=_BLOCK_BYTES):
            totals[:-1] += np.bincount(
                _ngram_counts(block["text"])[1], minlength=_NUM_FEATURES
            )
            totals[-1] += len(block)
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch([nonzero, totals[nonzero]], ["feature", "documents"])

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    doc_freqs = partial_counts.groupBy("feature").sum("documents").toArrow()
    totals = np.zeros(_NUM_FEATURES + 1)
    totals[doc_freqs.column(0).to_numpy()] = doc_freqs.column(1).to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: pa.ListArray, k: int) -> list[tuple[np.ndarray, float]]:
    """Return up to ``k`` centroids, each with its cluster's first-percentile cosine similarity.

    Expects shuffled vectors, since initial assignments are round-robin. Mean similarity never
    decreases, and iteration stops once it converges.
    """
    row_ids = pc.list_parent_indices(vectors).to_numpy()
    features, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    labels, prev_mean_score = np.arange(len(vectors)) % k, 0.0
    while True:
        bins = (
            np.unique(labels, return_inverse=True)[1][row_ids] * _NUM_FEATURES
            + features
        )
        n_bins = len(np.unique(labels)) * _NUM_FEATURES
        centroids = (
            np.bincount(bins, weights, n_bins)
            .reshape(-1, _NUM_FEATURES)
            .astype(np.float32)
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = np.stack(
            [np.bincount(row_ids, weights * c[features]) for c in centroids]
        )
        labels, scores = similarities.argmax(axis=0), similarities.max(axis=0)
        if scores.mean() < prev_mean_score + 1e-4:
            return [
                (
                    centroids[cluster],
                    float(np.quantile(scores[labels == cluster], 0.01)),
                )
                for cluster in np.unique(labels)
            ]
        prev_mean_score = scores.mean()
