"""Text quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Features are binary indicators of hashed word and word-shape n-grams, each scaled by its log-count
ratio between the positive and negative classes (Wang and Manning, "Baselines and Bigrams", 2012).
The hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    distinct,
    hash_ngrams,
    hash_strings,
    list_array,
    mix64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_words,
)
from wearline.llm.corpus import sample_labelled_documents, select_clean_texts
from wearline.llm.scratch import Scratch

_WORD_FEATURES = 1 << 20
_SHAPE_FEATURES = 1 << 16
NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_SLICE_BYTES = 1 << 20
# Sigmoid slope that maps margins of -1 and +1 to scores of about 0.05 and 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM model.

    ``ratios`` scale the binary features; ``weights`` and ``bias`` apply after L2 normalisation.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 10.0,
    sample_size: int = 10_000,
    sample_features: int = 12_000_000,
) -> QualityClassifier:
    """Train a classifier to predict ``label`` (0 or 1) from text alone.

    ``cost`` is the SVM's C parameter, which trades training errors against margin width.

    Training uses at most ``sample_size`` untruncated documents, further limited to a total of
    ``sample_features`` features. With no labels every text scores 0.5, and with a single class
    every text is assigned that class.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            text_idx, feature_idx = _extract_indicators(batch["text"])
            features = list_array(
                feature_idx,
                lengths_to_offsets(np.bincount(text_idx, minlength=len(batch))),
            )
            yield batch.select(["doc_id", "label"]).append_column("features", features)

    sample = sample_labelled_documents(docs, labels, sample_size)
    with Scratch(docs.sparkSession) as scratch:
        schema = "doc_id long, label int, features array<int>"
        examples = scratch.store(sample.mapInArrow(extract_features, schema))
        # The window and the broadcast stay small: one number for each of at most ``sample_size`` rows.
        cumulative_window = Window.partitionBy(F.col("label") >= 0).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        running_totals = examples.select(
            "doc_id",
            F.sum(F.size("features")).over(cumulative_window).alias("features"),
        )
        selected_ids = running_totals.filter(
            F.col("features") <= sample_features
        ).select("doc_id")
        table = examples.join(F.broadcast(selected_ids), "doc_id").toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    rows = table["features"].to_numpy()[order]
    is_positive = table["label"].to_numpy()[order] == 1
    ratios = np.log(
        _smoothed_feature_frequencies(rows[is_positive])
        / _smoothed_feature_frequencies(rows[~is_positive])
    ) * (0 < is_positive.sum() < len(is_positive))
    return QualityClassifier(
        ratios.astype(np.float32),
        *dual_coordinate_descent(rows, is_positive, ratios, cost),
    )


def score_texts(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id``, signed ``margin``, ``score`` from 0 to 1 and ``predicted`` label.

    A null or empty text is scored by the bias alone. Duplicate rows and rows with a null id are
    scored like any other, extra columns are ignored, and an empty corpus returns no rows.
    """

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            text_idx, feature_idx = _extract_indicators(batch["text"])
            values = model.ratios[feature_idx]
            dot_products = np.bincount(
                text_idx, values * model.weights[feature_idx], len(batch)
            )
            norms = np.sqrt(np.bincount(text_idx, values * values, len(batch)))
            margins = dot_products / np.where(norms > 0, norms, 1) + model.bias
            yield pa.record_batch({"doc_id": batch["doc_id"], "margin": margins})

    margins = select_clean_texts(docs).mapInArrow(
        compute_margins, "doc_id long, margin double"
    )
    score = 1 / (1 + F.exp(-_SCORE_SLOPE * F.col("margin")))
    return margins.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _extract_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words, word_counts = split_words(texts)
    word_hashes = hash_strings(pc.ascii_lower(words))
    feature_groups = (
        (word_hashes, (1, 2), 0, _WORD_FEATURES),
        (
            _word_shape_features(words, word_hashes, word_counts),
            (1, 2, 3),
            _WORD_FEATURES,
            _SHAPE_FEATURES,
        ),
    )
    encoded_pairs = []
    for tokens, ngram_sizes, feature_offset, num_buckets in feature_groups:
        for ngram_size in ngram_sizes:
            hashes, ngram_counts = hash_ngrams(tokens, word_counts, ngram_size)
            base_idx = np.repeat(
                np.arange(len(texts)) * NUM_FEATURES + feature_offset, ngram_counts
            )
            encoded_pairs.append(base_idx + (hashes.view(np.int64) & (num_buckets - 1)))
    text_idx, feature_idx = np.divmod(
        distinct(np.concatenate(encoded_pairs)), NUM_FEATURES
    )
    return text_idx, feature_idx.astype(np.int32)


def _word_shape_features(
    words: pa.Array, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word.

    Unlike word features, shape features generalise to vocabulary not seen in training.
    """
    char_class = np.arange(256, dtype=np.uint64)
    for first, last in "az", "AZ", "09":
        char_class[ord(first) : ord(last) + 1] = ord(first)
    char_class[0x80:] = ord("a")
    data, offsets = get_bytes_and_offsets(words)
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[lengths_to_offsets(word_counts)[:-1][word_counts > 0]] = False
    first_class = char_class[data[offsets[:-1]]]
    last_class = char_class[data[offsets[1:] - 1]]
    return mix64((first_class << 9 | last_class << 1 | is_repeat) + GOLDEN_RATIO_64)


def _smoothed_feature_frequencies(rows: np.ndarray) -> np.ndarray:
    """Return each feature's relative frequency within a class, with add-one (Laplace) smoothing."""
    counts = np.ones(NUM_FEATURES)
    for features in rows:
        counts[features] += 1
    return counts / counts.sum()


def dual_coordinate_descent(
    rows: np.ndarray,
    is_positive: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the hinge loss, updating one dual variable at a time."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row_idx in rng.permutation(len(rows)):
            features = rows[row_idx].astype(np.intp)
            sign = 1 if is_positive[row_idx] else -1
            values = ratios[features]
            norm = np.sqrt(values @ values)
            values /= norm or 1
            curvature = 2 if norm else 1
            gradient = sign * (weights[features] @ values + bias) - 1
            step = (
                min(max(duals[row_idx] - gradient / curvature, 0), cost)
                - duals[row_idx]
            )
            if step:
                duals[row_idx] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step) * curvature)
        if max_step < tolerance:
            break
    return weights.astype(np.float32), float(bias)
