"""Detect license text with MinHash LSH candidate retrieval and exact containment verification.

Texts and templates are compared as three-word shingles, ignoring case and punctuation. Templates
of similar length share an index with its own sliding window size. The containment threshold gives
a lower bound on the Jaccard similarity between a matching window and its template, and each index
uses enough LSH bands to make a collision at that similarity almost certain.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    distinct,
    hash_ngrams,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from wearline.llm.corpus import select_clean_texts
from wearline.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_SLICE_BYTES = 4 << 20


class _Match(NamedTuple):
    license: str
    containment: float
    first_word: int
    end_word: int


_MATCH_TYPE = pa.struct(
    zip(_Match._fields, [pa.string(), pa.float64(), pa.int64(), pa.int64()])
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def required_lsh_bands(similarity: float, miss_probability: float) -> int:
    """Return the bands needed to miss a pair at ``similarity`` with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


class _BandIndex:
    """LSH index of templates with up to ``span`` shingles, queried with windows of ``2 * span``.

    The stride is half a span, so any passage of up to 1.5 spans fits entirely in one window.
    """

    def __init__(
        self,
        span: int,
        templates: list[tuple[str, np.ndarray]],
        containment: float,
        miss_probability: float,
    ):
        self._width, self._stride = 2 * span, span // 2
        self._templates = templates
        self._containment = containment
        shingles = np.concatenate([template for _, template in templates])
        sizes = np.array([len(template) for _, template in templates])
        self._least_shared = math.ceil(round(containment * sizes.min(), 9))
        min_similarity = self._least_shared / (
            self._width + sizes.min() - self._least_shared
        )
        seeds = np.arange(
            required_lsh_bands(min_similarity, miss_probability) * _ROWS_PER_BAND,
            dtype=np.uint64,
        )
        self._bands = (mix64(seeds + GOLDEN_RATIO_64) | 1).reshape(-1, _ROWS_PER_BAND)
        self.shingles = distinct(shingles)
        self._postings = self._band_keys(shingles, sizes, "template")

    def _band_keys(
        self, shingles: np.ndarray, sizes: np.ndarray, id_column: str
    ) -> pd.DataFrame:
        """Return one LSH key per band for each of the sets concatenated in ``shingles``."""
        starts, keys = lengths_to_offsets(sizes)[:-1], []
        for bands in np.array_split(
            self._bands, 1 + self._bands.size * len(shingles) // 2**20
        ):
            minhashes = np.minimum.reduceat(
                bands[:, :, None] * shingles, starts, axis=2
            )
            keys.append(mix64(minhashes).sum(axis=1).ravel())
        set_ids = np.tile(np.arange(len(sizes)), len(self._bands))
        return pd.DataFrame({"key": np.concatenate(keys), id_column: set_ids})

    def _windows(self, hit_positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text index, start and end of each window with enough hits to contain a match."""
        text_idx = np.searchsorted(offsets, hit_positions, "right") - 1
        last_starts = hit_positions - (hit_positions - offsets[text_idx]) % self._stride
        candidate_starts = last_starts[:, None] - np.arange(
            0, self._width, self._stride
        )
        starts = distinct(np.maximum(candidate_starts, offsets[text_idx, None]).ravel())
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(starts + self._width, offsets[text_idx + 1])
        hit_counts = np.searchsorted(hit_positions, ends) - np.searchsorted(
            hit_positions, starts
        )
        return np.column_stack([text_idx, starts, ends])[
            hit_counts >= self._least_shared
        ]

    def search(
        self, shingles: np.ndarray, offsets: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(text index, match)`` pairs.

        ``hit_positions`` holds the positions of the shingles that occur in any template.
        """
        windows = self._windows(
            hit_positions[np.isin(shingles[hit_positions], self.shingles)], offsets
        )
        for chunk_start in range(0, len(windows), 1024):
            text_idx, starts, ends = windows[chunk_start : chunk_start + 1024].T
            keys = self._band_keys(
                shingles[concat_ranges(starts, ends - starts)], ends - starts, "window"
            )
            collisions = keys.merge(self._postings)[
                ["window", "template"]
            ].drop_duplicates()
            for window_idx, template_idx in collisions.to_numpy():
                license, template = self._templates[template_idx]
                window_shingles = shingles[starts[window_idx] : ends[window_idx]]
                hits = np.flatnonzero(np.isin(window_shingles, template))
                containment = len(set(window_shingles[hits].tolist())) / len(template)
                if containment >= self._containment:
                    word_positions = (
                        hits + starts[window_idx] - offsets[text_idx[window_idx]]
                    )
                    match = _Match(
                        license,
                        containment,
                        word_positions[0],
                        word_positions[-1] + _SHINGLE_WORDS,
                    )
                    yield text_idx[window_idx], match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find passages that contain at least a ``containment`` fraction of a template's shingles.

    Returns one row per input row with ``doc_id``, ``licenses`` (sorted and distinct) and
    ``matches``: the ``license``, exact ``containment``, ``first_word`` and ``end_word`` of each
    passage. Overlapping matches are resolved by highest containment, then longest passage, then
    license name. The false negative probability per passage is at most ``miss_probability``.

    A null or empty text has no matches. Duplicate rows and rows with a null id are scanned like
    any other, extra columns are ignored, and an empty corpus returns no rows.
    """
    if not (templates and 0 < containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "Give templates, a containment in (0, 1] and a probability in (0, 1)."
        )
    templates_by_span = _group_templates_by_span(docs.sparkSession, templates)
    indexes = [
        _BandIndex(*span_group, containment, miss_probability)
        for span_group in templates_by_span.items()
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(
            distinct(np.concatenate([index.shingles for index in indexes]))
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingles, offsets = _hash_shingles(batch["text"])
            hit_positions = np.flatnonzero(vocabulary.get_indexer(shingles) >= 0)
            matches_by_text = [[] for _ in range(len(batch))]
            for index in indexes:
                for text_idx, match in index.search(shingles, offsets, hit_positions):
                    matches_by_text[text_idx].append(match)
            yield pa.record_batch(
                [batch["doc_id"], list(map(_select_best_matches, matches_by_text))],
                _SCAN_SCHEMA,
            )

    normalised = select_clean_texts(docs).withColumn(
        "text", _normalise_text(F.col("text"))
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    scanned = normalised.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^a-z \p{L}\p{N}]", " ")


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(texts)
    shingles, shingle_counts = hash_ngrams(
        hash_strings(words), word_counts, _SHINGLE_WORDS
    )
    return shingles, lengths_to_offsets(shingle_counts)


def _group_templates_by_span(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> dict[int, list[tuple[str, np.ndarray]]]:
    """Group the templates' shingle sets by template length, rounded up to a power of two."""
    table = pa.table(dict(zip(LicenseTemplate._fields, zip(*templates))))
    normalised = spark.createDataFrame(table).select(
        "license", _normalise_text(F.col("text"))
    )
    templates_by_span = defaultdict(list)
    for license, text in normalised.collect():
        if len(text.split()) < _SHINGLE_WORDS:
            raise ValueError(
                f"A template of {license} has fewer than {_SHINGLE_WORDS} words."
            )
        shingles, _ = _hash_shingles(pa.array([text]))
        templates_by_span[max(1 << (len(shingles) - 1).bit_length(), 2)].append(
            (license, distinct(shingles))
        )
    return templates_by_span


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them sorted by position."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.first_word - m.end_word, m)
    ):
        if covered_positions.isdisjoint(
            word_positions := range(match.first_word, match.end_word)
        ):
            covered_positions.update(word_positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
