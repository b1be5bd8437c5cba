"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, lower_ascii, split_text
from tests.support import assert_same_rows
from wearline.llm import queries, queries_sql
from wearline.llm.bpe import resolve_tokenizer_path

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.fixture(scope="module")
def quality(database):
    return dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())


def reference_token_ids(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        i: encoding.ids
        for i, encoding in zip(texts, tokenizer.encode_batch(list(texts.values())))
    }


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 1


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


REFERENCE_SQL = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, database, query):
    assert_same_rows(
        query(spark, sample_dir), database.sql(REFERENCE_SQL[query]).to_arrow_table()
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    result_df = queries.token_round_trip(spark, sample_dir)
    assert collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: (len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids(texts, queries.BYTE_TOKENIZER).items()
    }


def test_sequence_packing_is_contiguous_and_near_optimal(spark, sample_dir, texts):
    chunks = (
        queries.packed_sequences(spark, sample_dir).toPandas().sort_values("offset")
    )
    assert set(zip(chunks["doc_id"], chunks["start"], chunks["ids_crc32"])) == {
        (doc_id, start, zlib.crc32(np.array([*ids, 0], "<u4")[start : start + 2048]))
        for doc_id, ids in reference_token_ids(texts, queries.WORD_TOKENIZER).items()
        for start in range(0, len(ids) + 1, 2048)
    }
    end_offsets = chunks.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == chunks["offset"] + chunks["length"]
    ).all() and end_offsets.max() <= 2048
    assert chunks["sequence_id"].nunique() <= 1.01 * chunks["length"].sum() / 2048


def test_language_model_outperforms_unigram_baseline(spark, sample_dir, texts):
    tokens = {
        doc_id: [*split_text(lower_ascii(text)), "\n"] for doc_id, text in texts.items()
    }
    counts = Counter(
        t for doc_id in texts if not is_held_out(doc_id, 5) for t in tokens[doc_id]
    )
    n_train_tokens = counts.total()
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert sorted(scores["doc_id"]) == sorted(texts)
    for row in scores.itertuples(index=False):
        freqs = [counts[token] for token in tokens[row.doc_id]]
        baseline = sum(
            math.log10((count + 0.5) / (n_train_tokens + (len(counts) + 1) / 2))
            for count in freqs
        )
        assert row[1:5] == (
            is_held_out(row.doc_id, 5),
            len(freqs),
            sum(map(bool, freqs)),
            n_train_tokens,
        )
        assert row.base_score == pytest.approx(baseline) and -math.inf < row.score < 0
    totals = scores.groupby("held_out").sum()
    assert (totals["score"] > totals["base_score"]).all()


def test_quality_rules_agree_with_labels(spark, sample_dir, quality):
    passed = collect_by_id(
        queries.quality_verdicts(spark, sample_dir).where("NOT base_failed"), "kept"
    )
    for label in (0, 1):
        correct = [
            passed[i] == label
            for i, true_label in quality.items()
            if true_label == label and i in passed
        ]
        assert np.mean(correct) >= 0.98


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir, quality):
    predictions = collect_by_id(
        queries.quality_scores(spark, sample_dir).where("held_out"), "predicted"
    )
    assert all(is_held_out(doc_id, 3) for doc_id in predictions)
    for label in (0, 1):
        correct = [
            prediction == label
            for i, prediction in predictions.items()
            if quality.get(i) == label
        ]
        assert np.mean(correct) >= 0.95


def test_licenses_are_detected_exactly_in_documents_with_a_notice(
    spark, sample_dir, texts
):
    match_counts = collect_by_id(
        queries.license_findings(spark, sample_dir), "n_matches"
    )
    notice_pattern = re.compile(r"[Ll]icensed? |License\.|rights")
    has_notice = {i: bool(notice_pattern.search(text)) for i, text in texts.items()}
    assert {doc_id: count > 0 for doc_id, count in match_counts.items()} == has_notice
