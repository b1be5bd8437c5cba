import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import collect_by_id, corpus, junk, prose, with_clashing_columns
from wearline.llm.bpe import resolve_tokenizer_path
from wearline.llm.queries import WORD_TOKENIZER, read_table
from wearline.llm.scratch import stored

SHARED_PASSAGE = prose(500, 70)
CLEAN_DOCS = {doc_id: prose(doc_id, 80 + doc_id) for doc_id in range(40)} | {
    40: prose(40, 30_000)
}
REJECTED_DOCS = {doc_id: junk(doc_id, 60) for doc_id in range(50, 80)} | {
    80: None,
    81: "",
    82: "short",
}
COPY = {90: CLEAN_DOCS[3]}
NEAR_COPY = {91: CLEAN_DOCS[4] + " added"}
DOCS_WITH_SHARED_PASSAGE = {
    92: f"{prose(92, 90)}[{SHARED_PASSAGE}]",
    93: f"{prose(93, 90)}({SHARED_PASSAGE})",
}
EXPECTED_DOCS = CLEAN_DOCS | DOCS_WITH_SHARED_PASSAGE | {93: f"{prose(93, 90)}()"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | REJECTED_DOCS | COPY | NEAR_COPY | DOCS_WITH_SHARED_PASSAGE
    pairs = [*texts.items(), (5, CLEAN_DOCS[5]), (None, SHARED_PASSAGE)]
    rows = [
        {"doc_id": i, "text": t, "lang": "xx", "n_chars": len(t or "")}
        for i, t in pairs
    ]
    rows[0] |= {"lang": None, "n_chars": None}
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    labels = [
        {"doc_id": i, "quality": int(i in CLEAN_DOCS)}
        for i in [*range(35), *range(50, 77)]
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_cleaning_stage_removes_expected_content_and_preserves_schema(
    spark, data_dir
):
    docs = input_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    expected_by_stage = [
        CLEAN_DOCS
        | COPY
        | NEAR_COPY
        | DOCS_WITH_SHARED_PASSAGE
        | {None: SHARED_PASSAGE},
        CLEAN_DOCS | NEAR_COPY | DOCS_WITH_SHARED_PASSAGE,
        CLEAN_DOCS | DOCS_WITH_SHARED_PASSAGE,
        EXPECTED_DOCS,
    ]
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes, name
        assert dict(docs.select("doc_id", "text").collect()) == expected_texts, name
    assert collect_by_id(docs, "n_chars") == {
        doc_id: len(text) for doc_id, text in EXPECTED_DOCS.items()
    }


def test_end_to_end_run_packs_tokens_of_cleaned_documents(spark, data_dir):
    tokens_by_id = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_id.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert tokens_by_id == {
        doc_id: [*reference_tokenizer.encode(text).ids, 0]
        for doc_id, text in EXPECTED_DOCS.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", []),
        ("exact_dedup", [1]),
        ("near_dedup", [1, 2]),
        ("suffix_array_dedup", [1, 2]),
        ("best_fit_packing", [1, 2]),
    ],
)
def test_every_stage_handles_nulls_duplicates_and_empty_input(
    spark, data_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = corpus(spark, [(1, None), (1, None), (2, ""), (None, None)])
    assert (
        sorted(row.doc_id for row in stage(spark, edge_case_df, data_dir).collect())
        == kept
    )
    assert stage(spark, corpus(spark, []), data_dir).collect() == []
