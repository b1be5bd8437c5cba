"""Queries that run the corpus operators on Parquet tables with their production settings.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). Results contain sizes and digests instead of full texts and token lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.bpe import BytePairCodec, round_trip, resolve_tokenizer_path
from wearline.llm.corpus import select_unique_texts
from wearline.llm.exact_dedup import exact_duplicates
from wearline.llm.katz import katz_scores, train_katz, unigram_scores
from wearline.llm.licenses import scan_licenses
from wearline.llm.nbsvm import fit_classifier, score_texts
from wearline.llm.near_dedup import near_duplicates
from wearline.llm.packing import split_into_pieces, pack_pieces
from wearline.llm.quality_rules import apply_rules, learn_rules
from wearline.llm.substring_dedup import remove_byte_spans, find_repeated_spans
from wearline.llm.warc import read_archives, resolve_revisits, write_archives
from wearline.session import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    codec = BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), codec)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte substrings seen in earlier documents."""
    texts = select_unique_texts(read_table(spark, data_dir, "documents"))
    content = F.col("text").cast("binary")
    spans = F.col("spans")
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return texts.join(
        find_repeated_spans(texts, min_bytes=50), "doc_id", "left"
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(n_removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.array_size(spans), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(content, spans), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_katz(docs.filter(~_is_held_out(5)), new_work_dir(spark))
    baseline = unigram_scores(docs, model).withColumnRenamed("score", "base_score")
    return baseline.join(katz_scores(docs, model), "doc_id").select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's counts and filter result."""
    docs = read_table(spark, data_dir, "documents")
    results = apply_rules(docs, learn_rules(docs, read_quality_labels(spark, data_dir)))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licenses each document names or quotes, as a comma-separated string."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("matches").alias("n_matches"),
        F.array_max("matches.containment").alias("best_containment"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_work_dir(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    return round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the labels of two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~_is_held_out(3))
    )
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", "predicted"
    )
