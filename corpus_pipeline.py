"""Build packed training sequences from raw documents: filter, deduplicate three ways, and pack.

Each stage takes a SparkSession, the previous stage's output documents, and the input table
directory. All stages except the last preserve their input columns, regardless of column names.

Null and empty texts fail the quality rules. Later stages drop rows with a null id, deduplicate
rows by id, and treat null text as empty. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.bpe import BytePairCodec, resolve_tokenizer_path
from wearline.llm.corpus import filter_kept_documents
from wearline.llm.exact_dedup import exact_duplicates
from wearline.llm.near_dedup import near_duplicates
from wearline.llm.packing import split_into_pieces, pack_pieces
from wearline.llm.quality_rules import filter_by_rules, learn_rules
from wearline.llm.queries import WORD_TOKENIZER, read_quality_labels, read_table
from wearline.llm.scratch import Scratch, stored
from wearline.llm.substring_dedup import remove_repeated_spans


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the rules learned from the quality labels."""
    return filter_by_rules(docs, learn_rules(docs, read_quality_labels(spark, sf_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the smallest id in each group."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (5-word shingle similarity >= 0.8), keeping each group's smallest id."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and update ``n_chars``."""
    deduplicated_df = remove_repeated_spans(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and position in a training sequence."""
    pieces_df = split_into_pieces(
        docs, BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))
