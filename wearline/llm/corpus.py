"""Shared helpers for reading a corpus and its labels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text`` of every row."""
    return docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key``, and keep the row with the greatest ``content_col`` per key.

    Checks for duplicate keys first, to avoid shuffling a table whose keys are already unique.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    max_row = F.max_by(F.struct("*"), clean_text(content_col))
    return keyed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(select_clean_texts(docs))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` marks as ``kept``, with all their columns."""
    kept_ids = decisions.filter("kept").select("doc_id")
    joined = (
        deduplicate_by_key(docs)
        .alias("docs")
        .join(
            kept_ids.alias("kept"),
            F.col("docs.doc_id") == F.col("kept.doc_id"),
            "left_semi",
        )
    )
    return joined.select("*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a document
    with both is labelled 0. Sampling is deterministic and depends only on the ids.
    """
    texts = select_clean_texts(docs)
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    joined = texts.join(F.broadcast(sampled_labels), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Referenced directly inside an array function, it would be re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
