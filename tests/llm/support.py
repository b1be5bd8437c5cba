"""Helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from wearline.llm.parcels import FANOUT, SHARD_BYTES

# Force small inputs through the code paths used for very large corpora.
SHARDED_CONF = {
    SHARD_BYTES: "8000",
    FANOUT: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Property tests compete with Spark for resources, so timing checks are unreliable.
SLOW_TEST_SETTINGS = settings(
    deadline=None, suppress_health_check=[HealthCheck.too_slow]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no\xa0break space\x1cor\x85line",
    "nul\x00byte İstanbul ΟΔΟΣ e\u0301 漢字 🙂",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "count counts kept keep_id hash slice content spans shard block ids piece length offset score "
    "label row digest component_id group_size matches payload a.b"
).split()

_SYLLABLES = "ka lo mi ren sta vu ther an os ip dé ñu".split()


def split_text(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def prose(seed, words):
    """Generate synthetic sentences; texts from different seeds share no long substrings."""
    rng, parts = random.Random(seed), []
    for index in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.title() if index % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def junk(seed, words):
    """Generate low-quality text by corrupting prose in one of three ways."""
    parts = split_text(prose(seed, words))
    return ["### ".join(parts), "!! ".join(parts).upper(), " | ".join(parts)][seed % 3]


def corpus(spark, texts, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from texts indexed from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(num_partitions))


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def create_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value (a tuple for several). Assert that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
