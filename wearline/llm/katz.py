"""An n-gram language model with Katz backoff, trained and evaluated over partitioned tables.

For a context h, a token w, and h' as h without its first token (Katz, 1987)::

    P(w | h) = discounted(count(h w)) / count(h)    if h w was seen
             = backoff(h) * P(w | h')               otherwise

``backoff(h)`` is the probability mass discounted from h, divided by the mass that h' assigns to
the tokens unseen after h, so every context sums to exactly 1. The mass discounted from unigrams
goes to the unknown word. Tokens are a text's words, with A to Z lowercased, plus one end token.
"""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wearline.llm.arrays import mix64
from wearline.llm.corpus import select_unique_texts
from wearline.llm.ngram_tables import (
    NgramTable,
    build_ngram_parcels,
    pack_by_ngram,
    lookup_ngrams,
    split_ngrams,
    sum_by,
)
from wearline.llm.parcels import PARCEL_SCHEMA, Router
from wearline.llm.scratch import Scratch, stored
from wearline.sources.folders import Folder

_METADATA_FILE = "model.json"
# Discount for counts above the cutoff, so that no context gives unseen tokens zero probability.
_RESERVED_MASS = 0.1
# Discount for small counts when the data is too sparse for a usable Good-Turing estimate.
_FALLBACK_DISCOUNT = 0.5
_COUNTS_SCHEMA = pa.schema({"count": pa.int64(), "gram": pa.string()})
_SEEN_MASS_SCHEMA = pa.schema(
    {"gram": pa.string(), "own": pa.float64(), "shorter": pa.float64()}
)
_NGRAM_SCHEMA = pa.schema(
    {"gram": pa.string(), "count": pa.int64(), "context_count": pa.int64()}
)


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a model whose tables are stored in ``folder``.

    ``ngrams_<n>`` holds each n-gram's ``count`` and ``context_count``, and ``backoffs_<n>`` the
    ``backoff`` of their contexts. ``discounts[n - 1][c]`` is subtracted from a small count c.
    """

    folder: str
    router: Router
    documents: int
    tokens: int = 0
    vocabulary: int = 0
    unknown_probability: float = 1.0
    discounts: tuple[tuple[float, ...], ...] = ()

    @property
    def order(self) -> int:
        return len(self.discounts)

    def ngrams(self, order: int) -> NgramTable:
        return NgramTable(f"{self.folder}/ngrams_{order}", self.router)

    def backoffs(self, order: int) -> NgramTable:
        return NgramTable(f"{self.folder}/backoffs_{order}", self.router)

    def seen_probability(self, order: int, rows: pa.Table) -> np.ndarray:
        """Return P(w | h) for rows of ``ngrams(order)``."""
        counts = rows["count"].to_numpy()
        discounts = np.array(self.discounts[order - 1])
        context_counts = rows["context_count"].to_numpy() if order > 1 else self.tokens
        return (
            counts - discounts[np.minimum(counts, len(discounts) - 1)]
        ) / context_counts


def good_turing_discounts(
    count_of_counts: Mapping[int, int], cutoff: int
) -> tuple[float, ...]:
    """Return the discount for each count from 0 to ``cutoff``, then one for all larger counts."""
    mass = [count * count_of_counts.get(count, 0) for count in range(cutoff + 2)]
    discounts = [0.0]
    for count in range(1, cutoff + 1):
        fraction = 0.0
        if mass[count] and mass[1] > mass[-1]:
            fraction = (1 - mass[count + 1] / mass[count]) / (1 - mass[-1] / mass[1])
        discounts.append(count * fraction if 0 < fraction < 1 else _FALLBACK_DISCOUNT)
    return (*discounts, _RESERVED_MASS)


def train_katz(
    docs: DataFrame, folder: str, order: int = 2, cutoff: int = 5
) -> KatzModel:
    """Count every n-gram of ``docs`` up to ``order``, and save the model in a new ``folder``.

    Counts up to ``cutoff`` get Good-Turing discounts. Nothing is pruned. A null or empty text is
    just the end token, and a model trained on an empty corpus contains only the unknown word.
    """
    if order < 1 or cutoff < 1:
        raise ValueError("The order and the cutoff must be at least 1.")
    model_dir = Folder(docs.sparkSession, folder).absolute()
    texts = select_unique_texts(docs)
    if model_dir.names():
        raise FileExistsError(f"{model_dir.path} is not empty.")
    model = KatzModel(model_dir.path, Router.sized_for(texts), texts.count())
    for n in range(1, order + 1):
        with Scratch(docs.sparkSession) as scratch:
            count_table = (
                NgramTable(scratch.new_path(), model.router)
                if n > 1
                else model.ngrams(1)
            )
            histogram, num_tokens = _count_ngrams(
                texts, n, count_table, cutoff, scratch
            )
            discounts = good_turing_discounts(histogram, cutoff)
            model = replace(model, discounts=(*model.discounts, discounts))
            if n > 1:
                _write_ngrams_and_backoffs(
                    docs.sparkSession, model, count_table, scratch
                )
            elif num_tokens:
                total_discount = sum(
                    discounts[min(c, cutoff + 1)] * freq
                    for c, freq in histogram.items()
                )
                model = replace(
                    model, tokens=num_tokens, vocabulary=sum(histogram.values())
                )
                model = replace(model, unknown_probability=total_discount / num_tokens)
    model_dir.write_json(_METADATA_FILE, asdict(model))
    return model


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model saved by :func:`train_katz`, even if its folder has since been moved."""
    model_dir = Folder(spark, folder).absolute()
    metadata = model_dir.read_json(_METADATA_FILE)
    discounts = tuple(map(tuple, metadata["discounts"]))
    overrides = {
        "folder": model_dir.path,
        "router": Router(**metadata["router"]),
        "discounts": discounts,
    }
    return KatzModel(**metadata | overrides)


def _count_ngrams(
    texts: DataFrame, order: int, table: NgramTable, cutoff: int, scratch: Scratch
) -> tuple[dict[int, int], int]:
    """Write n-gram counts to ``table``; return the capped count-of-counts and the token total."""

    def merge_counts(shard: int, partial_counts: pa.Table) -> pa.Table:
        rows = sum_by(partial_counts, "gram")
        table.write(shard, rows)
        counts = rows["count"].to_numpy()
        capped = {
            "count": np.minimum(counts, cutoff + 2),
            "grams": np.ones_like(counts),
        }
        return sum_by(pa.table(capped | {"tokens": counts}), "count")

    parcels = build_ngram_parcels(texts, order, table.router, per_document=False)
    schema = "count long, grams long, tokens long"
    summaries = table.router.map_shards(
        parcels, merge_counts, schema, if_empty=_COUNTS_SCHEMA
    )
    totals = scratch.store(summaries.groupBy("count").sum("grams", "tokens")).collect()
    return {count: freq for count, freq, _ in totals}, sum(
        tokens for _, _, tokens in totals
    )


def _write_ngrams_and_backoffs(
    spark: SparkSession, model: KatzModel, count_table: NgramTable, scratch: Scratch
) -> None:
    """Write the model's highest-order n-grams with their context counts and backoff weights."""
    order, router = model.order, model.router

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            lower_ngrams = pa.chunked_array(
                split_ngrams(count_table.read(shard)["gram"], order)
            ).unique()
            sender = np.full(len(lower_ngrams), shard)
            yield pack_by_ngram(
                router, pa.table({"gram": lower_ngrams, "sender": sender})
            )

    def build_responses(requests: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        # Every occurrence of a context is followed by a token, so its n-gram count is its context
        # count. Only contexts made up entirely of start markers were not counted.
        counts = rows["count"].fill_null(model.documents)
        context_counts = (
            rows["context_count"] if order > 2 else np.full(len(rows), model.tokens)
        )
        responses = pa.table(
            [requests["gram"], counts, context_counts], schema=_NGRAM_SCHEMA
        )
        yield router.pack(responses, requests["sender"].to_numpy())

    def write_ngrams_and_sum_mass(shard: int, lower_ngrams: pa.Table) -> pa.RecordBatch:
        rows = count_table.read(shard)
        contexts, suffixes = split_ngrams(rows["gram"], order)
        matches = lookup_ngrams(pa.chunked_array([contexts, suffixes]), lower_ngrams)
        rows = rows.append_column("context_count", matches["count"][: len(rows)])
        model.ngrams(order).write(shard, rows)
        probs = model.seen_probability(order, rows)
        lower_probs = model.seen_probability(order - 1, matches[len(rows) :])
        masses = pa.table([contexts, probs, lower_probs], schema=_SEEN_MASS_SCHEMA)
        return pack_by_ngram(router, sum_by(masses, "gram"))

    def write_backoffs(shard: int, partial_masses: pa.Table) -> pa.RecordBatch:
        seen_mass = sum_by(partial_masses, "gram")
        backoff = (1 - seen_mass["own"].to_numpy()) / (
            1 - seen_mass["shorter"].to_numpy()
        )
        model.backoffs(order).write(
            shard, pa.table({"gram": seen_mass["gram"], "backoff": backoff})
        )
        return pa.record_batch({"contexts": [len(seen_mass)]})

    num_tasks = max(
        router.shards // 8, min(router.shards, spark.sparkContext.defaultParallelism)
    )
    requests = spark.range(router.shards, numPartitions=num_tasks).mapInArrow(
        build_requests, PARCEL_SCHEMA
    )
    responses = model.ngrams(order - 1).look_up(requests, build_responses)
    masses = router.map_shards(
        responses, write_ngrams_and_sum_mass, PARCEL_SCHEMA, if_empty=_NGRAM_SCHEMA
    )
    written = router.map_shards(
        masses, write_backoffs, "contexts long", if_empty=_SEEN_MASS_SCHEMA
    )
    scratch.store(written.groupBy().sum())


def katz_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score each document with the Katz backoff model.

    Returns ``doc_id``, ``n_tokens``, ``score`` (log10 probability) and ``perplexity``.

    A null or empty text is scored as the end token alone. Rows with a null id are dropped, rows
    that share an id are deduplicated, other columns are ignored, and an empty corpus returns no
    rows.
    """
    texts = select_unique_texts(docs)
    doc_router = Router.sized_for(texts)
    with Scratch(docs.sparkSession) as scratch:
        ngrams = build_ngram_parcels(
            texts, model.order, model.router, per_document=True
        )
        terms = _log_probabilities(ngrams, model.order, model, doc_router, scratch)
        scores = _sum_by_document(terms, doc_router, "n_tokens long, score double")
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def unigram_scores(docs: DataFrame, model: KatzModel, alpha: float = 0.5) -> DataFrame:
    """Score each document with a unigram baseline that uses additive smoothing.

    ``alpha`` is added to every count, including that of the unknown word. Returns ``doc_id``,
    ``n_known`` (the number of in-vocabulary tokens) and ``score``, for the same documents as
    :func:`katz_scores`.
    """
    texts = select_unique_texts(docs)
    doc_router = Router.sized_for(texts)
    total = model.tokens + alpha * (model.vocabulary + 1)

    def score_tokens(tokens: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = tokens["count"].to_numpy()
        model_counts = rows["count"].fill_null(0).to_numpy()
        score = counts * np.log10((model_counts + alpha) / total)
        yield _pack_by_document(
            doc_router, tokens, n_known=counts * (model_counts > 0), score=score
        )

    tokens = build_ngram_parcels(texts, 1, model.router, per_document=True)
    terms = model.ngrams(1).look_up(tokens, score_tokens)
    return _sum_by_document(terms, doc_router, "n_known long, score double")


def _log_probabilities(
    ngrams: DataFrame,
    order: int,
    model: KatzModel,
    doc_router: Router,
    scratch: Scratch,
) -> DataFrame:
    """Score the seen n-grams, and recursively back off to a shorter context for the rest."""

    def score_seen(ngrams: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        is_seen = rows["count"].is_valid().to_numpy()
        probability = np.full(len(ngrams), model.unknown_probability)
        probability[is_seen] = model.seen_probability(order, rows.filter(is_seen))
        weight = (
            ngrams["weight"].to_numpy() if order < model.order else np.ones(len(ngrams))
        )
        done = is_seen | (order == 1)
        counts = ngrams["count"].to_numpy()
        score = counts[done] * np.log10(weight[done] * probability[done])
        terms = _pack_by_document(
            doc_router, ngrams.filter(done), n_tokens=counts[done], score=score
        )
        yield terms.append_column("done", pa.repeat(True, len(terms)))
        if not done.all():
            unseen = ngrams.filter(~done)
            contexts, suffixes = split_ngrams(unseen["gram"], order)
            columns = {
                "doc_id": unseen["doc_id"],
                "count": counts[~done],
                "weight": weight[~done],
            }
            columns |= {"gram": contexts, "next": suffixes}
            requests = pack_by_ngram(model.router, pa.table(columns))
            yield requests.append_column("done", pa.repeat(False, len(requests)))

    def apply_backoff(unseen: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        weight = pc.multiply(unseen["weight"], rows["backoff"].fill_null(1.0))
        columns = {
            "doc_id": unseen["doc_id"],
            "count": unseen["count"],
            "weight": weight,
        }
        yield pack_by_ngram(model.router, pa.table(columns | {"gram": unseen["next"]}))

    results = model.ngrams(order).look_up(
        ngrams, score_seen, f"{PARCEL_SCHEMA}, done boolean"
    )
    if order == 1:
        return results.drop("done")
    results = scratch.store(results)
    lower_ngrams = model.backoffs(order).look_up(
        results.filter("NOT done").drop("done"), apply_backoff
    )
    backoff_terms = _log_probabilities(
        lower_ngrams, order - 1, model, doc_router, scratch
    )
    return results.filter("done").drop("done").union(backoff_terms)


def _pack_by_document(
    router: Router, tokens: pa.Table, **terms: np.ndarray
) -> pa.RecordBatch:
    sums = sum_by(pa.table({"doc_id": tokens["doc_id"], **terms}), "doc_id")
    return router.pack(
        sums, router.shard_of(mix64(sums["doc_id"].to_numpy().view(np.uint64)))
    )


def _sum_by_document(terms: DataFrame, router: Router, value_schema: str) -> DataFrame:
    def merge_sums(shard: int, partial_sums: pa.Table) -> pa.Table:
        return sum_by(partial_sums, "doc_id")

    return stored(router.map_shards(terms, merge_sums, f"doc_id long, {value_schema}"))
