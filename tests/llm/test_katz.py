import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    lower_ascii,
    split_text,
)
from wearline.llm.katz import (
    good_turing_discounts,
    katz_scores,
    load_katz,
    train_katz,
    unigram_scores,
)
from wearline.llm.ngram_tables import END, START


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has one likely successor."""
    rng, words = random.Random(seed), [1]
    while len(words) < length:
        words.append(
            words[-1] % 40 + 1 if rng.random() < 0.6 else int(rng.paretovariate(0.45))
        )
    return " ".join(f"W{word}" for word in words)


def extract_ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_text(lower_ascii(text)), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Return a function computing P(last token | context), with brute-force backoff weights."""
    successor_counts = defaultdict(Counter)
    discounts = {}
    for size in range(1, order + 1):
        counts = Counter(gram for text in texts for gram in extract_ngrams(text, size))
        discounts[size] = good_turing_discounts(Counter(counts.values()), cutoff=5)
        for gram, count in counts.items():
            successor_counts[gram[:-1]][gram[-1]] = count

    def discounted_probability(context, word):
        count = successor_counts[context][word]
        return (count - discounts[len(context) + 1][min(count, 6)]) / successor_counts[
            context
        ].total()

    @cache
    def backoff(context):
        leftover_mass = 1 - sum(
            discounted_probability(context, word) for word in successor_counts[context]
        )
        unseen_words = {*successor_counts[()], "unknown word"}.difference(
            successor_counts[context]
        )
        if not context:
            return leftover_mass
        return leftover_mass / sum(
            probability((*context[1:], word)) for word in unseen_words
        )

    @cache
    def probability(gram):
        context, word = gram[:-1], gram[-1]
        if word in successor_counts[context]:
            return discounted_probability(context, word)
        return backoff(context) * probability(gram[1:]) if context else backoff(context)

    return probability


def test_total_discount_on_low_counts_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(count_of_counts, cutoff=5)
    assert sum(
        discounts[count] * count_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.27) / (1 - 0.27))
    assert good_turing_discounts({1: 2, 2: 9}, cutoff=2) == (0, 0.5, 0.5, 0.1)


@pytest.mark.usefixtures("sharded")
@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, tmp_path, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 60) for seed in range(150)),
        *["w1 w1 w1"] * 60,
    ]
    texts = [
        *train_texts[:20],
        *(generate_markov_text(seed, 40) for seed in range(200, 220)),
        "new w1 new new",
    ]
    train_katz(corpus(spark, train_texts), str(tmp_path / "a model"), order)
    (tmp_path / "a model").rename(tmp_path / "moved")
    model = load_katz(spark, str(tmp_path / "moved"))
    assert model.router.shards > model.router.fanout

    probability = build_reference_model(train_texts, order)
    actual = collect_by_id(
        katz_scores(corpus(spark, texts), model), "n_tokens", "score"
    )
    assert actual == {
        doc_id: (
            len(grams),
            pytest.approx(sum(math.log10(probability(gram)) for gram in grams)),
        )
        for doc_id, grams in enumerate(extract_ngrams(text, order) for text in texts)
    }


@pytest.fixture(scope="module")
def bigrams(spark, tmp_path_factory):
    train_df = corpus(spark, [generate_markov_text(seed, 200) for seed in range(100)])
    return train_katz(train_df, str(tmp_path_factory.mktemp("model")))


def test_stored_probabilities_sum_to_one_in_every_context(spark, bigrams):
    def read_probabilities(order):
        table = spark.read.parquet(bigrams.ngrams(order).folder).toArrow()
        return dict(
            zip(table["gram"].to_pylist(), bigrams.seen_probability(order, table))
        )

    unigram_probs = read_probabilities(1) | {"unknown": bigrams.unknown_probability}
    bigram_probs = read_probabilities(2)
    backoffs = (
        spark.read.parquet(bigrams.backoffs(2).folder)
        .select("gram", "backoff")
        .collect()
    )
    assert sum(unigram_probs.values()) == pytest.approx(1, abs=1e-12)
    assert len(backoffs) == bigrams.vocabulary
    for context, backoff in backoffs:
        total = sum(
            bigram_probs.get(f"{context} {word}", backoff * p)
            for word, p in unigram_probs.items()
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_bigrams_beat_unigram_baseline_on_long_unseen_text_but_not_its_reverse(
    spark, bigrams
):
    text = generate_markov_text(999, 100_000)
    docs = corpus(
        spark, [(0, text), (0, text), (1, " ".join(text.split()[::-1])), (None, "")]
    )
    scores = collect_by_id(katz_scores(docs, bigrams), "score")
    baseline = collect_by_id(unigram_scores(docs, bigrams), "n_known", "score")

    counts = Counter(
        gram
        for seed in range(100)
        for gram in extract_ngrams(generate_markov_text(seed, 200), 1)
    )
    token_counts = [counts[gram] for gram in extract_ngrams(text, 1)]
    total = counts.total() + (len(counts) + 1) / 2
    expected = sum(map(bool, token_counts)), sum(
        math.log10((count + 0.5) / total) for count in token_counts
    )
    assert baseline == dict.fromkeys([0, 1], pytest.approx(expected))
    assert scores[1] < expected[1] < scores[0]


def test_empty_corpora(spark, tmp_path):
    empty_df = corpus(spark, [])
    model = train_katz(empty_df, str(tmp_path))
    scored_df = katz_scores(corpus(spark, ["any words", None]), model)
    assert collect_by_id(scored_df, "n_tokens", "score") == {0: (3, 0.0), 1: (1, 0.0)}
    assert (
        katz_scores(empty_df, model).collect()
        == unigram_scores(empty_df, model).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        train_katz(empty_df, str(tmp_path))
