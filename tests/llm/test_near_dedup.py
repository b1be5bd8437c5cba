import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    lower_ascii,
    prose,
    split_text,
)
from wearline.llm.chosen_path import PathPlan
from wearline.llm.components import connected_components
from wearline.llm.near_dedup import near_duplicates
from wearline.llm.scratch import Scratch
from wearline.operators.reshape import create_small_dataframe


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_text(lower_ascii(text)) for text in texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = reference_components(range(len(texts)), edges)
    return {
        i: (len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in components.items()
    }


def edited(text, num_edits, rng):
    words = split_text(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def groups(df):
    return collect_by_id(df, "n_shingles", "component_id", "kept")


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (5, 5),
        (-3, 700),
    ]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(250)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with Scratch(spark) as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), scratch
        )
        assert collect_by_id(components_df, "component_id") == {
            n: c for n, c in expected.items() if n != c
        }


def test_tree_count_increases_with_depth_and_recall():
    plan = PathPlan(threshold=0.8, recall=0.9999)
    assert plan.branches * 0.8**plan.tokens_per_step >= 1
    assert PathPlan(0.8, 0.9).trees(1) < plan.trees(1) < plan.trees(4)
    assert PathPlan(1.0, 0.9999).trees(9) == 1


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(1)
    long_text = prose(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        "É",
        "é",
        "la " * 9,
        "LA " * 90,
    ]
    texts += [long_text, edited(long_text, 900, rng)]
    for seed in range(150):
        words = [f"{seed}-{index}" for index in range(54)]
        texts += [" ".join(words), " ".join(words[: 44 - seed % 2])]
    chain_words = [f"w{index}" for index in range(200)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    assert groups(near_duplicates(corpus(spark, rows))) == reference_near_duplicates(
        texts, 5
    )


@pytest.mark.usefixtures("sharded")
def test_groups_exceeding_node_limit_match_brute_force(spark):
    rng = random.Random(2)
    base_text = prose(1, 120)
    boilerplate = prose(2, 60)
    texts = [
        edited(base_text, rng.choice([1, 1, 1, 1, 2, 3, 4, 5]), rng) for _ in range(250)
    ]
    texts += [f"{boilerplate} {prose(seed // 2, 50)} {seed}" for seed in range(10, 130)]
    texts += [boilerplate] * 100
    rng.shuffle(texts)
    result_df = near_duplicates(corpus(spark, texts), shingle_words=4, node_limit=48)
    assert groups(result_df) == reference_near_duplicates(texts, 4)


def test_empty_corpus_has_no_groups(spark):
    assert groups(near_duplicates(corpus(spark, []))) == {}
