import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, prose
from wearline.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from wearline.llm.licenses import required_lsh_bands, scan_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.15, 0.4, 0.9])
def test_lsh_band_count_is_minimal_for_target_collision_probability(similarity):
    bands = required_lsh_bands(similarity, 1e-6)
    assert (1 - similarity**2) ** bands <= 1e-6 < (1 - similarity**2) ** (bands - 1)


def test_each_standard_template_matches_only_its_license_at_any_offset(spark):
    cases = [
        (template, offset)
        for template in STANDARD_TEMPLATES
        for offset in (0, 1, 6, 333)
    ]
    texts = [
        f"{prose(n, n)} {template.text.upper()} {prose(n, n % 5)}"
        for template, n in cases
    ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts)), "licenses")
    assert actual == {
        doc_id: [template.license] for doc_id, (template, _) in enumerate(cases)
    }


def test_containment_matches_brute_force_for_edited_passages(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{size}", prose(1000 + size, size))
        for size in (12, 19, 35, 66, 150)
    ]
    texts = []
    for seed in range(300):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(len(words) // 7 + 1)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        texts.append(" ".join([prose(seed, rng.randrange(400)), "x x", *words, "x x"]))

    expected = {}
    template_shingles = {name: shingles(text) for name, text in templates}
    for doc_id, text in enumerate(texts):
        passage_shingles = shingles(text.split("x x")[1])
        containment = {
            name: len(passage_shingles & grams) / len(grams)
            for name, grams in template_shingles.items()
        }
        expected[doc_id] = [
            (name, score) for name, score in containment.items() if score >= 0.8
        ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts), templates), "matches")
    assert {
        doc_id: [match[:2] for match in matches] for doc_id, matches in actual.items()
    } == expected
    assert 50 < sum(map(bool, expected.values())) < 290


def test_edge_cases_mentions_and_scattered_fragments_do_not_match(spark):
    scattered_text = f" {prose(0, 40)} ".join(
        ["GNU General Public License", "Public License version 3"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a driving license",
        "Arbeit mit License",
        scattered_text,
    ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts)), "licenses")
    assert actual == dict.fromkeys(range(len(texts)), [])
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_reports_match_offsets_in_long_text_for_duplicate_and_null_ids(spark):
    text = f"All rights reserved. {prose(0, 100_000)} Licensed under CC BY-NC 4.0."
    rows = scan_licenses(corpus(spark, [(1, text), (1, text), (None, text)])).collect()
    expected = [
        ("LicenseRef-All-Rights-Reserved", 1, 0, 3),
        ("CC-BY-NC-4.0", 1, 100_005, 100_010),
    ]
    assert [row.matches for row in rows] == [expected] * 3


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(corpus(spark, []), [LicenseTemplate("short", "two words")])
