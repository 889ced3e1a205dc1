import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorframe.llm.license_templates import TEMPLATES, Template
from sensorframe.llm.licenses import scan_licenses
from sensorframe.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)

WORDS = st.lists(st.integers(0, 6), max_size=25)


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequences = (seq for length in range(9) for seq in combinations(values, length))
    max_length = max(len(seq) for seq in subsequences if list(seq) == sorted(seq))
    assert len(longest_increasing_subsequence(list(enumerate(values)))) == max_length


@given(WORDS, WORDS)
def test_alignment_is_monotonic_with_no_shared_words_in_gaps(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for prev, curr in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert prev[0] < curr[0] and prev[1] < curr[1]
        assert not set(text[prev[0] + 1 : curr[0]]) & set(
            template[prev[1] + 1 : curr[1]]
        )


def test_alignment_anchors_on_unique_words_and_matches_repeats_in_gaps():
    assert align("xtatbyt", "tatbt") == [(1, 0), (2, 1), (3, 2), (4, 3), (6, 4)]
    assert len(align("abcabc", "abc")) == 3


def test_distinguishes_similar_templates(spark):
    texts = {
        i: f"{generate_text(i, 50)}\n{template.text.upper()}\n{generate_text(i, 9)}"
        for i, template in enumerate(TEMPLATES)
    }
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)), "notices"
    )
    assert {
        doc_id: [
            (notice.license, notice.coverage, notice.first_word) for notice in notices
        ]
        for doc_id, notices in actual.items()
    } == {i: [(template.license, 1, 50)] for i, template in enumerate(TEMPLATES)}


def test_handles_reworded_scattered_duplicate_and_distant_notices(spark):
    # The notices are intentionally garbled.
    texts = {
        1: "Provided under the good old Apache License (version 2.0)",
        2: "Released under the BSD License.",
        3: " ".join(
            f"{word} {generate_text(3, 5)}"
            for word in "released under the MIT license".split()
        ),
        4: "License MIT the under released",
        5: "All rights reserved. All rights reserved.",
        6: f"All rights reserved. {generate_text(6, 300_000)} Released under the MIT License.",
    }
    edge_cases = assign_doc_ids(EDGE_CASE_TEXTS)
    result_df = scan_licenses(create_noisy_documents_df(spark, edge_cases | texts))
    assert collect_by_doc_id(result_df, "license", "coverage", "notices.license") == {
        **dict.fromkeys([*edge_cases, 2, 3, 4], (None, 0, [])),
        1: ("Apache-2.0", 7 / 8, ["Apache-2.0"]),
        5: ("LicenseRef-All-Rights-Reserved", 1, ["LicenseRef-All-Rights-Reserved"]),
        6: ("MIT", 1, ["MIT", "LicenseRef-All-Rights-Reserved"]),
    }


def get_full_license_text(license: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license),
        key=len,
    )


def test_identifies_full_licenses_and_spdx_tags_and_flags_altered_terms(spark):
    # The copyright holder and the altered terms are fictitious.
    bsd_text = re.sub(
        r"\{[^}]*\}", "Example Works Ltd", get_full_license_text("BSD-3-Clause")
    )
    mit_prefix = get_full_license_text("MIT").partition(" and to permit")[0]
    altered_mit = mit_prefix.replace(
        "without restriction", "for non-commercial purposes only"
    )
    texts = {
        1: f"Copyright Example Works Ltd. All rights reserved.\n\n{bsd_text}",
        2: get_full_license_text("MPL-2.0"),
        3: get_full_license_text("LGPL-2.0"),
        4: get_full_license_text("GPL-2.0").partition("END OF TERMS")[0],
        5: altered_mit.replace("and/or sell", "but not to sell"),
        6: "// SPDX-License-Identifier: GPL-3.0-only",
        7: "Licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
    }
    assert collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)),
        "license",
        "is_altered",
        "inserted",
    ) == {
        1: ("BSD-3-Clause", False, ""),
        2: ("MPL-2.0", False, ""),
        3: ("LGPL-2.0", False, ""),
        4: ("GPL-2.0", True, ""),
        5: ("MIT", True, "for non commercial purposes only but not to"),
        6: ("GPL-3.0", False, ""),
        7: ("CC-BY-NC-3.0", False, ""),
    }


def test_scan_matches_brute_force_alignment(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", re.sub(r"\{[^}]*\}", " ", text).lower())

    def find_best_notice(doc_words: list[str]) -> tuple:
        candidates = [(0, 0, 0, None, 0.0)]
        for license, template_words, required in tokenized_templates:
            positions = [i for i, _ in align(doc_words, template_words)]
            windows = (
                [i for i in positions if 0 <= i - start < 2 * len(template_words)]
                for start in positions
            )
            best = max(windows, key=len, default=[])
            if len(best) >= 0.8 * len(template_words) and set(required) <= {
                doc_words[i] for i in best
            }:
                rank = (
                    len(template_words) - 2 * len(best),
                    best[-1] - best[0] - len(best),
                    best[0],
                )
                candidates.append((*rank, license, len(best) / len(template_words)))
        return min(candidates)[3:]

    tokenized_templates = [
        (t.license, tokenize(t.text), tokenize(t.required)) for t in TEMPLATES
    ]
    rng, texts = random.Random(2), {}
    for doc_id, (_, template_words, _) in enumerate(
        rng.choices([t for t in tokenized_templates if len(t[1]) < 300], k=120)
    ):
        edit_rate = rng.choice([0.05, 0.15, 0.3])
        garbled = [
            rng.choice(["", "x", f"{w} x x x"]) if rng.random() < edit_rate else w
            for w in template_words
        ]
        texts[doc_id] = " ".join(
            [generate_text(doc_id, 9), *garbled, generate_text(doc_id, 9)]
        )
    expected = {
        doc_id: find_best_notice(tokenize(text)) for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            scan_licenses(create_documents_df(spark, texts)), "license", "coverage"
        )
        == expected
    )
    assert 20 < sum(license is None for license, _ in expected.values()) < 100


def test_custom_templates_break_ties_by_name_and_are_validated(spark):
    docs = create_documents_df(spark, {1: "for house use only"})
    equivalent_templates = [
        Template("B", "house use only"),
        Template("A", "House use, only!"),
    ]
    assert collect_by_doc_id(scan_licenses(docs, equivalent_templates), "license") == {
        1: "A"
    }
    with pytest.raises(ValueError):
        scan_licenses(docs, [Template("A", "house use", required="only")])


def test_empty_input_returns_no_notices(spark):
    assert scan_licenses(create_documents_df(spark, {})).count() == 0
