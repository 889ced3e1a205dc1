import random

from sensorframe.llm.quality import QualityRules, apply_quality_rules, evaluate_quality
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FOOTER = "Follow us " + generate_text(99, 22)


def test_metrics_match_reference(spark):
    repetitive_texts = [
        generate_text(seed, 9 + 7 * seed, n_different=2) for seed in range(20)
    ]
    boundary_texts = ["a " * 8, "a " * 9, generate_text(1, 19), generate_text(1, 20)]
    long_text = generate_text(2, 60_000) + "\n" + generate_text(2, 30)
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, long_text]
    )
    quality_df = evaluate_quality(create_noisy_documents_df(spark, texts))

    expected = {}
    for doc_id, text in texts.items():
        metrics = by_hand.measures(text)
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        expected[doc_id] = (*metrics, failed, not failed)
    assert (
        collect_by_doc_id(quality_df, *METRIC_COLUMNS, "base_failed", "kept")
        == expected
    )


def test_removes_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        f" {FOOTER}\r",
        FOOTER.replace(" ", " \t"),
    ]
    texts = {
        i: f"{generate_text(i, 30)}\n\n{footer_variants[i % 4]}\nend {i}"
        for i in range(5)
    }
    texts |= {
        5: f"{FOOTER}\n{generate_text(5, 23)}",
        6: f"{FOOTER}\n{generate_text(6, 24)}",
    }
    texts |= {7: f"{generate_text(7, 30)}\n{FOOTER}", 8: None, 9: "too short"}
    docs = create_noisy_documents_df(spark, texts, {7: "another host"})

    assert collect_by_doc_id(
        evaluate_quality(docs), "kept", "n_removed_lines", "n_removed_words"
    ) == {
        **dict.fromkeys([0, 1, 2, 3, 4, 6], (True, 1, 24)),
        5: (False, 1, 24),
        7: (True, 0, 0),
        **dict.fromkeys([8, 9], (False, 0, 0)),
    }
    cleaned_df = apply_quality_rules(docs)
    expected = {i: f"{generate_text(i, 30)}\n\nend {i}" for i in range(5)} | {
        6: generate_text(6, 24),
        7: texts[7],
    }
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_by_doc_id(cleaned_df, "text", "n_chars", "edit") == {
        doc_id: (text, len(text), "edit") for doc_id, text in expected.items()
    }


def test_removed_line_counts_match_brute_force(spark):
    def normalise_lines(text: str | None) -> list[list[bytes]]:
        return [line.lower().encode().split() for line in (text or "").split("\n")]

    rng = random.Random(4)
    line_pool = [generate_text(seed, 1 + seed % 9) for seed in range(40)] + ["", " "]
    transforms = [str.upper, str, lambda line: f"\t{line.replace(' ', '  ')}\r"]
    pages = [
        rng.choices(line_pool, range(len(line_pool)), k=rng.randint(1, 12))
        for _ in range(90)
    ]
    pages = [
        "\n".join(rng.choice(transforms)(line) for line in lines) for lines in pages
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *pages, *pages[:30]])
    hosts = {doc_id: rng.choice(["a", "a", "a", "b", None]) for doc_id in texts}

    expected = {}
    for doc_id, text in texts.items():
        host_docs = {
            texts[other_id] or ""
            for other_id in texts
            if hosts[other_id] == hosts[doc_id]
        }
        host_docs, threshold = list(map(normalise_lines, host_docs)), max(
            5, 0.2 * len(host_docs)
        )
        removed = [
            line
            for line in normalise_lines(text)
            if line and sum(line in doc for doc in host_docs) > threshold
        ]
        expected[doc_id] = len(removed), sum(map(len, removed))
    quality_df = evaluate_quality(
        create_noisy_documents_df(spark, texts, hosts), QualityRules(max_line_share=0.2)
    )
    assert (
        collect_by_doc_id(quality_df, "n_removed_lines", "n_removed_words") == expected
    )
    assert 20 < sum(n_lines > 0 for n_lines, _ in expected.values()) < 110


def test_line_removal_requires_both_thresholds_and_counts_duplicates_once(spark):
    texts = {i: f"{generate_text(i, 30)}\n{FOOTER}" for i in range(6)}
    docs = create_documents_df(
        spark, texts | dict.fromkeys(range(6, 30), generate_text(6, 30))
    )

    def count_removed(**thresholds):
        return sum(
            collect_by_doc_id(
                evaluate_quality(docs, QualityRules(**thresholds)), "n_removed_lines"
            ).values()
        )

    assert (
        count_removed(),
        count_removed(max_line_docs=6),
        count_removed(max_line_share=0.9),
    ) == (6, 0, 0)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, {})).count() == 0
    assert apply_quality_rules(create_documents_df(spark, {})).count() == 0
