import random

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import first_ranks
from sensorframe.llm.suffix_dedup import (
    compute_repeat_removals,
    remove_repeats,
    find_repeated_spans,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


def generate_random_string(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("ab", k=length))


def assert_dedup_matches_reference(docs_df, texts, min_length, **options):
    actual = collect_by_doc_id(
        compute_repeat_removals(docs_df, min_length, **options), "spans", "kept"
    )
    assert actual == by_hand.remove_repeated_spans(texts, min_length)


def test_removals_match_brute_force_reference(spark):
    passage = generate_text(1, 100)
    base_text = generate_text(2, 3000)
    split_text = generate_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i + 10, i)}|{passage[i : 300 + 2 * i]}|{i}"
            for i in range(60)
        ),
        *(apply_random_edits(base_text, i, 10 * i) for i in range(5)),
        *(
            f"{delimiter}{generate_text(n, 50)[:n]}{delimiter}"
            for n in (199, 200, 201)
            for delimiter in "<>"
        ),
        *(letter * n for letter, n in zip("pqr", (199, 200, 201), strict=True)),
        *[generate_text(4, 80), "a short copy"] * 3,
        f"{generate_text(5, 50)} and {generate_text(6, 200_000)} and {generate_text(5, 50)}",
        "a line again\n" * 40,
        *(
            f"{generate_text(i, i % 3)} {'spam ' * (39 + i)}{'eggs ' * 9 * i}"
            for i in range(12)
        ),
        *["=" * 900 + generate_text(7, 60)] * 2,
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts = dict(enumerate(texts))
    assert_dedup_matches_reference(create_noisy_documents_df(spark, texts), texts, 200)


@pytest.mark.parametrize("fan_out", [1024, 16])
def test_multi_pass_dedup_matches_reference_on_binary_alphabet(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("sensorframe.llm.buckets.MAX_FAN_OUT", fan_out)
    texts = assign_doc_ids(
        [generate_random_string(i, 3 * i) for i in range(70)]
        + [generate_random_string(99, 9000)]
    )
    assert_dedup_matches_reference(
        create_documents_df(spark, texts), texts, 19, seed_bytes=3
    )


@pytest.mark.parametrize("hot_seeds", [10**6, 100])
def test_initial_ranks_are_equal_iff_seed_bytes_are_equal(spark, hot_seeds):
    texts = {
        doc_id: generate_random_string(doc_id, 200).encode() for doc_id in range(30)
    }
    rows = [(doc_id, 7, text) for doc_id, text in texts.items()]
    regions_df = spark.createDataFrame(rows, "doc_id long, start int, data binary")
    seed_rank_pairs = [
        (
            texts[run.doc_id][run.start - 7 + offset :][:9],
            (run.rank_doc, run.rank_start + offset),
        )
        for run in first_ranks.rank_seeds(regions_df, 9, hot_seeds).collect()
        for offset in range(run.length)
    ]
    seeds, ranks = zip(*seed_rank_pairs, strict=True)
    assert len(seed_rank_pairs) == 30 * 192
    assert len(set(seed_rank_pairs)) == len(set(seeds)) == len(set(ranks))


def test_hash_collisions_do_not_link_different_seeds(monkeypatch):
    monkeypatch.setattr(
        first_ranks, "window_hashes", lambda data, _: np.zeros(len(data), "u8")
    )
    seed_index = first_ranks._SeedIndex(
        np.array([1]), np.array([0]), pa.array([b"abcdabc"]), 3
    )
    assert [seed_index.starts.tolist(), seed_index.sources.tolist()] == [[0, 4], [0, 0]]


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    # é and ĩ end in the same byte, and ö and ü begin with the same byte.
    texts = {
        1: f"one é{passage}ö end",
        2: f"two ĩ{passage}ü fin",
        3: passage,
        4: None,
        5: "stays",
    }
    docs_df = create_noisy_documents_df(spark, texts)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(deduplicated_df, "text", "n_chars") == {
        1: ("one  end", 8),
        2: ("two  fin", 8),
        4: (None, 0),
        5: ("stays", 5),
    }


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(create_documents_df(spark, {})).count() == 0
