from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorframe.llm.best_fit import best_fit_decreasing
from sensorframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)


def compute_shard_loads(assignments: dict) -> list[int]:
    totals = Counter()
    for size, shard, *_ in assignments.values():
        totals[shard] += size
    return [totals[shard] for shard in range(len(totals))]


@given(st.lists(st.integers(1, 120), max_size=200))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        if not any(space >= size for space in free_space):
            free_space.append(max(100, size))
        _, best_bin = min(
            (space, i) for i, space in enumerate(free_space) if space >= size
        )
        free_space[best_bin] -= size
        expected.append(best_bin)
    placements = best_fit_decreasing(Counter(sizes).items(), 100)
    assert [p.bin for p in placements for _ in range(p.first, p.end)] == expected


def test_best_fit_tree_stays_shallow_on_sorted_inserts():
    histogram = [(size, 1) for size in range(1, 10_000)]
    assert max(p.bin for p in best_fit_decreasing(histogram, 10_000)) == 4999


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    same_size_texts = [f"{i:06}" for i in range(5000)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *same_size_texts,
            *(generate_text(i % 300, i % 300) for i in range(400)),
        ]
    )
    docs = create_noisy_documents_df(spark, texts)
    assignments = collect_by_doc_id(
        assign_shards(docs, n_shards=8), "size", "shard", "slot"
    )

    assert {doc_id: row[0] for doc_id, row in assignments.items()} == {
        doc_id: len((text or "").encode()) + 1 for doc_id, text in texts.items()
    }
    assert len(compute_shard_loads(assignments)) == 8 and max(
        compute_shard_loads(assignments)
    ) < 1.01 * min(compute_shard_loads(assignments))
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for doc_id, (_, shard, slot) in assignments.items():
        shards_by_text[texts[doc_id] or ""].add(shard)
        slots_by_shard[shard].append(slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        collect_by_doc_id(
            assign_shards(docs.repartition(7), n_shards=8), "size", "shard", "slot"
        )
        == assignments
    )


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark):
    texts = assign_doc_ids(
        [generate_text(0, 200)] * 200 + [generate_text(i, i) for i in range(1, 400)]
    )
    first_load, *other_loads = compute_shard_loads(
        collect_by_doc_id(
            assign_shards(create_documents_df(spark, texts), n_shards=8),
            "size",
            "shard",
        )
    )
    assert first_load == 200 * (len(generate_text(0, 200)) + 1)
    assert len(other_loads) == 7 and max(other_loads) < 1.01 * min(other_loads)


def test_writes_shards_with_fixed_capacity_and_custom_group_key(spark, tmp_path):
    texts = {1: "a" * 3, 2: "b" * 2, 3: "c" * 5, 4: "d" * 3, 5: "e" * 2}
    docs = create_noisy_documents_df(spark, texts, {3: "x", 4: "y", 5: "z"})
    assignments_df = assign_shards(docs, capacity=10, group=F.col("source"))
    write_shards(docs, assignments_df, str(tmp_path / "shards"))

    written = collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "text"
    )
    assert written == {
        doc_id: (int(doc_id in (3, 4)), text) for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_shards_and_missing_sizing_raises(spark):
    assert assign_shards(create_documents_df(spark, {}), n_shards=8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, {}))
