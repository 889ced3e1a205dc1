import random

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import bloom
from sensorframe.llm.language_model import (
    FilterQueries,
    iter_filter_chunks,
    score_documents,
    make_token_probability_fn,
)
from sensorframe.llm.ngram_filter import Tokens, train_model
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
TEXT_COLUMNS = ["doc_id", "data"]


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text in which each word has three possible successors."""
    rng, words = random.Random(seed), [seed % 40]
    while len(words) < n_words:
        words.append((3 * words[-1] + rng.randrange(3)) % 40)
    return " ".join(f"w{word}" for word in words)


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, fine_keys, absent_keys = rng.integers(-(2**63), 2**63, (3, 50_000))
    counts = rng.zipf(1.8, len(keys))
    entries = np.append(
        bloom.make_level_entries(keys, counts),
        bloom.make_fine_entries(fine_keys, counts),
    )
    bloom_filter = bloom.Filter.of_part(bloom.build_filter_partition(entries))

    overcounts = bloom.decode_values(bloom_filter.codes(keys)) - bloom.quantise_values(
        counts
    )
    assert overcounts.min() == 0
    assert (overcounts > 0).mean() < 0.001 and (
        bloom_filter.codes(absent_keys) > 0
    ).mean() < 0.001
    fine_counts = bloom.decode_values(bloom_filter.codes(fine_keys, is_fine=True))
    assert (abs(fine_counts / counts - 1) > 1 / 32).mean() < 0.003
    assert len(bloom_filter.holding(absent_keys, copies=1)) / len(
        absent_keys
    ) == pytest.approx(bloom.CELL_FALSE_POSITIVE_RATE, 0.1)
    assert bloom.quantise_values(np.arange(5)).tolist() == [0, 1, 2.5, 2.5, 5.5]


def test_next_token_probabilities_sum_to_one_for_any_context(spark):
    rng = np.random.default_rng(2)
    context_counts = {"once": 1, "some": 9, "often": 100, "always": 10_000}
    vocabulary = [f"w{i}" for i in range(300_000)]
    texts = [" ".join(vocabulary[start::10]) for start in range(10)]
    for word, count in context_counts.items():
        texts.append(
            " ".join(
                f"{word} w{successor}" for successor in rng.zipf(1.5, count) % 999 // 2
            )
        )
    model = train_model(create_documents_df(spark, dict(enumerate(texts))))
    filter_chunks = list(iter_filter_chunks(model))
    copies = bloom.required_copies(model.n_distinct)

    next_words = [*vocabulary, *context_counts, "unknown", ""]
    for context in [*context_counts, "w0", "unknown"]:
        bigrams = pa.array([f"{context} {word}".encode() for word in next_words])
        total = 0
        for tokens in Tokens.of_texts(
            [pa.record_batch([range(len(bigrams)), bigrams], TEXT_COLUMNS)]
        ):
            queries = FilterQueries(tokens, 2)
            probs = make_token_probability_fn(model)(
                queries, queries.answers(filter_chunks, copies)
            )
            total += probs[tokens.after(2) & ~tokens.after(3)].sum()
        assert total == pytest.approx(1, abs=0.04), context


@pytest.mark.parametrize("order, fan_out", [(2, 1024), (3, 16)])
def test_broadcast_and_join_scores_match_reference_model(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr("sensorframe.llm.buckets.MAX_FAN_OUT", fan_out)
    regular_texts = [
        *(generate_text(i, 150) for i in range(40)),
        *(generate_markov_text(i, 300) for i in range(40)),
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_markov_text(50, 50_000), *regular_texts]
    )
    train_texts = dict(list(texts.items())[::2])
    docs = create_noisy_documents_df(spark, texts)
    model = train_model(create_noisy_documents_df(spark, train_texts), order)
    actual = collect_by_doc_id(score_documents(docs, model), *SCORE_COLUMNS)

    expected = by_hand.compute_model_scores(texts, train_texts, order)
    assert actual.keys() == expected.keys()
    assert model.n_tokens == sum(expected[doc_id][0] for doc_id in train_texts)
    for doc_id, (n_tokens, n_known, base_score, _) in expected.items():
        assert actual[doc_id][:3] == (n_tokens, n_known, pytest.approx(base_score))
    error = sum(abs(actual[doc_id][3] - row[3]) for doc_id, row in expected.items())
    assert error < 0.01 * sum(row[0] for row in expected.values())

    joined_df = score_documents(docs, model, max_filter_bytes=0, max_common_words=50)
    assert collect_by_doc_id(joined_df, *SCORE_COLUMNS) == {
        doc_id: pytest.approx(row) for doc_id, row in actual.items()
    }


def test_scores_are_independent_of_counting_passes_and_filter_chunking(
    spark, monkeypatch
):
    docs = create_documents_df(
        spark,
        {
            i: f"{generate_text(i, 100)} {generate_markov_text(i, 200)}"
            for i in range(30)
        },
    )
    with monkeypatch.context() as patch:
        patch.setattr("sensorframe.llm.ngram_filter.COUNTING_WAVES", 1)
        single_pass_model = train_model(docs)
    (full_filter,) = iter_filter_chunks(single_pass_model)
    expected = collect_by_doc_id(
        score_documents(docs, single_pass_model), "n_known", "score"
    )

    monkeypatch.setattr(
        "sensorframe.llm.language_model.PORTION_BYTES", full_filter.cells.nbytes // 4
    )
    multi_pass_model = train_model(docs)
    cells = [chunk.cells for chunk in iter_filter_chunks(multi_pass_model)]
    assert len(cells) >= 4 and np.array_equal(np.concatenate(cells), full_filter.cells)
    assert (
        collect_by_doc_id(score_documents(docs, multi_pass_model), "n_known", "score")
        == expected
    )


def test_held_out_text_scores_above_baseline_and_shuffled_text(spark):
    model = train_model(
        create_documents_df(
            spark, {i: generate_markov_text(i, 300) for i in range(100)}
        )
    )
    words = generate_markov_text(1000, 300).split()
    texts = {1: " ".join(words), 2: " ".join(random.Random(1).sample(words, 300))}
    scores = collect_by_doc_id(
        score_documents(create_documents_df(spark, texts), model), "base_score", "score"
    )
    assert scores[1][1] > scores[1][0] + 100 and scores[1][1] > scores[2][1] + 100


def test_handles_empty_training_or_scoring_corpus(spark):
    empty_df = create_documents_df(spark, {})
    docs = create_documents_df(spark, {1: "a b", 2: None})
    model = train_model(empty_df)
    assert collect_by_doc_id(score_documents(docs, model), *SCORE_COLUMNS) == {
        1: (3, 0, 0, 0),
        2: (1, 0, 0, 0),
    }
    assert score_documents(empty_df, model).count() == 0
