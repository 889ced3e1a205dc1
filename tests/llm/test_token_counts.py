import math
from bisect import bisect_right
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorframe.llm.encoding import CachingEncoder
from sensorframe.llm.token_counts import (
    document_lengths,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r'.1a\x00\x1c\x85\xa0  　é数😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def encoders():
    return CachingEncoder(by_hand.load_tokenizer().to_str()), by_hand.load_tokenizer()


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_caching_encoder_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, generate_text(1, 50)])
    tokenizer_name = "word_bpe_49k.json"
    lengths_df = document_lengths(
        create_documents_df(spark, texts), by_hand.get_tokenizer_path(tokenizer_name)
    )
    expected = {
        doc_id: len(token_ids)
        for doc_id, token_ids in by_hand.tokenize_texts(texts, tokenizer_name).items()
    }
    assert collect_by_doc_id(lengths_df, "length") == expected


def test_histogram_statistics_match_raw_lengths(spark):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 100_000),
            *(generate_text(i, i % 25) for i in range(88)),
        ]
    )
    lengths = sorted(map(len, by_hand.tokenize_texts(texts).values()))
    histogram_df = length_histogram(create_noisy_documents_df(spark, texts))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    columns = (
        "length",
        "n_docs",
        "truncated_tokens",
        "quantile",
        "total_docs",
        "total_tokens",
    )
    assert sorted(histogram_df.select(*columns).collect()) == [
        (
            n,
            lengths.count(n),
            count_retained_tokens(n),
            bisect_right(lengths, n) / 100,
            100,
            sum(lengths),
        )
        for n in sorted(set(lengths))
    ]
    limits = [*range(80), lengths[-1] - 1, lengths[-1], 10**10]
    assert sorted(truncated_totals(histogram_df, limits).collect()) == [
        (
            limit,
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    percentiles = [0, 7, 50, 99.5, 100]
    assert sorted(
        length_quantiles(histogram_df, [p / 100 for p in percentiles]).collect()
    ) == [(p / 100, lengths[max(0, math.ceil(p) - 1)]) for p in percentiles]


def test_empty_input_returns_no_counts(spark):
    histogram_df = length_histogram(create_documents_df(spark, {}))
    assert histogram_df.count() == truncated_totals(histogram_df, [8]).count() == 0
    assert length_quantiles(histogram_df, [0.5]).count() == 0
