from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorframe.llm.arrays import lengths_to_offsets
from sensorframe.llm.grammar import compress
from sensorframe.llm.token_store import (
    pack_bits,
    read_documents,
    read_tokens,
    unpack_bits,
    write_token_store,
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

TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *[generate_text(1, 200)] * 12,
        *(generate_text(i, i) for i in range(150)),
    ]
)


def compress_texts(texts: list[list[int]], min_count: int):
    token_ids = np.array(list(chain(*texts)), "<u4")
    return compress(token_ids, lengths_to_offsets(list(map(len, texts))), min_count)


def expand_symbol(grammar, symbol: int) -> list[int]:
    if symbol < grammar.n_terminals:
        return [symbol]
    left, right = grammar.rules[symbol - grammar.n_terminals]
    return expand_symbol(grammar, left) + expand_symbol(grammar, right)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=5),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_compression_round_trips_any_token_range(texts, min_count, data):
    grammar, symbols, offsets = compress_texts(texts, min_count)
    nonterminals = range(grammar.n_terminals, grammar.n_terminals + len(grammar.rules))
    assert grammar.lengths.tolist() == [
        len(expand_symbol(grammar, symbol)) for symbol in nonterminals
    ]
    for text, (symbol_start, symbol_end) in zip(texts, pairwise(offsets), strict=True):
        text_symbols = symbols[symbol_start:symbol_end]
        assert (
            list(chain(*(expand_symbol(grammar, symbol) for symbol in text_symbols)))
            == text
        )
        start = data.draw(st.integers(0, 70))
        end = data.draw(st.integers(0, 70))
        assert grammar.expand(text_symbols).tolist() == text
        assert grammar.expand(text_symbols, start, end).tolist() == text[start:end]


def test_replaces_most_frequent_pair_first_until_below_min_count():
    grammar, symbols, _ = compress_texts([[1, 2, 3, 4, 2, 3, 1, 2, 3, 5, 2, 3]], 2)
    assert grammar.rules.tolist() == [[2, 3], [1, 6]] and symbols.tolist() == [
        7,
        4,
        6,
        7,
        5,
        6,
    ]

    _, symbols, _ = compress_texts(
        [np.random.default_rng(1).zipf(1.5, 50_000) % 500], 4
    )
    pair_counts = Counter(
        pair for pair in pairwise(symbols.tolist()) if pair[0] != pair[1]
    )
    assert max(pair_counts.values()) == 3


def test_token_runs_and_duplicate_texts_compress_to_few_symbols():
    grammar, symbols, _ = compress_texts([[7] * 100_000], 2)
    assert len(grammar.rules) + len(symbols) < 30
    text = np.random.default_rng(2).permutation(3_000_000)[:5000]
    grammar, symbols, _ = compress_texts([text] * 120, 4)
    assert len(symbols) == 120 and grammar.expand(symbols[:1]).tolist() == text.tolist()


@given(st.lists(st.integers(0, 2**32 - 1)), st.integers(0, 31))
def test_bit_packing_supports_random_access(values, shift):
    values = np.array(values, np.int64) >> shift
    packed = pack_bits(values)
    start = len(values) // 3
    assert unpack_bits(packed).tolist() == values.tolist()
    assert (
        unpack_bits(packed, start, 2 * start).tolist()
        == values[start : 2 * start].tolist()
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("store") / "tokens")
    write_token_store(
        create_noisy_documents_df(spark, TEXTS), path, end_id=9, shard_tokens=3000
    )
    return path


@pytest.fixture(scope="module")
def expected() -> dict[int, tuple]:
    rows, start = {}, 0
    for doc_id, token_ids in sorted(by_hand.tokenize_texts(TEXTS).items()):
        rows[doc_id] = (
            start,
            len(token_ids) + 1,
            np.array([*token_ids, 9], "<u4").tobytes(),
        )
        start += len(token_ids) + 1
    return rows


def test_full_and_range_reads_return_documents_stored_in_id_order(
    spark, store, expected
):
    assert (
        collect_by_doc_id(read_documents(spark, store), "start", "n_tokens", "ids")
        == expected
    )
    doc_ids = list(expected)
    for min_id, max_id in [
        (doc_ids[40], doc_ids[40]),
        (doc_ids[3] + 1, doc_ids[90]),
        (doc_ids[5] + 1, doc_ids[5] + 2),
    ]:
        actual = collect_by_doc_id(
            read_documents(spark, store, min_id, max_id), "start", "n_tokens", "ids"
        )
        assert actual == {
            doc_id: row
            for doc_id, row in expected.items()
            if min_id <= doc_id <= max_id
        }


@pytest.mark.parametrize(
    "start, end", [(0, 1), (5000, 5007), (777, 60_000), (90, 90), (50, 10**9)]
)
def test_reads_token_range_across_documents_and_shards(
    spark, store, expected, start, end
):
    all_token_bytes = b"".join(token_bytes for *_, token_bytes in expected.values())
    rows = sorted(read_tokens(spark, store, start, end).collect())
    assert b"".join(row.ids for row in rows) == all_token_bytes[4 * start : 4 * end]


def test_shards_are_bounded_and_smaller_than_uncompressed_ids(spark, store, expected):
    shards_df = spark.read.parquet(f"{store}/shards")
    shard_bytes = sum(F.octet_length(name) for name in ("rules", "lengths", "symbols"))
    max_doc_offset_expr = F.max(F.element_at("token_bounds", -2))
    total_bytes, n_tokens, max_doc_offset = shards_df.agg(
        F.sum(shard_bytes), F.sum("n_tokens"), max_doc_offset_expr
    ).first()
    assert (
        total_bytes < 1.8 * n_tokens and max_doc_offset < 3000 and shards_df.count() > 8
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(create_documents_df(spark, {}), f"{tmp_path}/tokens")
    assert read_documents(spark, f"{tmp_path}/tokens").count() == 0
    assert read_tokens(spark, f"{tmp_path}/tokens", 0, 10).count() == 0
