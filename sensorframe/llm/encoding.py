"""Encode whole documents as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_size,
    slice_text_batches,
)
from sensorframe.llm.corpus import deduplicate_by_id, text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20
ENCODE_CHUNK_BYTES = 4096

# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

TokenConsumer = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


class EncodedBatch(NamedTuple):
    """Encoded documents, where ``doc_ids[i]`` has the tokens ``ids[bounds[i] : bounds[i + 1]]``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def map_encoded(
    docs: DataFrame, tokenizer_file: str | None, consumer: TokenConsumer, schema: str
) -> DataFrame:
    """Call ``consumer(doc_ids, token_ids, offsets)`` on slices of the encoded documents."""
    encode = make_slice_encoder(docs.sparkSession, tokenizer_file)
    return prepare_for_encoding(docs).mapInArrow(
        lambda batches: starmap(consumer, encode(batches)), schema
    )


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with its text as valid UTF-8 bytes in ``data``."""
    data = F.make_valid_utf8(text_or_empty()).cast("binary").alias("data")
    return deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), data)


def make_slice_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a task function that encodes ``prepare_for_encoding`` rows in slices of bounded size.

    No special tokens are added. The tokenizer file defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``. It is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_bc = spark.sparkContext.broadcast({"definition": path.read_text("utf-8")})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers reuse broadcast values across tasks, so an encoder cached there is reused too.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in slice_text_batches(batches, SLICE_BYTES):
            token_ids, offsets = tokenizer_bc.value["encoder"].encode(batch["data"])
            yield EncodedBatch(batch["doc_id"].to_numpy(), token_ids, offsets)
        # Otherwise Arrow's pool would retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()

    return encode


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when this cannot change the output.

    A byte-level tokenizer starts a new piece at each space before a word and never merges across
    pieces. A text's ids are therefore the concatenated ids of its words, which are kept in a cache
    of bounded size. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        # Import lazily, since only the encoding operators need this package.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.binary())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token ids and the texts' offsets in it."""
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_split[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START.take(data[1:])
        is_word_start = is_split[offsets]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        first_piece_idx = np.searchsorted(split_offsets, offsets)

        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        is_word = np.ones(len(pieces.dictionary), bool)
        is_word[
            pieces.indices.take(
                first_piece_idx[~is_word_start & (first_piece_idx < len(pieces))]
            )
        ] = False
        token_ids = self._ids_of(pieces.dictionary, is_word).cast(pa.large_binary())
        packed, piece_offsets = flatten_bytes(token_ids.take(pieces.indices))
        return (
            packed.view(TOKEN_ID_DTYPE),
            piece_offsets[first_piece_idx] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, pieces: pa.Array, is_word: np.ndarray) -> pa.Array:
        """Return the packed token ids of distinct pieces. Non-word pieces are text prefixes."""
        match_idx = pc.index_in(self._known_words, pieces)
        cached_idx = match_idx.drop_null().to_numpy()
        is_new = np.ones(len(pieces), bool)
        is_new[cached_idx] = False
        word_idx = np.flatnonzero(is_new & is_word)
        prefix_idx = np.flatnonzero(is_new & ~is_word)
        prefix_ids = [
            self._tokenize(text).tobytes()
            for text in pieces.take(prefix_idx).to_pylist()
        ]
        word_ids = self._tokenize_words(pieces.take(word_idx))
        id_arrays = [
            self._known_ids.filter(match_idx.is_valid()),
            word_ids,
            pa.array(prefix_ids, "binary"),
        ]

        if self._known_words.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, pieces.take(word_idx)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, word_ids])
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([cached_idx, word_idx, prefix_idx]))
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the ids per word using the tokens' byte lengths."""
        data, offsets = flatten_bytes(words)
        chunk_slices = slice_by_size(np.diff(offsets), ENCODE_CHUNK_BYTES)
        chunks = np.split(
            data, offsets[[chunk_slice.stop for chunk_slice in chunk_slices]]
        )
        token_ids = np.concatenate(
            [self._tokenize(chunk.tobytes()) for chunk in chunks]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        return to_binary_array(token_ids, token_offsets * TOKEN_ID_DTYPE.itemsize)

    def _tokenize(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    incompatible_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in incompatible_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_word_local_token, definition.get("added_tokens", [])))
    )


def _is_word_local_token(added: dict) -> bool:
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return (
        added["content"].isascii()
        and " " not in added["content"]
        and not is_context_sensitive
    )
