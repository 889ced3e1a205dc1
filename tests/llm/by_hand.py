"""Naive reference implementations of the operators, for small inputs."""

import math
import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Texts = dict[int, str | None]


def load_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_texts(
    texts: Texts, name: str = "byte_bpe_50k.json"
) -> dict[int, list[int]]:
    inputs = [text or "" for text in texts.values()]
    encodings = load_tokenizer(name).encode_batch(inputs, add_special_tokens=False)
    return {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def sliding_windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def measures(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngram_counts = Counter(sliding_windows(words, 8))
    repeat_starts = [
        i
        for i, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def find_contamination(
    texts: Texts, items: list[tuple], width: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word positions and matching item ids."""

    def extract_words(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        for ngram in sliding_windows(
            extract_words(text), max(1, min(width, len(extract_words(text))))
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(sliding_windows(extract_words(text), length)):
                if ngram in ngram_index:
                    positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        result[doc_id] = (
            len(extract_words(text)),
            sorted(positions),
            sorted(map(str, item_ids - {None})),
        )
    return result


def find_duplicate_clusters(
    texts: Texts, width: int = 5, min_jaccard_pct: int = 75
) -> dict[int, tuple]:
    """Return each document's shingle count, component id and degree in the similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = set(sliding_windows(words, max(1, min(width, len(words)))))
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    }


def build_removal_masks(texts: Texts, width: int = 200) -> dict[int, bytearray]:
    """Return a mask per document, set to 1 at every byte covered by a repeated substring."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def iter_substrings(text):
        return (text[i : i + width] for i in range(len(text) - width + 1))

    counts = Counter(
        substring for text in data.values() for substring in iter_substrings(text)
    )
    masks = {doc_id: bytearray(len(text)) for doc_id, text in data.items()}
    for doc_id, text in data.items():
        for start, substring in enumerate(iter_substrings(text)):
            if counts[substring] > 1:
                masks[doc_id][start : start + width] = b"\1" * width
    return masks


def remove_repeated_spans(texts: Texts, width: int = 200) -> dict[int, tuple]:
    """Return each document's repeated spans and the bytes remaining after their removal."""
    result = {}
    for doc_id, mask in build_removal_masks(texts, width).items():
        data = (texts[doc_id] or "").encode()
        remaining = bytes(
            byte for byte, is_masked in zip(data, mask, strict=True) if not is_masked
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", mask)
        ], remaining
    return result


def compute_model_scores(
    texts: Texts, train_texts: Texts, order: int = 2
) -> dict[int, tuple]:
    """Return token count, known token count, unigram score and model score, assuming an exact filter."""

    def tokenize(text):
        return [None, *split_lowercase_words(text), None]

    def quantise(count):
        return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0

    counts = Counter(
        (token,) for text in train_texts.values() for token in tokenize(text)[1:]
    )
    quantised = Counter({word: quantise(count) for word, count in counts.items()})
    context_totals = Counter()
    exact_total, total = (
        counter.total() + 0.1 * (len(counts) + 1) for counter in (counts, quantised)
    )
    for length in range(2, order + 1):
        ngrams = (
            ngram
            for text in train_texts.values()
            for ngram in sliding_windows(tokenize(text), length)
        )
        for ngram, count in Counter(ngrams).items():
            quantised[ngram] = quantise(count - 1)
            context_totals[ngram[:-1]] += quantised[ngram]
    result = {}
    for doc_id, text in texts.items():
        tokens, score = tuple(tokenize(text)), 0.0
        for i in range(1, len(tokens)):
            prob = (quantised[tokens[i : i + 1]] + 0.1) / total
            for start in range(i - 1, max(-1, i - order), -1):
                context, ngram = tokens[start:i], tokens[start : i + 1]
                backoff = 0.6 * quantised[context] + 30
                prob = (quantised[ngram] + backoff * prob) / (
                    context_totals[context] + backoff
                )
            score += math.log10(prob)
        exact_counts = [counts[(token,)] for token in tokens[1:]]
        base_score = sum(
            math.log10((count + 0.1) / exact_total) for count in exact_counts
        )
        result[doc_id] = (
            len(exact_counts),
            sum(count > 0 for count in exact_counts),
            base_score,
            score,
        )
    return result
