"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once in each sequence serve as anchors, and the longest increasing
    subsequence of anchors is kept. The process repeats on the gaps between them, where more words
    become unique.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        anchors = _find_anchors(text[start:end], template[template_start:template_end])
        matches = [
            (start + i, template_start + j)
            for i, j in longest_increasing_subsequence(anchors)
        ]
        for text_pos, template_pos in matches:
            if text_pos > start and template_pos > template_start:
                gaps.append((start, text_pos, template_start, template_pos))
            start, template_start = text_pos + 1, template_pos + 1
        if matches:
            gaps.append((start, end, template_start, template_end))
        pairs += matches
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of words that occur exactly once in each sequence, in text order.

    If there are none, as when the text contains the template twice, fall back to the first
    occurrence of the rarest shared word. Splitting the text there lets words become unique again.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_counts = {
        word: count + text_counts[word]
        for word, count in template_counts.items()
        if word in text_counts
    }
    unique_positions = {
        word: i for i, word in enumerate(template) if shared_counts.get(word) == 2
    }
    if unique_positions or not shared_counts:
        return [
            (i, unique_positions[word])
            for i, word in enumerate(text)
            if word in unique_positions
        ]
    rarest_word = min(shared_counts, key=shared_counts.get)
    return [(text.index(rarest_word), template.index(rarest_word))]
