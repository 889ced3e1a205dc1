"""Detect license notices in documents by word-level alignment with templates.

Notices get reworded, wrapped and filled in with names, so they are scored by how much of a template
a patience alignment covers. Word counts give an upper bound on that coverage, so alignment can be
skipped for nearly all text. The scan needs no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorframe.llm.arrays import lengths_to_segment_ids, ranges, slice_text_batches
from sensorframe.llm.corpus import select_text_bytes, deduplicate_by_id
from sensorframe.llm.license_templates import TEMPLATES, Template
from sensorframe.llm.patience import align
from sensorframe.llm.words import ALPHANUMERIC_ALPHABET, HashedWords, split_words

# Maximum length of a notice relative to its template. More scattered matches are rejected.
MAX_SPAN_RATIO = 2
# Maximum number of words that can fill a placeholder without counting as an alteration.
MAX_PLACEHOLDER_WORDS = 12

_PLACEHOLDER_PATTERN = re.compile(r"\{[^}]*\}")
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "n_aligned": pa.int64(),
        "n_missing": pa.int64(),
        "inserted": pa.list_(pa.string()),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


class Notice(NamedTuple):
    """A passage matching ``n_aligned`` template words (fraction ``coverage``), plus insertions."""

    license: str
    coverage: float
    n_aligned: int
    n_missing: int
    inserted: list[str]
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find the license notices in each document.

    Returns ``doc_id``, ``n_words`` and all ``notices``, best first. For the best match it also
    returns the ``license``, its ``coverage``, the ``inserted`` words, and ``is_altered``, which
    flags inserted or missing words. An altered notice may grant different rights than its license.

    A notice must cover at least ``min_coverage`` of its template and all its required words; case
    and punctuation are ignored. Notices are ranked by aligned minus missing words, so a full
    license outranks the shorter ones that it contains or mentions. When notices overlap, only the
    best is kept. Ties are broken by fewest inserted words, earliest position, then license name.

    A document without a notice, such as a null or empty one, has a null license and coverage 0.
    See the package docstring for how ids, long texts, other columns and empty tables are handled.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie above 0 and not above 1.")
    vocabulary = pd.Index(
        pd.unique(_tokenize([template.text for template in templates]).hashes)
    )
    matchers = [
        _TemplateMatcher(template, vocabulary, min_coverage) for template in templates
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["data"], ALPHANUMERIC_ALPHABET)
            word_ids = vocabulary.get_indexer(words.hashes)
            inverted_index = _Holders.of(word_ids, words.counts, len(vocabulary))
            notices = [[] for _ in range(len(batch))]
            for matcher in matchers:
                for text_idx in matcher.possible_texts(inverted_index):
                    start, end = words.bounds[text_idx : text_idx + 2]
                    notices[text_idx] += matcher.notices(
                        word_ids[start:end], batch["data"][text_idx]
                    )
            best_notices = [
                _select_non_overlapping(candidates) for candidates in notices
            ]
            yield pa.record_batch(
                [batch["doc_id"], words.counts, best_notices], _SCAN_SCHEMA
            )

    scanned = select_text_bytes(deduplicate_by_id(docs)).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    best = F.get("notices", 0)
    return scanned.select(
        "doc_id",
        "n_words",
        best["license"].alias("license"),
        F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"),
        (F.zeroifnull(best["n_missing"] + F.size(best["inserted"])) > 0).alias(
            "is_altered"
        ),
        F.array_join(best["inserted"], " ").alias("inserted"),
        "notices",
    )


class _Holders(NamedTuple):
    """Inverted index: word ``w``'s ``texts`` and ``counts`` span ``bounds[w] : bounds[w + 1]``."""

    texts: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, text_lengths: np.ndarray, vocab_size: int
    ) -> "_Holders":
        idx = np.flatnonzero(word_ids >= 0)
        pairs, counts = np.unique(
            word_ids[idx] << 32 | lengths_to_segment_ids(text_lengths)[idx],
            return_counts=True,
        )
        return cls(
            pairs & 0xFFFFFFFF,
            counts,
            np.searchsorted(pairs >> 32, np.arange(vocab_size + 1)),
        )


class _TemplateMatcher:
    """Matcher for one template, whose words are encoded as ids in the shared vocabulary."""

    def __init__(self, template: Template, vocabulary: pd.Index, min_coverage: float):
        segments = _tokenize(_PLACEHOLDER_PATTERN.split(template.text))
        self.license = template.license
        self.blanks = segments.bounds[1:-1]
        self.words = vocabulary.get_indexer(segments.hashes).astype(np.int32)
        self.required = set(
            vocabulary.get_indexer(_tokenize([template.required]).hashes).tolist()
        )
        if not len(self.words) or not self.required <= set(self.words.tolist()):
            raise ValueError(
                f"A template of {self.license} is empty or lacks a required word."
            )
        self.distinct, self.counts = np.unique(self.words, return_counts=True)
        self.needed = math.ceil(round(min_coverage * len(self.words), 9))
        self.reach = MAX_SPAN_RATIO * len(self.words)

    def possible_texts(self, inverted_index: _Holders) -> np.ndarray:
        """Return the indices of texts that contain enough of the template's words, in any order."""
        starts = inverted_index.bounds[self.distinct]
        sizes = inverted_index.bounds[self.distinct + 1] - starts
        idx = ranges(starts, sizes)
        overlap = np.minimum(inverted_index.counts[idx], np.repeat(self.counts, sizes))
        return np.flatnonzero(
            np.bincount(inverted_index.texts[idx], overlap) >= self.needed
        )

    def notices(self, word_ids: np.ndarray, raw_text: pa.Scalar) -> Iterator[Notice]:
        """Align the template with each passage that is dense in its words, and yield matches."""
        for start, end in self._dense_passages(word_ids):
            pairs = np.array(
                align(word_ids[start:end].tolist(), self.words.tolist())
            ) + [start, 0]
            counts = np.searchsorted(pairs[:, 0], pairs[:, 0] + self.reach) - np.arange(
                len(pairs)
            )
            text_pos, template_pos = pairs[counts.argmax() :][: counts.max()].T
            if len(text_pos) >= self.needed and self.required <= set(
                word_ids[text_pos].tolist()
            ):
                stats = (
                    len(text_pos) / len(self.words),
                    len(text_pos),
                    len(self.words) - len(text_pos),
                )
                inserted = self._inserted(text_pos, template_pos, raw_text)
                yield Notice(self.license, *stats, inserted, *text_pos[[0, -1]])

    def _inserted(
        self, text_pos: np.ndarray, template_pos: np.ndarray, raw_text: pa.Scalar
    ) -> list[str]:
        """Return the words in the alignment's gaps, excluding those that fill a placeholder."""
        gaps = np.diff(text_pos) - 1
        spans_placeholder = (
            np.diff(np.searchsorted(self.blanks, template_pos, "right")) > 0
        )
        positions = ranges(
            text_pos[:-1] + 1,
            gaps * ~(spans_placeholder & (gaps <= MAX_PLACEHOLDER_WORDS)),
        )
        raw_words = _WORD_PATTERN.findall(raw_text.as_py()) if len(positions) else []
        return [raw_words[pos].decode(errors="replace") for pos in positions]

    def _dense_passages(self, word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        idx = np.flatnonzero(np.isin(word_ids, self.distinct, kind="table"))
        starts = idx[: len(idx) - self.needed + 1]
        ends = idx[self.needed - 1 :] + 1
        is_dense = ends - starts <= self.reach
        starts, ends = starts[is_dense], ends[is_dense]
        gaps = np.flatnonzero(starts[1:] >= ends[:-1])
        return zip(
            [*starts[:1], *starts[gaps + 1]], [*ends[gaps], *ends[-1:]], strict=True
        )


def _tokenize(texts: list[str]) -> HashedWords:
    return split_words(
        pa.array([text.encode() for text in texts], pa.binary()), ALPHANUMERIC_ALPHABET
    )


def _select_non_overlapping(notices: list[Notice]) -> list[Notice]:
    def sort_key(notice: Notice) -> tuple:
        cost = notice.n_missing - notice.n_aligned
        return cost, len(notice.inserted), notice.first_word, notice.license

    selected = []
    for candidate in sorted(notices, key=sort_key):
        if all(
            candidate.first_word > other.last_word
            or candidate.last_word < other.first_word
            for other in selected
        ):
            selected.append(candidate)
    return selected
