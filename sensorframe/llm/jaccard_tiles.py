"""Compute one tile of the product of the document-by-shingle matrix and its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from sensorframe.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_size,
    ranges,
)

LINKS_SCHEMA = "doc_id long, root long, n_links long"

# A dense product processes about this many cells in the time it takes to enumerate one sparse pair.
DENSE_SPEEDUP_FACTOR = 256
MAX_CELLS_PER_CHUNK = 1 << 21


class Entries(NamedTuple):
    """Nonzero entries of a sparse incidence matrix, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray

    def where(self, mask: np.ndarray) -> "Entries":
        """Return the entries selected by a boolean mask."""
        return Entries(self.rows[mask], self.columns[mask])


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find links between the documents marked ``is_left`` and those marked ``is_right``.

    Pairs are aggregated within the task. Returns one row per linked document, with its link count
    in this tile (including exact duplicates of its matches) and the smallest id in its tile-local
    connected component.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    columns, _ = pd.factorize(sets.flatten().to_numpy())
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )

    def build_entries(doc_idx: np.ndarray) -> Entries:
        return Entries(
            lengths_to_segment_ids(sizes[doc_idx]),
            columns[ranges(lengths_to_offsets(sizes)[doc_idx], sizes[doc_idx])],
        )

    overlaps = overlap_counts(
        build_entries(left), build_entries(right), (len(left), len(right))
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlaps = -(-numerator * sizes // denominator)
    row, column = np.nonzero(overlaps >= min_overlaps[left, None])
    src, dst = left[row], right[column]
    required_overlaps = -(
        -numerator * (sizes[src] + sizes[dst]) // (numerator + denominator)
    )
    is_mirrored = tile["is_right"].to_numpy()[src] & (src >= dst)
    is_link = (overlaps[row, column] >= required_overlaps) & ~is_mirrored
    src, dst = src[is_link], dst[is_link]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    np.add.at(n_links, dst, n_copies[src])
    roots = ids[_find_component_roots(len(ids), src, dst)]
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def overlap_counts(left: Entries, right: Entries, shape: tuple[int, int]) -> np.ndarray:
    """Multiply one incidence matrix by the transpose of another.

    Columns with many nonzero entries use a dense product; the rest use a sparse product.
    """
    n_columns = 1 + max(left.columns.max(initial=0), right.columns.max(initial=0))
    left_counts, right_counts = (
        np.bincount(side.columns, minlength=n_columns) for side in (left, right)
    )
    is_dense = left_counts * right_counts * DENSE_SPEEDUP_FACTOR > shape[0] * shape[1]
    is_sparse = ~is_dense & (left_counts > 0) & (right_counts > 0)
    overlaps = np.zeros(shape, np.int32)

    dense_idx = np.cumsum(is_dense) - 1
    dense_entries = [side.where(is_dense[side.columns]) for side in (left, right)]
    _add_dense_overlaps(
        overlaps,
        *(Entries(side.rows, dense_idx[side.columns]) for side in dense_entries)
    )
    _add_sparse_overlaps(
        overlaps, *(side.where(is_sparse[side.columns]) for side in (left, right))
    )
    return overlaps


def _add_dense_overlaps(overlaps: np.ndarray, left: Entries, right: Entries) -> None:
    n_columns = 1 + left.columns.max(initial=-1)
    step = MAX_CELLS_PER_CHUNK // max(*overlaps.shape, 1)
    for start in range(0, n_columns, step):
        panels = []
        for side, n_rows in zip((left, right), overlaps.shape, strict=True):
            panel_entries = side.where(
                (side.columns >= start) & (side.columns < start + step)
            )
            panels.append(np.zeros((n_rows, min(step, n_columns - start)), np.float32))
            panels[-1][panel_entries.rows, panel_entries.columns - start] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int32)


def _add_sparse_overlaps(overlaps: np.ndarray, left: Entries, right: Entries) -> None:
    postings = right.rows[np.argsort(right.columns)]
    posting_counts = np.bincount(right.columns)
    offsets = lengths_to_offsets(posting_counts)[left.columns]
    counts = posting_counts[left.columns]
    for chunk in slice_by_size(counts, MAX_CELLS_PER_CHUNK):
        cell_idx = np.repeat(left.rows[chunk] * overlaps.shape[1], counts[chunk])
        cell_idx += postings[ranges(offsets[chunk], counts[chunk])]
        np.add.at(overlaps.reshape(-1), cell_idx, np.int32(1))


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to the smallest in its component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
