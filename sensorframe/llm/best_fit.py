"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment to ``bin`` of the items of one ``size`` with indices in ``[first, end)``."""

    size: int
    first: int
    end: int
    bin: int


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int
) -> Iterator[Placement]:
    """Assign items, largest first, to the bin with the least free space that still fits them.

    ``histogram`` contains ``(size, count)`` pairs with positive sizes. A chosen bin remains the
    best fit for a size until it runs out of space, so equal-sized items are placed in bulk and the
    cost scales with the number of sizes and bins rather than items. Ties go to the oldest bin.
    An item larger than the capacity gets its own bin.
    """
    open_bins, n_bins = None, 0
    for size, count in sorted(histogram, reverse=True):
        n_placed = 0
        while n_placed < count:
            best_bin, open_bins = _pop_ceiling(open_bins, (size, 0))
            if best_bin is None:
                best_bin, n_bins = (capacity, n_bins), n_bins + 1
            free_space, bin_id = best_bin
            n_items = min(count - n_placed, max(1, free_space // size))
            yield Placement(size, n_placed, n_placed + n_items, bin_id)
            n_placed += n_items
            if free_space > n_items * size:
                open_bins = _insert(open_bins, (free_space - n_items * size, bin_id))


class _Tree(NamedTuple):
    """An AVL tree of ``(free_space, bin_id)`` keys. The empty tree is ``None``."""

    left: "_Tree | None"
    key: tuple[int, int]
    right: "_Tree | None"
    height: int


def _insert(tree: _Tree | None, key: tuple[int, int]) -> _Tree:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Tree | None, min_key: tuple[int, int]
) -> tuple[tuple | None, _Tree | None]:
    """Return the smallest key that is at least ``min_key``, if any, and the tree without it."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        found, right = _pop_ceiling(tree.right, min_key)
        return found, _rebalance(tree.left, tree.key, right) if found else tree
    found, left = _pop_ceiling(tree.left, min_key)
    if found:
        return found, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, min_key)
    return tree.key, _rebalance(tree.left, successor, right) if successor else tree.left


def _rebalance(left: _Tree | None, key: tuple[int, int], right: _Tree | None) -> _Tree:
    """Join subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Tree | None, key: tuple[int, int], right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0
