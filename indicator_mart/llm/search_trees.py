"""An AVL tree and a segment tree for finding the best-fit bin in logarithmic time."""

from typing import NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    entry: tuple[int, int]
    right: "_Node | None"
    height: int


class AvlBinTree:
    """AVL tree of open bins keyed by (free_space, bin_id). Memory scales with bin count, so capacities can be huge."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of levels in the tree."""
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with ``free_space`` remaining."""
        self._root = _insert(self._root, (free_space, bin_id))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free_space, bin_id) with the least free space that fits ``size``, or None."""
        entry, self._root = _pop_best_fit(self._root, size)
        return entry


class WindowSegmentTree:
    """Segment tree of open windows, with one leaf per possible remaining capacity.

    Each node stores the maximum free space of any open window in its subtree, or 0 if there is none.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, free_space: int, window_id: int) -> None:
        """Insert a window with ``free_space`` remaining. Full windows are ignored."""
        if free_space:
            self._windows.setdefault(free_space, []).append(window_id)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free_space, window_id) with the least free space that fits ``size``, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        window_id = self._windows[free_space].pop()
        if not self._windows[free_space]:
            self._set_leaf(free_space, 0)
        return free_space, window_id

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    return _Node(left, entry, right, 1 + max(_height(left), _height(right)))


def _rebalance(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    """Join subtrees whose heights differ by at most two, with a single or double rotation if needed."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, entry, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.entry,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, entry, inner), pivot, outer)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.entry,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, entry, right)


def _insert(node: _Node | None, entry: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.entry:
        return _rebalance(_insert(node.left, entry), node.entry, node.right)
    return _rebalance(node.left, node.entry, _insert(node.right, entry))


def _pop_best_fit(
    node: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    if node is None:
        return None, None
    if node.entry[0] < size:
        best_fit, right = _pop_best_fit(node.right, size)
        return best_fit, _rebalance(node.left, node.entry, right)
    best_fit, left = _pop_best_fit(node.left, size)
    if best_fit:
        return best_fit, _rebalance(left, node.entry, node.right)
    successor, right = _pop_best_fit(node.right, size)
    return node.entry, _rebalance(left, successor, right) if successor else left
