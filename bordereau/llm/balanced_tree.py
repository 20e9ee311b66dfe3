"""An AVL tree of comparable items that supports ceiling lookups (the smallest item >= a given value)."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    item: Any
    right: _Node | None
    height: int


class BalancedTree:
    """A self-balancing binary search tree. All operations run in O(log n) time."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, item: Any) -> None:
        self._root = _insert(self._root, item)

    def greatest(self) -> Any:
        node = self._root
        while node.right:
            node = node.right
        return node.item

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest item >= ``lower_bound``, or return None if there is no such item."""
        node, ceiling = self._root, None
        while node:
            ceiling, node = (
                (ceiling, node.right)
                if node.item < lower_bound
                else (node.item, node.left)
            )
        if ceiling is not None:
            self._root = _remove(self._root, ceiling)
        return ceiling


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, item: Any, right: _Node | None) -> _Node:
    return _Node(left, item, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, item: Any, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, with a single or double rotation if they differ by two."""
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _make_node(
                _make_node(left.left, left.item, left.right.left),
                left.right.item,
                left.right.right,
            )
        return _make_node(left.left, left.item, _make_node(left.right, item, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _make_node(
                right.left.left,
                right.left.item,
                _make_node(right.left.right, right.item, right.right),
            )
        return _make_node(_make_node(left, item, right.left), right.item, right.right)
    return _make_node(left, item, right)


def _insert(node: _Node | None, item: Any) -> _Node:
    if not node:
        return _make_node(None, item, None)
    if item < node.item:
        return _rebalance(_insert(node.left, item), node.item, node.right)
    return _rebalance(node.left, node.item, _insert(node.right, item))


def _remove(node: _Node, item: Any) -> _Node | None:
    if item < node.item:
        return _rebalance(_remove(node.left, item), node.item, node.right)
    if item > node.item:
        return _rebalance(node.left, node.item, _remove(node.right, item))
    if not node.right:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.item, _remove(node.right, successor.item))
