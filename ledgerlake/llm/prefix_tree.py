"""A prefix tree of ordered sets that finds similar ones while sharing partial overlaps."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator


# Elements compared before the bound on the overlap is checked again.
BLOCK = 24


class Node:
    """A run of elements shared by every set below it, with bounds on those sets' sizes."""

    __slots__ = ("run", "children", "sets", "least", "longest", "member", "one_group")

    def __init__(self, run: list[int]):
        self.run = run
        self.children: dict[int, Node] = {}
        self.sets: list[int] = []
        self.least, self.longest = 1 << 62, 0
        self.member, self.one_group = -1, True


class PrefixTree:
    """Links sets whose intersection is at least ``percent`` hundredths of their union.

    Sets come as ascending lists of globally ordered elements; elements found in no
    other set may be left out and count only in ``size``. Pairs that links found earlier connect
    already are skipped, so a group of near copies costs a walk per set, not a comparison per pair.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.root = Node([])
        self.sizes: list[int] = []
        self.parent: list[int] = []

    def group_of(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def add(self, elements: list[int], size: int) -> Iterator[int]:
        """Insert a set; yields the earlier sets it is linked with, one for each group that it joins."""
        k = len(self.sizes)
        self.sizes.append(size)
        self.parent.append(k)
        yield from self._links(k, elements, size)
        self._insert(k, elements, size)

    def _links(self, k: int, elements: list[int], size: int) -> Iterator[int]:
        own = set(elements)
        percent = self.percent
        stack = [(self.root, 0, 0)]
        while stack:
            node, shared, depth = stack.pop()
            if node.member >= 0 and node.one_group and self.group_of(node.member) == self.group_of(k):
                continue
            # The least overlap that can link this set with the smallest one below the node.
            wanted = -(-percent * (size + node.least) // (100 + percent))
            for at in range(0, len(node.run), BLOCK):
                block = node.run[at:at + BLOCK]
                shared += sum(map(own.__contains__, block))
                depth += len(block)
                left = len(elements) - bisect_right(elements, block[-1])
                if shared + min(node.longest - depth, left) < wanted:
                    break
            else:
                for other in node.sets:
                    if (100 + percent) * shared >= percent * (size + self.sizes[other]) \
                            and self.group_of(other) != self.group_of(k):
                        self.parent[self.group_of(k)] = self.group_of(other)
                        yield other
                stack.extend((child, shared, depth) for child in node.children.values())

    def _insert(self, k: int, elements: list[int], size: int) -> None:
        node, at = self.root, 0
        while True:
            self._note(node, k, len(elements), size)
            if at == len(elements):
                node.sets.append(k)
                return
            child = node.children.get(elements[at])
            if child is None:
                child = node.children[elements[at]] = Node(elements[at:])
                self._note(child, k, len(elements), size)
                child.sets.append(k)
                return
            run, same = child.run, 1
            limit = min(len(run), len(elements) - at)
            while same < limit and run[same] == elements[at + same]:
                same += 1
            if same < len(run):
                upper = Node(run[:same])
                upper.least, upper.longest = child.least, child.longest
                upper.member, upper.one_group = child.member, child.one_group
                child.run = run[same:]
                upper.children[child.run[0]] = child
                node.children[elements[at]] = child = upper
            node, at = child, at + same

    def _note(self, node: Node, k: int, length: int, size: int) -> None:
        node.least, node.longest = min(node.least, size), max(node.longest, length)
        if node.member < 0:
            node.member = k
        elif node.one_group and self.group_of(node.member) != self.group_of(k):
            node.one_group = False


def linked(sets: Iterable[tuple[int, list[int], int]], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of ids that connect every group of similar sets among ``(id, elements, size)``."""
    tree, ids = PrefixTree(percent), []
    for name, elements, size in sets:
        ids.append(name)
        for other in tree.add(elements, size):
            yield name, ids[other]
