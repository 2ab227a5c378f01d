"""Exact largest inner products by a search over two cover trees at once.

Every node has a centre and a radius that covers its vectors; the centres of its children
are at least half that radius apart, and the first child keeps the node's own centre. No
pair of vectors below two nodes has an inner product above

    <q, p> + |q| r_p + |p| r_q + r_q r_p

for centres q, p and radii r_q, r_p. A pair of nodes is left out once this is below the
worst k-th best score of the queries under the query node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 32
# Candidates compared before the bound is looked at again.
COMPARED = 256
# Doubles add products of whole numbers exactly up to here.
EXACT = 2.0 ** 53
NONE = np.iinfo(np.int64).min


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = vectors - centre
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


class Node(NamedTuple):
    """``rows`` are the vectors below; ``centres``, ``radii`` and ``children`` run in step."""

    rows: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: list[Node]


def build(vectors: np.ndarray, rows: np.ndarray | None = None,
          radius: float | None = None) -> Node:
    """Cover tree over the rows of ``vectors`` (as doubles)."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if radius is None:
        radius = float(distances(vectors, vectors[:1]).max(initial=0))
    if len(rows) <= LEAF or radius == 0:
        return Node(rows, vectors[:0], np.zeros(0), [])
    left, centres, radii, children = rows, [], [], []
    while len(left):
        centre = vectors[left[0]]
        apart = distances(vectors[left], centre)
        near = apart <= radius / 2
        centres.append(centre)
        radii.append(float(apart[near].max()))
        children.append(build(vectors, left[near], radii[-1]))
        left = left[~near]
    return Node(rows, np.array(centres), np.array(radii), children)


class Search:
    """The ``k`` best candidates so far of each query, over any number of candidate sets.

    Vectors are whole numbers. Equal scores go to the smaller candidate id; a candidate
    with the query's own id is left out.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.doubles = vectors.astype(float)
        self.tree = build(self.doubles)
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in another set of candidates."""
        self.new_ids, self.new, self.new_doubles = ids, vectors, vectors.astype(float)
        size = np.abs(self.doubles).max(initial=0) * np.abs(self.new_doubles).max(initial=0)
        self.exact = size * vectors.shape[1] < EXACT
        if len(ids) and len(self.ids):
            root = self.new_doubles[0]
            radius = float(distances(self.new_doubles, root).max())
            own = float(distances(self.doubles, self.doubles[0]).max())
            self._visit(self.tree, self.doubles[0], own, [build(self.new_doubles)],
                        root[None], np.array([radius]))

    def _visit(self, queries: Node, centre: np.ndarray, radius: float, nodes: list[Node],
               centres: np.ndarray, radii: np.ndarray) -> None:
        """Compare a query node with candidate nodes, the most promising first.

        Candidates are opened level by level, all nodes that remain at once.
        """
        while nodes:
            norms = np.linalg.norm(centres, axis=1)
            own = np.linalg.norm(centre)
            bound = centres @ centre + own * radii + norms * radius + radii * radius
            bound += 1e-9 * (own + radius) * (norms + radii) + 1
            order = np.argsort(-bound)
            order = order[bound[order] >= self._worst(queries.rows)]
            if queries.children:
                near = [nodes[i] for i in order]
                for child, c, r in zip(queries.children, queries.centres, queries.radii):
                    self._visit(child, c, r, near, centres[order], radii[order])
                return
            leaves = [i for i in order if not nodes[i].children]
            if leaves:
                rows = np.concatenate([nodes[i].rows for i in leaves])
                bounds = np.repeat(bound[leaves], [len(nodes[i].rows) for i in leaves])
                for start in range(0, len(rows), COMPARED):
                    if bounds[start] < self._worst(queries.rows):
                        break
                    self._compare(queries.rows, rows[start:start + COMPARED])
            worst = self._worst(queries.rows)
            inner = [nodes[i] for i in order if nodes[i].children and bound[i] >= worst]
            nodes = [child for node in inner for child in node.children]
            if nodes:
                centres = np.concatenate([node.centres for node in inner])
                radii = np.concatenate([node.radii for node in inner])

    def _worst(self, rows: np.ndarray) -> int:
        return self.scores[rows, -1].min()

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        if self.exact:
            scores = (self.doubles[rows] @ self.new_doubles[others].T).astype(np.int64)
        else:
            scores = self.vectors[rows] @ self.new[others].T
        ids = np.broadcast_to(self.new_ids[others], scores.shape)
        scores = np.where(ids == self.ids[rows, None], NONE, scores)
        useful = (scores >= self.scores[rows, -1:]).any(axis=0)
        scores = np.hstack([self.scores[rows], scores[:, useful]])
        ids = np.hstack([self.found[rows], ids[:, useful]])
        best = np.lexsort((ids, ~scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(ids, best, 1)
