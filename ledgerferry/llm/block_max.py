"""Exact top-k search by dot product over sparse vectors, with a block-max inverted index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_ROWS = 64
# Upper bounds and scores are summed in different orders, so rounding can make a bound too low.
ROUNDING_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.rows[selector], self.terms[selector], self.values[selector]
        )

    def by_row(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Iterate over the non-empty rows as `(row, terms, values)` tuples."""
        rows, starts = np.unique(self.rows, return_index=True)
        terms = np.split(self.terms, starts)[1:]
        values = np.split(self.values, starts)[1:]
        return zip(rows, terms, values, strict=True)


class BlockMaxIndex:
    """Posting lists partitioned into row blocks, with each term's maximum value per block.

    Values must be positive. Rows are clustered by their highest-weighted term, which keeps
    most block maxima low so that a search can prune those blocks.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS):
        rows, row_indices = np.unique(vectors.rows, return_inverse=True)
        sort_keys = [(terms[v.argmax()], -v.max()) for _, terms, v in vectors.by_row()]
        order = np.array(sorted(range(len(rows)), key=sort_keys.__getitem__), np.intp)
        n_blocks = -(-len(rows) // block_rows)
        blocks = np.argsort(order)[row_indices] // block_rows
        cells = vectors.terms.astype(np.int64) * n_blocks + blocks

        self._postings = vectors.where(np.argsort(cells, kind="stable"))
        sizes = np.bincount(cells, minlength=n_terms * n_blocks)
        self._sizes = sizes.reshape(n_terms, n_blocks)
        self._ends = np.cumsum(sizes).reshape(n_terms, n_blocks)
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima, (vectors.terms, blocks), vectors.values)
        self.n_blocks_read = 0

    def nearest(
        self, terms: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive dot product and their scores, highest first.

        Ties are broken by lowest row ID. Blocks are read in descending order of upper bound, in
        batches that double in size, until no remaining bound reaches the k-th highest score.
        """
        bounds = (values[:, None] * self._maxima[terms]).sum(axis=0)
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        rows = np.empty(0, np.intp)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            batch_rows, batch_scores = self._read(terms, values, pending[:batch_size])
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending = pending[bounds[pending] + ROUNDING_TOLERANCE >= scores[-1]]
        return rows, scores

    def _read(
        self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.n_blocks_read += len(blocks)
        cells = terms[:, None], blocks
        sizes = self._sizes[cells]
        offsets = self._ends[cells].ravel() - sizes.cumsum()
        entries = np.arange(sizes.sum()) + np.repeat(offsets, sizes.ravel())
        rows, row_indices = np.unique(self._postings.rows[entries], return_inverse=True)
        term_scores = self._postings.values[entries] * np.repeat(
            values, sizes.sum(axis=1)
        )
        return rows, np.bincount(row_indices, term_scores)
