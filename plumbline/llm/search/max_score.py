"""MaxScore (Turtle and Flood, 1995) over one shard's inverted index, supporting signed weights."""

import numpy as np

from plumbline.llm.common.arrays import find_run_bounds

# Terms that occur in more than this fraction of a shard's rows are stored as dense weight vectors,
# which take less memory than row indices and can be probed without a binary search.
_DENSE_SHARE = 0.25

# The summed upper bounds of the non-essential terms must stay below this fraction of the score
# threshold. Any value up to 1 is exact; a smaller one traverses more postings but leaves far fewer
# rows to probe.
_NON_ESSENTIAL_SHARE = 0.5


class IndexShard:
    """An inverted index over ``size`` rows, with each term's minimum and maximum weight.

    The sum of a query's absolute weights (its L1 norm) must not exceed ``query_weight``.
    """

    def __init__(
        self,
        size: int,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        query_weight: float,
    ):
        order = np.argsort(terms, kind="stable")
        rows = rows[order]
        terms = terms[order]
        weights = weights[order]
        run_starts = find_run_bounds(terms, rows)[:-1]
        weights = np.add.reduceat(weights, run_starts)
        weights = weights.astype(_select_exact_dtype(weights, query_weight))
        self.size = size
        self.rows = rows[run_starts]
        self.weights = weights
        self.offsets = find_run_bounds(terms[run_starts])
        self.terms = terms[run_starts][self.offsets[:-1]]
        # The bounds include 0, the implicit weight of a term that is absent from a row.
        self.least = np.minimum(np.minimum.reduceat(self.weights, self.offsets[:-1]), 0)
        self.greatest = np.maximum(
            np.maximum.reduceat(self.weights, self.offsets[:-1]), 0
        )

        frequent_terms = np.flatnonzero(np.diff(self.offsets) > _DENSE_SHARE * size)
        self.dense_line = np.full(len(self.terms), -1)
        self.dense_line[frequent_terms] = np.arange(len(frequent_terms))
        self.dense = np.zeros((len(frequent_terms), size), weights.dtype)
        for dense_weights, term in zip(self.dense, frequent_terms, strict=True):
            posting_rows, posting_weights = self._postings(term)
            dense_weights[posting_rows] = posting_weights

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self.offsets[term], self.offsets[term + 1])
        return self.rows[term_slice], self.weights[term_slice]

    def traverse(self, terms: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        """Compute every row's partial score by scanning the full posting lists of ``terms``."""
        dense_indices = self.dense_line[terms]
        is_dense = dense_indices >= 0
        scores = query_weights[is_dense] @ self.dense[dense_indices[is_dense]]
        for term, weight in zip(
            terms[~is_dense], query_weights[~is_dense], strict=True
        ):
            posting_rows, posting_weights = self._postings(term)
            scores[posting_rows] += weight * posting_weights
        return scores

    def probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Look up a term's weight in each of the given rows."""
        if (dense_index := self.dense_line[term]) >= 0:
            return self.dense[dense_index].take(rows)
        posting_rows, posting_weights = self._postings(term)
        positions = np.minimum(
            np.searchsorted(posting_rows, rows), len(posting_rows) - 1
        )
        return posting_weights[positions] * (posting_rows[positions] == rows)

    def search(
        self, terms: np.ndarray, query_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows and their scores, breaking ties by lowest row index."""
        terms, query_weights, upper_bounds = self._by_bound(terms, query_weights)
        # Entry i bounds the combined score contribution of the i lowest-impact terms.
        cumulative_bounds = np.concatenate(
            [np.zeros(1, upper_bounds.dtype), upper_bounds.cumsum()]
        )
        k = min(k, self.size)

        # Set the pruning threshold by fully scoring the top k rows on the higher-impact half of
        # the terms.
        midpoint = len(terms) // 2
        scores = self.traverse(terms[midpoint:], query_weights[midpoint:])
        seed_rows = np.argpartition(scores, -k)[-k:]
        remaining_scores = (
            query_weights[i] * self.probe(terms[i], seed_rows) for i in range(midpoint)
        )
        threshold = sum(remaining_scores, scores[seed_rows]).min()

        num_non_essential = np.searchsorted(
            cumulative_bounds[1 : midpoint + 1], _NON_ESSENTIAL_SHARE * threshold
        )
        scores += self.traverse(
            terms[num_non_essential:midpoint], query_weights[num_non_essential:midpoint]
        )
        rows = np.flatnonzero(
            scores + cumulative_bounds[num_non_essential] >= threshold
        )
        scores = scores[rows]
        for i in reversed(range(num_non_essential)):
            scores += query_weights[i] * self.probe(terms[i], rows)
            is_competitive = scores + cumulative_bounds[i] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]

        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Look up the query terms present in this shard and sort by ascending score upper bound."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, "right") > term_indices
        term_indices = term_indices[is_indexed]
        query_weights = query_weights[is_indexed].astype(self.weights.dtype)
        upper_bounds = np.maximum(
            query_weights * self.least[term_indices],
            query_weights * self.greatest[term_indices],
        )
        order = np.argsort(upper_bounds)
        return term_indices[order], query_weights[order], upper_bounds[order]


def _select_exact_dtype(weights: np.ndarray, query_weight: float) -> type:
    """Return the fastest dtype that represents every possible score exactly."""
    max_abs_score = query_weight * np.abs(weights.astype(float)).max(initial=0)
    if max_abs_score >= 2**63:
        raise OverflowError("the weights are too large for scores of 64 bits")
    return np.float32 if max_abs_score < 2**24 else np.int64
