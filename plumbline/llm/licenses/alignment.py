"""Banded local alignment of two sequences of words."""

from collections.abc import Sequence

_MATCH, _MISMATCH, _GAP = 2, -1, -1


def align(
    template: Sequence[int], text: Sequence[int], min_diag: int, max_diag: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best Smith-Waterman score within a diagonal band, and its matching pairs.

    A pair is a template index and a text index, and its diagonal is the text index minus the
    template index. The band spans ``min_diag`` to ``max_diag`` inclusive. Runs in
    O(template length * band width) time.
    """
    empty_cell = (0, None)
    best = empty_cell
    # A cell holds a score and its pairs as a linked list. The last cell is an out-of-band sentinel.
    cells = [empty_cell] * (max_diag - min_diag + 2)
    for row, word in enumerate(template):
        prev_cells = cells
        cells = [empty_cell] * len(cells)
        for column in range(max(row + min_diag, 0), min(row + max_diag + 1, len(text))):
            diag_idx = column - row - min_diag
            score, pairs = prev_cells[diag_idx]
            if text[column] == word:
                score = score + _MATCH
                pairs = (row, column, pairs)
            else:
                score += _MISMATCH
            for neighbor_score, neighbor_pairs in (
                prev_cells[diag_idx + 1],
                cells[diag_idx - 1],
            ):
                if neighbor_score + _GAP > score:
                    score = neighbor_score + _GAP
                    pairs = neighbor_pairs
            if score > 0:
                cells[diag_idx] = score, pairs
            if score > best[0]:
                best = score, pairs

    score, pairs = best
    matched = []
    while pairs:
        row, column, pairs = pairs
        matched.append((row, column))
    return score, matched[::-1]
