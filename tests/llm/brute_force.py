"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np


def compute_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    results = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        results.append((conv_id, len(turns), full_hash, len(loss_text), loss_hash))
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_similar_pairs(
    texts: dict, width: int, threshold_pct: int
) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(texts: dict, width: int, threshold_pct: int) -> list[tuple]:
    roots = find_connected_components(
        texts, brute_force_similar_pairs(texts, width, threshold_pct)
    )
    return [
        (doc_id, len(shingles(text, width)), roots[doc_id])
        for doc_id, text in texts.items()
    ]


def brute_force_duplicate_masks(
    texts: dict[int, str], length: int
) -> dict[int, np.ndarray]:
    """Return a mask per text marking the bytes in a duplicate substring of ``length`` bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        raw[i : i + length]
        for raw in encoded.values()
        for i in range(len(raw) - length + 1)
    )
    masks = {doc_id: np.zeros(len(raw), bool) for doc_id, raw in encoded.items()}
    for doc_id, raw in encoded.items():
        for i in range(len(raw) - length + 1):
            if counts[raw[i : i + length]] > 1:
                masks[doc_id][i : i + length] = True
    return masks


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    texts: dict, items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return (doc ID, word count, matched word count, sorted matching item IDs) for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    widths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def brute_force_top_k(
    vectors: dict[int, dict], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (
                -sum(
                    weight * vector.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                doc_id,
            )
            for doc_id, vector in vectors.items()
            if doc_id != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], start=1)
        ]
    return results


def brute_force_mixture_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            s: float(max_epochs * sizes[s])
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped
