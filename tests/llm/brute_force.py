"""Brute-force reference implementations of the corpus operators, and a synthetic text generator."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, takewhile

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de fi go hu ka le mi no"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_jaccard_pairs(sets: Mapping[int, frozenset], threshold_pct: int = 80) -> dict:
    pairs = {}
    for left, right in combinations(sorted(sets), 2):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            pairs[left, right] = intersection_size, union_size
    return pairs


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_jaccard_clusters(
    texts: Mapping[int, str | None], width: int = 5, threshold_pct: int = 80
) -> dict:
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    cluster_ids = find_connected_components(
        shingles, find_jaccard_pairs(shingles, threshold_pct)
    )
    return {doc_id: (len(shingles[doc_id]), cluster_ids[doc_id]) for doc_id in shingles}


def common_prefix_length(left: Sequence, right: Sequence) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def find_earlier_matches(
    sequences: Mapping[int, Sequence],
) -> dict[tuple[int, int], int]:
    seen, match_lengths = defaultdict(list), {}
    for key, symbols in sorted(sequences.items()):
        for offset, symbol in enumerate(symbols):
            suffix = symbols[offset:]
            if seen[symbol]:
                match_lengths[key, offset] = max(
                    common_prefix_length(suffix, prev) for prev in seen[symbol]
                )
            seen[symbol].append(suffix)
    return match_lengths


def remove_repeated_runs(
    texts: Mapping, min_lines: int = 3, min_chars: int = 40, min_copies: int = 10
) -> dict:
    lines = {key: (text or "").split("\n") for key, text in texts.items()}
    non_blank_lines = {
        key: [
            (n, body)
            for n, line in enumerate(doc_lines)
            if (body := line.strip(string.whitespace))
        ]
        for key, doc_lines in lines.items()
    }
    removed_indices = defaultdict(set)
    bodies = {
        key: [body for _, body in doc_lines]
        for key, doc_lines in non_blank_lines.items()
    }
    line_counts = Counter(body for doc_lines in bodies.values() for body in doc_lines)
    for (key, offset), length in find_earlier_matches(bodies).items():
        run = non_blank_lines[key][offset : offset + length]
        if length < min_lines and sum(len(body) for _, body in run) < min_chars:
            run = list(takewhile(lambda line: line_counts[line[1]] >= min_copies, run))
        if run:
            removed_indices[key].update(range(run[0][0], run[-1][0] + 1))
    return {
        key: text
        and "\n".join(
            line for n, line in enumerate(lines[key]) if n not in removed_indices[key]
        )
        for key, text in texts.items()
    }


def _is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit.isdigit()]
    if pii_type == "ip":
        return all(len(octet) < 99 and int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_license(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def find_phrase_positions(
    text: str | None, phrases: Mapping[str, str]
) -> list[tuple[int, str]]:
    words = tokenize_license(text)
    return sorted(
        (position, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in phrases.items()
        )
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    )


def top_k(
    queries: Mapping[int, list[int]], items: Mapping[int, list[int]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        candidates = (
            (vec_id, vector) for vec_id, vector in items.items() if vec_id != query_id
        )
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows
