"""Brute-force reference implementations of the operators, over dicts mapping ID to text."""

import itertools
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def removed_spans(texts, window):
    """Return the maximal duplicate byte spans and the remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            ngram = content[start : start + window]
            if ngram in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(ngram)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
    return result


def shingle_set(text, size=5):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(texts, threshold_percent):
    """Map each document ID to its shingle count and the smallest ID in its near-duplicate group."""
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in connected_components(shingles, edges).items()
    }


def compute_text_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }
