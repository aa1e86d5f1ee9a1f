"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import Counter


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size=5):
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    }


def find_jaccard_pairs(texts, threshold=0.8):
    shingle_sets = list(enumerate(map(shingles, texts)))
    pairs = itertools.combinations(shingle_sets, 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and n / (len(a) + len(b) - n) >= threshold
    ]


def find_connected_components(ids, edges):
    """Return each row's ID, its degree and the minimum ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    degrees = Counter(itertools.chain.from_iterable(edges))
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return [(ids[node], degrees[node], min_ids[node]) for node in range(len(ids))]


def remove_duplicate_substrings(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
