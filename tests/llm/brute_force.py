"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_substrings(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the maximal removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        b[i : i + length] for b in encoded for i in range(len(b) - length + 1)
    )
    results = []
    for data in encoded:
        spans = []
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        )
    return results


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[i : i + width]) for i in starts}


def similar_pairs(sets: list[set], percent: int) -> dict[tuple[int, int], int]:
    """Map each index pair that meets the Jaccard similarity threshold to its intersection size."""
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    }


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return roots
