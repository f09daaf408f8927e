"""Naive pure-Python reference implementations of the text operators, used as test oracles."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ngram_set(items, size: int) -> set:
    """Return the n-grams of length ``size``. A shorter, non-empty input yields a single n-gram."""
    return {
        tuple(items[i : i + size])
        for i in range(max(len(items) - size + 1, bool(items)))
    }


def word_shingles(text: str | None) -> set:
    return ngram_set(
        words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), 5
    )


def similarity_components(shingle_sets: list[set], threshold_pct: int) -> list[int]:
    """Label each set with the lowest index in its connected component, by Jaccard similarity."""
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indexes in inverted_index.values() for pair in combinations(indexes, 2)
    )
    labels = list(range(len(shingle_sets)))
    for (i, j), overlap in overlaps.items():
        is_similar = 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )
        if is_similar and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicates(docs: list[tuple], threshold_pct: int = 85) -> list[tuple]:
    docs = sorted(docs)
    shingle_sets = [word_shingles(text) for _, text in docs]
    return [
        (doc_id, len(shingles), docs[root][0], docs[root][0] == doc_id)
        for (doc_id, _), shingles, root in zip(
            docs, shingle_sets, similarity_components(shingle_sets, threshold_pct)
        )
    ]


def dedup_lines(
    docs: list[tuple], shingle_chars: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    docs = sorted(docs)
    doc_lines = [(text or "").split("\n") for _, text in docs]
    distinct_lines = list(
        dict.fromkeys(line for lines in doc_lines for line in lines if words(line))
    )
    labels = similarity_components(
        [ngram_set(line, shingle_chars) for line in distinct_lines], threshold_pct
    )
    component_by_line = dict(zip(distinct_lines, labels))
    seen = set()
    results = []
    for (doc_id, text), lines in zip(docs, doc_lines):
        retained_lines = []
        for line in lines:
            if line not in component_by_line or component_by_line[line] not in seen:
                retained_lines.append(line)
                seen.add(component_by_line.get(line))
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def base_text_metrics(text: str | None) -> tuple:
    """Count words, word code points, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_secrets(text: str | None) -> list[tuple]:
    """Return the ``(kind, start, end)`` span of each secret, ordered by start and then kind."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
