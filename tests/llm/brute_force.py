"""Brute-force reference implementations that compute exact results without Spark."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, combinations, groupby

import numpy as np

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BARE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows(items: Sequence, size: int) -> list[tuple]:
    """Return all sliding windows of ``size`` consecutive items."""
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of consecutive positions."""
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in groups)]


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each email address, IP address, card and phone number."""

    def digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_ip(value: str) -> bool:
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in value.split("."))

    def is_card(value: str) -> bool:
        terms = (
            digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))
        )
        return (
            12 <= len(digits(value)) <= 19
            and sum(t // 10 + t % 10 for t in terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_disclosing_spans(
    texts: Sequence[str], threshold: float
) -> list[list[tuple[str, int, int]]]:
    """Return, per text, the spans of non-identifier terms that disclose one of its entities."""

    def stem(term: str) -> str:
        return f"{term[: min(len(term) // 2, 3)]}*"

    @cache
    def disclosed_by(form: str) -> np.ndarray:
        joint_freq = has_entity[list(postings[form])].sum(axis=0)
        probability = joint_freq / np.maximum(
            len(postings[form]), joint_freq + 2 - joint_freq / entity_freq
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            return (information > 0) & (
                (information + np.log(probability)) / information >= threshold
            )

    pii_spans = [identifiers(text) for text in texts]
    terms = [list(re.finditer(r"[^\W_]+", text.lower())) for text in texts]
    entities, postings, results = {}, {}, []
    for row, text in enumerate(texts):
        for kind, start, end in pii_spans[row]:
            entities.setdefault((kind, text[start:end].lower()), []).append(row)
        for form in (
            form for match in terms[row] for form in (match[0], stem(match[0]))
        ):
            postings.setdefault(form, set()).add(row)
    has_entity = np.zeros((len(texts), len(entities)), bool)
    for entity, rows in enumerate(entities.values()):
        has_entity[rows, entity] = True
    entity_freq = has_entity.sum(axis=0)
    information = np.log(len(texts) / entity_freq)
    for row in range(len(texts)):
        actions, masked = {}, {
            pos for _, start, end in pii_spans[row] for pos in range(start, end)
        }
        for term in {match[0] for match in terms[row]}:
            if (disclosed := has_entity[row] & disclosed_by(term)).any():
                should_remove = (disclosed & disclosed_by(stem(term))).any()
                actions[term] = "removed" if should_remove else "generalized"
        exposed = (t for t in terms[row] if t[0] in actions and t.start() not in masked)
        results.append([(actions[match[0]], *match.span()) for match in exposed])
    return results


def compute_benchmark_overlap(
    text: str | None, items: Sequence[tuple], window: int = 10
) -> tuple:
    """Return the word count, word positions covered by benchmark n-grams, and matched item IDs."""

    def tokenize(raw_text: str | None) -> list[str]:
        return _BARE_WORD.findall((raw_text or "").translate(_LOWER))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    ngrams_by_size = {}
    for item_id, item in items:
        if size := min(len(tokenize(item)), window):
            item_ngrams = set(windows(tokenize(item), size))
            if size not in ngrams_by_size:
                ngrams_by_size[size] = windows(words, size)
            for start, ngram in enumerate(ngrams_by_size[size]):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def find_similarity_components(
    docs: Sequence[Document], size: int, min_percent: int
) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, component ID and degree."""
    tokenized = (
        _SPACED_WORD.findall((text or "").translate(_LOWER)) for _, text in docs
    )
    shingles = [
        set(windows(words, min(size, len(words)))) if words else set()
        for words in tokenized
    ]
    components = [{row} for row in range(len(docs))]
    degrees = Counter()
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    min_ids = (
        min({docs[row][0] for row in rows} - {None}, default=None)
        for rows in components
    )
    return [
        (docs[row][0], len(shingles[row]), min_id, degrees[row])
        for row, min_id in enumerate(min_ids)
    ]


def remove_duplicate_spans(docs: Sequence[Document], size: int = 50) -> list[tuple]:
    """Index all byte windows and return each document's ID, size, removed spans and kept bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for start in range(len(data) - size + 1):
            first_seen.setdefault(data[start : start + size], doc_id)
    results = []
    for doc_id, data in encoded:
        removed = set()
        for start in range(len(data) - size + 1):
            if doc_id is not None and first_seen[data[start : start + size]] < doc_id:
                removed.update(range(start, start + size))
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        results.append(
            (doc_id, len(data), tuple(find_consecutive_runs(removed)), deduplicated)
        )
    return results


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = _SPACED_WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _SPACED_WORD.search(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeats = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def align_tokens(
    a: Sequence[tuple[int, bytes]], b: Sequence[tuple[int, bytes]]
) -> list[tuple]:
    """Split both token sequences at their shared byte boundaries and pair the groups of IDs."""
    ends = [
        list(accumulate(len(token_bytes) for _, token_bytes in side)) for side in (a, b)
    ]
    shared_ends = set(ends[0]) & set(ends[1])
    sides = []
    for side, side_ends in zip((a, b), ends, strict=True):
        sides.append(groups := [[]])
        for (token_id, _), end in zip(side, side_ends, strict=True):
            groups[-1].append(token_id)
            if end in shared_ends:
                groups.append([])
    return list(zip(*sides, strict=True))[:-1]


def find_collocations(
    docs: Sequence[tuple[str | None, str | None]],
    max_words: int,
    min_count: int,
    subsumed_percent: int,
) -> list[tuple]:
    """Return candidate phrases per language, best first, with counts, score and a subsumed flag."""
    counts_by_lang, results = {}, []
    for lang, text in docs:
        freq = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                freq.update(windows(words, size))
    for lang, freq in counts_by_lang.items():
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase: count
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for size in range(2, len(phrase))
            for subphrase in windows(phrase, size)
            if 100 * count >= subsumed_percent * freq[subphrase]
        }
        for phrase, count in candidates.items():
            split_counts = [
                (freq[phrase[:i]], freq[phrase[i:]]) for i in range(1, len(phrase))
            ]
            scores = [
                1_000_000 * count * count // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            results.append(
                (
                    lang,
                    " ".join(phrase),
                    count,
                    *weakest_split,
                    n_words,
                    min(scores),
                    phrase in subsumed,
                )
            )
    return sorted(results, key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
