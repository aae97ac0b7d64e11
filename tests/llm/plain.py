"""Brute-force, pure-Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def positions_to_spans(positions):
    """Merge consecutive positions into half-open (start, end) spans."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def repeated_positions(sequences, width, keep_first):
    """Return the positions covered by a duplicate window for each sequence, in input order."""
    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence, width)
    )
    seen, duplicate_positions = set(), []
    for sequence in sequences:
        positions, covered_end = set(), 0
        for start, window in enumerate(sliding_windows(sequence, width)):
            if window in seen if keep_first else counts[window] > 1:
                positions.update(range(max(start, covered_end), start + width))
                covered_end = start + width
            seen.add(window)
        duplicate_positions.append(positions)
    return duplicate_positions


def remove_positions(sequence, positions):
    return [item for position, item in enumerate(sequence) if position not in positions]


def shingle_set(text, width):
    words = tuple(split_on_whitespace(lower(text)))
    return set(sliding_windows(words, width)) or ({words} if words else set())


def near_duplicate_groups(texts, width, threshold_percent):
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right), 1
        ):
            continue
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}


def contamination(texts, items, width):
    """Map each document ID to its word count, matched positions and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(split_normalized_words(text))
        for window in sliding_windows(words, width) or ([words] if words else []):
            ngram_index[window].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = tuple(split_normalized_words(text))
        hit_positions = set()
        item_ids = set()
        for length in {len(window) for window in ngram_index}:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[window]
        results[doc_id] = len(words), sorted(hit_positions), sorted(item_ids - {None})
    return results


def quality_measures(text):
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeat_words = len(repeated_positions([words], 5, keep_first=False)[0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def _passes_luhn(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def find_pii_matches(text):
    """Return (kind, start, end) for each PII match, ordered by start and then kind."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and _passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                matches.append((kind, *match.span()))
    return sorted(matches, key=lambda span: span[1])


def find_license_phrases(text):
    """Return (start, label) for each occurrence of a base license phrase."""
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = split_normalized_words(text)
    return sorted(
        (start, label)
        for phrase, label in labels.items()
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if window == phrase.split()
    )
