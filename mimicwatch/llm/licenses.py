"""Detect licences and rights notices with an ordered list of signature rules.

Text is normalized to lower-case words, so line breaks, comment markers and punctuation do not
affect matching. A keyword prefilter selects the candidate rules, and only their regexes run.
A detection contained in another of the same or higher priority is then suppressed, so
"GNU Lesser General Public License" is not also reported as the plain GPL.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from mimicwatch.llm.texts import map_text_chunks

# Phrases that are always reported, independently of rule matches and suppression.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SUPPRESS_LABEL = "-"

_PATTERN_MACROS = {
    " ~~ ": r" (?:\S+ ){0,20}?",
    " ~ ": r" (?:\S+ ){0,4}?",
    "<lic>": "licen[sc]es?",
    "<v>": "(?:version |ver |v ?)?",
}
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "label": pa.string()}
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_SPAN_FIELDS)),
        "detections": pa.list_(pa.struct({**_SPAN_FIELDS, "confidence": pa.float64()})),
    }
)


class LicenseRule(NamedTuple):
    """A signature rule. ``pattern`` runs only on texts with a word from every ``keywords`` set."""

    label: str
    keywords: tuple[frozenset[bytes], ...]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


def parse_rules(source: str) -> list[LicenseRule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority, confidence = [], 0, 0.5
    for line in source.splitlines():
        if line.startswith("["):
            priority, confidence = line.strip("[] ").split()
        elif line.strip() and not line.startswith("#"):
            label, keywords, expression = re.split(r" {2,}", line.strip())
            for macro, expansion in _PATTERN_MACROS.items():
                expression = expression.replace(macro, expansion)
            keyword_sets = tuple(
                frozenset(group.split(b"|")) for group in keywords.encode().split(b",")
            )
            pattern = _compile_whole_word_pattern(expression)
            rules.append(
                LicenseRule(
                    label, keyword_sets, pattern, int(priority), float(confidence)
                )
            )
    return rules


def load_default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and unsuppressed ``detections`` for each row.

    Words are runs of ASCII letters, digits and any non-ASCII characters. Both arrays are sorted by
    start and hold a ``start``, an exclusive ``end`` (both word offsets) and a ``label``; detections
    also carry their rule's ``confidence``. If two detections have the same span and priority, the
    earlier rule wins. Null or empty text has zero words, and long text is never truncated. Rows are
    processed independently, so duplicate rows and null ids are preserved.
    """
    scanner = LicenseScanner(load_default_rules() if rules is None else rules, phrases)
    scan_col = map_text_chunks(scanner, from_arrow_type(_SCAN_RESULT_TYPE), "text")
    return docs.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")


class LicenseScanner:
    """Match texts against phrases and licence rules, indexing rules by their first keyword set."""

    def __init__(self, rules: Sequence[LicenseRule], phrases: Mapping[str, str]):
        self._rules = list(rules)
        self._by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords[0]:
                self._by_keyword[keyword].append(rule_index)
        self._phrases = [
            (
                set(phrase.encode().split()),
                _compile_whole_word_pattern(re.escape(phrase)),
                label,
            )
            for phrase, label in phrases.items()
        ]
        keyword_sets = [keyword_set for rule in rules for keyword_set in rule.keywords]
        self._keywords = frozenset().union(
            *keyword_sets, *(words for words, _, _ in self._phrases)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.scan, texts.cast(pa.large_binary()).to_pylist()), _SCAN_RESULT_TYPE
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, phrase matches and detections for one UTF-8 text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        found_keywords = self._keywords.intersection(words)
        if not found_keywords:
            return len(words), [], []
        normalized_text = b" ".join([b"", *words, b""])
        phrases = sorted(
            (*span, label)
            for required_words, pattern, label in self._phrases
            if required_words <= found_keywords
            for span in _find_word_spans(pattern, normalized_text)
        )
        rule_indices = sorted(
            {i for word in found_keywords for i in self._by_keyword.get(word, ())}
        )
        matches = [
            (*span, rule)
            for rule in map(self._rules.__getitem__, rule_indices)
            if not any(map(found_keywords.isdisjoint, rule.keywords))
            for span in _find_word_spans(rule.pattern, normalized_text)
        ]
        return len(words), phrases, list(_resolve_overlaps(matches))


def _compile_whole_word_pattern(expression: str) -> re.Pattern[bytes]:
    return re.compile(f" (?:{expression})(?= )".encode())


def _find_word_spans(
    pattern: re.Pattern[bytes], normalized_text: bytes
) -> Iterator[tuple[int, int]]:
    """Yield each match's start and end word offsets. Every word must be preceded by a space."""
    word_offset = byte_offset = 0
    for match in pattern.finditer(normalized_text):
        word_offset += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_offset, word_offset + match[0].count(b" ")


def _resolve_overlaps(matches: list[tuple[int, int, LicenseRule]]) -> Iterator[tuple]:
    """Drop nested matches with a sweep by start, longest first, tracking the max end per priority."""
    max_ends: dict[int, int] = {}
    for start, end, rule in sorted(
        matches, key=lambda match: (match[0], -match[1], -match[2].priority)
    ):
        if all(
            end > max_end
            for priority, max_end in max_ends.items()
            if priority >= rule.priority
        ):
            max_ends[rule.priority] = end
            if rule.label != SUPPRESS_LABEL:
                yield start, end, rule.label, rule.confidence
