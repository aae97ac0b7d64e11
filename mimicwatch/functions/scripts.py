"""Transliteration of internationalised domain names to visually similar Latin letters."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cyrillic, Greek, Armenian and phonetic confusables, aligned by index with their ASCII equivalents.
_CONFUSABLE_CHARS = "асԁеһіјкӏморԛѕухԝѵαεικνορτυχγհոօսզɑɩʋɣ"
_LATIN_EQUIVALENTS = "acdehijklmopqsyxwvaeikvoptuxyhnouqaivy"
# Other Latin letter variants are identified by their Unicode names.
_LATIN_NAME_PATTERN = re.compile(
    r"LATIN (?:SMALL LETTER|LETTER SMALL CAPITAL) (?:DOTLESS |SCRIPT |BARRED )?([A-Z])(?: .+)?"
)


def transliterate_to_latin(domain: Column, confusables: Mapping[str, str]) -> Column:
    """Decode punycode in the domain and replace confusable characters with Latin equivalents.

    ``confusables`` maps characters to their replacements. All other characters are NFKD-normalized,
    combining marks and invisible characters are dropped, and well-known homoglyphs are replaced.
    """

    def transliterate_batch(domains: pa.Array) -> pa.Array:
        transliterate = cache(lambda char: _transliterate_char(char, confusables))
        decoded = (
            d and ".".join(map(_decode_label, d.split(".")))
            for d in domains.to_pylist()
        )
        return pa.array(
            [name and "".join(map(transliterate, name)) for name in decoded],
            pa.string(),
        )

    return F.arrow_udf(transliterate_batch, StringType())(domain)


def _transliterate_char(char: str, confusables: Mapping[str, str]) -> str:
    def to_latin(component: str) -> str:
        if component in confusables:
            return confusables[component]
        if unicodedata.category(component) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        if component in _CONFUSABLE_CHARS:
            return _LATIN_EQUIVALENTS[_CONFUSABLE_CHARS.index(component)]
        name_match = _LATIN_NAME_PATTERN.fullmatch(unicodedata.name(component, ""))
        return name_match[1] if name_match else component

    has_mapping = char in confusables
    components = char if has_mapping else unicodedata.normalize("NFKD", char).lower()
    return "".join(map(to_latin, components)).lower()


def _decode_label(label: str) -> str:
    """Decode a punycode (RFC 3492) label; return a malformed label unchanged."""
    if not label.startswith("xn--"):
        return label
    try:
        # The round trip through UTF-8 rejects lone surrogates, which punycode can encode.
        return label[4:].encode("ascii").decode("punycode").encode().decode()
    except UnicodeError:
        return label
