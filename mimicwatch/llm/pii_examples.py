"""Labelled training examples for the default PII model. All words and values are synthetic.

The examples cover PII preceded by a cue word, repeated mentions without a cue, and hard negatives
that resemble PII. Filler text is random syllables, since cue words are the only lexical features.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from mimicwatch.llm.pii_graph import CUES
from mimicwatch.llm.pii_patterns import Span

# Value templates: 9 is a digit, x a hex digit, a and A are letters, and * is any alphanumeric.
_PII_TEMPLATES = {
    "phone": (
        "999-999-9999",
        "999 999 9999",
        "999-9999",
        "9999999999",
        "09 99 99 99 99",
    ),
    "secret": (
        "x" * 40,
        "x" * 16,
        "*" * 24,
        "*" * 10,
        "aaaaaa99",
        "AAAA9A9AAA9AAAAA9AAA",
    ),
    "account": (
        "999-99-9999",
        "AA" + "9" * 20,
        "AA99 9999 9999 9999 9999 99",
        "A9999999",
        "9" * 9,
    ),
}
_NON_PII_TEMPLATES = (
    "9",
    "99",
    "9.9",
    "999",
    "9999",
    "9.99.9",
    "9999-99-99",
    "9 999",
    "999-9999",
    "9" * 9,
    "9" * 16,
    "x" * 40,
    "x" * 8,
    "A9",
    "AA-9999",
    "AA AA-AA 9.9",
    "AAA",
    "*" * 11,
)
_CUE_SEPARATORS = {
    "title": (" ", ". "),
    "greeting": (" ", " ", ", ", ",\n"),
    "name": (": ", " is ", " ist ", ' = "'),
    "phone": (" ", ": ", ". ", " me at ", " number is ", " no. "),
    "secret": (' = "', ": ", "=", '": "', " ", " is "),
    "account": (" ", ": ", " number ", " number is ", " no. ", " is "),
}
_FRAGMENT_SEPARATORS = (
    " ",
    " ",
    " ",
    " ",
    ". ",
    ".\n",
    "\n",
    ", ",
    ": ",
    " | ",
    ' "',
    ' = "',
)
_LabeledFragment = tuple[str, str | None]


def generate_synthetic_examples(
    count: int = 400, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their PII spans."""
    rng = Random(seed)
    for _ in range(count):
        mentions = [
            mention for _ in range(2) for mention in _generate_pii_fragments(rng)
        ]
        mentions += [
            mention for _ in range(4) for mention in _generate_non_pii_fragments(rng)
        ]
        rng.shuffle(mentions)
        text, spans = "", []
        for mention in mentions:
            text += _random_word(rng) + rng.choice(_FRAGMENT_SEPARATORS)
            for fragment, kind in mention:
                spans += (
                    [Span(kind, len(text), len(text) + len(fragment))] if kind else []
                )
                text += fragment
            text += rng.choice((" ", " ", ", ", f". {_random_word(rng).title()} "))
        yield text, spans


def _random_word(rng: Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice("bgjkvwz") + rng.choice("aeiou") for _ in syllables) + "n"


def _fill_template(template: str, rng: Random) -> str:
    alphabets = {
        "9": string.digits,
        "x": string.hexdigits[:16],
        "a": string.ascii_lowercase,
        "A": string.ascii_uppercase,
        "*": string.ascii_letters + string.digits,
    }
    return "".join(rng.choice(alphabets.get(symbol, symbol)) for symbol in template)


def _random_cue(cue_class: str, rng: Random) -> str:
    return rng.choice((str.lower, str.title, str.title, str.upper))(
        rng.choice(CUES[cue_class].split())
    )


def _generate_pii_fragments(rng: Random) -> list[list[_LabeledFragment]]:
    """Generate one PII value preceded by a cue, plus zero or more repeats without a cue."""
    cue_class = rng.choice(list(_CUE_SEPARATORS))
    separator = rng.choice(_CUE_SEPARATORS[cue_class])
    if cue_class in _PII_TEMPLATES:
        kind, value = cue_class, _fill_template(
            rng.choice(_PII_TEMPLATES[cue_class]), rng
        )
        if cue_class == "secret" and separator.endswith('"') and rng.random() < 0.3:
            value = _random_word(rng) + _random_word(rng)
        variants = [value, value.replace("-", "")]
    else:
        variants = [_random_word(rng).title() for _ in range(rng.randint(1, 2))]
        kind, value = "name", " ".join(variants)
    repeats = [
        [(rng.choice(variants), kind)] for _ in range(rng.choice((0, 1, 1, 2, 5)))
    ]
    return [[(_random_cue(cue_class, rng) + separator, None), (value, kind)], *repeats]


def _generate_non_pii_fragments(rng: Random) -> list[list[_LabeledFragment]]:
    """Generate a hard negative, possibly repeated: a heading, a number or a cue word without PII."""
    heading = " ".join(
        _random_word(rng) for _ in range(rng.choice((1, 1, 1, 1, 2, 3, 8)))
    )
    cue_class = rng.choice(list(_CUE_SEPARATORS))
    text_after_cue = _fill_template(rng.choice(("9", "99", "9.9")), rng)
    if cue_class not in ("title", "greeting"):
        text_after_cue = rng.choice((text_after_cue, heading.title()))
    text = rng.choice(
        (
            heading.title(),
            heading.title(),
            heading.upper(),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            _random_cue(cue_class, rng)
            + rng.choice((" ", " is ", ", ", ": "))
            + heading,
            _random_cue(cue_class, rng)
            + rng.choice((" ", ". ", ".\n"))
            + text_after_cue,
            _random_cue("link", rng) + rng.choice((" ", ". ")) + heading.title(),
            _random_cue("greeting", rng) + rng.choice((". ", ".\n")) + heading.title(),
        )
    )
    return [[(text, None)]] * rng.choice((1, 1, 1, 1, 2, 2, 3, 8))
