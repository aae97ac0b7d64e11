"""Build the skip-chain CRF graph used to label PII in text.

A token is a run of letters and digits, including any ``.-_@+/`` between two of them. A plain word,
with no capital, digit or preceding cue, is always labelled ``none``, so it gets no node and
contributes only through its neighbours' features. Every other token is a node.

Chain edges connect adjacent nodes. Skip edges connect nodes in a document that are equal ignoring
case and punctuation, at any distance: each links to the next, and to the lead mention that has a
cue or pattern match. Uncued repeats of such a word ("echoes") share the weight of a single mention,
since repeating a name is not evidence against it being one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    combine,
    segment_ids,
    run_bounds,
)
from mimicwatch.llm.pii_patterns import PATTERN_KINDS, Span
from mimicwatch.llm.skip_chain import Graph
from mimicwatch.llm.texts import (
    NUM_CODE_POINTS,
    decode_code_points,
    build_character_table,
    is_char_start,
    from_utf8_buffer,
    to_utf8_buffer,
)

LABELS = ("none", *PATTERN_KINDS, "name", "secret", "account")
# Chain edges span a single space or any other gap; skip edges start at the lead or previous mention.
TIGHT, LOOSE, SKIP_FROM_LEAD, SKIP_FROM_LAST = EDGE_KINDS = range(4)

# Cue words that precede PII, by class. "link" words may appear between a cue and its value.
CUES = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme señor señora sra",
    "greeting": "dear sincerely regards cordialement grüße grüsse estimado estimada saludos",
    "name": "name surname nom nombre patient applicant",
    "phone": "phone telephone tel mobile fax call telefon téléphone teléfono",
    "secret": "password passwd passphrase secret token apikey api_key api-key access_key bearer "
    "secret_key access_token auth_token client_secret passwort contraseña",
    "account": "account iban ssn passport konto compte cuenta",
    "link": "is ist est es number no nr me at",
}

# Character class bit flags. The first five occur in tokens; the rest classify gaps between tokens.
LOWER, UPPER, DIGIT, MARK, JOINER, STOP, BREAK, ASSIGN, QUOTE, OTHER = (
    1 << n for n in range(10)
)
_PUNCTUATION = {
    JOINER: ".-_@+/",
    STOP: ".!?",
    BREAK: "\n\r",
    ASSIGN: ":=",
    QUOTE: "\"'`",
}

_LENGTH_BUCKETS = (2, 4, 7, 12, 20)
_GAP_FLAG_PRECEDENCE = (BREAK | STOP, BREAK, ASSIGN | QUOTE, ASSIGN, STOP, QUOTE)
_SHAPES = 7
_GAPS = len(_GAP_FLAG_PRECEDENCE) + 2
_RUN_PLACES = 7
_CUE_CLASSES = len(CUES) + 1
PLAIN, TITLED, CAPITALS, NUMBER, JOINED_NUMBER, MIXED, MIXED_CASE = range(_SHAPES)
# Cardinality of each categorical feature. Every feature is crossed with the token shape.
_FEATURE_GROUP_SIZES = {
    "length": len(_LENGTH_BUCKETS) + 1,
    "gap": _GAPS,
    "own_cue": _CUE_CLASSES,
    "cue_before_gap": _CUE_CLASSES * _GAPS,
    "announced": _CUE_CLASSES,
    "is_echo": 2,
    "is_unexplained": 2,
    "place_in_announced_run": _CUE_CLASSES * _RUN_PLACES,
}
NUM_FEATURES = _SHAPES * sum(_FEATURE_GROUP_SIZES.values())


class TokenGraph(NamedTuple):
    """A CRF graph with each node's text index and character span.

    ``attached`` marks nodes separated from the previous node by a single space.
    """

    graph: Graph
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    attached: np.ndarray


class GraphBuilder:
    """Build token graphs using precomputed lookup tables of character flags and cue words."""

    def __init__(self):
        characters = build_character_table()
        self._flags = np.full(NUM_CODE_POINTS, OTHER, np.uint16)
        self._flags[np.asarray(pc.utf8_is_alpha(characters))] = LOWER
        self._flags[np.asarray(pc.utf8_is_upper(characters))] = UPPER
        self._flags[np.asarray(pc.utf8_is_decimal(characters))] = DIGIT
        self._flags[np.asarray(pc.match_substring_regex(characters, r"\pM"))] = MARK
        self._flags[[ord(c) for c in " " + "".join(_PUNCTUATION.values())]] = 0
        for flag, punctuation in _PUNCTUATION.items():
            self._flags[[ord(c) for c in punctuation]] |= flag
        cues = {
            word: n
            for n, words in enumerate(CUES.values(), 1)
            for word in words.split()
        }
        self._cue_words = pa.array(cues)
        self._cue_classes = np.array([*cues.values(), 0])

    def __call__(self, texts: pa.Array, known_spans: list[list[Span]]) -> TokenGraph:
        """Build the graph for a batch of texts, fixing the labels of nodes in ``known_spans``."""
        data, bounds = to_utf8_buffer(
            pc.binary_join_element_wise("", texts.cast(pa.string()), "", "\n")
        )
        byte_offsets = run_bounds(is_char_start(data))
        text_starts = np.searchsorted(byte_offsets, bounds) + 1
        flags = self._flags.take(decode_code_points(data))
        in_token = (flags & (LOWER | UPPER | DIGIT | MARK)) > 0
        in_token[1:-1] |= ((flags[1:-1] & JOINER) > 0) & in_token[:-2] & in_token[2:]

        # Segments alternate between gaps and tokens, starting and ending with a gap.
        segment_bounds = run_bounds(flag_run_starts(in_token))
        starts = segment_bounds[1:-1:2]
        ends = segment_bounds[2::2]
        tokens = from_utf8_buffer(data, byte_offsets[segment_bounds]).take(
            np.arange(1, len(segment_bounds) - 1, 2)
        )
        words = pc.utf8_lower(tokens.cast(pa.large_string()))
        text_ids = segment_ids(np.searchsorted(starts, text_starts))
        segment_flags = np.bitwise_or.reduceat(flags, segment_bounds[:-1])
        gaps = _classify_gaps(segment_flags[:-1:2], starts - segment_bounds[:-2:2])
        shapes = _classify_token_shapes(segment_flags[1::2], flags[starts])
        cues = self._cue_classes[
            pc.index_in(words, self._cue_words).fill_null(-1).to_numpy()
        ]
        prev_cues, nearest_cues = _find_preceding_cues(cues, gaps, text_ids)

        fixed_labels = np.full(len(starts), -1)
        for text_start, spans in zip(text_starts.tolist(), known_spans):
            for kind, start, end in spans:
                first = np.searchsorted(ends, text_start + start, "right")
                fixed_labels[first : np.searchsorted(starts, text_start + end)] = (
                    LABELS.index(kind)
                )

        nodes = np.flatnonzero(
            (shapes != PLAIN) | (nearest_cues > 0) | (fixed_labels >= 0)
        )
        is_adjacent = ~flag_run_starts(nodes - np.arange(len(nodes)), text_ids[nodes])
        attached = is_adjacent & (gaps[nodes] == 0)
        continues_run = (
            attached & (nearest_cues[nodes] == 0) & (shapes[nodes - 1] != PLAIN)
        )
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, nodes))
        is_uncued = (nearest_cues[run_starts] == 0) & (fixed_labels[nodes] < 0)
        from_lead, from_last, repeat_counts = _build_skip_edges(
            words.take(nodes), text_ids[nodes], is_uncued
        )
        feature_values = {
            "length": np.searchsorted(
                _LENGTH_BUCKETS, ends[nodes] - starts[nodes], "right"
            ),
            "gap": gaps[nodes],
            "own_cue": cues[nodes],
            "cue_before_gap": prev_cues[nodes] * _GAPS + gaps[nodes],
            "announced": nearest_cues[nodes],
            "is_echo": repeat_counts > 0,
            "is_unexplained": is_uncued & (repeat_counts == 0),
            "place_in_announced_run": nearest_cues[run_starts] * _RUN_PLACES
            + np.minimum(nodes - run_starts, _RUN_PLACES - 1),
        }
        codes = np.column_stack([feature_values[name] for name in _FEATURE_GROUP_SIZES])
        features = (
            codes + lengths_to_bounds(list(_FEATURE_GROUP_SIZES.values()))[:-1]
        ) * _SHAPES + shapes[nodes, None]

        weights = 1 / repeat_counts.clip(1).astype(np.float32)[:, None]
        has_chain_edge = (
            is_adjacent & (repeat_counts < 2) & (np.roll(repeat_counts, 1) < 2)
        )
        tight = np.flatnonzero(has_chain_edge & attached)
        loose = np.flatnonzero(has_chain_edge & ~attached)
        edges = [
            np.stack([tight - 1, tight]),
            np.stack([loose - 1, loose]),
            from_lead,
            from_last,
        ]
        edge_kinds = np.repeat(
            EDGE_KINDS, [edge_group.shape[1] for edge_group in edges]
        )
        graph = Graph(
            features, weights, fixed_labels[nodes], np.hstack(edges), edge_kinds
        )
        text_start = text_starts[text_ids[nodes]]
        return TokenGraph(
            graph,
            text_ids[nodes],
            starts[nodes] - text_start,
            ends[nodes] - text_start,
            attached,
        )


def _classify_token_shapes(
    flags: np.ndarray, first_char_flags: np.ndarray
) -> np.ndarray:
    has_lower, has_upper, has_digit, has_joiner = (
        (flags & flag) > 0 for flag in (LOWER, UPPER, DIGIT, JOINER)
    )
    conditions = {
        MIXED_CASE: has_lower & has_upper & (has_digit | (first_char_flags != UPPER)),
        MIXED: has_digit & (has_lower | has_upper),
        JOINED_NUMBER: has_digit & has_joiner,
        NUMBER: has_digit,
        TITLED: has_upper & has_lower,
        CAPITALS: has_upper,
    }
    return np.select(list(conditions.values()), list(conditions), PLAIN)


def _classify_gaps(flags: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return 0 for a single space, else the top-precedence punctuation class (the last if none)."""
    conditions = [(flags & mask) == mask for mask in _GAP_FLAG_PRECEDENCE]
    return np.select(
        [(flags == 0) & (widths == 1), *conditions], range(_GAPS - 1), _GAPS - 1
    )


def _find_preceding_cues(
    cues: np.ndarray, gaps: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous token's cue class, and the cue class after skipping up to two link words."""
    same_text = ~flag_run_starts(text_ids)
    link_class = len(CUES)
    nearest_cues = prev_cues = np.roll(cues, 1) * same_text
    for _ in range(2):
        nearest_cues = np.where(
            prev_cues == link_class, np.roll(nearest_cues * (gaps == 0), 1), prev_cues
        )
    return prev_cues, nearest_cues * (nearest_cues != link_class)


def _build_skip_edges(
    words: pa.Array, text_ids: np.ndarray, is_uncued: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both kinds of skip edges and, for each uncued repeat, its word's number of such repeats.

    Words shorter than three bytes repeat by chance, so they get no skip edges.
    """
    normalized_words = pc.replace_substring_regex(words, r"[.\-_@+/]", "")
    nodes = np.flatnonzero(pc.binary_length(normalized_words).to_numpy() >= 3)
    keys = combine(text_ids, normalized_words.dictionary_encode().indices.to_numpy())
    nodes = nodes[np.lexsort((is_uncued[nodes], keys[nodes]))]
    group_bounds = run_bounds(flag_run_starts(keys[nodes]))
    lead_nodes = nodes[group_bounds[segment_ids(group_bounds)]]
    prev_nodes = np.roll(nodes, 1)
    follows_lead = lead_nodes != nodes

    subgroup_sizes = np.diff(run_bounds(flag_run_starts(keys[nodes], is_uncued[nodes])))
    repeat_counts = np.zeros(len(words), np.int64)
    repeat_counts[nodes] = np.repeat(subgroup_sizes, subgroup_sizes) * (
        is_uncued[nodes] & ~is_uncued[lead_nodes]
    )
    from_last = np.stack([prev_nodes, nodes])[
        :, follows_lead & (prev_nodes != lead_nodes)
    ]
    return np.stack([lead_nodes, nodes])[:, follows_lead], from_last, repeat_counts
