"""Match hostnames against manually maintained lists of tokens and domains.

The strategy depends on the size of the list. A small list is inlined into the query plan as a
literal, so matching runs map-side without a join or a shuffle. A large list stays a DataFrame and
is matched with equi-joins on substrings of the names. Both strategies return the same rows.

Checking only whether a name matches any token needs no pairs, so it always runs map-side.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mimicwatch.functions.columns import any_of, cached_expression, once, set_digest

INLINE_LIMIT = 500
_FRAGMENT_LENGTH = 4


class TermList:
    """A lookup table that is inlined as literals if it has at most ``inline_limit`` rows."""

    def __init__(self, df: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._frame = df
        self._inline_limit = inline_limit

    @cached_property
    def table(self) -> DataFrame:
        """The deduplicated rows."""
        return self._frame.distinct()

    @cached_property
    def _constants(self) -> list[dict] | None:
        for df in (self._frame, self.table):
            rows = df.take(self._inline_limit + 1)
            if len(rows) <= self._inline_limit:
                return [row.asDict() for row in sorted(set(rows))]
        return None

    @property
    def is_short(self) -> bool:
        return self._constants is not None

    def digest(self) -> str:
        """Return a hash of the list's contents for change detection."""
        if self.is_short:
            return hashlib.sha256(json.dumps(self._constants).encode()).hexdigest()
        return self.table.agg(set_digest(*self.table.columns)).first()[0]

    def with_every_term(self, df: DataFrame, computed: Sequence[str] = ()) -> DataFrame:
        """Cross join ``df`` with the list; ``computed`` names expensive columns to evaluate once."""
        if self.is_short:
            # Codegen evaluates a column where it is first used. Referencing it in an always-true
            # predicate forces one evaluation per input row, before the loop over the list.
            always_true = F.expr(f"bit_count(hash({', '.join(['0', *computed])})) >= 0")
            terms = _nested_literal(self._constants, ArrayType(self._frame.schema))
            return df.select("*", F.inline(F.when(always_true, terms)))
        num_buckets = df.sparkSession.sparkContext.defaultParallelism
        replicated_terms = self.table.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        salted_df = df.withColumn(
            "_lane", F.pmod(F.hash(*df.columns), F.lit(num_buckets))
        )
        return salted_df.join(replicated_terms, "_lane").drop("_lane")


class DomainList(TermList):
    """A list of ``legit_domain`` values, each matching the domain itself and its subdomains."""

    def with_longest_cover(self, df: DataFrame) -> DataFrame:
        """Add ``legit_domain``, the longest suffix match for the row's ``domain``, or null."""
        # An entry with n labels matches a domain if and only if it equals the last n labels.
        suffix_matches = {}
        if self.is_short:
            entries_by_depth = defaultdict(list)
            for row in self._constants:
                entries_by_depth[row["legit_domain"].count(".") + 1].append(
                    row["legit_domain"]
                )
            for depth, entries in entries_by_depth.items():
                suffix = F.substring_index("domain", ".", -depth)
                suffix_matches[depth] = F.when(suffix.isin(entries), suffix)
        else:
            entries = self.table.withColumn(
                "depth", F.size(F.split("legit_domain", r"\."))
            )
            for (depth,) in entries.select("depth").distinct().collect():
                suffix_matches[depth] = F.col(f"_cover_{depth}")
                entries_at_depth = (
                    entries.filter(F.col("depth") == depth)
                    .drop("depth")
                    .toDF(f"_cover_{depth}")
                )
                suffix = F.substring_index("domain", ".", -depth)
                df = df.join(entries_at_depth, suffix == suffix_matches[depth], "left")
        longest_first = [
            suffix_matches[depth] for depth in sorted(suffix_matches, reverse=True)
        ]
        longest_match = F.coalesce(*longest_first, F.lit(None).cast("string"))
        return df.withColumn("legit_domain", once(longest_match)).drop(
            *[f"_cover_{d}" for d in suffix_matches]
        )


class TokenList(TermList):
    """A list of tokens that match a name as a substring or by edit distance to its label.

    ``df`` must have a ``token`` column; other columns are passed through to the matches. Each token
    is split into ``max_distance + 1`` segments. By the pigeonhole principle, a fuzzy match leaves
    at least one segment unchanged, which prunes most labels before computing an edit distance.
    """

    def __init__(
        self,
        df: DataFrame,
        max_distance: int,
        min_fuzzy_length: int = 0,
        inline_limit: int = INLINE_LIMIT,
    ):
        self._max_distance = max_distance
        self._pieces = _segment_column_names(max_distance)
        num_segments = len(self._pieces)
        offsets = [
            f"int(length(token) * {i} div {num_segments})"
            for i in range(num_segments + 1)
        ]
        segmented_df = df.selectExpr(
            "*",
            f"length(token) >= {min_fuzzy_length} AS _fuzzy",
            "length(token) AS _length",
            *[
                f"substring(left(token, {end}), {start} + 1) AS {segment}"
                for segment, start, end in zip(self._pieces, offsets, offsets[1:])
            ],
        )
        super().__init__(segmented_df, inline_limit)

    def matches(
        self, df: DataFrame, texts: Sequence[Column], label: Column | None = None
    ) -> DataFrame:
        """Join each row to every token that occurs in any of ``texts`` or fuzzy-matches ``label``."""
        label = F.expr("string(NULL)") if label is None else label
        text_cols = [f"_text_{i}" for i in range(len(texts))]
        probe_cols = {
            **dict(zip(text_cols, texts)),
            "_label": label,
            "_label_length": F.length(label),
        }
        df = df.withColumns(probe_cols)
        fuzzy_match = _row_is_fuzzy_match(self._max_distance)
        if self.is_short:
            substring_match = F.expr(
                " OR ".join(f"contains({name}, token)" for name in text_cols)
            )
            matched = self.with_every_term(df, computed=list(probe_cols)).filter(
                substring_match | fuzzy_match
            )
        else:
            # A pair can join on several fragments; deduplicate by keeping the first match reason.
            segment_conditions = _segment_match_conditions(
                F.col("_label"), F.col, self._max_distance
            )
            reasons = [F.when(F.contains(name, "token"), name) for name in text_cols]
            reasons += [
                F.when(cond & fuzzy_match, segment)
                for cond, segment in zip(segment_conditions, self._pieces)
            ]
            joined = self._sharing_a_fragment(df, text_cols)
            matched = joined.filter(F.col("_reason") == F.coalesce(*reasons))
        return matched.drop(*probe_cols, "_reason", "_fuzzy", "_length", *self._pieces)

    @cached_property
    def _all_rows(self) -> list[dict]:
        """All rows on the driver. The list is manually maintained and does not grow with traffic."""
        return self._constants if self.is_short else self.table.toArrow().to_pylist()

    def occurs_in(self, text: Column) -> Column:
        """Return whether any token is a substring of ``text``."""
        return text.rlike(
            _build_trie_regex(sorted({row["token"] for row in self._all_rows}))
        )

    def is_close_to(self, label: Column) -> Column:
        """Return whether any fuzzy-eligible token is within the edit distance limit of ``label``."""
        max_distance = self._max_distance
        fuzzy_tokens = [row for row in self._all_rows if row["_fuzzy"]]
        max_length = max((row["_length"] for row in fuzzy_tokens), default=0)
        tokens_by_length = [
            [
                row
                for row in fuzzy_tokens
                if abs(row["_length"] - length) <= max_distance
            ]
            for length in range(max_length + max_distance + 1)
        ]
        candidates = F.get(
            _nested_literal(tokens_by_length, ArrayType(ArrayType(self._frame.schema))),
            F.length(label),
        )
        return F.exists(
            candidates, lambda row: _is_fuzzy_match(label, row.getField, max_distance)
        )

    def _sharing_a_fragment(self, df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
        """Join rows to tokens whose prefix is in a text column, or segment prefix is in the label.

        ``_reason`` names the matching text column or segment. The join key includes a scope: a
        distinct negative number for each text column, or the label's length for the label.
        """
        scopes = {name: -i for i, name in enumerate(text_cols, start=1)}
        index_entries = [
            (f"'{name}'", scope, "token") for name, scope in scopes.items()
        ]
        index_entries += [
            (
                f"'{segment}'",
                f"if(_fuzzy AND _length >= {-delta}, _length + {delta}, NULL)",
                segment,
            )
            for segment in self._pieces
            for delta in range(-self._max_distance, self._max_distance + 1)
        ]
        index = (
            self.table.selectExpr(
                "*",
                f"{_build_stack_sql(index_entries)} AS (_reason, _scope, _fragment)",
            )
            .withColumn("_fragment", F.substring("_fragment", 1, _FRAGMENT_LENGTH))
            .withColumn("_size", F.length("_fragment"))
            .filter("_scope IS NOT NULL")
        )

        probes = [("int(NULL)", "''", 0)]
        for is_text_scope, size in (
            index.selectExpr("_scope < 0", "_size").distinct().collect()
        ):
            search_cols = scopes if is_text_scope else {"_label": "_label_length"}
            probes += [(scope, name, size) for name, scope in search_cols.items()]
        fragments = (
            df.selectExpr(
                "*", f"{_build_stack_sql(probes)} AS (_scope, _haystack, _size)"
            )
            .selectExpr(
                "*",
                "explode(sequence(0, greatest(length(_haystack) - _size, 0))) AS _at",
            )
            .withColumn("_fragment", F.expr("substring(_haystack, _at + 1, _size)"))
        )
        key_cols = ["_scope", "_size", "_fragment"]
        join_key = F.xxhash64(*key_cols)
        keyed_index = index.withColumn("_key", join_key).drop(*key_cols)
        joined = fragments.withColumn("_key", join_key).join(keyed_index, "_key")
        is_first_occurrence = "_at + 1 = instr(_haystack, _fragment)"
        return joined.filter(is_first_occurrence).drop(
            *key_cols, "_key", "_haystack", "_at"
        )


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a regex that matches any of the sorted words, testing each common prefix only once."""
    if not words or not words[0]:
        return "" if words else "(?!)"
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _build_stack_sql(rows: Sequence[tuple]) -> str:
    """Build a SQL ``stack`` call that generates the given rows of expressions."""
    return (
        f"stack({len(rows)}, {', '.join(str(value) for row in rows for value in row)})"
    )


def _nested_literal(value: list, schema: ArrayType | str) -> Column:
    """Build a nested literal in a single JVM call; the optimiser constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _segment_column_names(max_distance: int) -> list[str]:
    return [f"_piece_{i}" for i in range(max_distance + 1)]


def _segment_match_conditions(
    label: Column, get_field: Callable[[str], Column], max_distance: int
) -> list[Column]:
    """Return one condition per token segment, true if it appears unchanged in ``label``."""
    predicates = [F.startswith, *[F.contains] * (max_distance - 1), F.endswith]
    return [
        predicate(label, get_field(segment))
        for predicate, segment in zip(predicates, _segment_column_names(max_distance))
    ]


def _is_fuzzy_match(
    label: Column, get_field: Callable[[str], Column], max_distance: int
) -> Column:
    within_distance = F.levenshtein(label, get_field("token"), max_distance) >= 0
    return (
        any_of(_segment_match_conditions(label, get_field, max_distance))
        & within_distance
    )


@cached_expression
def _row_is_fuzzy_match(max_distance: int) -> Column:
    length_filter = F.expr(f"_fuzzy AND abs(_label_length - _length) <= {max_distance}")
    return length_filter & _is_fuzzy_match(F.col("_label"), F.col, max_distance)
