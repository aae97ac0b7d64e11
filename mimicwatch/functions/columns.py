"""General-purpose column helpers."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SEPARATE_SEARCHES = 20


def cached_expression(build: Callable) -> Callable:
    """Memoize a function that builds columns, keyed by its arguments and the active JVM gateway.

    Every step of an expression is a Py4J call, and a large expression takes longer to build than
    a small micro-batch takes to run.
    """
    cached_build = cache(lambda gateway, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext._gateway, *args))


def once(value: Column) -> Column:
    """Evaluate ``value`` only once per row, regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it, which repeats
    expensive work such as parsing or a Python UDF call. A generator blocks this inlining.
    Like any generator, the result must be a top-level column of a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def evaluate_fields_once(struct: Column) -> Column:
    """Like ``once``, but expand a struct into one column per field."""
    return F.inline(F.array(struct))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def build_any_word_pattern(words: Iterable[str]) -> str:
    """Build a regular expression that matches any of the words literally, longest first."""
    return (
        "|".join(re.escape(word) for word in sorted(words, key=len, reverse=True))
        or "(?!)"
    )


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """Return whether the text contains any of the words."""
    # Separate substring searches are several times faster than a regex, until the generated
    # method grows too large for the JVM to compile.
    if len(words) > _MAX_SEPARATE_SEARCHES:
        return text.rlike(build_any_word_pattern(words))
    return any_of(text.contains(word) for word in words)


def char_ngrams(text: Column, size: Column | int) -> Column:
    """Return all substrings of ``size`` characters, in order; empty if the text is shorter."""
    size = F.lit(size)
    ngram_count = F.length(text) - size + 1
    ngrams = F.transform(
        F.sequence(F.lit(1), ngram_count), lambda start: F.substring(text, start, size)
    )
    return F.when(ngram_count > 0, ngrams).otherwise(F.array())


def set_digest(*cols: str) -> Column:
    """Aggregate already distinct rows of ``cols`` into an order-independent digest.

    The digest is built from sums of hashes, so a set of any size is partially aggregated on the
    map side and never collected.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *cols).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return F.md5(F.concat_ws(":", *hash_sums))
