"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

Each benchmark item is split into sliding windows of a few words, and each window is a set of
shingles with their offsets. A document span that contains enough of that set must contain at least
one of its rarest few shingles, called the prefix. The steps are:

1. Count the benchmark's shingles in the corpus and select each window's prefix.
2. Join document shingles to the prefixes only. Each match determines the window's start position.
3. Drop candidates where the document is too short or the window would be out of bounds.
4. Verify the remaining candidates against the actual words, over a span as long as the window.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.identity import DOC_KEY_COLUMNS, select_with_doc_key
from mimicwatch.sources.scratch import ScratchSpace, materialize

# All non-alphanumeric ASCII characters. Java's regex engine uses a lookup table for individually
# listed characters but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Maximum number of rows in a broadcast Bloom filter, at 64 bits per row. Must be a power of two.
BLOOM_FILTER_MAX_ROWS = 1 << 20
# Overhead per window word in the broadcast tables, excluding the word's own bytes.
_BYTES_PER_WORD = 80


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window has ``window_words`` words, or is the whole item if that is shorter. It matches where
    at least ``percent`` of its shingles appear at their offsets; 100 requires an exact match.
    Broadcast joins are used if the windows fit in ``broadcast_bytes``, and shuffle joins otherwise.
    Both strategies give the same result.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100
    broadcast_bytes: int = 64 << 20

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "need windows and shingles of a word or more, and 0 < percent <= 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and any non-ASCII characters, with A to Z lowercased. ``hit_words`` holds the zero-based word
    positions covered by any matching window, and ``item_ids`` the distinct items those windows
    belong to. Both arrays are sorted in ascending order.

    Null and empty texts have no words, in either input. An item with a null id still matches but is
    omitted from ``item_ids``. Duplicate items count once, and an empty benchmark matches nothing.
    """
    results, window_items = _find_occurrences(docs, benchmark, config)
    results = materialize(results)
    occurrences = results.filter("window IS NOT NULL")
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hit_words = occurrences.select(
        *DOC_KEY_COLUMNS, F.explode(covered_positions).alias("word")
    ).groupBy(*DOC_KEY_COLUMNS)
    hit_words = hit_words.agg(F.sort_array(F.collect_set("word")).alias("hit_words"))
    items_by_doc = (
        occurrences.select(*DOC_KEY_COLUMNS, "window")
        .distinct()
        .join(window_items, "window")
        .groupBy(*DOC_KEY_COLUMNS)
    )
    hits = hit_words.join(
        items_by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        DOC_KEY_COLUMNS,
    )

    word_counts = results.filter("window IS NULL").select(
        "doc_id", *DOC_KEY_COLUMNS, F.col("n_words").cast("long")
    )
    hit_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return word_counts.join(hits, DOC_KEY_COLUMNS, "left").select(
        "doc_id", "n_words", *hit_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by ``find_contamination``, preserving all columns and duplicate rows."""
    occurrences = _find_occurrences(docs, benchmark, config)[0].filter(
        "window IS NOT NULL"
    )
    contaminated_keys = materialize(occurrences.select(*DOC_KEY_COLUMNS)).distinct()
    keyed_rows = select_with_doc_key(docs, F.struct("*").alias("row"))
    return keyed_rows.join(
        materialize(contaminated_keys), DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _tokenize(text: str) -> Column:
    # ``lower`` is much cheaper than ``translate``, but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return _split_words(F.when(is_ascii, F.lower(text)).otherwise(translated))


def _hash_shingle(words: str, start: Column, width: int) -> Column:
    """Hash up to ``width`` words from ``start``, ignoring positions past the end of the array."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(width)))


def _build_item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return a row per ``item_id`` and window, with its words (``wording``) and hash (``window``)."""
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    exploded = items.select("*", F.explode(starts).alias("start"))
    windows = exploded.select(
        "item_id", F.slice("words", F.col("start"), size).alias("wording")
    )
    return windows.withColumn("window", F.unhex(F.md5(F.array_join("wording", " "))))


def _build_window_shingles(windows: DataFrame, width: int) -> DataFrame:
    """Explode windows into shingles. A window shorter than ``width`` yields one shorter shingle."""
    with_length = windows.withColumn("length", F.size("wording"))
    offsets = F.sequence(F.lit(0), F.greatest(F.col("length") - width, F.lit(0)))
    return with_length.select("*", F.explode(offsets).alias("offset")).select(
        "window",
        "length",
        "offset",
        _hash_shingle("wording", F.col("offset"), width).alias("shingle"),
    )


def _build_document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one ``shingle`` per ``position`` and width, keeping their ``words``.

    Each document also gets a sentinel row at position ``n_words``, where no window can match.
    """
    tokenized = texts.select(
        "doc_id", *DOC_KEY_COLUMNS, _tokenize("text").alias("words")
    )
    n_words = F.size("words")
    # ``explode_outer`` stops the optimiser from inferring a filter that re-tokenizes every text.
    exploded = tokenized.select(
        "*", F.explode_outer(F.sequence(F.lit(0), n_words)).alias("position")
    )
    shingles = [_hash_shingle("words", F.col("position"), width) for width in widths]
    shingle_array = F.when(F.col("position") < n_words, F.array(*shingles))
    shingle = shingles[0] if len(shingles) == 1 else F.explode_outer(shingle_array)
    return exploded.select("*", n_words.alias("n_words"), shingle.alias("shingle"))


def _apply_bloom_filter(df: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``target_shingles``, plus a few false positives.

    The Bloom filter has at most ``BLOOM_FILTER_MAX_ROWS`` rows, so it can always be broadcast and
    ``df`` is never shuffled.
    """
    cell = F.expr(f"shiftright(shingle, 18) & {BLOOM_FILTER_MAX_ROWS - 1} AS cell")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {bit}) & 63))" for bit in (0, 6, 12)
    )
    bloom_filter = target_shingles.groupBy(cell).agg(F.expr(f"bit_or({mask}) AS bits"))
    joined = df.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return joined.filter(f"({mask}) & ~bits = 0").select(df.columns)


def _min_required_shingles(num_shingles: Column, percent: int) -> Column:
    return F.ceil(num_shingles * percent / 100).cast("int")


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, percent: int
) -> DataFrame:
    """Select each window's rarest shingles, one more than the number a match may be missing."""
    with_counts = shingles.join(frequencies, "shingle", "left").fillna({"count": 0})
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle", "offset")))
    windows = with_counts.groupBy("window", "length").agg(by_frequency.alias("ordered"))
    prefix_length = (
        F.size("ordered") - _min_required_shingles(F.size("ordered"), percent) + 1
    )
    return windows.select(
        "window", "length", F.inline(F.slice("ordered", 1, prefix_length))
    ).drop("count")


def _generate_candidates(
    doc_shingles: DataFrame, prefixes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join shingles to prefixes whose ``window`` fits in the document, and add its ``start``."""
    start = F.expr("position - offset")
    in_bounds = F.expr("length <= n_words") & start.between(
        0, F.expr("n_words - length")
    )
    prefixes = prefixes.withColumnRenamed("shingle", "prefix")
    matches = doc_shingles.join(prefixes, F.expr("shingle = prefix") & in_bounds, how)
    return matches.withColumn("start", start)


def _with_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each document's ``words`` to its candidates, tokenizing its text only once."""
    candidate = F.struct("window", "start", "length")
    candidates_by_doc = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(candidate).alias("all")
    )
    tokenized = candidates_by_doc.join(texts, DOC_KEY_COLUMNS).withColumn(
        "words", _tokenize("text")
    )
    # Codegen evaluates a column at first use, so reference ``words`` before the ``inline`` loop.
    return tokenized.select(
        *DOC_KEY_COLUMNS, "words", F.inline(F.when(F.size("words") > 0, F.col("all")))
    )


def _is_contained(config: MatchConfig) -> Column:
    """Check whether enough shingles of ``wording`` appear at the same offsets in ``stretch``."""
    width = F.least("length", F.lit(config.shingle_words))
    offsets = F.sequence(F.lit(1), F.col("length") - width + 1)

    def matches_at(offset: Column) -> Column:
        return F.slice("stretch", offset, width) == F.slice("wording", offset, width)

    return F.size(F.filter(offsets, matches_at)) >= _min_required_shingles(
        F.size(offsets), config.percent
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, config: MatchConfig, how: str = "inner"
) -> DataFrame:
    """Keep candidates that match their window. A left join also keeps rows with a null window."""
    spans = candidates.withColumn("stretch", F.expr("slice(words, start + 1, length)"))
    joined = spans.drop("words").join(windows, "window", how)
    return joined.filter(F.isnull("window") | _is_contained(config))


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the window occurrences and the mapping from windows to benchmark items.

    Each occurrence has a document key, ``window``, ``start`` and ``length``. Each row of ``docs``
    also yields one row with a null window, which carries its ``doc_id`` and ``n_words``.
    """
    scratch = ScratchSpace(docs.sparkSession, "decontamination")
    item_windows = scratch.keep(_build_item_windows(benchmark, config.window_words))
    estimated_bytes, widths = item_windows.selectExpr(
        f"sum(octet_length(array_join(wording, '')) + {_BYTES_PER_WORD} * size(wording))",
        f"collect_set(least(size(wording), {config.shingle_words}))",
    ).first()
    windows = item_windows.select("window", "wording").distinct()
    window_shingles = scratch.keep(
        _build_window_shingles(windows, config.shingle_words)
    )

    texts = select_with_doc_key(docs)
    doc_shingles = _build_document_shingles(
        texts, sorted(widths) or [config.shingle_words]
    )
    frequencies = (
        _apply_bloom_filter(doc_shingles, window_shingles).groupBy("shingle").count()
    )
    prefixes = scratch.keep(
        _select_prefix_shingles(window_shingles, frequencies, config.percent)
    )

    if (estimated_bytes or 0) <= config.broadcast_bytes:
        # Left joins preserve each document's sentinel row, so counting words needs no extra pass.
        matches = _generate_candidates(doc_shingles, F.broadcast(prefixes), "left")
        candidates = matches.filter("window IS NOT NULL OR position = n_words")
        results = _verify_candidates(candidates, F.broadcast(windows), config, "left")
    else:
        # Drop ``words`` before the shuffle, which would otherwise copy it for every shingle.
        probes = _apply_bloom_filter(doc_shingles.drop("words"), prefixes)
        candidates = _with_words(_generate_candidates(probes, prefixes), texts)
        word_counts = texts.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            F.size(_split_words(F.col("text"))).alias("n_words"),
        )
        verified = _verify_candidates(candidates, windows, config)
        results = verified.unionByName(word_counts, allowMissingColumns=True)
    results = results.select(
        "doc_id", *DOC_KEY_COLUMNS, "n_words", "window", "start", "length"
    )
    return results, item_windows.select("window", "item_id").distinct()
