"""Protected brands and the lookup lists used for prefiltering, allowlisting and scoring."""

from __future__ import annotations

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.hostnames import remove_separators
from mimicwatch.functions.similarity import letter_mask
from mimicwatch.operators.matching import INLINE_LIMIT, DomainList, TermList, TokenList
from mimicwatch.settings import Rules


def flatten_allowlist(brands: DataFrame) -> DataFrame:
    """Explode each brand's owned domains into ``brand_name``, ``legit_domain`` rows."""
    owned_domains = brands.select(
        "brand_name", F.explode("legit_domains").alias("legit_domain")
    )
    return owned_domains.filter("legit_domain != ''")


def extract_prefilter_tokens(brands: DataFrame) -> DataFrame:
    """Explode each brand's keywords into ``brand_name``, ``token`` rows, removing separators."""
    keywords = brands.select("brand_name", F.explode("keywords").alias("token"))
    return keywords.withColumn("token", remove_separators(F.col("token"))).filter(
        "token != ''"
    )


def count_terms(
    brands: DataFrame, allowlist: DataFrame, tokens: DataFrame, lure_words: DataFrame
) -> DataFrame:
    """Count the distinct brands per ``kind`` and ``term`` across the four watchlist tables."""
    term_dfs = [
        brands.selectExpr(
            "'scoring_token' AS kind", "brand_token AS term", "brand_name"
        ),
        allowlist.selectExpr("'legit_domain'", "legit_domain", "brand_name"),
        tokens.selectExpr("'prefilter_token'", "token", "brand_name"),
        lure_words.selectExpr("'lure_word'", "word", "NULL"),
    ]
    terms = reduce(DataFrame.union, term_dfs).filter("term != ''")
    return terms.groupBy("kind", "term").agg(
        F.count_distinct("brand_name").alias("brand_count")
    )


class Watchlist:
    """A table of protected brands and their matching rules.

    ``brands`` has the columns ``brand_name``, ``brand_token``, ``legit_domains`` and
    ``keywords``. Each list is loaded lazily and cached; create a new watchlist to pick up changes.
    """

    def __init__(
        self,
        brands: DataFrame,
        rules: Rules = Rules(),
        inline_limit: int = INLINE_LIMIT,
    ):
        self.brands = brands
        self.rules = rules
        self._inline_limit = inline_limit

    @cached_property
    def scoring_tokens(self) -> TokenList:
        """The canonical token of each brand, which domains are scored against."""
        tokens_df = self.brands.selectExpr("brand_name", "brand_token AS token")
        return TokenList(
            tokens_df, self.rules.max_edit_distance, inline_limit=self._inline_limit
        )

    @cached_property
    def token_shapes(self) -> TermList:
        """Each brand's ``token`` with its length (``token_size``) and letter bitmask (``token_mask``)."""
        tokens_df = self.brands.selectExpr("brand_name", "brand_token AS token")
        signature_cols = {
            "token_size": F.length("token"),
            "token_mask": letter_mask("token"),
        }
        return TermList(tokens_df.withColumns(signature_cols), self._inline_limit)

    @cached_property
    def keywords(self) -> TokenList:
        """The broader set of brand keywords, including aliases, that the prefilter matches."""
        return TokenList(
            extract_prefilter_tokens(self.brands).select("token"),
            self.rules.max_edit_distance,
            self.rules.min_fuzzy_keyword_length,
            self._inline_limit,
        )

    @cached_property
    def allowlist(self) -> DomainList:
        """The legitimate domains of all brands."""
        return DomainList(
            flatten_allowlist(self.brands).select("legit_domain"), self._inline_limit
        )

    @cached_property
    def scoring_digest(self) -> str:
        """A hash of the tokens, allowlist and rules that determine which alerts a domain raises."""
        parts = (self.scoring_tokens.digest(), self.allowlist.digest(), self.rules)
        return hashlib.sha256(repr(parts).encode()).hexdigest()
