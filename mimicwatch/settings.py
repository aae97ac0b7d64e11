"""Tunable settings for lookalike detection and log polling."""

from __future__ import annotations

from dataclasses import dataclass

# Words that phishing domains combine with a brand name to appear legitimate.
LURE_WORDS = (
    "secure",
    "security",
    "securite",
    "login",
    "connexion",
    "verify",
    "verification",
    "compte",
    "account",
    "espace-client",
    "espaceclient",
    "support",
    "auth",
    "banque",
    "update",
    "confirm",
)

# Certificate Transparency log families that hold most publicly logged certificates.
HIGH_VOLUME_LOGS = ("argon", "xenon", "oak", "nimbus", "wyvern", "sphinx")

# Severity levels with high enough confidence to share externally.
SERIOUS_SEVERITIES = ("CRITICAL", "HIGH")


@dataclass(frozen=True)
class Rules:
    """Thresholds and weights for the prefilter and the threat score."""

    lure_words: tuple[str, ...] = LURE_WORDS
    max_edit_distance: int = 2
    min_similarity: int = 90
    # Fuzzy matching on shorter keywords produces too many false positives.
    min_fuzzy_keyword_length: int = 6

    brand_points: int = 50
    lure_points: int = 25
    typo_points: int = 60
    points_lost_per_edit: int = 15
    lookalike_points: int = 30
    similarity_points: int = 15

    alert_score: int = 60
    high_score: int = 70
    critical_score: int = 85
    max_score: int = 100

    @property
    def best_distant_score(self) -> int:
        """Maximum score for a domain that neither contains the brand nor is a typo of it."""
        lookalike_bonus = self.lookalike_points if self.max_edit_distance < 1 else 0
        return sum(
            max(0, p)
            for p in (self.lure_points, self.similarity_points, lookalike_bonus)
        )


@dataclass(frozen=True)
class Polling:
    """Log selection and fetch limits for the collector."""

    log_families: tuple[str, ...] = HIGH_VOLUME_LOGS
    max_logs: int = 4
    # Number of entries behind the tree head at which to start reading a log for the first time.
    backfill: int = 20_000
    entries_per_cycle: int = 5_000
