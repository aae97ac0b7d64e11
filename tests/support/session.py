"""Per-test overrides of the Spark session configuration."""

from contextlib import contextmanager


@contextmanager
def settings(spark, **changes):
    """Temporarily override ``spark.sql`` options. Underscores in option names map to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in changes.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
