"""Helpers for building test input tables and comparing results."""

import math
from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from mimicwatch.operators.domains import normalize_domains
from mimicwatch.operators.messages import typed_fields
from mimicwatch.plans.statements import load_statement
from mimicwatch.sources.inputs import SCHEMAS

EPOCH = datetime(1970, 1, 1)
START = datetime(2025, 3, 3)
START_SECOND = int((START - EPOCH).total_seconds())

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class DataSet:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def query(self, sql: str) -> pa.Table:
        return self._database.sql(sql).to_arrow_table()

    @cache
    def rows(self, name: str) -> list[dict]:
        """Return the rows of the named input table or SQL statement."""
        return self.query(
            f"FROM {name}" if name in SCHEMAS else load_statement(name)
        ).to_pylist()


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an input table from tuples or dicts. Columns omitted from a dict are null."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables) -> DataSet:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return DataSet(data_dir)


def make_message(sha256, *domains, second=0, **fields) -> dict:
    """Build a flat synthetic message, seen and received ``second`` seconds after ``START``."""
    return {
        "sha256": sha256,
        "all_domains": list(domains),
        "issuer": "Test CA",
        "not_before": START_SECOND,
        "not_after": START_SECOND + 86_400,
        "seen": float(START_SECOND + second),
        "log_name": "log one",
        "received_at": START + timedelta(seconds=second),
        **fields,
    }


def sightings(spark, *messages: dict) -> DataFrame:
    return normalize_domains(
        typed_fields(make_input_df(spark, "cert_messages", messages))
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_columns(rows, *columns) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert row equality, ignoring order, counting duplicates and allowing ~1e-12 float error."""
    actual, expected = (
        sorted(
            map(
                _split_exact_and_floats,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(surplus, missing)"
    for (exact, actual_floats), (_, expected_floats) in zip(actual, expected):
        for actual_value, expected_value in zip(actual_floats, expected_floats):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-13, abs_tol=1e-12
            ), exact


def _split_exact_and_floats(row: dict) -> tuple[str, list[float]]:
    floats = {
        k: v
        for k, v in sorted(row.items())
        if isinstance(v, float) and math.isfinite(v)
    }
    exact = [(k, float if k in floats else v) for k, v in sorted(row.items())]
    return repr(exact), list(floats.values())
