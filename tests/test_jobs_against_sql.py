"""Check that each job with a reference SQL query matches its rows, column names and types."""

import pytest

from mimicwatch.plans.registry import JOBS
from mimicwatch.plans.statements import has_statement, load_statement
from tests.support.tables import assert_same_rows

# No captured domain consistently uses one issuer, so only the edge-case data produces rows here.
JOBS_EMPTY_ON_CAPTURES = {"unexpected_issuers"}


def columns(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", list(filter(has_statement, JOBS)))
def test_job_matches_reference_sql(spark, captured, data, name):
    actual = JOBS[name](spark, data.path).toArrow()
    expected = data.query(load_statement(name))
    allow_empty = name in JOBS_EMPTY_ON_CAPTURES and data.path.startswith(str(captured))
    assert (
        len(expected) or allow_empty or not data.rows("cert_messages")
    ), "nothing to compare"
    assert columns(actual) == columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
