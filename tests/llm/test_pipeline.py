"""Tests for the documents-to-tokens pipeline. The texts and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mimicwatch.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)

CLEAN = generate_prose(1, 200)
COPIED = generate_prose(2, 200)
ITEM = generate_prose(3, 30)
PII_TEMPLATE = generate_prose(4, 48) + " Ask {} now."
ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, None),
    (3, "Too short."),
    # Quality filtering runs first, so this spam row must not displace its clean near duplicates.
    (4, COPIED + "\n" + "buy cheap pills right now " * 12),
    (5, COPIED),
    (6, COPIED + " Extra."),
    (7, f"{generate_prose(5, 60)}\n{ITEM}"),
    (8, PII_TEMPLATE.format("someone@mail.example")),
    (None, generate_prose(6, 30_000)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    table_dfs = {
        "documents": make_documents_df(spark, ROWS).withColumns(metadata_columns),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in table_dfs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_in_order(spark, tables):
    decoded_text = bpe.decode("ids", queries.read_vocabulary()).cast("string")
    rows = corpus_pipeline.run(spark, tables).select("doc_id", decoded_text).collect()
    assert len(rows) == 4
    assert dict(rows) == {
        1: CLEAN,
        5: COPIED,
        8: PII_TEMPLATE.format("<EMAIL>"),
        None: ROWS[-1][1],
    }


def test_redaction_preserves_schema_and_updates_character_count(spark, tables):
    docs_df = queries.read_table(spark, tables, "documents")
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs_df, tables)
    assert redacted_df.dtypes == docs_df.dtypes
    (changed_row,) = redacted_df.exceptAll(docs_df).collect()
    assert (changed_row.doc_id, changed_row.n_chars) == (8, len(changed_row.text))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_cases(spark, tables, odd, name, stage):
    expected = {
        "quality_rules": [
            row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 10
        ],
        "near_duplicates": set(EDGE_CASE_ROWS) - {(None, generate_prose(3, 60))},
        "decontamination": [
            row for row in EDGE_CASE_ROWS if row[1] != generate_prose(3, 60)
        ],
        "personal_data": EDGE_CASE_ROWS,
    }
    result_df = stage(spark, odd, tables)
    assert result_df.dtypes == odd.dtypes
    assert to_sorted_tuples(row[:2] for row in result_df.collect()) == to_sorted_tuples(
        expected[name]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, tables, empty, name, stage):
    result_df = stage(spark, empty, tables)
    assert result_df.collect() == []
    assert result_df.dtypes == empty.dtypes or name == "tokenization"
