"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq
import pytest

from mimicwatch.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_one_row_per_document(spark, folder, texts, tmp_path):
    main(["license_scan", str(folder), str(tmp_path / "result")])
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == list(
        texts
    )
