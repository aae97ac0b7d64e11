"""CLI tests covering landing files through to the partner export. Domain names are synthetic."""

import json

import pyarrow.parquet as pq

from mimicwatch.cli import main
from mimicwatch.jobs.export import read_feed
from mimicwatch.plans.registry import JOBS
from mimicwatch.sources.landing import write_message_batches
from tests.support.tables import make_input_df, make_message


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_command_writes_job_result(spark, captured, tmp_path):
    main(
        [
            "run",
            "discover_logs",
            str(captured / "sf0.001"),
            "--result",
            str(tmp_path / "logs"),
        ]
    )
    assert pq.read_table(tmp_path / "logs")["size_rank"].to_pylist() == [1, 2, 3, 4]


def test_load_triage_rescore_and_publish(spark, warehouse, tmp_path, capsys):
    messages = [
        make_message("a", "paypal-login.test"),
        make_message("b", "zorvane-wallet.test"),
    ]
    write_message_batches(
        make_input_df(spark, "cert_messages", messages), warehouse.landing
    )
    main(["load", warehouse.root, "--once"])
    main(["triage", warehouse.root])
    stdout = capsys.readouterr().out
    assert "paypal-login.test" in stdout and "zorvane-wallet.test" not in stdout

    brands_path = tmp_path / "brands.json"
    brands_path.write_text(
        json.dumps([{"brand_name": "Zorvane", "brand_token": "zorvane"}])
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"lure_words": ["wallet"]}))
    main(
        [
            "rescore",
            warehouse.root,
            "--brands",
            str(brands_path),
            "--rules",
            str(rules_path),
        ]
    )
    main(["publish", warehouse.root, "--tlp", "GREEN"])
    exported_df = read_feed(spark, warehouse.partner_export).select("domain", "tlp")
    assert exported_df.collect() == [("zorvane-wallet.test", "GREEN")]
