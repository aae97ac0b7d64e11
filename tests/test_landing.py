"""Tests for reading and writing landing files and saved CT log responses."""

import gzip
import json

from mimicwatch.operators import logs
from mimicwatch.sources import landing, replies
from tests.support import certificates as der
from tests.support.tables import START, START_SECOND, make_input_df, make_message


def list_visible_files(directory):
    return [path for path in directory.rglob("[!.]*") if path.is_file()]


def test_message_is_written_as_one_compact_json_line(spark, tmp_path):
    landing.write_message_batches(
        make_input_df(spark, "cert_messages", [make_message("ab", "é.test", None)]),
        str(tmp_path),
    )
    (file,) = list_visible_files(tmp_path)
    text = gzip.decompress(file.read_bytes()).decode()
    assert ": " not in text and ", " not in text
    assert json.loads(text) == {
        "message_type": "certificate_update",
        "data": {
            "leaf_cert": {
                "all_domains": ["é.test", None],
                "sha256": "ab",
                "issuer": {"O": "Test CA"},
                "not_before": START_SECOND,
                "not_after": START_SECOND + 86_400,
            },
            "seen": START_SECOND,
            "source": {"name": "log one"},
        },
    }


def test_batch_files_are_never_empty_oversized_or_overwritten(spark, tmp_path):
    messages_df = make_input_df(
        spark, "cert_messages", [make_message("same", "a.test")] * 450
    ).repartition(8, "sha256")
    landing.write_message_batches(messages_df.limit(0), str(tmp_path))
    assert list_visible_files(tmp_path) == []
    for _ in range(2):
        landing.write_message_batches(messages_df, str(tmp_path))
    line_counts = [
        gzip.decompress(file.read_bytes()).count(b"\n")
        for file in list_visible_files(tmp_path)
    ]
    assert sorted(line_counts) == [50, 50, 200, 200, 200, 200]


def test_restore_files_preserves_names_and_line_order(spark, tmp_path):
    file_name = "a b+100%.jsonl.gz"
    lines = [
        (file_name, 10, "é", START),
        (file_name, 1, "", START),
        (file_name, 2, "x", START),
        ("c.jsonl.gz", 1, "y", START),
    ]
    landing.restore_files(make_input_df(spark, "landing_lines", lines), str(tmp_path))
    contents = {
        file.name: gzip.decompress(file.read_bytes()).decode()
        for file in list_visible_files(tmp_path)
    }
    assert contents == {file_name: "\nx\né", "c.jsonl.gz": "y"}
    actual = landing.read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.file_name, row.line) for row in actual) == sorted(
        (line[0], line[2]) for line in lines
    )


def test_contiguous_entries_are_independent_of_page_size(spark, tmp_path):
    indexes = {"gapped/": [3, 4, 5, 6, 6, 8], "late/": [5], "whole/": range(20)}
    entries_df = make_input_df(
        spark,
        "log_entries",
        [der.make_log_entry(url, i, b"x") for url in indexes for i in indexes[url]],
    )
    ranges_df = spark.createDataFrame(
        [(url, 4, 10) for url in indexes],
        "log_url string, start_index bigint, end_index bigint",
    )
    expected = [("gapped/", i) for i in (4, 5, 6)] + [
        ("whole/", i) for i in range(4, 10)
    ]
    for page_size in (1, 3, 100):
        replies.save_replies(entries_df, str(tmp_path / str(page_size)), page_size)
        fetched_df = replies.read_replies(ranges_df, str(tmp_path / str(page_size)))
        actual = logs.get_contiguous_entries(
            fetched_df, logs.with_next_index(ranges_df, fetched_df)
        ).collect()
        assert sorted((row.log_url, row.entry_index) for row in actual) == expected


def test_read_replies_prunes_blocks_outside_requested_ranges(spark, tmp_path):
    block_size = replies.ENTRIES_PER_BLOCK
    indexes = [
        ("a/", 0),
        ("a/", 2 * block_size - 1),
        ("a/", 2 * block_size),
        ("b/", 2 * block_size),
    ]
    entries_df = make_input_df(
        spark, "log_entries", [der.make_log_entry(url, i, b"x") for url, i in indexes]
    )
    replies.save_replies(entries_df, str(tmp_path))
    # Corrupt the first block and the other log so that reading either would fail.
    for file in tmp_path.rglob("*.gz"):
        response = json.loads(gzip.decompress(file.read_bytes()))
        if (response["log_url"], response["start"]) not in indexes[1:3]:
            file.write_bytes(b"unreadable")
    ranges_df = spark.sql(
        f"SELECT 'a/' log_url, {2 * block_size - 1}L start_index, {2 * block_size + 1}L end_index"
    )
    actual = replies.read_replies(ranges_df, str(tmp_path)).collect()
    assert sorted((row.log_url, row.entry_index) for row in actual) == indexes[1:3]
