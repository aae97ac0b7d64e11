"""The landing zone: gzipped JSON Lines files that collectors upload and the warehouse loads."""

from __future__ import annotations

import gzip
import itertools
import logging
import re
import uuid
from collections.abc import Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.functions.times import as_utc
from mimicwatch.operators.messages import (
    MESSAGE_SCHEMA,
    flatten_messages,
    nest_messages,
)
from mimicwatch.sources.files import Location, generate_unique_name

MESSAGES_PER_FILE = 200
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Spark treats files with these prefixes as hidden or incomplete and skips them.
_HIDDEN_PREFIXES = ("_", ".")
# Marks an escaped file name. The percent-encoded original name follows the prefix.
_ESCAPE_PREFIX = "escaped~"

logger = logging.getLogger(__name__)


def write_message_batches(
    messages: DataFrame,
    landing_dir: str,
    batch_name: str | None = None,
    messages_per_file: int = MESSAGES_PER_FILE,
) -> None:
    """Write flattened messages to uniquely named files under ``landing_dir/batch=<batch_name>``.

    Unlike an unpartitioned write, a partitioned write never produces empty files.
    """
    df = nest_messages(messages).withColumn(
        "batch", F.lit(batch_name or generate_unique_name())
    )
    writer = df.write.partitionBy("batch").option(
        "maxRecordsPerFile", messages_per_file
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.json(landing_dir, mode="append", compression="gzip")


def read_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the output of ``write_message_batches`` as flattened messages with ``file_name``."""
    nested = spark.read.json(
        landing_dir, MESSAGE_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    return flatten_messages(nested.withColumn("file_name", _original_file_name()))


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read every ``line``, valid or not, with its ``file_name`` and ``landed_at``."""
    _report_hidden_files(spark, landing_dir)
    return _select_lines_with_metadata(spark.read.text(landing_dir, **_LINE_OPTIONS))


def stream_lines(spark: SparkSession, landing_dir: str, **options) -> DataFrame:
    """Streaming version of ``read_lines``. ``options`` are passed to Spark's file source."""
    Location(spark, landing_dir).make_folder()
    _report_hidden_files(spark, landing_dir)
    return _select_lines_with_metadata(
        spark.readStream.options(**options).text(landing_dir, **_LINE_OPTIONS)
    )


def escape_file_name(name: str) -> str:
    """Escape a name if Spark needs it to load the file. ``file_name`` still reads as ``name``."""
    if name.startswith((*_HIDDEN_PREFIXES, _ESCAPE_PREFIX)) or ":" in name:
        return _ESCAPE_PREFIX + quote(name, safe="")
    return name


def list_hidden_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the top-level gzip files that Spark skips unless renamed with ``escape_file_name``."""
    hidden_uris = (
        file.uri for file in Location(spark, landing_dir).files(*_HIDDEN_PREFIXES)
    )
    return [uri for uri in hidden_uris if uri.endswith(".gz")]


def restore_files(lines: DataFrame, landing_dir: str) -> None:
    """Rebuild captured landing files from a table of lines, naming them with ``escape_file_name``.

    Spark's writers generate their own file names, so each task writes its sorted rows directly.
    Files are written to a temporary path and renamed when complete, so task retries are safe.
    """
    target = Location(lines.sparkSession, landing_dir)
    target.make_folder()
    uri = target.physical_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _arrow_file_system(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in itertools.groupby(rows, key=itemgetter(0)):
            if "/" in name:
                raise ValueError(f"not a plain file name: {name!r}")
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as sink:
                with gzip.open(
                    sink, "wt", compresslevel=1, encoding="utf-8", newline=""
                ) as writer:
                    for index, (_, line) in enumerate(file_rows):
                        writer.write(f"\n{line}" if index else line)
            filesystem.move(temp_path, f"{root}/{escape_file_name(name)}")
        return iter(())

    sorted_df = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    write_df = sorted_df.select("file_name", "line").mapInArrow(
        write_partition, "file_name string"
    )
    write_df.write.format("noop").mode("append").save()


def _arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _original_file_name() -> Column:
    # Spark percent-encodes the name but leaves "+" as is, which url_decode would read as a space.
    stored_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    unescaped_name = F.try_url_decode(
        F.substr(stored_name, F.lit(len(_ESCAPE_PREFIX) + 1))
    )
    return F.coalesce(
        F.when(stored_name.startswith(_ESCAPE_PREFIX), unescaped_name), stored_name
    )


def _report_hidden_files(spark: SparkSession, landing_dir: str) -> None:
    for uri in list_hidden_files(spark, landing_dir):
        logger.warning(
            "%s is not loaded until its name is prefixed with %r", uri, _ESCAPE_PREFIX
        )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _original_file_name().alias("file_name"),
        as_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("line"),
    )
