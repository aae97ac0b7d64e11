"""Read public Certificate Transparency logs over their HTTP API (RFC 6962) on the executors."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mimicwatch.functions.times import utc_now

# The list of logs that the Chrome browser trusts.
LOG_LIST_URL = "https://www.gstatic.com/ct/log_list/v3/log_list.json"

_HEADERS = {"User-Agent": "mimicwatch"}
_HEAD_SCHEMA = pa.schema(
    {"log_url": pa.string(), "reachable": pa.bool_(), "tree_size": pa.int64()}
)
_ENTRY_SCHEMA = pa.schema(
    {
        "log_url": pa.string(),
        "entry_index": pa.int64(),
        "log_name": pa.string(),
        "leaf_input": pa.string(),
        "extra_data": pa.string(),
    }
)

logger = logging.getLogger(__name__)


class ConnectionPool:
    """Fetches URLs, reusing one connection per host. Each Spark task opens its own connections."""

    def __init__(self):
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def __reduce__(self):
        return ConnectionPool, ()

    def __call__(self, url: str, timeout: float, max_redirects: int = 5) -> bytes:
        """Return the response body. URLs come from downloaded data, so only HTTP(S) is allowed."""
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in ("https", "http"):
            raise ValueError(f"not a web address: {url}")
        if (scheme, host) not in self._open:
            connection_cls = HTTPSConnection if scheme == "https" else HTTPConnection
            self._open[scheme, host] = connection_cls(host, timeout=timeout)
        connection = self._open[scheme, host]
        target = urlunsplit(("", "", path or "/", query, ""))
        try:
            connection.request("GET", target, headers=_HEADERS)
            response = connection.getresponse()
            body = response.read()
        except (OSError, HTTPException):
            # A closed connection reconnects automatically on the next request.
            connection.close()
            raise
        if (
            max_redirects
            and response.status // 100 == 3
            and (location := response.getheader("Location"))
        ):
            return self(urljoin(url, location), timeout, max_redirects - 1)
        if response.status != 200:
            raise HTTPException(f"status {response.status}")
        return body


@dataclass(frozen=True)
class LiveLogClient:
    """A log client that retries with exponential backoff and omits entries it cannot fetch.

    Results are non-deterministic, so materialize a DataFrame before using it more than once.
    """

    list_url: str = LOG_LIST_URL
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 1.0
    entries_per_slice: int = 1024
    get: Callable[[str, float], bytes] = field(default_factory=ConnectionPool)

    def log_list(self, spark: SparkSession) -> DataFrame:
        """Fetch the current log list as a single row with ``fetched_at`` and ``body``."""
        document = self._ask(self.list_url)
        if document is None:
            raise ConnectionError(f"the list of logs is unavailable: {self.list_url}")
        body = F.lit(json.dumps(document))
        return (
            spark.range(1, numPartitions=1)
            .select(utc_now(), body)
            .toDF("fetched_at", "body")
        )

    def heads(self, logs: DataFrame) -> DataFrame:
        """Poll the tree head of each ``log_url``, returning ``reachable`` and ``tree_size``."""
        return _map_requests(logs.select("log_url"), self._poll, _HEAD_SCHEMA)

    def entries(self, ranges: DataFrame) -> DataFrame:
        """Fetch the entries in the given index ranges, split into slices read in parallel."""
        slice_size = self.entries_per_slice
        slices = ranges.where("start_index < end_index").selectExpr(
            "log_url",
            "log_name",
            f"explode(sequence(start_index, end_index - 1, {slice_size})) AS start",
            "end_index",
        )
        return _map_requests(slices, self._read_slice, _ENTRY_SCHEMA)

    def _poll(self, log_url: str) -> Iterator[tuple]:
        response = self._ask(f"{log_url}ct/v1/get-sth")
        yield log_url, response is not None, _get_typed_field(
            response, "tree_size", int
        )

    def _read_slice(
        self, log_url: str, log_name: str, start: int, end_index: int
    ) -> Iterator[tuple]:
        pending = range(start, min(start + self.entries_per_slice, end_index))
        while pending:
            response = self._ask(
                f"{log_url}ct/v1/get-entries?start={pending[0]}&end={pending[-1]}"
            )
            entries = _get_typed_field(response, "entries", list)
            if not entries:
                return
            for index, entry in zip(pending, entries):
                payload = _get_typed_field(entry, "leaf_input", str), _get_typed_field(
                    entry, "extra_data", str
                )
                yield log_url, index, log_name, *payload
            pending = pending[len(entries) :]

    def _ask(self, url: str) -> object:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                return json.loads(self.get(url, self.timeout_seconds))
            except (OSError, HTTPException, ValueError) as error:
                logger.info("attempt %d at %s failed: %s", attempt + 1, url, error)
        logger.warning("no answer from %s", url)
        return None


def _get_typed_field(payload: object, name: str, expected_type: type):
    value = payload.get(name) if isinstance(payload, dict) else None
    return value if type(value) is expected_type else None


def _map_requests(
    requests: DataFrame, fetch_fn: Callable, schema: pa.Schema
) -> DataFrame:
    """Call ``fetch_fn`` with each request's columns as keyword arguments, across all cores."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                rows = pa.array(list(fetch_fn(**request)), pa.struct(schema))
                yield pa.RecordBatch.from_struct_array(rows)

    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(num_partitions).mapInArrow(
        fetch_partition, from_arrow_schema(schema)
    )
