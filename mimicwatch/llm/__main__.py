"""Command-line entry point for corpus jobs: ``python -m mimicwatch.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from mimicwatch.llm import queries
from mimicwatch.session import build_session

JOBS = (
    queries.language_id,
    queries.quality_rules,
    queries.personal_data,
    queries.license_scan,
    queries.jaccard_join,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.decontamination,
    queries.hilbert_sharding,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mimicwatch.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        help_text = inspect.getdoc(job).replace("``", "'").replace("%", "%%")
        job_parser = subparsers.add_parser(job.__name__, help=help_text)
        job_parser.add_argument("data", help="folder with documents.parquet")
        job_parser.add_argument("result", help="new folder for one row per document")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
