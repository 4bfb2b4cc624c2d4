"""Command-line interface for running a corpus operator on a corpus folder and writing the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starload.llm import queries
from starload.session import session_builder

JOBS = (
    queries.suffix_array_dedup,
    queries.jaccard_join,
    queries.embedding_dedup,
    queries.benchmark_decontamination,
    queries.quality_scores,
    queries.language_id,
    queries.personal_data,
    queries.license_scan,
    queries.token_counts,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starload.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("--data", required=True, help="the corpus folder")
        job_parser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"starload {args.name}").getOrCreate()
    )
    args.job(spark, args.data).write.parquet(args.output)
