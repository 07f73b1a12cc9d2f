"""``python -m dialbook.llm``: run one operator over a folder of corpus tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from dialbook.llm import queries
from dialbook.session import session_builder

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.document_quality,
    queries.document_licenses,
    queries.toxicity_grades,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.document_shards,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "dialbook.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job, tables=[])
        command.add_argument("--input", required=True, help="folder of corpus tables")
        command.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        if job is queries.page_texts:
            table_kwargs = {"dest": "tables", "nargs": 1, "metavar": "PARQUET"}
            command.add_argument(
                "--labelled", required=True, help="html and text", **table_kwargs
            )
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    args.job(spark, args.input, *map(spark.read.parquet, args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
