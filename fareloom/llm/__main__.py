"""Run a corpus query on a folder of tables and store its result."""

import argparse
from collections.abc import Sequence

from fareloom.llm import queries
from fareloom.session import build_session

JOBS = (
    queries.extract_main_text,
    queries.archive_pages,
    queries.identify_languages,
    queries.check_quality_rules,
    queries.classify_quality,
    queries.score_fluency,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.pseudonymize_documents,
    queries.pack_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fareloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
