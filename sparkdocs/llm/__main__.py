"""Run a report job from the command line: ``python -m sparkdocs.llm JOB --input DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from sparkdocs.llm import jobs
from sparkdocs.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.repeated_phrases,
    jobs.repeated_bytes,
    jobs.benchmark_leaks,
    jobs.secret_spans,
    jobs.anonymised_documents,
    jobs.language_model_scores,
    jobs.source_mix,
    jobs.importance_sample,
    jobs.document_fingerprints,
    jobs.fingerprint_matches,
    jobs.collocations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="sparkdocs.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(f"sparkdocs {args.job.__name__}"), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
