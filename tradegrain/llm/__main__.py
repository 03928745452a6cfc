"""Run a corpus job on a data directory: `python -m tradegrain.llm JOB --data FOLDER --out FOLDER`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tradegrain.llm import queries
from tradegrain.session import build_session
from tradegrain.sources.scratch import scratch_scope

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.secret_candidates,
    queries.source_mix,
    queries.shard_manifest,
    queries.token_counts,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tradegrain.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            required=True,
            help="folder of tables as <name>.parquet",
        )
        subparser.add_argument(
            "--out", metavar="FOLDER", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
