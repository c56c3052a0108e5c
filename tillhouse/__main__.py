"""Command-line entry point. Run ``python -m tillhouse`` or pass this file to ``spark-submit``."""

import argparse
from collections.abc import Sequence
from difflib import get_close_matches

from tillhouse.plans.index import Job, all_jobs
from tillhouse.retail.medallion import MedallionPipeline
from tillhouse.retail.workflow import AlreadyRunningError, exclusive_run
from tillhouse.session import build_session


def _get_job(name: str) -> Job:
    jobs = all_jobs()
    if name not in jobs:
        suggestions = ", ".join(get_close_matches(name, jobs, cutoff=0))
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; the nearest are {suggestions}"
        )
    return jobs[name]


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = options.job(build_session(options.master), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    with exclusive_run(spark, options.output, options.take_over):
        database = MedallionPipeline(
            spark,
            options.landing,
            options.output,
            options.database,
            options.full_refresh,
        ).refresh()
    database.read("country_sales").show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail data jobs on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", type=_get_job, help="one of the names that the list command prints"
    )
    run_parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring the bronze, silver and gold tables up to date"
    )
    refresh_parser.add_argument(
        "landing",
        help="folder with JSON Lines files under sales, stores, products and weather",
    )
    refresh_parser.add_argument(
        "output", help="folder for the tables and their checkpoints"
    )
    refresh_parser.add_argument(
        "--database", default="retail", help="database in which the tables are named"
    )
    refresh_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="start new tables from all landed files",
    )
    refresh_parser.add_argument(
        "--take-over",
        action="store_true",
        help="run although the last run, now dead, never ended",
    )
    refresh_parser.set_defaults(command=_refresh)

    options = parser.parse_args(argv)
    try:
        options.command(options)
    except AlreadyRunningError as error:
        parser.exit(1, f"{error}. If it was killed, run again with --take-over.\n")


if __name__ == "__main__":
    main()
