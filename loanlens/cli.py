"""Command-line interface for listing jobs, running a job, and generating sample data."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from loanlens.catalog import Job, discover_jobs
from loanlens.session import build_session
from loanlens.sources.synthetic import write_sample_delivery
from loanlens.storage import write_table


def _build_parser(catalog: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlens", description="Credit-risk and collections analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument(
        "job", choices=catalog, metavar="JOB", help="one of the names that 'list' shows"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out",
        help="folder for the job's outputs; a plain report is stored there under its name",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to print (default: %(default)s)",
    )

    sample_parser = subparsers.add_parser(
        "sample", help="fill a new data folder with made-up CSV files"
    )
    sample_parser.add_argument("--data", required=True, help="folder to fill")
    sample_parser.add_argument(
        "--loans", type=int, default=5000, help="number of loans (default: %(default)s)"
    )
    sample_parser.add_argument(
        "--seed", type=int, default=42, help="the same seed gives the same loans"
    )
    return parser


def _run_job(job: Job, data_dir: str, out_dir: str | None, num_rows: int) -> None:
    spark = build_session()
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data_dir, out_dir)
    elif out_dir:
        result_df = write_table(job(spark, data_dir), f"{out_dir}/{job.__name__}")
    else:
        result_df = job(spark, data_dir)
    result_df.show(num_rows, truncate=40)


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI. ``argv`` defaults to the process arguments and ``catalog`` to the loan analytics jobs."""
    catalog = catalog or discover_jobs()
    args = _build_parser(catalog).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in catalog.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "sample":
        write_sample_delivery(build_session(), args.data, args.loans, args.seed)
    else:
        _run_job(catalog[args.job], args.data, args.out, args.show)
