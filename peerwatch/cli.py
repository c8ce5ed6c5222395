"""CLI entry point: `python -m peerwatch list`, `describe JOB` and `run JOB INPUT OUTPUT`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peerwatch.catalog import JOBS
from peerwatch.session import build_session
from peerwatch.sources.outputs import save_csv, save_parquet

WRITERS = {"parquet": save_parquet, "csv": save_csv}
# Options that only some jobs accept.
_JOB_OPTIONS = ("metrics_dir", "scores_dir", "sql_files", "csv_files")


def run_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    file_format: str = "parquet",
    **job_options: object,
) -> DataFrame:
    """Run a job. If it writes no output of its own, save its result under the job's name."""
    job = JOBS[name]
    output_options = {"output_dir": output_dir, "file_format": file_format}
    output_kwargs = {
        key: output_options[key]
        for key in inspect.signature(job).parameters
        if key in output_options
    }
    result = job(spark, input_dir, **output_kwargs, **job_options)
    return result if output_kwargs else WRITERS[file_format](result, output_dir, name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]))
    else:
        job_options = {
            key: value for key in _JOB_OPTIONS if (value := getattr(args, key))
        }
        if (
            unsupported := job_options.keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} takes no {', '.join(sorted(unsupported))}")
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("peerwatch").setLevel(logging.INFO)
        spark = build_session(args.master, args.conf)
        directories = args.input_dir, args.output_dir
        run_job(spark, args.job, *directories, args.format, **job_options).show(
            args.show
        )


class _KeyValueAction(argparse.Action):
    """Collects repeated `KEY=VALUE` arguments into a dictionary."""

    def __call__(self, parser, namespace, pair, option_string=None) -> None:
        key, separator, value = pair.partition("=")
        if not separator:
            parser.error(f"{option_string} needs {self.metavar}")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "peerwatch", description="Risk analytics for card payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe_parser = subparsers.add_parser("describe", help="say what a job does")
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")

    run_parser = subparsers.add_parser("run", help="run a job and save its outputs")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "input_dir", help="folder that holds <table>.parquet or <table>.csv"
    )
    run_parser.add_argument(
        "output_dir", help="folder for the outputs and stored tables"
    )
    run_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    run_parser.add_argument(
        "--metrics-dir", help="score the metrics that an earlier run saved there"
    )
    run_parser.add_argument(
        "--scores-dir", help="check cases against the scores saved there"
    )
    key_value_options = [
        ("--conf", "conf", "KEY=VALUE", "a Spark setting"),
        ("--sql", "sql_files", "OUTPUT=FILE", "a SQL file for run_sql_jobs"),
        (
            "--csv",
            "csv_files",
            "TABLE=PATH",
            "a CSV file or folder for load_inferred_tables",
        ),
    ]
    for flag, dest, metavar, help_text in key_value_options:
        run_parser.add_argument(
            flag,
            dest=dest,
            action=_KeyValueAction,
            metavar=metavar,
            help=f"{help_text}; may be repeated",
        )
    run_parser.add_argument(
        "--format",
        choices=WRITERS,
        default="parquet",
        help="for outputs without a fixed format",
    )
    run_parser.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="rows to print"
    )
    return parser
