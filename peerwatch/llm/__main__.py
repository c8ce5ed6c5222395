"""CLI entry point: `python -m peerwatch.llm JOB INPUT OUTPUT` saves a job's result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from peerwatch.llm import queries
from peerwatch.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.rule_verdicts,
        queries.predicted_languages,
        queries.language_model_scores,
        queries.exact_copies,
        queries.near_copy_components,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_pieces,
        queries.chat_examples,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    job_summaries = (
        f"{name:22} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "python -m peerwatch.llm",
        epilog="\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("input_dir", help="folder that holds <table>.parquet")
    parser.add_argument(
        "output", help="path of the Parquet folder to create; it must not exist"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(args.master), args.input_dir)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
