"""Command-line entry point for the corpus jobs: ``python -m staymatch.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staymatch.llm import jobs

_JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.url_verdicts,
        jobs.exact_duplicate_groups,
        jobs.near_duplicate_components,
        jobs.deduplicated_lines,
        jobs.texts_without_repeats,
        jobs.deduplicated_substrings,
        jobs.benchmark_contamination,
        jobs.encoded_documents,
        jobs.document_token_counts,
        jobs.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "staymatch.llm",
        description="Run one corpus job on the Parquet tables of a data folder.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
            for name, job in _JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=_JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("staymatch")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    _JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
