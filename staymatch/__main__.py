"""The command line: ``python -m staymatch``, or this file under ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from staymatch.plans import (
    diagnostics,
    embedding,
    evaluation,
    maintenance,
    preparation,
    retrieval,
    training,
)
from staymatch.sources.datasets import DatasetPaths


def get_folder_jobs() -> dict[str, Callable]:
    """Every job that needs nothing but a session and a data folder, by name."""
    jobs = {}
    for module in (
        preparation,
        diagnostics,
        maintenance,
        embedding,
        retrieval,
        evaluation,
        training,
    ):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def run(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str | None = None,
    out_dir: str | None = None,
):
    """Run a job or report on the Parquet tables of a data folder."""
    result = get_folder_jobs()[job](
        spark, data_dir, **({"out_dir": out_dir} if out_dir else {})
    )
    return result.write.parquet(output) if output else result


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staymatch", description="Candidate retrieval for lodging search on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, *paths: str, **options) -> argparse.ArgumentParser:
        about = {
            "help": _get_doc_summary(function),
            "description": _get_doc_summary(function),
        }
        added = commands.add_parser(
            function.__name__, argument_default=argparse.SUPPRESS, **about, **options
        )
        added.set_defaults(function=function)
        for path in paths:
            added.add_argument(path)
        takes = inspect.signature(function).parameters
        if "file_format" in takes:
            added.add_argument(
                "--file-format",
                choices=["tfrecord", "parquet"],
                help="of candidates, train and val",
            )
        if "datasets" in takes:
            for name in DatasetPaths._fields:
                added.add_argument(
                    f"--{name}", metavar="PATH", help=f"if not DATASETS/{name}"
                )
            added.add_argument(
                "--skip-damaged",
                action="store_true",
                help="leave out and count damaged shards",
            )
            added.add_argument(
                "--search-ids",
                action=argparse.BooleanOptionalAction,
                help="whether records have them",
            )
        return added

    command(preparation.ingest, "delivery_path", "out_dir")

    prepare = command(preparation.prepare, "searches_path", "amenities_path", "out_dir")
    prepare.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day of the validation period",
    )

    train = command(training.train, "datasets", "out_dir")
    on_shards = command(
        training.train_on_shards, "train_path", "val_path", "candidates_path", "out_dir"
    )
    for trainer in (train, on_shards):
        for name in ("--epochs", "--batch-size", "--batches-per-step", "--seed"):
            trainer.add_argument(name, type=int)
        trainer.add_argument("--learning-rate", type=float)
        for name in (
            "--prob-correction",
            "--normalize-numerics",
            "--output-l2",
            "--resumable",
        ):
            trainer.add_argument(name, action=argparse.BooleanOptionalAction)
        trainer.add_argument("--recall-ks", type=int, nargs="+", metavar="K")
        trainer.add_argument(
            "--truth",
            metavar="COLUMN",
            help="with the item that a validation search should find",
        )

    retrieve = command(retrieval.retrieve, "model", "datasets", "out_dir")
    retrieve.add_argument("-k", type=int, help="the length of each list")
    for searcher in (train, on_shards, retrieve):
        searcher.add_argument(
            "--approximate",
            action="store_true",
            help="search some leaves, not every property",
        )
        searcher.add_argument(
            "--leaves", type=int, help="of the approximate search (default: 100)"
        )
        searcher.add_argument(
            "--leaves-searched", type=int, help="by each query (default: 30)"
        )

    listing = "\n".join(
        f"{name}\n    {_get_doc_summary(function)}"
        for name, function in get_folder_jobs().items()
    )
    job = command(
        run, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    job.add_argument("job", choices=get_folder_jobs(), metavar="job")
    job.add_argument("data_dir")
    job.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    job.add_argument(
        "--out-dir", help="where a job that stores a model, an index or a table puts it"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    if "datasets" in options:
        elsewhere = {
            name: options.pop(name) for name in DatasetPaths._fields if name in options
        }
        options["datasets"] = DatasetPaths.of(options["datasets"])._replace(**elsewhere)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staymatch").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("staymatch")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = options.pop("function")(spark, **options)
    if result is not None:
        result.show(50)


if __name__ == "__main__":
    main()
