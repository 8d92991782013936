"""Command-line interface. Run ``python -m lastro <command>``, or pass ``lastro/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lastro.catalog import jobs
from lastro.config import JobConfig
from lastro.operators.items import cast_items_to_text
from lastro.plans.consistency import validate
from lastro.plans.discrepancies import repair_index
from lastro.plans.documents import newest, sample_documents
from lastro.plans.portfolio import compute_portfolio_metrics
from lastro.plans.store_loads import backfill
from lastro.schema import RECEIVABLE_ID
from lastro.session import create_session, resolve_output_dir
from lastro.sources.tables import read_archive, read_documents, read_items, table_path
from lastro.streaming.acceptance import AcceptanceRun
from lastro.streaming.index_feed import IndexFeedJob
from lastro.streaming.intake import drop_retries, split_dead_letters
from lastro.streaming.lifecycle import (
    GenericLifecycleJob,
    LifecycleJob,
    PagedLifecycleJob,
)
from lastro.streaming.monitoring import ProgressLogger, global_totals, topic_rates
from lastro.streaming.supervised import ingest_and_validate, measure_ingest
from lastro.streaming.time_windows import arrival_windows, wall_clock_windows
from lastro.streaming.window_history import WindowHistoryJob

INGEST_JOBS = {
    "lifecycle": LifecycleJob,
    "generic": GenericLifecycleJob,
    "paged": PagedLifecycleJob,
    "index-feed": IndexFeedJob,
    "window-history": WindowHistoryJob,
}
MONITORING_JOBS = {
    "dead-letters": split_dead_letters,
    "retries": drop_retries,
    "totals": global_totals,
    "rates": topic_rates,
    "arrival-windows": arrival_windows,
    "wall-clock-windows": wall_clock_windows,
}


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_value(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.2f}" if isinstance(value, float) else str(value)


def _print_metrics(metrics_df: DataFrame) -> None:
    for name, value in metrics_df.first().asDict().items():
        print(f"{name:<24} {_format_value(value)}")


def _load_index_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.data:
        return read_documents(spark, args.data), read_items(spark, args.data)
    job = INGEST_JOBS[args.job](spark, args.config)
    return job.documents(), job.items()


def list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs that run on a data directory."""
    for name, job in sorted(jobs().items()):
        print(f"{name:<30} {_docstring_summary(job)}")


def run_job(args: argparse.Namespace) -> None:
    """Run a job on a data directory, and show or save its result."""
    job = jobs()[args.name]
    parameters = dict(args.parameters)
    if unknown_parameters := set(parameters) - set(
        list(inspect.signature(job).parameters)[2:]
    ):
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown_parameters))}"
        )
    result_df = job(_get_or_create_session(), args.data, **parameters)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def ingest(args: argparse.Namespace) -> None:
    """Stream the configured topics into the event store and the document index."""
    config = replace(args.config, trigger_seconds=None) if args.once else args.config
    totals = INGEST_JOBS[args.job](_get_or_create_session(), config).run().totals
    print(json.dumps(totals))


def ingest_then_validate(args: argparse.Namespace) -> int:
    """Ingest all available records, then validate; exit with 1 if any document fails."""
    validation = ingest_and_validate(_get_or_create_session(), args.config)
    print(validation)
    return validation.exit_code


def accept(args: argparse.Namespace) -> int:
    """Publish and ingest an archive, if one is given, and validate the result; exit with 1 on any failure."""
    acceptance_run = AcceptanceRun(_get_or_create_session(), args.out)
    if args.data:
        acceptance_run.publish(read_archive(acceptance_run.spark, args.data))
        acceptance_run.run()
    validation = acceptance_run.validate()
    print(validation)
    return validation.exit_code


def measure(args: argparse.Namespace) -> None:
    """Time the ingestion of all available records and save the run metrics."""
    _print_metrics(measure_ingest(_get_or_create_session(), args.config))


def watch(args: argparse.Namespace) -> None:
    """Run a lightweight streaming monitoring job on the configured topics."""
    spark = _get_or_create_session()
    job = MONITORING_JOBS[args.name]
    window_options = {
        "window_minutes": args.config.window_minutes,
        "lateness": args.config.lateness,
    }
    job_kwargs = {
        name: value
        for name, value in window_options.items()
        if name in inspect.signature(job).parameters
    }
    progress_logger = ProgressLogger()
    spark.streams.addListener(progress_logger)
    try:
        job(args.config.open_feed(spark), args.out, **job_kwargs).show(truncate=40)
    finally:
        spark.streams.removeListener(progress_logger)


def check(args: argparse.Namespace) -> int:
    """Validate documents against their stored events; exit with 1 if any document fails."""
    spark = _get_or_create_session()
    documents_df, items_df = _load_index_and_store(spark, args)
    ids_df = None
    if args.ids:
        ids_df = spark.createDataFrame(
            [(receivable_id,) for receivable_id in set(args.ids)],
            f"{RECEIVABLE_ID} string",
        )
    elif args.sample:
        ids_df = sample_documents(
            documents_df.select(RECEIVABLE_ID), args.sample, args.seed
        )
    report_dir = resolve_output_dir(
        spark, args.reports or (args.config and args.config.reports), "consistency"
    )
    skipped_rules = args.skip or (args.config.skipped_rules if args.config else ())
    validation = validate(documents_df, items_df, report_dir, ids_df, skipped_rules)
    print(f"{validation}; the report is in {report_dir}")
    return validation.exit_code


def report(args: argparse.Namespace) -> None:
    """Print the index's portfolio metrics and its ten most recently written documents."""
    documents_df, _ = _load_index_and_store(_get_or_create_session(), args)
    _print_metrics(compute_portfolio_metrics(documents_df))
    latest_documents = newest(documents_df).collect()
    print("\nMost recently written:" if latest_documents else "\nThe index is empty.")
    for document in latest_documents:
        print(
            "  ".join(
                f"{name}={_format_value(value)}"
                for name, value in document.asDict().items()
            )
        )


def export(args: argparse.Namespace) -> None:
    """Export an ingest job's event store and index to a new data directory for the batch jobs."""
    job = INGEST_JOBS[args.job](_get_or_create_session(), args.config)
    if not job.is_keyed_by_type():
        raise SystemExit(
            "a data folder holds one item per receivable and type, and this store holds more"
        )
    cast_items_to_text(job.items()).write.parquet(table_path(args.data, "event_store"))
    job.documents().write.parquet(table_path(args.data, "lifecycle_docs"))


def repair(args: argparse.Namespace) -> None:
    """Repair a stopped ingest job's index from its event store."""
    job = LifecycleJob(_get_or_create_session(), args.config)
    if job.store.is_new:
        raise SystemExit(
            f"there is no store at {args.config.store}; a repair would empty the index"
        )
    changes_df = repair_index(
        job.documents(), job.items(), job.index, f"{args.config.reports}/repair"
    )
    print(
        json.dumps(dict(changes_df.groupBy("action").count().collect()), sort_keys=True)
    )


def backfill_store(args: argparse.Namespace) -> None:
    """Backfill a stopped ingest job's store from a data directory's archive and rebuild the affected documents."""
    job = LifecycleJob(_get_or_create_session(), args.config)
    job.prepare()
    rebuilt_df = backfill(read_archive(job.spark, args.data), job.store, job.index)
    _print_metrics(
        rebuilt_df.selectExpr(
            "count(*) as documents_rebuilt", "sum(items_added) as items_added"
        )
    )


def _load_config(path: str) -> JobConfig:
    try:
        return JobConfig.load(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lastro", description="Life-cycle processing of receivables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    config_option = {"type": _load_config, "help": "JSON settings of an ingest job"}
    job_option = {
        "choices": ["lifecycle", "generic"],
        "default": "lifecycle",
        "help": "which ingest wrote them",
    }
    data_option = {"help": "folder of Parquet tables"}

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_config_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument("--config", required=True, **config_option)
        return subparser

    def add_table_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", **data_option)
        source_group.add_argument("--config", **config_option)
        subparser.add_argument("--job", **job_option)
        return subparser

    add_command("jobs", list_jobs)

    run_parser = add_command("run", run_job)
    run_parser.add_argument("name", choices=jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, **data_option)
    run_parser.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        nargs="*",
        default=[],
        metavar="NAME=VALUE",
    )
    run_parser.add_argument("--save", help="new folder for the result, as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    ingest_parser = add_config_command("ingest", ingest)
    ingest_parser.add_argument("--job", choices=INGEST_JOBS, default="lifecycle")
    ingest_parser.add_argument(
        "--once", action="store_true", help="take what is waiting and stop"
    )
    add_config_command("ingest-and-validate", ingest_then_validate)
    add_config_command("measure", measure)

    accept_parser = add_command("accept", accept)
    accept_parser.add_argument("--data", **data_option)
    accept_parser.add_argument(
        "--out", required=True, help="folder for the run's topics, tables and reports"
    )

    watch_parser = add_config_command("watch", watch)
    watch_parser.add_argument("name", choices=MONITORING_JOBS)
    watch_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )

    validate_parser = add_table_command("validate", check)
    selection_group = validate_parser.add_mutually_exclusive_group()
    selection_group.add_argument(
        "--ids", nargs="+", help="check only these receivables"
    )
    selection_group.add_argument(
        "--sample", type=int, help="check only so many random documents"
    )
    validate_parser.add_argument(
        "--skip",
        nargs="+",
        metavar="RULE",
        help="rules to leave out, such as event_count",
    )
    validate_parser.add_argument("--seed", type=int, default=0)
    validate_parser.add_argument("--reports", help="folder for the JSON report")
    add_table_command("report", report)

    export_parser = add_config_command("export", export)
    export_parser.add_argument("--data", required=True, **data_option)
    export_parser.add_argument("--job", **job_option)
    add_config_command("repair", repair)
    add_config_command("backfill", backfill_store).add_argument(
        "--data", required=True, **data_option
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except KeyboardInterrupt:
        print(
            "Interrupted. A stream resumes from its checkpoint when it is started again.",
            file=sys.stderr,
        )
        return 130
