"""Card-fraud detection on Spark."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.scores import ALERT_THRESHOLD, prediction
from tillwatch.functions.transactions import TEST, TRAIN
from tillwatch.models.candidates import BOOSTED_SMALL, CANDIDATES
from tillwatch.models.evaluation import holdout_report, score_holdout, show_samples
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.promotion import live_model_path
from tillwatch.models.selection import select_on_validation
from tillwatch.models.training import train_model
from tillwatch.operators.line_audit import malformed_lines, reconcile_files
from tillwatch.operators.preparation import (
    class_balance,
    filter_split,
    prepare_transactions,
    split_by_number,
)
from tillwatch.plans import features, files, live, scorers, training
from tillwatch.schema import ALERT_FIELDS, to_ddl
from tillwatch.session import build_session, session_settings
from tillwatch.sources.line_archive import archive_files
from tillwatch.sources.ordered_export import EXPORT_FILES, export_in_time_order
from tillwatch.sources.tables import repartition_if_needed
from tillwatch.storage import (
    OUTPUT_FOLDER_SETTING,
    is_within_folder,
    tidy_run,
    write_table,
)
from tillwatch.streaming.alerts import get_latest_alerts, register_alerts
from tillwatch.streaming.service import AlertService, request_stop
from tillwatch.workflow import (
    FILES_PER_TRIGGER,
    ingest,
    run_workflow,
    write_train_test_splits,
)

Command = Callable[[SparkSession, Namespace], None]

_CANDIDATES = {candidate.name: candidate for candidate in CANDIDATES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    _validate_output_path(spark, arguments)
    arguments.command(spark, arguments)


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs of ``tillwatch.plans``, by name."""
    return {
        name: job
        for module in (files, features, training, scorers, live)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Go from raw CSV files to trained models, their reports and a rehearsed alert stream."""
    with tidy_run(spark):
        summary = run_workflow(
            spark,
            arguments.sources,
            arguments.output,
            arguments.files,
            arguments.files_per_step,
        )
    get_latest_alerts(spark).show(truncate=False)
    summary.show(vertical=True)


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load raw CSV files into a cleaned table."""
    print(f"{ingest(spark, arguments.sources, arguments.output).count()} rows loaded")


def _audit(spark: SparkSession, arguments: Namespace) -> None:
    """Account for every line of a folder of raw CSV files, and keep those that a load would drop."""
    with tidy_run(spark):
        archive = archive_files(spark, arguments.source)
        write_table(malformed_lines(archive), f"{arguments.output}/malformed_lines")
        write_table(reconcile_files(archive), f"{arguments.output}/files").show(
            truncate=False
        )


def _prepare(spark: SparkSession, arguments: Namespace) -> None:
    """Store the train and test sides of a cleaned table, and show their shares of fraud."""
    class_balance(
        write_train_test_splits(spark.read.parquet(arguments.table), arguments.output)
    ).show()


def _train(spark: SparkSession, arguments: Namespace) -> None:
    """Train one candidate on the train side of a cleaned table, save it and measure it on the test side."""
    split = split_by_number(spark.read.parquet(arguments.table))
    candidate = replace(_CANDIDATES[arguments.candidate], balanced=arguments.balanced)
    with tidy_run(spark):
        model = train_model(
            filter_split(split, TRAIN), candidate, arguments.max_training_rows
        )
    model.save(arguments.model)
    _show_evaluation(model, filter_split(split, TEST))


def _select(spark: SparkSession, arguments: Namespace) -> None:
    """Train all candidates on a cleaned table, and save the one that does best on validation rows."""
    with tidy_run(spark):
        winner, report = select_on_validation(spark.read.parquet(arguments.table))
    winner.save(arguments.model)
    report.show()


def _evaluate(spark: SparkSession, arguments: Namespace) -> None:
    """Measure a saved model on the labelled rows of a table of cleaned transactions."""
    _show_evaluation(
        _load_model(spark, arguments),
        repartition_if_needed(spark.read.parquet(arguments.table)),
    )


def _score(spark: SparkSession, arguments: Namespace) -> None:
    """Score a table of cleaned transactions with a saved model."""
    scored = _load_model(spark, arguments).score_all(
        repartition_if_needed(spark.read.parquet(arguments.table))
    )
    write_table(scored.withColumn("prediction", prediction()), arguments.output)


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Write the test side of a cleaned table as time-ordered CSV files, ready to be an inbox."""
    test = filter_split(prepare_transactions(spark.read.parquet(arguments.table)), TEST)
    export_in_time_order(test, arguments.output, arguments.files)


def _serve(spark: SparkSession, arguments: Namespace) -> None:
    """Raise alerts from the feed files that arrive in a folder, until asked to stop."""
    service = AlertService(
        spark,
        live_model_path(spark, arguments.model),
        arguments.inbox,
        arguments.table,
        files_per_step=arguments.files_per_step,
        interval=arguments.interval,
        threshold=arguments.threshold,
        exported=arguments.exported,
    )
    service.serve_until_asked_to_stop()


def _stop(spark: SparkSession, arguments: Namespace) -> None:
    """Ask the service that writes an alert table to stop."""
    request_stop(spark, arguments.table)


def _alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Show the newest alerts of an alert table, also while the service is writing it."""
    register_alerts(spark.read.schema(to_ddl(ALERT_FIELDS)).parquet(arguments.table))
    get_latest_alerts(spark).show(truncate=False)


def _job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made job on a data folder, and show its first rows or, given an output, store them all."""
    settings = {OUTPUT_FOLDER_SETTING: arguments.keep_in} if arguments.keep_in else {}
    with session_settings(spark, settings), tidy_run(spark):
        result = get_jobs_by_name()[arguments.name](spark, arguments.data)
        if arguments.output:
            write_table(result, arguments.output)
        else:
            result.show(truncate=False)


def _load_model(spark: SparkSession, arguments: Namespace) -> FraudModel:
    return FraudModel.load(live_model_path(spark, arguments.model))


def _show_evaluation(model: FraudModel, rows: DataFrame) -> None:
    with tidy_run(rows.sparkSession):
        scored = score_holdout(model, rows)
        show_samples(scored)
        holdout_report(scored).show(vertical=True)


def _validate_output_path(spark: SparkSession, arguments: Namespace) -> None:
    """Exit if replacing the command's output would destroy something that it reads."""
    output = vars(arguments).get(arguments.replaces)
    for option in arguments.reads if output else ():
        for path in (
            arguments.sources if option == "sources" else [vars(arguments)[option]]
        ):
            if is_within_folder(spark, path, output):
                raise SystemExit(
                    f"--{arguments.replaces} {output} would be replaced, but holds --{option} {path}."
                )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *reads: str, replaces: str | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command, reads=reads, replaces=replaces)
        for name in reads:
            options.add_argument(
                f"--{name}",
                required=True,
                metavar="PATH",
                nargs="+" if name == "sources" else None,
            )
        if replaces:
            options.add_argument(
                f"--{replaces}",
                required=command is not _job,
                metavar="PATH",
                help="will be replaced",
            )
        return options

    run = add(_run, "sources", replaces="output")
    run.add_argument(
        "--files", type=int, help="number of exported test files (default: by size)"
    )
    run.add_argument(
        "--files-per-step",
        type=int,
        default=FILES_PER_TRIGGER,
        help="of the stream (default: %(default)s)",
    )
    add(_ingest, "sources", replaces="output")
    add(_audit, "source", replaces="output")
    add(_prepare, "table", replaces="output")
    train = add(_train, "table", replaces="model")
    train.add_argument("--candidate", choices=_CANDIDATES, default=BOOSTED_SMALL.name)
    train.add_argument(
        "--balanced",
        action="store_true",
        help="weight rows to offset the rarity of fraud",
    )
    train.add_argument(
        "--max-training-rows",
        type=int,
        help="learn from a sample of about this size (default: all)",
    )
    add(_select, "table", replaces="model")
    add(_evaluate, "model", "table")
    add(_score, "model", "table", replaces="output")
    export = add(_export, "table", replaces="output")
    export.add_argument(
        "--files",
        type=int,
        default=EXPORT_FILES,
        help="at most this many (default: %(default)s)",
    )
    serve = add(_serve, "model", "inbox", "table")
    serve.add_argument(
        "--files-per-step", type=int, default=1, help="default: %(default)s"
    )
    serve.add_argument(
        "--interval",
        default="5 seconds",
        help="time between looks for files (default: %(default)s)",
    )
    serve.add_argument(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert above it (default: %(default)s)",
    )
    serve.add_argument(
        "--exported", action="store_true", help="the files come from the export command"
    )
    add(_stop, "table")
    add(_alerts, "table")
    job = add(_job, "data", replaces="output")
    job.add_argument(
        "name", choices=get_jobs_by_name(), metavar="NAME", help="one of: %(choices)s"
    )
    job.add_argument(
        "--keep-in",
        metavar="PATH",
        help="folder for the tables and models that the job keeps",
    )
    return parser
