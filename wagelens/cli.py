"""The command line: one command per job, one for streams and one for named queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from wagelens.errors import WagelensError
from wagelens.jobs import capture, cleaning, export, modelling, reports, stages
from wagelens.model.forest import ForestSettings, SalaryModel
from wagelens.model.prediction import predict
from wagelens.operators.capture import DEFAULT_TARGET
from wagelens.plans.catalog import named_queries
from wagelens.session import get_spark_session
from wagelens.sources import folders, schemas
from wagelens.sources.versions import Versions
from wagelens.stores.cleaned import CleanedTable
from wagelens.streaming import capture as capture_streams
from wagelens.streaming import postings as posting_streams
from wagelens.streaming.predictions import start_predicting
from wagelens.streaming.runtime import Schedule, read_input_stream
from wagelens.vocabulary import CleaningRules

log = logging.getLogger("wagelens")

Options = TypeVar("Options", CleaningRules, ForestSettings)

# Each streaming job's input table, its start function, and whether it takes cleaning rules.
STREAMS = {
    "ingest": ("captured_elements", capture_streams.start_ingest, False),
    "health": ("captured_elements", capture_streams.start_health, False),
    "spells": ("captured_elements", capture_streams.start_spells, False),
    "load": ("posting_files", posting_streams.start_cleaning, True),
    "totals": ("raw_postings", posting_streams.start_totals, True),
    "revise": ("posting_revisions", posting_streams.start_revising, False),
    "predict": ("candidate_profiles", start_predicting, False),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in named_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or get_spark_session(args.master), args
        )
    except (WagelensError, AnalysisException, IllegalArgumentException) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="wagelens",
        description="Pay analytics for Chinese job postings on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable,
        *locations: str,
        options: Sequence[type] = (),
        reports_rows: bool = False,
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location)
        for kind in options:
            _add_options(added, kind)
        if reports_rows:
            added.add_argument(
                "--save",
                metavar="PATH",
                help="write all rows as Parquet instead of printing",
            )
            added.add_argument(
                "--show",
                type=int,
                default=100,
                metavar="N",
                help="rows to print (default: 100)",
            )
        return added

    captures = command(_capture, "elements", "output")
    captures.add_argument(
        "--per-run",
        action="store_true",
        help="one folder per run, cut off at the target",
    )
    captures.add_argument(
        "--target",
        type=int,
        default=DEFAULT_TARGET,
        help="postings per run (default: %(default)s)",
    )
    command(_merge, "elements", "archive").add_argument(
        "--start-from", help="raw postings for a new archive"
    )
    command(_clean, "postings", "table", options=[CleaningRules])
    command(_load, "files", "table", options=[CleaningRules])
    command(_revise, "revisions", "table")
    command(_compact, "table")
    command(_history, "postings", "revisions", "output", options=[CleaningRules])
    command(_unreadable, "table", reports_rows=True)
    command(_unused, "output")
    exports = command(_export, "table", "output")
    exports.add_argument(
        "--band",
        nargs=2,
        type=float,
        metavar=("FLOOR", "CEILING"),
        help="a narrower pay band",
    )
    command(_overview, "table", reports_rows=True)
    single_reports = command(_report, reports_rows=True)
    single_reports.add_argument("name", choices=reports.TABLE_REPORTS)
    single_reports.add_argument("table")
    single_reports.add_argument(
        "--as-of",
        type=_instant,
        help="an ISO time, by default UTC; the table is a history",
    )
    audits = command(_audit, "table", reports_rows=True)
    audits.add_argument("--postings", help="raw postings in which to count outliers")
    command(_train, "table", "model", options=[ForestSettings], reports_rows=True)
    command(_refresh, "table", "model", options=[ForestSettings], reports_rows=True)
    command(_predict, "profiles", "model", reports_rows=True)

    estimates = command(_estimate, "model", "city", reports_rows=True)
    estimates.add_argument("--degree", default="本科")
    estimates.add_argument("--years", type=float, default=3.0)
    estimates.add_argument("--skills", nargs="*", default=["Python", "SQL"])

    runs = command(
        _run, "output", options=[CleaningRules, ForestSettings], reports_rows=True
    )
    runs.add_argument("--files", help="delivered files, for the cleaning stage")
    for stage in ("clean", "train", "export"):
        runs.add_argument(f"--{stage}", action=BooleanOptionalAction, default=True)

    streams = command(_stream, options=[CleaningRules])
    streams.add_argument("job", choices=STREAMS)
    streams.add_argument("inbox")
    streams.add_argument("output")
    streams.add_argument(
        "--checkpoint",
        required=True,
        help="where progress is kept; one per job and output",
    )
    streams.add_argument(
        "--every",
        help='such as "5 minutes"; without it, process what is there and stop',
    )
    streams.add_argument("--model", help="the saved model, for the predict job")

    command(_query, "name", "tables", reports_rows=True)
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Save the distinct usable cards among captured page elements as CSV."""
    if args.per_run:
        capture.save_run_files(spark, args.elements, args.output, args.target)
    else:
        capture.save_postings(spark, args.elements, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Add a capture's new cards to the archive of raw postings."""
    capture.merge_postings(spark, args.elements, args.archive, args.start_from)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Build the cleaned table from raw postings in Parquet."""
    cleaning.clean_table(
        spark, args.postings, args.table, _settings_from_args(CleaningRules, args)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Build the cleaned table from delivered CSV files."""
    cleaning.clean_files(
        spark, args.files, args.table, _settings_from_args(CleaningRules, args)
    )


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Apply corrected, new and withdrawn postings to the cleaned table."""
    cleaning.revise_table(spark, args.revisions, args.table)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a much-revised cleaned table's revisions into its rows."""
    cleaning.compact_table(spark, args.table)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Store every cleaned version of each posting, for reports as of a past instant."""
    cleaning.store_history(
        spark,
        args.postings,
        args.revisions,
        args.output,
        _settings_from_args(CleaningRules, args),
    )


def _unreadable(spark: SparkSession, args: Namespace) -> None:
    """List the delivered files that gave the cleaned table no postings, and why."""
    _output_report(CleanedTable(spark, args.table).unreadable_files(), args)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the superseded parts of any output, which are safe to delete while no job writes there."""
    print("\n".join(Versions.at(spark, args.output).unused()))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned table as CSV with labels and Chinese headers."""
    export.export_table(spark, args.table, args.output, args.band)


def _overview(spark: SparkSession, args: Namespace) -> None:
    """Report headline numbers, city ranking, degree shares and skill premiums."""
    _output_report(
        reports.market_overview(spark, args.table).orderBy("panel", "item_no"), args
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Give one report on the cleaned table."""
    _output_report(reports.table_report(spark, args.table, args.name, args.as_of), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the cleaned table's degrees, outliers and pay order."""
    _output_report(
        reports.audit_table(spark, args.table, args.postings).orderBy(
            "measure", "subject"
        ),
        args,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the salary model."""
    _output_report(
        modelling.train_model(
            spark, args.table, args.model, _settings_from_args(ForestSettings, args)
        ),
        args,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Train a new salary model, and replace the saved one only if the new one does better."""
    _output_report(
        modelling.refresh_model(
            spark, args.table, args.model, _settings_from_args(ForestSettings, args)
        ),
        args,
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Estimate pay for a table of candidate profiles."""
    _output_report(modelling.predict_pay(spark, args.profiles, args.model), args)


def _estimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate pay for one candidate."""
    profile = spark.createDataFrame(
        [(1, args.city, args.degree, args.years, args.skills)],
        schemas.CANDIDATE_PROFILES,
    )
    _output_report(
        predict(SalaryModel.load(spark, args.model), profile).drop("profile_id"), args
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run cleaning, training and export in turn."""
    rules = _settings_from_args(CleaningRules, args)
    settings = _settings_from_args(ForestSettings, args)
    outcomes = stages.run_stages(
        spark,
        args.output,
        args.files,
        args.clean,
        args.train,
        args.export,
        rules,
        settings,
    )
    _output_report(outcomes, args)
    if not outcomes.filter(outcomes.status == stages.FAILED).isEmpty():
        raise WagelensError("a stage failed")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    table, start, takes_rules = STREAMS[args.job]
    extras = [_settings_from_args(CleaningRules, args)] if takes_rules else []
    if start is start_predicting:
        if not args.model:
            raise WagelensError("the predict job needs --model")
        extras = [SalaryModel.load(spark, args.model)]
    schedule = Schedule(args.checkpoint, args.every)
    start(
        read_input_stream(spark, args.inbox, table), schedule, args.output, *extras
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries().get(args.name)
    if query is None:
        raise WagelensError(
            f"no query named {args.name}; the queries command lists them"
        )
    _output_report(query(spark, args.tables), args)


def _add_options(parser: ArgumentParser, kind: type) -> None:
    """Offer each field of a settings class as an option. A field that is unset by default takes a whole number."""
    for field in fields(kind):
        value_type = int if field.default is None else type(field.default)
        form = {"nargs": "+"} if value_type is tuple else {"type": value_type}
        option = "--" + field.name.replace("_", "-")
        parser.add_argument(
            option, default=field.default, help="default: %(default)s", **form
        )


def _settings_from_args(kind: type[Options], args: Namespace) -> Options:
    return kind(*(getattr(args, field.name) for field in fields(kind)))


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _output_report(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        folders.claim_output_dir(rows.sparkSession, args.save, "saved report")
        with folders.replacing(rows.sparkSession, args.save) as draft:
            rows.write.parquet(draft)
    else:
        rows.show(args.show, truncate=60)
