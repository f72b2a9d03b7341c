"""Command-line interface. Run `python -m wardlight COMMAND`, or pass `wardlight/__main__.py` to spark-submit."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.arguments import validate_date, validate_date_range
from wardlight.catalog import get_builtin_queries
from wardlight.maintenance import compaction, loads, mart, merges, rebuilds, retention
from wardlight.maintenance.summaries import DailySummary
from wardlight.plans.scratch import scratch_scope
from wardlight.quality.lines import validate_bundle_lines
from wardlight.quality.schema_discovery import infer_bundle_schema, load_schema
from wardlight.reports import (
    age_requests,
    count_requests,
    publishing,
    requests,
    services,
)
from wardlight.reports.catalog import REPORTS
from wardlight.session import build_session
from wardlight.sources.encounter_table import scan_encounters
from wardlight.sources.landing import read_line_log, stream_line_log
from wardlight.sources.records import export_crosstab, export_records, sort_report
from wardlight.streaming import alerts, clinical, senders
from wardlight.streaming.ingest import ingest_into_existing_table, start_ingest_stream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

BATCH_JOBS = {
    "validate": requests.validate_report_requests,
    "total_patients": requests.answer_total_requests,
    "age_group_counts": age_requests.answer_age_group_requests,
    "patients_by_faculty": count_requests.answer_faculty_requests,
    "service_counts": count_requests.answer_service_requests,
    "most_common_disease": count_requests.answer_common_disease_requests,
    "disease_rate_by_faculty": count_requests.answer_disease_rate_requests,
    "patients_by_doctor": count_requests.answer_doctor_requests,
    "services_by_room": count_requests.answer_room_requests,
    "service_by_gender": count_requests.answer_gender_requests,
    "average_age_by_diagnosis": age_requests.answer_average_age_requests,
}

STREAMING_JOBS = {
    "leading-diagnoses": clinical.LeadingDiagnoses,
    "daily-service-counts": clinical.DailyServiceCounts,
    "patient-register": clinical.PatientRegister,
    "sender-volume": senders.SenderVolume,
    "sender-sessions": senders.SenderSessions,
    "diagnosis-corrections": alerts.DiagnosisCorrections,
}


def _date(text: str) -> date:
    try:
        return validate_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


_OPTIONS = {
    "--landing": {"required": True, "help": "folder or glob of JSON Lines files"},
    "--line-log": {"required": True, "help": "Parquet log of the landed lines"},
    "--table": {
        "required": True,
        "help": "encounter table: a folder, or a name in the catalog",
    },
    "--new-table": {"required": True, "help": "table to create"},
    "--text-table": {
        "required": True,
        "help": "Parquet dataset whose columns are all text",
    },
    "--requests": {"required": True, "help": "Parquet dataset of report requests"},
    "--data": {
        "required": True,
        "help": "folder with one NAME.parquet dataset per input table",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--output": {"required": True, "help": "where to write the result"},
    "--set-aside": {
        "required": True,
        "help": "folder for the input that cannot be used",
    },
    "--delivery": {
        "required": True,
        "help": "name under which this delivery counts once",
    },
    "--start": {
        "required": True,
        "type": _date,
        "help": "first ingest date, as year-month-day",
    },
    "--end": {"required": True, "type": _date, "help": "last ingest date"},
    "--archive": {
        "required": True,
        "help": "encounter table that receives the archived rows",
    },
    "--cutoff": {
        "required": True,
        "type": _date,
        "help": "patients not seen on or after this day are archived",
    },
    "--load-name": {
        "help": "name under which this load counts once (default: the landing path)"
    },
    "--schema": {
        "help": "document schema saved by infer-schema (default: infer one at the first start)"
    },
    "--as-of": {"type": _date, "help": "day on which ages are taken (default: today)"},
    "--run-date": {
        "type": _date,
        "help": "ingest date of the rows (default: the day of each batch)",
    },
    "--through": {
        "type": _date,
        "default": date.max,
        "help": "last day that no other job writes to",
    },
    "--save-to": {
        "help": "new folder for the whole result as JSON records (default: show the first rows)"
    },
    "--once": {
        "action": "store_true",
        "help": "stop when caught up instead of waiting for more",
    },
    "--drop-resends": {
        "action": "store_true",
        "help": "let each distinct line through only once",
    },
}

_commands: dict[Command, tuple[Sequence[str], Sequence[str]]] = {}


def _register_command(
    *options: str, names: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a command with its options and, if it takes one, the choices for its `name` argument."""

    def register(command: Command) -> Command:
        _commands[command] = (options, names)
        return command

    return register


def _output_result(
    df: DataFrame, output_path: str | None, sort_keys: Sequence[str] = ()
) -> None:
    if output_path and "totals" in df.columns:
        export_crosstab(df, output_path, df.drop("totals").columns)
    elif output_path:
        export_records(df, output_path, sort_keys)
    else:
        sort_report(df, sort_keys).show(50, truncate=60)


@_register_command(
    "--landing", "--table", "--checkpoint", "--run-date", "--once", "--drop-resends"
)
def ingest(spark: SparkSession, given: Options) -> None:
    """Stream bundles from a landing directory and append them to the encounter table."""
    start_ingest_stream(
        spark,
        given.landing,
        given.table,
        given.checkpoint,
        given.run_date,
        given.once,
        given.drop_resends,
    ).awaitTermination()


@_register_command(
    "--landing", "--table", "--checkpoint", "--run-date", "--schema", "--once"
)
def take_over(spark: SparkSession, given: Options) -> None:
    """Ingest into an existing catalog table of any format, using an inferred or saved schema."""
    schema = load_schema(spark, given.schema) if given.schema else None
    ingest_into_existing_table(
        spark,
        given.landing,
        given.table,
        given.checkpoint,
        given.run_date,
        schema,
        available_now=given.once,
    ).awaitTermination()


@_register_command(
    "--table", "--start", "--end", "--as-of", "--save-to", names=list(REPORTS)
)
def report(spark: SparkSession, given: Options) -> None:
    """Run one of the ten reports for a date range."""
    selected_report = REPORTS[given.name]
    result = selected_report.run(
        scan_encounters(spark, given.table), given.start, given.end, given.as_of
    )
    _output_result(result, given.save_to, selected_report.keys)


@_register_command("--table", "--start", "--end", "--save-to")
def crosstab(spark: SparkSession, given: Options) -> None:
    """Count orders per service for every gender present in a date range."""
    result = services.service_by_every_gender(
        scan_encounters(spark, given.table), given.start, given.end
    )
    _output_result(result, given.save_to, ["service"])


@_register_command("--table", "--start", "--end", "--as-of", "--output")
def export_reports(spark: SparkSession, given: Options) -> None:
    """Export all ten reports as sorted JSON records, replacing any previous export."""
    encounters = scan_encounters(spark, given.table)
    publishing.export_reports(
        encounters, given.start, given.end, given.output, given.as_of
    )


@_register_command("--table", "--start", "--end", "--output")
def export_encounters(spark: SparkSession, given: Options) -> None:
    """Export the encounters in a date range as sorted JSON records."""
    publishing.export_encounters(
        scan_encounters(spark, given.table), given.start, given.end, given.output
    )


@_register_command("--requests", "--table", "--save-to", names=list(BATCH_JOBS))
def backlog(spark: SparkSession, given: Options) -> None:
    """Validate a backlog of report requests, or process all requests for one report."""
    result = BATCH_JOBS[given.name](
        spark.read.parquet(given.requests), scan_encounters(spark, given.table)
    )
    _output_result(result, given.save_to)


@_register_command("--landing", "--table", "--load-name")
def backfill(spark: SparkSession, given: Options) -> None:
    """Idempotently backfill landing files into their arrival-date partitions."""
    is_new = loads.backfill_encounters(
        spark, given.landing, given.table, given.load_name
    )
    print("loaded" if is_new else "already loaded")


@_register_command(
    "--landing", "--table", "--start", "--end", "--output", "--load-name"
)
def load_and_report(spark: SparkSession, given: Options) -> None:
    """Idempotently append landing files to the table, then publish the disease rate report."""
    loads.landing_to_disease_rate(
        spark,
        given.landing,
        given.table,
        given.start,
        given.end,
        given.output,
        given.load_name,
    )


@_register_command("--landing", "--table")
def reload(spark: SparkSession, given: Options) -> None:
    """Rebuild the date partitions that have files in the landing directory."""
    print("rebuilt:", *loads.reload_days(spark, given.landing, given.table))


@_register_command("--line-log", "--table", "--save-to")
def reconcile(spark: SparkSession, given: Options) -> None:
    """Preview which incoming visits are new, already stored or changed."""
    changes = merges.reconcile_landing(
        read_line_log(spark, given.line_log), scan_encounters(spark, given.table)
    )
    _output_result(changes, given.save_to)


@_register_command("--line-log", "--table", "--set-aside")
def upsert(spark: SparkSession, given: Options) -> None:
    """Upsert incoming visits into the table, replacing existing rows with their corrections."""
    actions = merges.upsert_encounters(
        read_line_log(spark, given.line_log), given.table, given.set_aside
    )
    actions.groupBy("action").count().show()


@_register_command("--table", "--through")
def compact(spark: SparkSession, given: Options) -> None:
    """Compact the small files in each date partition."""
    print(
        "compacted:",
        *compaction.compact_encounter_table(spark, given.table, given.through)
    )


@_register_command("--table", "--new-table")
def deduplicate(spark: SparkSession, given: Options) -> None:
    """Copy the table, dropping exact duplicates caused by replayed batches."""
    rebuilds.drop_replayed_encounters(
        scan_encounters(spark, given.table), given.new_table
    )


@_register_command("--table", "--new-table")
def repair_roles(spark: SparkSession, given: Options) -> None:
    """Copy the table, moving shifted hospital, faculty and room values to the correct columns."""
    rebuilds.repair_shifted_roles(
        scan_encounters(spark, given.table), given.new_table
    ).groupBy("shift").count().show()


@_register_command("--table", "--output")
def build_mart(spark: SparkSession, given: Options) -> None:
    """Write the table as a star schema of facts and five dimensions."""
    mart.build_star_schema(scan_encounters(spark, given.table), given.output)


@_register_command("--table", "--archive", "--cutoff")
def archive(spark: SparkSession, given: Options) -> None:
    """Move the full history of patients not seen since the cutoff date to an archive table."""
    print(
        "archived:",
        retention.archive_inactive_patients(
            spark, given.table, given.archive, given.cutoff
        ),
    )


@_register_command("--text-table", "--new-table")
def migrate(spark: SparkSession, given: Options) -> None:
    """Migrate a table of string columns to a typed, partitioned table."""
    rebuilds.migrate_text_table(spark.read.parquet(given.text_table), given.new_table)


@_register_command("--table", "--output")
def build_summary(spark: SparkSession, given: Options) -> None:
    """Initialize the daily summary from the stored encounters."""
    is_new = DailySummary(spark, given.output).add_history(
        scan_encounters(spark, given.table)
    )
    print("built" if is_new else "already built")


@_register_command("--line-log", "--delivery", "--output")
def refresh_summary(spark: SparkSession, given: Options) -> None:
    """Incrementally update the daily summary with one delivery."""
    is_new = DailySummary(spark, given.output).add_delivery(
        read_line_log(spark, given.line_log), given.delivery
    )
    print("applied" if is_new else "already applied")


@_register_command("--line-log", "--set-aside")
def validate_lines(spark: SparkSession, given: Options) -> None:
    """Count raw lines by validation status and quarantine those that produce no encounter."""
    validate_bundle_lines(
        read_line_log(spark, given.line_log), given.set_aside
    ).groupBy("status").count().show()


@_register_command("--line-log", "--output", "--save-to")
def infer_schema(spark: SparkSession, given: Options) -> None:
    """Infer and save the schema of the raw documents, and list their fields and types."""
    _output_result(
        infer_bundle_schema(read_line_log(spark, given.line_log), given.output),
        given.save_to,
        ["path"],
    )


@_register_command(
    "--line-log", "--output", "--checkpoint", "--once", names=list(STREAMING_JOBS)
)
def watch(spark: SparkSession, given: Options) -> None:
    """Run a streaming job that updates a live table from the line log."""
    job = STREAMING_JOBS[given.name](spark, given.output)
    job.start(
        stream_line_log(spark, given.line_log), given.checkpoint, given.once
    ).awaitTermination()


@_register_command("--output", "--save-to", names=list(STREAMING_JOBS))
def show_live(spark: SparkSession, given: Options) -> None:
    """Read the live table maintained by `watch`."""
    _output_result(
        STREAMING_JOBS[given.name](spark, given.output).result(), given.save_to
    )


@_register_command("--line-log", "--table", "--output", "--checkpoint", "--once")
def flag_returns(spark: SparkSession, given: Options) -> None:
    """Append an alert for each incoming patient who was seen in the previous 30 days."""
    job = alerts.ReturningPatients(
        spark, given.output, lambda: scan_encounters(spark, given.table)
    )
    job.start(
        stream_line_log(spark, given.line_log), given.checkpoint, given.once
    ).awaitTermination()


@_register_command("--data", "--save-to", names=list(get_builtin_queries()))
def query(spark: SparkSession, given: Options) -> None:
    """Run a built-in query against a data directory."""
    _output_result(get_builtin_queries()[given.name](spark, given.data), given.save_to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Hospital encounter jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (options, names) in _commands.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name",
                choices=names,
                metavar="NAME",
                help="one of: " + ", ".join(names),
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and validate the arguments, run the command, and clean up its scratch tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start" in args:
        try:
            validate_date_range(args.start, args.end)
        except ValueError as error:
            parser.error(str(error))
    with scratch_scope():
        args.command(build_session(), args)
