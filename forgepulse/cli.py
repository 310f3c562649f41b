"""Run a report, a batch job or a stream from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from forgepulse import streaming
from forgepulse.catalog import REPORTS, REPORTS_BY_SUBJECT, STORE_REPORTS
from forgepulse.dataset import MONTHS_SETTING, STORE_SETTING, Dataset
from forgepulse.jobs.append import DumpLoader
from forgepulse.jobs.audit import audit_store
from forgepulse.jobs.backfill import Backfill
from forgepulse.jobs.compaction import TARGET_BYTES, compact_store
from forgepulse.jobs.dashboard import open_dashboard, publish_headlines
from forgepulse.jobs.export import export_archive
from forgepulse.jobs.ingest import Quarantine, ingest_dumps
from forgepulse.jobs.merge import merge_deliveries, open_archive
from forgepulse.jobs.monthly_run import STAGES, run_monthly_scoring
from forgepulse.jobs.purge import get_closed_logins, purge_logins
from forgepulse.jobs.scored_store import open_store, refresh_shards
from forgepulse.jobs.store_reports import publish_reports
from forgepulse.jobs.talent_tables import TalentTables
from forgepulse.jobs.user_table import UserTable
from forgepulse.months import STUDY_PERIOD, MonthRange
from forgepulse.rules import BUILTIN_RULES, ScoringRules
from forgepulse.session import build_session, temporary_settings
from forgepulse.sources.archive import read_archive
from forgepulse.sources.exports import Export
from forgepulse.sources.schemas import INPUT_TABLES

STREAMS = {
    "scored-lines": streaming.ScoredLines,
    "monthly-scores": streaming.MonthlyScores,
    "distinct-events": streaming.DistinctEvents,
    "topic-trends": streaming.TopicTrends,
    "tier-promotions": streaming.TierPromotions,
    "work-sessions": streaming.WorkSessions,
    "fork-to-pull": streaming.ForkToPull,
    "month-close": streaming.MonthClose,
    "score-corrections": streaming.ScoreCorrections,
}

_PATH_ARGUMENTS = {
    "data": "folder of input tables, each stored as <name>.parquet",
    "dumps": "folder of JSON-lines dumps, plain or gzip",
    "archive": "the event archive",
    "quarantine": "table of rejected lines",
    "deliveries": "Parquet table of late events, corrections and withdrawals",
    "profiles": "Parquet table of profile look-ups",
    "store": "the store of scored events",
    "export": "folder of exports",
    "inbox": "folder in which the stream's files arrive",
    "output": "folder for the command's tables",
}
_MAX_DISPLAYED_SHARDS = 240


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report" and args.store and args.name not in STORE_REPORTS:
        parser.error(f"--store works with these reports: {', '.join(STORE_REPORTS)}")
    if args.command == "stream" and (args.name == "score-corrections") != bool(
        args.archive
    ):
        parser.error("--archive goes with score-corrections, and with no other stream")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        _list_reports()
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, and save it as Parquet or show its first rows."""
    conf = {MONTHS_SETTING: args.months, STORE_SETTING: args.store}
    with temporary_settings(
        spark, {name: str(value) for name, value in conf.items() if value}
    ):
        result = REPORTS[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _save_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the built-in rules to a dataset as editable rule tables."""
    Dataset(spark, args.data).save_rules(BUILTIN_RULES)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest complete months of raw dumps into the archive."""
    appended_shards = ingest_dumps(
        spark, args.dumps, args.archive, args.quarantine, args.months
    )
    print("shards with new stragglers:", *appended_shards)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new dumps to the archive and update the store."""
    store = open_store(spark, args.store)
    quarantine = Quarantine(spark, args.quarantine)
    loader = DumpLoader(
        args.archive, store, quarantine, _rules(spark, args), args.months
    )
    print("added dumps:", *loader.load(args.dumps))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late events, corrections and deletes into the archive."""
    deliveries = spark.read.schema(INPUT_TABLES["event_deliveries"]).parquet(
        args.deliveries
    )
    print(
        "changed shards:",
        *merge_deliveries(open_archive(spark, args.archive), deliveries),
    )


def _monthly_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute monthly user scores from raw dumps, resuming any earlier run."""
    rules = _rules(spark, args)
    run_monthly_scoring(spark, args.dumps, args.output, args.months, rules, args.until)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the months missing from the store, then audit it."""
    backfill = Backfill(open_store(spark, args.store), _rules(spark, args), args.months)
    backfill.run(read_archive(spark, args.archive))
    backfill.audit().show(_MAX_DISPLAYED_SHARDS)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rescore the given months in the store."""
    store = open_store(spark, args.store)
    archive = read_archive(spark, args.archive)
    refresh_shards(store, archive, _rules(spark, args), args.months.shards)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the events of closed accounts from the store."""
    profiles = spark.read.schema(INPUT_TABLES["user_profiles"]).parquet(args.profiles)
    summary = purge_logins(open_store(spark, args.store), get_closed_logins(profiles))
    summary.orderBy("shard").show(_MAX_DISPLAYED_SHARDS)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the store with the archive and show the stale shards."""
    store = open_store(spark, args.store)
    archive = read_archive(spark, args.archive)
    findings = audit_store(
        store, archive, _rules(spark, args), args.output, args.months
    )
    findings.filter("stale").orderBy("shard").show(_MAX_DISPLAYED_SHARDS)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the store."""
    summary = compact_store(open_store(spark, args.store), args.target_mb << 20)
    summary.orderBy("shard").show(_MAX_DISPLAYED_SHARDS)


def _store_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the user, monthly, leaderboard and topic reports from the store."""
    publish_reports(
        open_store(spark, args.store), _rules(spark, args).vocabulary, args.output
    )


def _update_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the user totals table with unprocessed months."""
    table = UserTable(spark, args.output, _rules(spark, args))
    print(
        "applied shards:",
        *table.apply(read_archive(spark, args.archive), args.months.shards),
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the scored events in chronological order as CSV and Parquet."""
    archive = read_archive(spark, args.archive)
    export = export_archive(archive, _rules(spark, args), args.export, args.months)
    print(export.csv_path, export.parquet_path, sep="\n")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export into an event table and a table of user scores and tiers."""
    export = Export(spark, args.export, args.months)
    TalentTables(spark, args.output).load(export, _rules(spark, args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard's monthly headline metrics."""
    dashboard = open_dashboard(spark, args.output)
    archive = read_archive(spark, args.archive)
    publish_headlines(dashboard, archive, _rules(spark, args), args.months)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new files in the stream's input directory, once or continuously."""
    job = STREAMS[args.name](
        spark, args.inbox, args.output, _rules(spark, args), args.months
    )
    if args.archive:
        job.seed(read_archive(spark, args.archive))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _list_reports() -> None:
    width = max(map(len, REPORTS))
    for subject, reports in REPORTS_BY_SUBJECT.items():
        print(subject)
        for report in reports:
            print(f"  {report.__name__:{width}}  {report.__doc__.splitlines()[0]}")


def _rules(spark: SparkSession, args: argparse.Namespace) -> ScoringRules:
    return Dataset(spark, args.rules).rules if args.rules else BUILTIN_RULES


def _month_range(text: str) -> MonthRange:
    try:
        return MonthRange.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    months_kwargs = {"type": _month_range, "metavar": "yyyyMM[-yyyyMM]"}
    default_months_help = f"default: {STUDY_PERIOD}"

    def add_command(
        name: str,
        handler: Callable,
        *paths: str,
        scoring: bool = True,
        overwrites: bool = False,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARGUMENTS[path]
            )
        if scoring:
            command.add_argument(
                "--rules",
                metavar="PATH",
                help="folder of rule tables (default: built-in rules)",
            )
            help_text = (
                "the months that the dumps cover whole"
                if overwrites
                else default_months_help
            )
            command.add_argument(
                "--months",
                **months_kwargs,
                default=STUDY_PERIOD,
                required=overwrites,
                help=help_text,
            )
        return command

    commands.add_parser("list", help="List the reports.")
    report = add_command("report", _report, "data", scoring=False)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see the command 'list'"
    )
    report.add_argument("--months", **months_kwargs, help=default_months_help)
    report.add_argument(
        "--store", metavar="PATH", help="read this scored store, not the archive"
    )
    report.add_argument(
        "--save", metavar="PATH", help="a new folder for the whole result"
    )
    add_command("save-rules", _save_rules, "data", scoring=False)
    ingest = add_command(
        "ingest", _ingest, "dumps", "archive", "quarantine", scoring=False
    )
    ingest.add_argument(
        "--months", **months_kwargs, help="months to replace (default: all that occur)"
    )
    add_command("append", _append, "dumps", "archive", "quarantine", "store")
    add_command("merge", _merge, "deliveries", "archive", scoring=False)
    monthly_run = add_command(
        "monthly-run", _monthly_run, "dumps", "output", overwrites=True
    )
    monthly_run.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    add_command("backfill", _backfill, "archive", "store")
    add_command("refresh", _refresh, "archive", "store")
    add_command("purge", _purge, "profiles", "store", scoring=False)
    add_command("audit", _audit, "archive", "store", "output")
    compact = add_command("compact", _compact, "store", scoring=False)
    compact.add_argument(
        "--target-mb", type=int, default=TARGET_BYTES >> 20, help="size of a file"
    )
    add_command("store-reports", _store_reports, "store", "output")
    add_command("update-users", _update_users, "archive", "output")
    add_command("export", _export, "archive", "export")
    add_command("load", _load, "export", "output")
    add_command("publish", _publish, "archive", "output")
    stream = add_command("stream", _stream, "inbox", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--archive", metavar="PATH", help="the events that corrections apply to"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    return parser
