"""Command-line interface. Commands exit with 1 on a rejected job or failed tests, so schedulers can detect failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import QUERIES, QUERIES_BY_AREA, REPORTS, STREAMS
from millrace.errors import MillraceError
from millrace.functions.channels import GROUPS
from millrace.plans.corrections.erasure import erase_visitors
from millrace.plans.corrections.late_rows import (
    MERGED_SESSIONS,
    build_sessions,
    merge_late_rows,
)
from millrace.plans.corrections.restatements import (
    RAW_SHARDS,
    apply_restatement,
    build_restatable_tables,
)
from millrace.plans.layers import raw
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE
from millrace.plans.layers.sessions import VISITOR_KEY
from millrace.plans.models.evaluation import HOLD_OUT_FROM
from millrace.plans.models.propensity import score_new_sessions, train_and_evaluate
from millrace.plans.quality.freshness import check_stored_freshness
from millrace.plans.reports.trends import stored_funnel, stored_series
from millrace.plans.runs.daily import DailyRun, run_daily
from millrace.plans.runs.steps import Policy, release_lease
from millrace.plans.runs.trial import (
    SAMPLE_FRACTION,
    build_and_test,
    write_trial_source,
)
from millrace.plans.runs.warehouse import Published, Warehouse
from millrace.session import build_spark_session
from millrace.sources.exports import AD_SPEND, RESTATED_SESSIONS, WEB_SESSIONS
from millrace.sources.store import TableStore
from millrace.streaming.campaigns import MONTHLY_LIMIT_USD, build_alerts_job

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50

_PATH_ARG_HELP = {
    "source": "the folder that holds the exports, each as <name>.parquet",
    "warehouse": "the root of the raw, silver and gold layers",
    "tables": "the root of this job's own tables",
    "target": "a new folder",
    "model": "the folder of the saved model",
    "visitors": "a text file, or a folder of them, with one visitor id per line",
    "inbox": "the folder in which files arrive, below <export name>.parquet/",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    if args.command == "list":
        print(list_queries())
        return 0
    try:
        failed = args.handler(build_spark_session(args.master), args)
    except MillraceError as error:
        log.error("%s", error)
        failed = True
    return 1 if failed else 0


def list_queries() -> str:
    lines = []
    for area, queries in QUERIES_BY_AREA.items():
        lines += [
            area,
            *(
                f"  {query.__name__:30}{query.__doc__.splitlines()[0]}"
                for query in queries
            ),
        ]
    return "\n".join(lines)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline, or resume an interrupted run."""
    config = DailyRun(
        run_id=args.run_id,
        source_dir=args.source,
        warehouse=_warehouse(args),
        shards=raw.ShardRange(*args.shards),
        spend_days=_get_spend_date_range(args),
        scan_budget_bytes=args.scan_budget_bytes,
        campaign_dir=args.campaign_dir,
    )
    completed_steps = run_daily(
        spark, config, Policy(retry_delays_seconds=tuple(args.retry_delays))
    )
    log.info("steps done: %s", ", ".join(completed_steps) or "none were left")


def _load_spend(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw spend table."""
    spend_df = AD_SPEND.read_verified(spark, args.source)
    raw.load_spend(
        _warehouse(args).store_of(spark, raw.RAW_SPEND),
        spend_df,
        _get_spend_date_range(args),
    )


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check the freshness of the raw sessions, and fail if their age exceeds the error threshold."""
    as_of = args.as_of.replace(tzinfo=args.as_of.tzinfo or UTC)
    result = check_stored_freshness(
        _warehouse(args).store_of(spark, raw.RAW_SESSIONS), [as_of]
    ).first()
    print(
        f"{result.status}: the latest day, {result.latest_event_date}, began {result.age_hours} hours earlier"
    )
    return result.status == "error"


def _trial(spark: SparkSession, args: Namespace) -> bool:
    """Build every model in isolation from the warehouse, and fail if any data test fails."""
    results = sorted(
        build_and_test(TableStore(spark, args.tables), args.source).collect()
    )
    for row in results:
        print(
            f"{'pass' if row.passed else 'FAIL'} {row.model}.{row.column_name} {row.test} ({row.failures})"
        )
    return not all(row.passed for row in results)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Create a source directory for trial builds from a deterministic sample of visitors."""
    write_trial_source(spark, args.source, args.target, args.fraction)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of session rows into a session table, creating the table on the first load."""
    store = TableStore(spark, args.tables)
    load_fn = merge_late_rows if store.has(MERGED_SESSIONS) else build_sessions
    load_fn(store, WEB_SESSIONS.read_verified(spark, args.source))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Apply restated shards to the raw, session and channel fact tables, building them first if needed."""
    store = TableStore(spark, args.tables)
    if not store.has(RAW_SHARDS):
        build_restatable_tables(
            store,
            WEB_SESSIONS.read_verified(spark, args.source),
            AD_SPEND.read(spark, args.source),
        )
    apply_restatement(store, RESTATED_SESSIONS.read_verified(spark, args.source))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase visitors from every layer, and list the superseded directories that still need to be deleted."""
    for folder in erase_visitors(
        _warehouse(args), spark.read.text(args.visitors).toDF(VISITOR_KEY)
    ):
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive."""
    job = (
        build_alerts_job(args.limit_usd)
        if args.name == "spend-alerts"
        else STREAMS[args.name]
    )
    job.start(spark, args.inbox, args.tables, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query directly on the exports."""
    _write_or_show(QUERIES[args.name](spark, args.source), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis on the published tables."""
    _write_or_show(REPORTS[args.name](Published(spark, _warehouse(args))), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Query the published fact tables for the daily series or funnel, filtered by date range and channel group."""
    store = _warehouse(args).store_of(spark, CHANNEL_PERFORMANCE)
    query_fn = stored_funnel if args.funnel else stored_series
    _write_or_show(query_fn(store, raw.DayRange(*args.days), args.groups), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the published tables and views."""
    _warehouse(args).register_views(spark)
    _write_or_show(spark.sql(args.statement), args)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the purchase propensity model, and log its metrics on the holdout period."""
    train_and_evaluate(
        Published(spark, _warehouse(args)).raw, args.model, args.hold_out_from
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict the purchase probability of each session on or after a given date, using a saved model."""
    _write_or_show(
        score_new_sessions(
            Published(spark, _warehouse(args)).raw, args.model, args.first_day
        ),
        args,
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded loads for a retention job to delete."""
    for folder in _warehouse(args).unused_folders(spark):
        print(folder)


def _unlock(spark: SparkSession, args: Namespace) -> None:
    """Release the lease held by a killed run so that the next run can start immediately."""
    release_lease(spark, _warehouse(args).run_state)


def _warehouse(args: Namespace) -> Warehouse:
    defaults = Warehouse.under(args.warehouse)
    return Warehouse(
        args.raw or defaults.raw,
        args.silver or defaults.silver,
        args.gold or defaults.gold,
    )


def _get_spend_date_range(args: Namespace) -> raw.DayRange:
    return raw.DayRange.looking_back(args.last_spend_day, args.lookback_days)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="millrace", description="Marketing channel analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[..., bool | None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        for layer in ("raw", "silver", "gold") if "warehouse" in path_args else ():
            subparser.add_argument(
                f"--{layer}",
                help=f"where the {layer} layer is, if not in <warehouse>/{layer}",
            )
        return subparser

    now = datetime.now(UTC)
    run = add_command("run", _run, "source", "warehouse")
    run.add_argument(
        "--run-id",
        default=str(now.date()),
        help="a new id starts from the top; today by default",
    )
    run.add_argument(
        "--shards",
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=astuple(raw.REPORTED_SHARDS),
    )
    run.add_argument(
        "--scan-budget-bytes", type=int, default=raw.DEFAULT_SCAN_BUDGET_BYTES
    )
    run.add_argument(
        "--campaign-dir",
        help="the folder of the campaign CSV files, if not their export of lines",
    )
    run.add_argument(
        "--retry-delays",
        nargs="*",
        type=float,
        metavar="SECONDS",
        default=Policy.retry_delays_seconds,
    )
    load_spend = add_command("load-spend", _load_spend, "source", "warehouse")
    for load_cmd in (run, load_spend):
        load_cmd.add_argument(
            "--last-spend-day", type=date.fromisoformat, default=raw.LAST_SPEND_DAY
        )
        load_cmd.add_argument(
            "--lookback-days", type=int, default=raw.SPEND_LOOKBACK_DAYS
        )

    freshness = add_command("freshness", _freshness, "warehouse")
    freshness.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; now by default",
    )
    add_command("trial", _trial, "source", "tables")
    add_command("sample", _sample, "source", "target").add_argument(
        "--fraction", type=float, default=SAMPLE_FRACTION
    )
    add_command("merge", _merge, "source", "tables")
    add_command("restate", _restate, "source", "tables")
    add_command("erase", _erase, "warehouse", "visitors")
    stream = add_command("stream", _stream, "inbox", "tables")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it, the job ends once it has caught up",
    )
    stream.add_argument(
        "--limit-usd",
        type=float,
        default=MONTHLY_LIMIT_USD,
        help="the monthly limit of spend-alerts",
    )

    query = add_command("query", _query, "source")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    report = add_command("report", _report, "warehouse")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    dashboard = add_command("dashboard", _dashboard, "warehouse")
    dashboard.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        required=True,
    )
    dashboard.add_argument(
        "--groups", nargs="+", choices=GROUPS, metavar="GROUP", default=GROUPS
    )
    dashboard.add_argument(
        "--funnel", action="store_true", help="show funnel events and rates instead"
    )
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    train = add_command("train", _train, "warehouse", "model")
    train.add_argument(
        "--hold-out-from", type=date.fromisoformat, default=HOLD_OUT_FROM
    )
    score = add_command("score", _score, "warehouse", "model")
    score.add_argument("--first-day", type=date.fromisoformat, required=True)
    for read_cmd in (query, report, dashboard, sql, score):
        read_cmd.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing the first",
        )

    add_command("unused", _unused, "warehouse")
    add_command("unlock", _unlock, "warehouse")
    return parser
