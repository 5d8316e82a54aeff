"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlake.errors import FundlakeError
from fundlake.jobs import (
    advice,
    arrivals,
    compaction,
    dashboard,
    ingestion,
    inspection,
    reports,
    scorecard,
    warehouse_load,
    weekly,
)
from fundlake.plans.registry import all_queries
from fundlake.runtime import build_session
from fundlake.settings import AnnualisationConventions, ScoreWeights
from fundlake.sources.results import ResultFolder
from fundlake.sources.warehouse import Warehouse
from fundlake.streaming.ledger import take_in_drops

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, query: str, input_dir: str, save_in: str | None = None
) -> DataFrame:
    """Run a registered query on a directory of raw inputs."""
    result = all_queries()[query](spark, input_dir)
    return ResultFolder(spark, save_in).save_table(query, result) if save_in else result


def run_sql(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    parameters: Sequence[str] = (),
) -> DataFrame:
    """Run SQL over the warehouse tables."""
    sql_params = dict(parameter.split("=", 1) for parameter in parameters)
    return Warehouse(spark, warehouse_dir).sql(statement, sql_params)


def show_sheets(spark: SparkSession, output_dir: str, request_id: int) -> None:
    """Print the saved weight sheets for a request."""
    print(*advice.read_request_csvs(spark, output_dir, request_id).values(), sep="\n\n")


COMMANDS = {
    "inspect": inspection.inspect_folder,
    "ingest": ingestion.ingest,
    "deduplicate": ingestion.deduplicate,
    "export": ingestion.export_processed,
    "audit": ingestion.audit_rejections,
    "repair-prices": ingestion.publish_repaired_prices,
    "rebuild": warehouse_load.rebuild_warehouse,
    "update": arrivals.update_warehouse,
    "sql": run_sql,
    "reports": reports.run_report_pack,
    "trends": dashboard.fund_trends,
    "trend": dashboard.fund_trend,
    "returns-matrix": reports.publish_returns_matrix,
    "reconcile": reports.reconcile_price_sources,
    "analytics": reports.run_advanced_analytics,
    "scorecard": scorecard.publish_scorecard,
    "alpha-beta": scorecard.publish_alpha_beta,
    "compare": scorecard.publish_comparison,
    "study": scorecard.run_performance_study,
    "optimize": advice.run_portfolio_optimizer,
    "weight-sheets": advice.publish_weight_sheets,
    "show-sheets": show_sheets,
    "frontiers": advice.publish_frontiers,
    "weekly": weekly.run_weekly,
    "refresh-nav": arrivals.refresh_nav,
    "reload-nav": arrivals.reload_nav,
    "merge-prices": arrivals.merge_prices,
    "drawdowns": arrivals.monitor_drawdowns,
    "load-transactions": arrivals.load_transactions,
    "daily-flows": arrivals.track_daily_flows,
    "sip-status": arrivals.track_sip_status,
    "take-drops": take_in_drops,
    "compact": compaction.compact_store,
    "query": run_query,
}


def _parse_conventions(text: str) -> AnnualisationConventions:
    rate, periods = text.split(",")
    return AnnualisationConventions(float(rate), int(periods))


def _parse_weights(text: str) -> ScoreWeights:
    return ScoreWeights(*map(float, text.split(",")))


# Each flag sets the job parameter in ``dest``. A subcommand exposes only the flags its job accepts.
_OPTIONS = {
    "--as-of": {
        "dest": "as_of",
        "type": dt.date.fromisoformat,
        "help": "today by default",
    },
    "--conventions": {
        "dest": "conventions",
        "type": _parse_conventions,
        "metavar": "RATE,PERIODS",
    },
    "--weights": {
        "dest": "weights",
        "type": _parse_weights,
        "metavar": "RETURN,SHARPE,ALPHA,EXPENSE,DRAWDOWN",
    },
    "--fund-keyword": {
        "dest": "keywords",
        "action": "append",
        "help": "optimise the funds with these names instead of the advice requests; repeatable",
    },
    "--standard-funds": {
        "dest": "keywords",
        "action": "store_const",
        "const": list(advice.DEFAULT_KEYWORDS),
        "help": "optimise the standard large-cap funds instead of the advice requests",
    },
    "--category": {
        "dest": "categories",
        "action": "append",
        "help": "repeatable; all by default",
    },
    "--risk-level": {
        "dest": "risk_levels",
        "action": "append",
        "help": "repeatable; all by default",
    },
    "--name": {
        "dest": "names",
        "action": "append",
        "help": "repeatable; the first five by default",
    },
    "--fund": {
        "dest": "codes",
        "action": "append",
        "type": int,
        "help": "repeatable; all by default",
    },
    "--prices-from": {
        "dest": "prices_dir",
        "metavar": "FOLDER",
        "help": "as repair-prices saves",
    },
    "--points": {"dest": "points", "type": int, "help": "points on each frontier"},
    "--skip-optimizer": {"dest": "skip_optimizer", "action": "store_true"},
    "--skip-summary": {"dest": "skip_summary", "action": "store_true"},
    "--interval": {
        "dest": "interval",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "--param": {"dest": "parameters", "action": "append", "metavar": "NAME=VALUE"},
    "--save-in": {
        "dest": "save_in",
        "metavar": "FOLDER",
        "help": "save the result as Parquet",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose parsed namespace holds the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        "fundlake", description="Mutual fund analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_name, job in COMMANDS.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("``", "")
        command = subparsers.add_parser(command_name, help=summary, description=summary)
        command.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for name, parameter in parameters.items():
            if name == "query":
                command.add_argument(
                    name, choices=all_queries(), metavar=name, help="%(choices)s"
                )
            elif name != "spark" and parameter.default is parameter.empty:
                command.add_argument(
                    name, type=int if parameter.annotation == "int" else str
                )
        for flag, flag_kwargs in _OPTIONS.items():
            if flag_kwargs["dest"] in parameters:
                command.add_argument(flag, default=argparse.SUPPRESS, **flag_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Returns 1 on a ``FundlakeError``."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = args.pop("job")
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **args)
        if result is not None:
            result.show(truncate=60)
    except FundlakeError as exc:
        log.error("%s", exc)
        return 1
    return 0
