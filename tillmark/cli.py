"""The command line: export named reports, or send the daily sales summary."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from tillmark.functions.dates import Period
from tillmark.jobs.daily_sales import backfill_daily_sales
from tillmark.jobs.exports import REPORTS, export_report_bundle
from tillmark.jobs.recurring import ReportRun
from tillmark.maintenance.order_table import OrderTable
from tillmark.session import build_session
from tillmark.sinks.delivery import DeliveryError
from tillmark.sinks.endpoint import TOKEN_ENV_VAR, Endpoint
from tillmark.sinks.exports import FILE_FORMATS
from tillmark.sinks.tables import StoredTable
from tillmark.sources.database import URL_VARIABLE, Database, DatabaseError
from tillmark.sources.schemas import SchemaError
from tillmark.sources.shop import Shop
from tillmark.workspace import generate_folder_path

DAILY_SALES_API = "daily_sales_api"


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    parser.add_argument(
        "--report", required=True, nargs="+", choices=[*REPORTS, DAILY_SALES_API]
    )
    parser.add_argument(
        "--data",
        help=f"folder of the Parquet tables (default: the database at {URL_VARIABLE})",
    )
    parser.add_argument(
        "--orders",
        help="folder of the orders stored by month, to take the orders from instead",
    )
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        help="format of all exports (default: each report's own)",
    )
    parser.add_argument(
        "--output", default="reports", help="folder for the exports (default: reports)"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="report date (default: today)",
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="send every daily summary from this day to --date",
    )
    parser.add_argument(
        "--endpoint",
        help=f"URL that takes the daily summary, with the token in {TOKEN_ENV_VAR}",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip what is already done for the date, and rerun reports that fail",
    )
    args = parser.parse_args(argv)
    if DAILY_SALES_API in args.report and not args.endpoint:
        parser.error(f"{DAILY_SALES_API} needs --endpoint")
    if args.since and args.since > args.date:
        parser.error("--since lies after --date")
    return args


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    shop = (
        Shop.from_folder(spark, args.data) if args.data else Database.at().shop(spark)
    )
    if args.orders:
        shop = OrderTable(spark, args.orders).serving(shop)

    export_names = [name for name in args.report if name != DAILY_SALES_API]
    if export_names and args.resume:
        ReportRun(spark, export_names, args.date, args.output, args.format).run(shop)
    else:
        export_report_bundle(
            spark, shop, export_names, args.format, args.output, args.date
        )

    if DAILY_SALES_API in args.report:
        receipts_path = (
            f"{args.output}/daily_sales_receipts"
            if args.resume
            else generate_folder_path(spark, "receipts")
        )
        period = Period(args.since or args.date, args.date)
        backfill_daily_sales(
            shop, period, Endpoint(args.endpoint), StoredTable(spark, receipts_path)
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, which defaults to `sys.argv[1:]`."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    try:
        _run(args)
    except (DatabaseError, DeliveryError, SchemaError) as exc:
        raise SystemExit(f"tillmark: {exc}") from exc
