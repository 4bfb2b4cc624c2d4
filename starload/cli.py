"""The command line: one subcommand per job, for any scheduler to call through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starload.cleaning.feeds import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, Feed
from starload.findings import FINDINGS_DIR_KEY
from starload.operators.unions import union_all
from starload.plans.backfill import backfill, load_exports, load_one_by_one
from starload.plans.export import export_star
from starload.plans.nightly import load_products, load_sales
from starload.plans.refresh import Sources, compute_control_totals, logged_step, refresh
from starload.plans.replay import replay_quarantine
from starload.plans.retries import RetryPolicy, load_customers_with_retries
from starload.quality.gate import QualityError, check_table, assert_checks_passed
from starload.quality.quarantine import quarantine, get_rejected_sales_lines
from starload.schemas import TABLE_SCHEMAS
from starload.scratch import new_scratch_path
from starload.session import session_builder
from starload.sources.catalogue import read_catalogue
from starload.sources.customer_service import customer_listings, fetch_listings
from starload.sources.database import Database
from starload.sources.http_client import PageClient
from starload.sources.sales_csv import SalesFile, read_sales_files
from starload.sources.sales_exports import EXPORT_DATE_FORMATS
from starload.sources.tables import read_tables
from starload.streaming.loads import load_deliveries, load_sales_files
from starload.streaming.new_sales import publish_new_sales
from starload.streaming.quality import update_quality_windows
from starload.streaming.revenue import update_daily_revenue
from starload.streaming.stock_alerts import publish_stock_alerts
from starload.warehouse.compaction import compact_table
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.loading import IncompleteLoadError, raise_if_incomplete
from starload.warehouse.star import (
    Warehouse,
    open_database_warehouse,
    open_parquet_warehouse,
)

FEEDS = {"sales": SALES_FEED, "customers": CUSTOMER_FEED, "products": PRODUCT_FEED}
SALES_FILES = "sales-files"
QUERY_PACKAGES = (
    "plans",
    "sources",
    "cleaning",
    "warehouse",
    "streaming",
    "quality",
    "history",
    "reports",
    "matching",
    "models",
    "operators",
    "functions",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's ``queries`` module, by name."""
    modules = [
        import_module(f"starload.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """The subcommands, each a method named after it."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def init(self) -> None:
        """Create the warehouse tables that are absent and show the control totals."""
        warehouse = self._warehouse(self.args.starting_from)
        warehouse.create()
        compute_control_totals(warehouse).show(truncate=False)

    def sales(self) -> None:
        """Load the sales CSV files into the fact table."""
        file = self._sales_file()
        if self.args.quarantine:
            quarantine(get_rejected_sales_lines(file), self.args.quarantine)
        raise_if_incomplete(
            [load_sales(file, self._warehouse().sales, self.args.load_time)]
        )

    def customers(self) -> None:
        """Load the customer service's pages into the customer dimension."""
        args = self.args
        target = self._warehouse().customers
        policy = RetryPolicy(self.args.retries)
        attempts = load_customers_with_retries(
            lambda _: self._responses(),
            target,
            args.run_id,
            args.load_time,
            args.date_format,
            policy,
        )
        raise_if_incomplete(attempt.report for attempt in attempts[-1:])

    def products(self) -> None:
        """Load the catalogue and its stock into the product dimension."""
        raise_if_incomplete(
            [
                load_products(
                    *self._catalogue(), self._warehouse().products, self.args.load_time
                )
            ]
        )

    def refresh(self) -> None:
        """Run the three loads, then the quality checks."""
        sources = Sources(
            self._sales_file, self._responses, self._catalogue, self.args.date_format
        )
        refresh(
            self.spark,
            sources,
            self._warehouse(),
            self.args.load_time,
            self.args.run_id,
        ).require_success()

    def check(self) -> None:
        """Run the quality checks."""
        assert_checks_passed(
            union_all(
                check_table(table.spec, table.read()) for table in self._warehouse()
            )
        )

    def backfill(self) -> None:
        """Load a backlog of deliveries."""
        feed = self._feed()
        target = getattr(self._warehouse(), self.args.feed)
        reader = self.spark.read.schema(TABLE_SCHEMAS[feed.table])
        deliveries = reader.parquet(self.args.inbox, recursiveFileLookup=True)
        if self.args.one_by_one:
            raise_if_incomplete(load_one_by_one(feed, deliveries, target).values())
        else:
            raise_if_incomplete([backfill(feed, deliveries, target)])

    def follow(self) -> None:
        """Load the deliveries, or the sales CSV files, that have arrived since the last run."""
        warehouse = self._warehouse()
        inbox = self.args.inbox
        checkpoint = self.args.checkpoint
        if self.args.feed == SALES_FILES:
            raise_if_incomplete(
                load_sales_files(
                    self.spark,
                    inbox,
                    warehouse.sales,
                    checkpoint,
                    self.args.date_format,
                )
            )
        else:
            feed = self._feed()
            target = getattr(warehouse, self.args.feed)
            raise_if_incomplete(
                load_deliveries(self.spark, feed, inbox, target, checkpoint)
            )

    def exports(self) -> None:
        """Load sales CSV exports whose files each have their own header."""
        exports = {
            datetime.fromisoformat(delivered_at): path
            for delivered_at, path in self.args.delivery
        }
        date_formats = [*self.args.date_format, *EXPORT_DATE_FORMATS]
        raise_if_incomplete(
            [load_exports(self.spark, exports, self._warehouse().sales, date_formats)]
        )

    def replay(self) -> None:
        """Repair the prices of quarantined sales and load those that nothing newer has replaced."""
        replay_quarantine(
            self.spark,
            self.args.quarantine,
            self._warehouse().sales,
            self.args.load_time,
        )

    def compact(self) -> None:
        """Merge the files of a Parquet table and leave its superseded rows behind."""
        compact_table(
            getattr(
                open_parquet_warehouse(self.spark, self.args.warehouse), self.args.table
            )
        )

    def monitor(self) -> None:
        """Bring one of the streaming outputs up to date."""
        locations = self.spark, self.args.inbox, self.args.output
        match self.args.what:
            case "revenue":
                update_daily_revenue(*locations)
            case "quality":
                update_quality_windows(*locations)
            case "new-sales":
                publish_new_sales(
                    *locations, *(table.read() for table in self._warehouse())
                )
            case "stock":
                publish_stock_alerts(*locations, self._warehouse().products.read())

    def export(self) -> None:
        """Publish the star schema as one wide table by month."""
        export_star(*(table.read() for table in self._warehouse()), self.args.output)

    def query(self) -> None:
        """Run a named query on a data folder or a Parquet warehouse."""
        query = available_queries()[self.args.name]
        rows = query(self.spark, self.args.data, *_parse_date_args(query, self.args.at))
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(truncate=40)

    def _warehouse(self, starting_from: str | None = None) -> Warehouse:
        if not self.args.warehouse.startswith("jdbc:"):
            return open_parquet_warehouse(
                self.spark, self.args.warehouse, starting_from
            )
        if starting_from:
            raise ValueError(
                "Only a warehouse in a folder can start from existing Parquet tables"
            )
        return open_database_warehouse(self._database(self.args.warehouse, "WAREHOUSE"))

    def _database(self, url: str, role: str) -> Database:
        variables = {
            name: f"STARLOAD_{role}_{name.upper()}" for name in ("user", "password")
        }
        login = {
            name: os.environ[variable]
            for name, variable in variables.items()
            if variable in os.environ
        }
        return Database(self.spark, url, login)

    def _feed(self) -> Feed:
        return FEEDS[self.args.feed].with_date_formats(self.args.date_format)

    def _sales_file(self) -> SalesFile:
        return read_sales_files(self.spark, self.args.csv, self.args.date_format)

    def _responses(self) -> DataFrame:
        if self.args.recorded_responses:
            return self.spark.read.schema(TABLE_SCHEMAS["api_reponses"]).parquet(
                self.args.recorded_responses
            )
        archive = VersionedFolder(
            self.spark, self.args.archive or new_scratch_path(self.spark, "responses")
        )
        return fetch_listings(
            customer_listings(self.spark, *self.args.service), archive, PageClient()
        )

    def _catalogue(self) -> tuple[DataFrame, ...]:
        if self.args.catalogue.startswith("jdbc:"):
            return read_catalogue(self._database(self.args.catalogue, "SOURCE"))
        return read_tables(self.spark, self.args.catalogue, "produits", "stocks")


def _parse_date_args(query: Callable[..., DataFrame], text: str | None) -> list[date]:
    """The day or time to pass to a query in place of its default, of the same type as that default."""
    if text is None:
        return []
    if not query.__defaults__:
        raise ValueError(f"{query.__name__} takes no day or time")
    return [type(query.__defaults__[0]).fromisoformat(text)]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load, check and report on the retail warehouse."
    )
    subcommands = parser.add_subparsers(dest="command", required=True)

    def command(
        method: Callable[[Commands], None], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = subcommands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        options.set_defaults(run=method, load_time=datetime.now(UTC), findings=None)
        if needs_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="a folder or a JDBC URL"
            )
        return options

    command(Commands.init).add_argument(
        "--starting-from", help="a data folder whose three tables to take over"
    )
    sales, customers, products, whole_run = map(
        command,
        (Commands.sales, Commands.customers, Commands.products, Commands.refresh),
    )
    exports, replay = map(command, (Commands.exports, Commands.replay))
    for options in (sales, customers, products, whole_run, replay):
        options.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="the audit time in UTC; default: now",
        )
    for options in (sales, whole_run):
        options.add_argument(
            "--csv",
            nargs="+",
            required=True,
            help="sales files or folders, read in name order",
        )
    for options in (customers, whole_run):
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--service", nargs="+", help="the base URL of each customer service"
        )
        source.add_argument(
            "--recorded-responses",
            help="Parquet responses to load in place of a live fetch",
        )
        options.add_argument(
            "--archive", help="a folder in which to keep the fetched responses"
        )
        options.add_argument(
            "--run-id", help="give the same id again to resume a run that stopped"
        )
    for options in (products, whole_run):
        options.add_argument(
            "--catalogue",
            required=True,
            help="a JDBC URL or a data folder with produits and stocks",
        )
    sales.add_argument("--quarantine", help="a folder for the rejected lines")
    customers.add_argument(
        "--retries",
        type=int,
        default=RetryPolicy.retries,
        help="after a failed listing",
    )
    exports.add_argument(
        "--delivery", nargs=2, action="append", required=True, metavar=("TIME", "PATH")
    )
    replay.add_argument(
        "--quarantine",
        required=True,
        help="a Parquet folder with the result of rejected_rows",
    )
    command(Commands.compact).add_argument("table", choices=Warehouse._fields)

    command(Commands.check)
    backlog, follow, monitor = map(
        command, (Commands.backfill, Commands.follow, Commands.monitor)
    )
    backlog.add_argument("feed", choices=FEEDS)
    follow.add_argument("feed", choices=[*FEEDS, SALES_FILES])
    for options in (backlog, follow, monitor):
        options.add_argument(
            "--inbox", required=True, help="the folder in which deliveries arrive"
        )
    for options in (sales, customers, whole_run, exports, backlog, follow):
        options.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further Spark date pattern",
        )
        options.add_argument(
            "--findings",
            help="a folder for the lists of refused batches and failed listings",
        )
    backlog.add_argument(
        "--one-by-one", action="store_true", help="commit each delivery on its own"
    )
    follow.add_argument(
        "--checkpoint",
        required=True,
        help="a folder that remembers which files were read",
    )
    monitor.add_argument("what", choices=("revenue", "quality", "new-sales", "stock"))
    for options in (monitor, command(Commands.export)):
        options.add_argument("--output", required=True, help="the folder to publish to")

    query = command(Commands.query, needs_warehouse=False)
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder that holds the tables")
    query.add_argument(
        "--at",
        help="the report day, model cutoff or load time, for a query that has one",
    )
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result; default: show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 after a failed listing, a refused batch or a failed quality check."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"starload {args.command}").getOrCreate()
    )
    if args.findings:
        spark.conf.set(FINDINGS_DIR_KEY, args.findings)
    try:
        with logged_step(args.command, args.load_time):
            args.run(Commands(spark, args))
    except (QualityError, IncompleteLoadError):
        return 1
    return 0
