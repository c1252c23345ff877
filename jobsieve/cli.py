"""Run the jobs and reports from a shell or from ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from jobsieve import schemas
from jobsieve.analytics.search import search_postings
from jobsieve.operators import dedupe
from jobsieve.operators.boards import ACTIVE_BOARDS, ALL_BOARDS, choose_board
from jobsieve.operators.constraints import require_unique_key
from jobsieve.plans import catalog, daily, ingest, refresh, rejections, review
from jobsieve.queries import all_queries
from jobsieve.session import build_session
from jobsieve.sources.sheets import read_returned_files
from jobsieve.sources.store import Store, open_tables
from jobsieve.streaming import feedback, monitors, offers, pages, runner

# Each streaming job with the table whose rows it is fed.
STREAMS = {
    "bronze": (offers.keep_bronze_current, schemas.OFFERS),
    "shortlist": (offers.keep_shortlist_current, schemas.OFFERS),
    "alerts": (offers.alert_on_new_postings, schemas.OFFERS),
    "health": (monitors.watch_board_health, schemas.OFFERS),
    "sightings": (monitors.track_sightings, schemas.OFFERS),
    "pages": (pages.ingest_continuously, schemas.BOARD_PAGES),
    "fetches": (pages.watch_detail_fetches, schemas.BOARD_PAGES),
    "reviews": (feedback.import_reviews, schemas.REVIEW_FILES),
    "rejections": (feedback.apply_rejections, schemas.REJECTION_REQUESTS),
}

MANUAL_TABLES = {
    name: schemas.TABLES[name]
    for name in ("companies", "applications", "translation_rules", "filter_rules")
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobsieve").setLevel(logging.INFO)
    return args.run(args) or 0


def _daily_run(args: argparse.Namespace) -> None:
    """Load the captured pages, refresh the shortlist and export the day's sheet."""
    inputs = args.inputs or args.store
    boards = args.boards or ACTIVE_BOARDS
    print(daily.daily_run(build_session(), inputs, args.store, args.date, boards))


def _load_pages(args: argparse.Namespace) -> None:
    """Load a landing folder of JSON-lines page captures into bronze."""
    ingest.ingest_landing(_store(args), args.path, args.boards or ACTIVE_BOARDS)


def _import_dump(args: argparse.Namespace) -> None:
    """Replace the tables that a plain-text PostgreSQL dump holds."""
    ingest.import_dump(_store(args), args.path)


def _load_offers(args: argparse.Namespace) -> None:
    """Load Parquet files of extracted offers into bronze."""
    ingest.load_offers(_store(args), _read_parquet(args.path, schemas.OFFERS))


def _refresh(args: argparse.Namespace) -> int:
    """Tag bronze and rebuild silver and gold; the status is 1 if that is refused."""
    prefer = dedupe.ORDER_BY_NEWEST if args.keep_newest else dedupe.ORDER_BY_URL
    return 0 if refresh.try_refresh(_store(args), prefer) else 1


def _retag(args: argparse.Namespace) -> None:
    """Bring bronze's stored tags up to the present keyword rules."""
    refresh.retag_postings(_store(args))


def _register_companies(args: argparse.Namespace) -> None:
    """Add the employers that are not assessed yet to the company table."""
    refresh.register_companies(_store(args))


def _export_sheet(args: argparse.Namespace) -> None:
    """Export the published shortlist as a review sheet."""
    print(review.export_sheet(_store(args), args.date or date.today()))


def _import_sheets(args: argparse.Namespace) -> None:
    """Import the scores in returned CSV files."""
    store = _store(args)
    review.import_files(store, read_returned_files(store.spark, args.path))


def _reject(args: argparse.Namespace) -> None:
    """Record that the application for one posting was rejected today."""
    rejections.reject_posting(
        _store(args),
        args.position_id,
        args.comment,
        only_newly_closed=args.only_newly_closed,
    )


def _load_rejections(args: argparse.Namespace) -> None:
    """Apply Parquet files of rejection requests to the application history."""
    requests = _read_parquet(args.path, schemas.REJECTION_REQUESTS)
    rejections.record_rejections(
        _store(args), requests, only_newly_closed=args.only_newly_closed
    )


def _put(args: argparse.Namespace) -> None:
    """Insert or change rows of a hand-kept table from Parquet files, by their id."""
    table = MANUAL_TABLES[args.table]
    with _store(args).transaction() as transaction:
        rows = _read_parquet(args.path, table)
        require_unique_key(rows, table.key)
        if not args.replace:
            others = transaction.read(table, bookkeeping=True).join(
                rows, [*table.key], "left_anti"
            )
            rows = others.unionByName(rows, allowMissingColumns=True)
        # An edit may move a row to another partition, so the table is written whole.
        transaction.replace(table, rows)


def _stream(args: argparse.Namespace) -> None:
    """Feed a streaming job the files that land in a folder."""
    job, table = STREAMS[args.job]
    store = _store(args)
    batch_size = args.files_per_batch
    if table is schemas.REVIEW_FILES:
        rows = read_returned_files(store.spark, args.path, batch_size)
    else:
        rows = runner.read_file_stream(
            store.spark, args.path, table, batch_size, args.format
        )
    chosen = (
        {"boards": args.boards} if args.boards and table is schemas.BOARD_PAGES else {}
    )
    job(store, rows, args.every, **chosen).awaitTermination()


def _search(args: argparse.Namespace) -> None:
    """Find the current postings that are most relevant to each of some searches."""
    positions = open_tables(build_session(), args.store).read(schemas.POSITIONS)
    _write_or_show(
        search_postings(positions, args.searches).orderBy("place", "search"), args
    )


def _sql(args: argparse.Namespace) -> None:
    """Run SQL over the tables and views."""
    spark = build_session()
    catalog.register_all(open_tables(spark, args.store))
    _write_or_show(catalog.run_sql(spark, args.statement, args.columns), args)


def _query(args: argparse.Namespace) -> None:
    """Run a named query. The store is left unchanged."""
    _write_or_show(all_queries()[args.name](build_session(), args.store), args)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {_get_doc_summary(query)}")


def _list_unused(args: argparse.Namespace) -> None:
    """List the store's folders that the newest commit does not use."""
    for folder in open_tables(build_session(), args.store).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    job = argparse.ArgumentParser(add_help=False, parents=[stored])
    job.add_argument(
        "--inputs", help="a folder with <table>.parquet for tables the store lacks"
    )
    dated = argparse.ArgumentParser(add_help=False, parents=[job])
    dated.add_argument(
        "--date", type=date.fromisoformat, help="the day that names the sheet"
    )
    fed = argparse.ArgumentParser(add_help=False, parents=[job])
    fed.add_argument(
        "--from", dest="path", required=True, help="where the incoming files lie"
    )
    crawled = argparse.ArgumentParser(add_help=False)
    crawled.add_argument(
        "--board",
        dest="boards",
        action="append",
        type=choose_board,
        metavar="NAME[=BASE_URL]",
        help=f"a board whose pages count, of {', '.join(board.name for board in ALL_BOARDS)}",
    )
    rejecting = argparse.ArgumentParser(add_help=False)
    rejecting.add_argument(
        "--only-newly-closed",
        action="store_true",
        help="reject only the statuses still open",
    )
    report = argparse.ArgumentParser(add_help=False, parents=[stored])
    report.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    report.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = _get_doc_summary(run)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        added.set_defaults(run=run)
        return added

    command(_daily_run, dated, crawled)
    command(_export_sheet, dated)
    command(_load_pages, fed, crawled)
    for run in (_load_offers, _import_sheets, _import_dump):
        command(run, fed)
    for run in (_retag, _register_companies):
        command(run, job)
    command(_refresh, job).add_argument(
        "--keep-newest",
        action="store_true",
        help="of duplicates, keep the one seen last",
    )
    command(_load_rejections, fed, rejecting)
    reject = command(_reject, job, rejecting)
    reject.add_argument("position_id", type=int)
    reject.add_argument("comment", nargs="?")
    put = command(_put, fed)
    put.add_argument("table", choices=MANUAL_TABLES)
    put.add_argument(
        "--replace", action="store_true", help="drop the rows that are not given"
    )
    stream = command(_stream, fed, crawled)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="reviews are always CSV",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command(_search, report).add_argument("searches", nargs="+", metavar="SEARCH")
    sql = command(_sql, report)
    sql.add_argument("statement")
    sql.add_argument("--columns", nargs="+", default=(), help="new names, by position")
    command(_query, report).add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    command(_list_queries)
    command(_list_unused, stored)
    return parser


def _store(args: argparse.Namespace) -> Store:
    return Store(build_session(), args.store, args.inputs)


def _read_parquet(path: str, table: schemas.Table) -> DataFrame:
    return build_session().read.schema(table.ddl).parquet(path)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
