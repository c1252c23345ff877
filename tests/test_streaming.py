"""Test that streaming matches batch despite out-of-order or duplicate data, crashes and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobsieve import schemas
from jobsieve.cli import STREAMS
from jobsieve.operators.boards import ACTIVE_BOARDS
from jobsieve.operators.extraction import extract_offers
from jobsieve.operators.validation import split_invalid
from jobsieve.plans import ingest
from jobsieve.queries import loading, statement, streams
from jobsieve.schemas import BOARD_PAGES, LIVE_SHORTLIST, OFFERS, POSITIONS, QUARANTINE
from jobsieve.sources.store import Store
from jobsieve.streaming import feedback, monitors, offers, pages, runner
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    offer,
    posting,
    read_rows,
    run_in_duckdb,
    make_review_csv,
    values,
    write_tables,
)


class CrashingStore(Store):
    """A store that fails its next transaction 'before' or 'after' commit, as set by `crash`."""

    crash = None

    @contextmanager
    def transaction(self):
        crash_point, self.crash = self.crash, None
        with super().transaction() as transaction:
            yield transaction
            if crash_point == "before":
                raise InterruptedError
        if crash_point == "after":
            raise InterruptedError


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("inputs"), **make_edge_case_tables(seed=6)
    )


@pytest.fixture(scope="module")
def after_crashes(spark, inputs, tmp_path_factory):
    """Run every streaming job and return a function that gets its final snapshot by job name.

    Each job receives duplicate records and crashes once before and once after a commit.
    """

    def run_with_crashes(job, table, work_dir):
        rows = read_rows(inputs, table)
        random.Random(0).shuffle(rows)
        landing_dir = work_dir / "landing"
        landing_dir.mkdir()
        store = CrashingStore(spark, str(work_dir / "store"), inputs)

        def process_available_files():
            job(
                store, runner.read_file_stream(spark, str(landing_dir), table, 1)
            ).awaitTermination()

        for batch_index, crash_point in enumerate(["before", "after", None]):
            batch = make_arrow_table(table, rows[batch_index::3] * 2 + rows[:5])
            pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
            if crash_point:
                store.crash = crash_point
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    process_available_files()
            process_available_files()
        return store.snapshot()

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        futures = {
            n: pool.submit(run_with_crashes, *STREAMS[n], tmp_path_factory.mktemp(n))
            for n in STREAMS
        }
    return lambda name: futures[name].result()


def assert_matches_sql(actual_df, inputs, query_name):
    columns, expected = run_in_duckdb(inputs, statement(query_name))
    assert expected
    assert_same_rows(actual_df.select(*columns), expected)


def test_bronze_and_quarantine_match_batch(after_crashes, inputs):
    snapshot = after_crashes("bronze")
    assert_matches_sql(snapshot.read(POSITIONS), inputs, "stream_offers_upsert")
    _, invalid_rows = run_in_duckdb(inputs, statement("offers_quarantine"))
    assert set(values(snapshot.read(QUARANTINE), "card_pos")) == {
        row["card_pos"] for row in invalid_rows
    }


def test_shortlist_matches_batch(after_crashes, inputs):
    snapshot = after_crashes("shortlist")
    assert_matches_sql(snapshot.read(LIVE_SHORTLIST), inputs, "stream_shortlist")


def test_alerts_are_emitted_once_per_qualifying_url(after_crashes, inputs):
    snapshot = after_crashes("alerts")
    _, qualifying_rows = run_in_duckdb(inputs, statement("alert_worthy_offers"))
    assert values(snapshot.read(schemas.ALERTS), "url") == sorted(
        {row["url"] for row in qualifying_rows}
    )


def test_board_health_matches_batch(after_crashes, inputs):
    snapshot = after_crashes("health")
    assert_matches_sql(
        snapshot.read(schemas.BOARD_HEALTH), inputs, "stream_board_health"
    )


def test_expirations_match_batch(after_crashes, inputs):
    snapshot = after_crashes("sightings")
    assert_matches_sql(
        monitors.find_expirations(snapshot), inputs, "stream_posting_expiry"
    )


def test_review_import_matches_batch(after_crashes, inputs):
    snapshot = after_crashes("reviews")
    scores_df = snapshot.read(schemas.ASSESSMENTS).where("position_id IS NOT NULL")
    assert_matches_sql(scores_df, inputs, "review_import")


def test_page_ingest_matches_batch(spark, after_crashes, inputs):
    bronze_df = after_crashes("pages").read(POSITIONS)
    batch_df = loading.board_ingest(spark, inputs)
    assert_same_rows(bronze_df.drop("position_id"), batch_df.drop("position_id"))


def test_page_ingest_quarantines_each_invalid_offer_once(after_crashes):
    snapshot = after_crashes("pages")
    _, invalid_df = split_invalid(
        extract_offers(snapshot.read(BOARD_PAGES), ACTIVE_BOARDS)
    )
    quarantined_keys = values(snapshot.read(QUARANTINE), *schemas.SIGHTING_KEY)
    assert len(set(quarantined_keys)) == len(quarantined_keys)
    assert quarantined_keys
    assert_same_rows(snapshot.read(QUARANTINE), invalid_df)


def test_card_details_match_reference_query(spark, after_crashes, inputs):
    snapshot = after_crashes("fetches")
    assert_same_rows(
        snapshot.read(schemas.CARD_DETAILS), streams.stream_card_details(spark, inputs)
    )


def test_concurrent_streams_share_one_store(spark, inputs, tmp_path):
    store = Store(spark, str(tmp_path / "store"), inputs)
    jobs = (
        offers.keep_bronze_current,
        offers.keep_shortlist_current,
        monitors.watch_board_health,
    )
    stream_df = runner.replay_as_stream(store.snapshot(), OFFERS, batches=2)
    for query in [job(store, stream_df) for job in jobs]:
        query.awaitTermination()
    assert_matches_sql(store.read(POSITIONS), inputs, "stream_offers_upsert")
    assert_matches_sql(store.read(LIVE_SHORTLIST), inputs, "stream_shortlist")
    assert_matches_sql(store.read(schemas.BOARD_HEALTH), inputs, "stream_board_health")


def test_multi_file_backlog_is_streamed_in_place(spark, tmp_path):
    backlog_df = make_df(
        spark, OFFERS, [offer(f"u/{n}", make_timestamp(1)) for n in range(12)]
    )
    backlog_df.repartition(6).write.parquet(str(tmp_path / "offers.parquet"))
    store = Store(spark, str(tmp_path))
    offers.keep_bronze_current(
        store, runner.replay_as_stream(store.snapshot(), OFFERS)
    ).awaitTermination()
    assert store.newest_version() == 3
    assert values(store.read(POSITIONS), "position_id") == list(range(1, 13))


def test_shortlist_reflects_late_arriving_offers_and_external_writes(spark, tmp_path):
    existing_rows = [posting(1, title="Old", company_name="A")]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", positions=existing_rows),
    )

    def make_offer_df(url, day_number, title):
        return make_df(
            spark,
            OFFERS,
            [offer(url, make_timestamp(day_number), title=title, company_name="A")],
        )

    def merge_and_read_shortlist(*offer_args):
        with store.transaction() as transaction:
            offers.merge_into_shortlist(transaction, make_offer_df(*offer_args))
        return values(store.read(LIVE_SHORTLIST), "url", "title")

    assert merge_and_read_shortlist("u/5", 9, "Dev") == [("u/5", "Dev")]
    # Deduplication drops the only current posting for a stale duplicate whose URL sorts first.
    assert merge_and_read_shortlist("u/4", 0, "Dev") == [("u/1", "Old")]
    # An even earlier offer changes the stale posting's title, so it is no longer a duplicate.
    assert merge_and_read_shortlist("u/4", -1, "Other") == [("u/5", "Dev")]
    assert values(store.read(POSITIONS), "position_id", "url") == [
        (1, "u/1"),
        (2, "u/5"),
        (3, "u/4"),
    ]
    ingest.load_offers(store, make_offer_df("u/6", 9, "Loaded"))
    assert merge_and_read_shortlist("u/7", 2, "Stale") == [
        ("u/5", "Dev"),
        ("u/6", "Loaded"),
    ]


def test_later_detail_page_enriches_or_retracts_listing_offers(spark, tmp_path):
    new_url = "https://alder.example/new"
    known_url = "https://alder.example/known"
    existing_rows = [posting(1, url=known_url, title="Stored")]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", positions=existing_rows),
    )

    def merge_and_read_bronze(kind, day_number, html, urls):
        page = {
            "source_name": "alder",
            "kind": kind,
            "fetched_at": make_timestamp(day_number),
            "html": html,
        }
        with store.transaction() as transaction:
            pages.merge_pages(
                transaction,
                make_df(spark, BOARD_PAGES, [page | {"url": url} for url in urls]),
            )
        return values(store.read(POSITIONS), "position_id", "title", "date_registered")

    def merge_detail_pages(day_number, title):
        payload = '{"props": {"pageProps": {"offer": {"title": "' + title + '"}}}}'
        return merge_and_read_bronze(
            "detail",
            day_number,
            f"<script id=__NEXT_DATA__>{payload}</script>",
            [new_url, known_url],
        )

    cards_html = "".join(
        f'<div item="[object Object]"><a href=/{slug}></a></div>'
        for slug in ("new", "known")
    )
    bronze_rows = merge_and_read_bronze("listing", 5, cards_html, ["l/1", "l/2", "l/3"])
    assert bronze_rows == [(1, "Stored", day(5)), (2, "", day(5))]
    assert merge_detail_pages(6, "Dev") == [(1, "Stored", day(5)), (2, "Dev", day(5))]
    assert merge_detail_pages(7, "x" * 501) == [(1, "Stored", day(1))]
    assert values(store.read(QUARANTINE), "url") == [known_url] * 3 + [new_url] * 3
    assert merge_detail_pages(8, "Back") == [(1, "Stored", day(5)), (2, "Back", day(5))]
    assert store.read(QUARANTINE).isEmpty()
    merge_detail_pages(9, "y" * 501)
    assert values(store.read(QUARANTINE), "title") == ["y" * 501] * 6


def test_review_sheet_duplicated_within_one_batch_is_accepted(spark, tmp_path):
    # Synthetic review sheets.
    csv_by_name = {
        "sound": make_review_csv((5, 1)),
        "repeats_an_id": make_review_csv((4, 2), (4, 2)),
    }
    files = [
        {"file_name": n, "returned_at": make_timestamp(1), "csv_text": csv_by_name[n]}
        for n in csv_by_name
    ] * 2
    store = Store(
        spark,
        write_tables(tmp_path, positions=[posting(1), posting(2)], review_files=files),
    )
    stream_df = runner.replay_as_stream(
        store.snapshot(), schemas.REVIEW_FILES, batches=1
    )
    feedback.import_reviews(store, stream_df).awaitTermination()
    assert values(store.read(schemas.ASSESSMENTS), "position_id", "value") == [(1, 5)]
    assert values(store.read(schemas.REFUSED_SHEETS), "sheet_name") == ["repeats_an_id"]


@pytest.mark.parametrize("job", [monitors.watch_board_health, monitors.track_sightings])
def test_monitors_tolerate_malformed_records_and_are_stateless(spark, tmp_path, job):
    # A synthetic offer and a deliberately truncated copy of it.
    line = '{"url": "u", "fetched_at": "2024-07-01T10:00:00", "listing_url": "l", "card_pos": 0}'
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.json").write_text(f"{line[:30]}\n{line}\n")
    store = Store(spark, str(tmp_path / "store"))
    query = job(
        store, runner.read_file_stream(spark, f"{tmp_path}/landing", OFFERS, 1, "json")
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert values(store.read(schemas.REFUSED_LINES), "outcome", "line") == [
        ("malformed", line[:30])
    ]
    assert (
        store.read(schemas.BOARD_HEALTH).count()
        + store.read(schemas.SIGHTING_DAYS).count()
        == 1
    )
