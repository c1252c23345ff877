"""End-to-end tests for CLI commands that share a store."""

import pyarrow.parquet as pq
import pytest

from jobsieve.cli import main
from jobsieve.queries import all_queries
from jobsieve.schemas import APPLICATIONS, ASSESSMENTS, OFFERS, POSITIONS
from jobsieve.sources.store import open_tables
from tests.support import (
    make_arrow_table,
    make_timestamp,
    offer,
    posting,
    read_rows,
    make_review_csv,
    values,
    write_tables,
)


def test_jobs_and_reports_share_a_store(spark, small_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]

    def run_sql(statement, *options):
        output_path = str(tmp_path / f"result-{len(list(tmp_path.iterdir()))}")
        assert (
            main(["sql", statement, *store_args, "--output", output_path, *options])
            == 0
        )
        return spark.read.parquet(output_path)

    assert (
        main(["daily-run", *store_args, "--inputs", small_dir, "--date", "2024-07-07"])
        == 0
    )
    assert capsys.readouterr().out.strip().endswith("data24_07_07")

    (tmp_path / "sheets").mkdir()
    scored_position_id = read_rows(small_dir, POSITIONS)[0]["position_id"]
    (tmp_path / "sheets" / "scored.csv").write_text(
        make_review_csv((77, scored_position_id))
    )
    assert main(["import-sheets", *store_args, "--from", str(tmp_path / "sheets")]) == 0
    renamed_df = run_sql(
        "SELECT position_id FROM assessments WHERE value = 77", "--columns", "id"
    )
    assert values(renamed_df, "id") == [scored_position_id]

    (tmp_path / "landing").mkdir()
    offers_table = make_arrow_table(
        OFFERS, [offer("u/new", make_timestamp(60), title="Dev")]
    )
    pq.write_table(offers_table, tmp_path / "landing" / "1.parquet")
    assert (
        main(["stream", "bronze", *store_args, "--from", str(tmp_path / "landing")])
        == 0
    )
    assert main(["refresh", *store_args]) == 0
    assert values(run_sql("SELECT * FROM gold_shortlist"), "url") == ["u/new"]

    assert main(["query", "review_queue", *store_args]) == 0
    assert "Dev" in capsys.readouterr().out


def test_put_and_reject_commands_update_applications(spark, tmp_path):
    store_path = str(tmp_path / "store")
    input_path = str(tmp_path / "sent.parquet")
    application = {"sendout_id": 1000, "position_id": 7, "status": "applied"}
    pq.write_table(make_arrow_table(APPLICATIONS, [application] * 2), input_path)
    with pytest.raises(ValueError, match="repeated"):
        main(["put", "applications", "--store", store_path, "--from", input_path])

    pq.write_table(make_arrow_table(APPLICATIONS, [application]), input_path)
    assert (
        main(["put", "applications", "--store", store_path, "--from", input_path]) == 0
    )
    assert main(["reject", "7", "No reply", "--store", store_path]) == 0
    assert main(["reject", "7", "--store", store_path]) == 0
    history_df = open_tables(spark, store_path).read(APPLICATIONS)
    assert values(history_df, "sendout_id", "status", "comments") == [
        (1000, "applied", None),
        (1001, "rejected", "No reply"),
        (1002, "rejected", None),
    ]


def test_streams_review_sheets_from_directory(spark, tmp_path):
    store_path = write_tables(tmp_path / "store", positions=[posting(1), posting(2)])
    (tmp_path / "back").mkdir()
    for position_id in (1, 2):
        (tmp_path / "back" / f"{position_id}.csv").write_text(
            make_review_csv((5, position_id))
        )
        assert (
            main(
                [
                    "stream",
                    "reviews",
                    "--store",
                    store_path,
                    "--from",
                    str(tmp_path / "back"),
                ]
            )
            == 0
        )
    assessments_df = open_tables(spark, store_path).read(ASSESSMENTS)
    assert values(assessments_df, "position_id", "value") == [(1, 5), (2, 5)]


def test_lists_every_query_with_its_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
