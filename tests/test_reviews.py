"""Test review sheet export and import. The invalid sheets are synthetic."""

import csv
from pathlib import Path

import pytest

from jobsieve.plans import refresh, review
from jobsieve.schemas import ASSESSMENTS, REFUSED_SHEETS, REVIEW_FILES
from jobsieve.sources.sheets import read_returned_files, read_sheet
from jobsieve.sources.store import Store
from tests.support import (
    day,
    make_df,
    make_timestamp,
    posting,
    make_review_csv,
    values,
    write_tables,
)

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " padded ",
    '"',
    '""',
    '",\n"',
    "\\",
    'a\\"b',
    "#",
    "\x00",
    "NULL",
    "🐕",
]


@pytest.fixture
def store(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        positions=[
            posting(n, description=text, company_name=text, salary="")
            for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        assessments=[{"position_id": n, "value": 5} for n in (1, 2, 3, 4)],
    )
    return Store(spark, str(tmp_path / "store"), input_dir)


def submit_review_sheets(store, returned_at=make_timestamp(1), **csv_texts):
    files = [
        {"file_name": name, "returned_at": returned_at, "csv_text": csv_texts[name]}
        for name in csv_texts
    ]
    review.import_files(store, make_df(store.spark, REVIEW_FILES, files))
    return values(store.read(ASSESSMENTS), "position_id", "value")


def test_sheet_round_trips_after_scoring_in_place(spark, store):
    refresh.refresh(store)
    export_dir = review.export_sheet(store, day(21))
    assert values(
        read_sheet(spark, export_dir), "position_id", "company_name", "salary"
    ) == [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)]

    for part_file in Path(export_dir.removeprefix("file:")).glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as infile:
            header, *records = csv.reader(infile)
        with open(part_file, "w", newline="", encoding="utf-8-sig") as outfile:
            csv.writer(outfile).writerows(
                [header, *(["2.0", *record[1:]] for record in records)]
            )
    review.import_files(store, read_returned_files(spark, export_dir))

    reexport_dir = review.export_sheet(store, day(21))
    assert review.get_sheet_folder(store.snapshot(), day(21)) == reexport_dir
    assert values(read_sheet(spark, reexport_dir), "value") == [2] * len(
        EDGE_CASE_TEXTS
    )


def test_import_upserts_scores_including_blanks_and_rounds_half_away_from_zero(store):
    csv_text = make_review_csv(
        ("", 1), ("3.0", 2), ("2.5", 3), (" -2.5 ", "4.5"), line_end="\r\n"
    )
    assert submit_review_sheets(store, sheet=csv_text) == [
        (1, None),
        (2, 3),
        (3, 3),
        (4, 5),
        (5, -3),
    ]


def test_invalid_sheet_is_rejected_entirely_until_corrected(store, caplog):
    scores = submit_review_sheets(
        store,
        good=make_review_csv((1, 4)),
        short=make_review_csv((1, 1)) + "1,2\n",
        open_quote=make_review_csv((1, 1), ('"1', 2), (1, 3)),
        open_header='"' + make_review_csv((1, 1)),
        text=make_review_csv((1, 999), ("good", 2)),
        huge=make_review_csv(("2147483647.5", 1)),
        blank=make_review_csv((1, 1), (1, "")),
        unknown=make_review_csv((1, "9" * 28)),
        twice=make_review_csv((1, 1), (1, 2), (1, "1.4"), (1, 1)),
    )
    assert scores == [(1, 5), (2, 5), (3, 5), (4, 1)]
    assert values(store.read(REFUSED_SHEETS), *REFUSED_SHEETS.columns) == [
        ("blank", "blank_id", 2),
        ("huge", "value_range", 1),
        ("open_header", "field_count", 0),
        ("open_quote", "field_count", 2),
        ("short", "field_count", 2),
        ("text", "not_a_number", 2),
        ("twice", "repeated_id", 3),
        ("unknown", "unknown_id", 1),
    ]
    assert "repeated_id" in caplog.text

    assert submit_review_sheets(store, twice=make_review_csv((1, 1)))[0] == (1, 1)
    assert "twice" not in values(store.read(REFUSED_SHEETS), "sheet_name")


def test_older_sheet_does_not_overwrite_newer_scores(store):
    submit_review_sheets(store, make_timestamp(2), newer=make_review_csv((2, 1)))
    assert submit_review_sheets(
        store, make_timestamp(1), older=make_review_csv((1, 1), (1, 2))
    )[:2] == [(1, 2), (2, 1)]


def test_every_malformed_file_is_reported(spark, store):
    csv_texts = {f"{n:03d}": "header\nshort" for n in range(150)} | {
        "ok": make_review_csv((1, 1))
    }
    files = [
        {
            "file_name": name,
            "returned_at": make_timestamp(1),
            "csv_text": csv_texts[name],
        }
        for name in csv_texts
    ]
    assert values(
        review.stage_files(store, make_df(spark, REVIEW_FILES, files)), "sheet_name"
    ) == ["ok"]
    assert values(store.read(REFUSED_SHEETS), "sheet_name") == list(csv_texts)[:150]
