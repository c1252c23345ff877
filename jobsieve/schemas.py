"""Definitions of all tables the library reads or writes. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their SQL types, and upsert key.

    ``bookkeeping`` holds internal metadata columns, visible only to the jobs that maintain the
    table. Rows that fail the ``shown`` predicate are also hidden from other readers. ``partition``
    is a SQL expression for a row's partition number and must be stable for a given key. If
    ``order`` is set, each task sorts its rows locally and writes them without a shuffle, which
    suits large tables with few partitions. Incoming rows missing a ``required`` column are
    rejected. A ``derived`` table starts out empty and is populated by a job.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    shown: str = "true"
    partition: str | None = None
    order: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    derived: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def is_hashed(self) -> bool:
        return "{buckets}" in (self.partition or "")

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        return {**self.types, **self.bookkeeping}

    @property
    def stored_ddl(self) -> str:
        return to_ddl(self.stored_types)


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _hash_partition(column: str) -> str:
    return f"pmod(xxhash64({column}), {{buckets}})"


def _day_partition(column: str) -> str:
    return f"date_format({column}, 'yyyyMMdd')"


def _month_partition(column: str) -> str:
    return f"date_format({column}, 'yyyyMM')"


DECIMAL_TYPE = "decimal(38,10)"

OFFER_FIELDS = (
    "url",
    "title",
    "description",
    "key_words",
    "source_name",
    "category",
    "salary",
    "type_of_work",
    "experience",
    "employment_type",
    "operating_mode",
    "company_name",
)
CONTENT_FIELDS = OFFER_FIELDS[1:]

# Columns that are trimmed and translated to canonical values in silver.
ATTRIBUTE_COLUMNS = ("type_of_work", "experience", "employment_type", "operating_mode")

# Composite key of a sighting. Column order matters because this is also the sort key.
_SIGHTING_TYPES = {
    "fetched_at": "timestamp_ntz",
    "listing_url": "string",
    "card_pos": "int",
}
SIGHTING_KEY = tuple(_SIGHTING_TYPES)

# Maximum length of each offer field in bronze, in code points; descriptions have no limit.
MAX_FIELD_LENGTHS = {
    "url": 1000,
    "title": 500,
    "key_words": 2000,
    "source_name": 200,
    "category": 200,
    "salary": 200,
    "type_of_work": 200,
    "experience": 200,
    "employment_type": 200,
    "operating_mode": 200,
    "company_name": 200,
}

# Initial surrogate key values for empty tables.
FIRST_POSITION_ID = 1
FIRST_COMPANY_ID = 1000
FIRST_SENDOUT_ID = 1000

_POSTING_TYPES = {
    "position_id": "bigint",
    "company_id": "bigint",
    **_string_columns("title", "description", "key_words", "k_words_desc", "url"),
    **_string_columns("source_name", "category", "salary"),
    "date_registered": "date",
    **_string_columns(*ATTRIBUTE_COLUMNS, "company_name"),
}

# Schema of a review sheet record, in field order.
SHEET_RECORD_TYPES = {
    "value": DECIMAL_TYPE,
    **_POSTING_TYPES,
    "position_id": DECIMAL_TYPE,
    "company_id": DECIMAL_TYPE,
    "date_registered": "string",
}

BOARD_PAGES = Table(
    "board_pages",
    {
        **_string_columns("url", "source_name", "kind", "html"),
        "fetched_at": "timestamp_ntz",
    },
    required=("url", "source_name", "kind", "fetched_at"),
)
OFFERS = Table(
    "offers",
    {**_string_columns(*OFFER_FIELDS), **_SIGHTING_TYPES},
    required=SIGHTING_KEY,
)
POSITIONS = Table(
    "positions",
    _POSTING_TYPES,
    key=("position_id",),
    bookkeeping={
        "first_sighting": f"struct<{to_ddl(_SIGHTING_TYPES)}>",
        "before_listing": "struct<stored boolean, day date>",
    },
    # Soft-delete a streamed posting whose offers are all invalid, so it keeps its ID if it returns.
    shown="date_registered IS NOT NULL OR before_listing.stored IS NOT FALSE",
    partition=_hash_partition("url"),
)
CANDIDATES = Table("candidates", _POSTING_TYPES)
COMPANIES = Table(
    "companies",
    {
        "company_id": "bigint",
        "company_name": "string",
        "score": DECIMAL_TYPE,
        **_string_columns("score_source", "company_size", "comment"),
    },
    key=("company_id",),
)
TRANSLATION_RULES = Table(
    "translation_rules",
    {"id_": "bigint", **_string_columns("pkey", "pvalue")},
    key=("id_",),
)
FILTER_RULES = Table(
    "filter_rules",
    {"id_": "bigint", **_string_columns("pkey", "pvalue", "plogic", "pcolumn")},
    key=("id_",),
)
ASSESSMENTS = Table(
    "assessments",
    {"position_id": "bigint", "value": "int"},
    key=("position_id",),
    bookkeeping={"returned_at": "timestamp_ntz", "sheet_name": "string"},
    partition=_hash_partition("position_id"),
)
APPLICATIONS = Table(
    "applications",
    {
        "sendout_id": "bigint",
        "position_id": "bigint",
        "applied_date": "date",
        "status": "string",
        "status_start_date": "date",
        "status_end_date": "date",
        **_string_columns("hr_person", "other_people", "comments"),
    },
    key=("sendout_id",),
    bookkeeping={
        "origin_id": "bigint",
        "request_id": "bigint",
        "dated_by_request": "boolean",
    },
    partition=_hash_partition("position_id"),
)
REJECTION_REQUESTS = Table(
    "rejection_requests",
    {
        "request_id": "bigint",
        "position_id": "bigint",
        "comment": "string",
        "requested_at": "timestamp_ntz",
    },
    required=("request_id", "requested_at"),
)
REVIEW_FILES = Table(
    "review_files",
    {"file_name": "string", "returned_at": "timestamp_ntz", "csv_text": "string"},
)
REVIEW_ROWS = Table(
    "review_rows",
    {
        "sheet_name": "string",
        "returned_at": "timestamp_ntz",
        **SHEET_RECORD_TYPES,
        "position_id": "bigint",
        "company_id": "bigint",
    },
)

SILVER = Table(
    "silver",
    _POSTING_TYPES,
    partition=_month_partition("date_registered"),
    order=("date_registered",),
    derived=True,
)
EXCLUDED = Table("excluded", {"position_id": "bigint"}, derived=True)
QUARANTINE = Table(
    "quarantine",
    {**OFFERS.types, "reasons": "string"},
    key=SIGHTING_KEY,
    # Reasons are set to null when a late-arriving detail page makes a streamed offer valid.
    shown="reasons IS NOT NULL",
    partition=_month_partition("fetched_at"),
    derived=True,
)
REFUSED_LINES = Table(
    "refused_lines",
    _string_columns("file", "outcome", "line"),
    partition=_hash_partition("file"),
    derived=True,
)
LANDED_PAGES = Table(
    "landed_pages",
    {**BOARD_PAGES.types, "file": "string"},
    partition=_day_partition("fetched_at"),
    derived=True,
)
# IDs are assigned sequentially, so a single review sheet spans only a few range partitions.
POSITION_IDS = Table(
    "position_ids",
    {"position_id": "bigint"},
    partition="pmod(shiftright(position_id, 24), 1024)",
    derived=True,
)
REVIEW_SHEET = Table("review_sheet", {"value": "int", **_POSTING_TYPES}, derived=True)
REFUSED_SHEETS = Table(
    "refused_sheets",
    {**_string_columns("sheet_name", "verdict"), "first_bad_record": "int"},
    key=("sheet_name",),
    shown="verdict <> 'ok'",
    derived=True,
)
APPLIED_REQUESTS = Table(
    "applied_requests",
    REJECTION_REQUESTS.types,
    partition=_hash_partition("request_id"),
    derived=True,
)
DAILY_SHORTLISTS = Table(
    "daily_shortlists",
    {"run_day": "date", **_string_columns("url", "title", "company_name")},
    derived=True,
)

LISTED_CARDS = Table(
    "listed_cards",
    {
        **_SIGHTING_TYPES,
        **_string_columns("source_name", "url"),
        "wants_details": "boolean",
        "card_fields": "map<string,string>",
    },
    partition=_day_partition("fetched_at"),
    derived=True,
)
CARD_ENDS = Table(
    "card_ends", LISTED_CARDS.types, partition=_hash_partition("url"), derived=True
)
DETAIL_FIELDS = Table(
    "detail_fields",
    {
        "url": "string",
        "captured_at": "timestamp_ntz",
        "by_board": "map<string,map<string,string>>",
    },
    partition=_hash_partition("url"),
    derived=True,
)
DETAIL_CAPTURES = Table(
    "detail_captures",
    {"url": "string", "fetched_at": "timestamp_ntz"},
    partition=_day_partition("fetched_at"),
    derived=True,
)
CARD_DETAILS = Table(
    "card_details",
    {
        "listing_url": "string",
        "fetched_at": "timestamp_ntz",
        "card_pos": "int",
        "url": "string",
        "detail_fetched_at": "timestamp_ntz",
    },
    key=SIGHTING_KEY,
    partition=_day_partition("fetched_at"),
    derived=True,
)
POSTINGS_BY_JOB = Table(
    "postings_by_job",
    {
        "job": "bigint",
        "position_id": "bigint",
        **_string_columns(
            "url", "title", "company_name", "key_words", "k_words_desc", "experience"
        ),
        "date_registered": "date",
    },
    key=("job", "position_id"),
    bookkeeping={"has_left": "boolean"},
    shown="has_left IS NULL",
    partition=_hash_partition("job"),
    derived=True,
)
CURRENT_POSTINGS = Table("current_postings", POSTINGS_BY_JOB.types, derived=True)
LIVE_SHORTLIST = Table(
    "live_shortlist",
    {
        **_string_columns("url", "title", "company_name", "k_words_desc", "experience"),
        "date_registered": "date",
    },
    derived=True,
)
ALERTS = Table(
    "alerts",
    {
        "url": "string",
        "fetched_at": "timestamp_ntz",
        **_string_columns("title", "k_words_desc"),
    },
    partition=_hash_partition("url"),
    derived=True,
)
HEALTH_FACTS = Table(
    "health_facts",
    {
        **_string_columns("source_name", "subject"),
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("is_sighting", "is_invalid", "is_blank"), "boolean"),
    },
    partition=_day_partition("hour_start"),
    derived=True,
)
BOARD_HEALTH = Table(
    "board_health",
    {
        "source_name": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("sightings", "invalid", "blank", "urls"), "bigint"),
    },
    key=("source_name", "hour_start"),
    derived=True,
)
SIGHTING_DAYS = Table(
    "sighting_days",
    {
        "url": "string",
        "day": "date",
        **dict.fromkeys(("first_at", "last_at", "back_at"), "timestamp_ntz"),
    },
    key=("url", "day"),
    partition=_hash_partition("url"),
    derived=True,
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
