"""Small random edge-case tables with many nulls, blanks, ties, duplicates and near-duplicates.

All data is synthetic, including the deliberately malformed review sheets.
"""

import random
from decimal import Decimal

from jobsieve import schemas
from tests.awkward_pages import PageFactory
from tests.support import day, make_timestamp

TITLES = [
    None,
    "",
    " ",
    "Dev",
    "Dev",
    "dev ",
    "Senior Dev",
    "junior 100% dev",
    "Sales\nLead",
    "Ż",
]
SIMILAR_NAMES = ["Acme", "Acme", " ACME ", "Acne", "Acmee", "Łoś", "Łos"]
EMPLOYERS = [None, "", " ", *SIMILAR_NAMES, "B", "Beta\t", "🐕o"]
ATTRIBUTES = [
    None,
    "",
    " ",
    "a",
    " a ",
    "b",
    "c",
    "d",
    "\ta",
    "junior",
    "senior",
    "middle",
]
SKILLS = [
    *(None, "", "{}", "{a,}", "{{1,2}}", "SQL", '{"a"b}', "{ ,NULL}", "{SQL}\n"),
    *("{SQL,sql ,Go}", '{NULL,"NULL",Go}', r'{"a\\b","c, \"d\"",SQL}', "{Go,Łuk,SQL}")
    * 3,
]
DESCRIPTIONS = [
    *(None, "", "SQL", "PySpark in Bradford"),
    *("WYKSZTAŁCENIE, a SENIOR", 'say "hi",\r\n\\'),
]
SALARIES = [
    None,
    "",
    " - ",
    "999",
    "1 000",
    "{{5000,6000}}",
    "7 000–8 000 zł",
    "9" * 30,
    "999999",
]
BOARDS = [None, "", "alder", "alder", "birch", "cedar"]
STATUSES = [
    None,
    "",
    *["applied"] * 2,
    " Applied",
    "interview",
    "offer",
    "rejected",
    "Rejected",
]
FILTER_KEYS = [None, "", "SALES_l", "0\\%", "\\go", "ł%k", "v\\", "ne", "_o", "\\\\"]
FILTER_COLUMNS = [None, "company_name", "key_words", "title", "company", "experience"]


def make_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = rng.sample(range(1, 200), 90)

    def random_id():
        return pick([None, 999, *ids[:12], *[ids[0]] * 6])

    def random_date():
        return pick([None, *map(day, range(-6, 1))])

    def random_content():
        return {
            "title": pick(TITLES),
            "company_name": pick(EMPLOYERS),
            "description": pick(DESCRIPTIONS),
            "key_words": pick(SKILLS),
            "source_name": pick(BOARDS),
            "category": pick([None, "", "x"]),
            "salary": pick(SALARIES),
            **{name: pick(ATTRIBUTES) for name in schemas.ATTRIBUTE_COLUMNS},
        }

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    urls = ["", "https://alder.example/1", "https://cedar.example/2"]
    urls += [f"u/{i}" for i in range(150)]
    positions = [
        random_content()
        | {
            "position_id": position_id,
            "url": url,
            "company_id": pick([None, None, 3, 77]),
        }
        | {"k_words_desc": pick([None, None, "", "none", "sql"])}
        | {"date_registered": pick([None, day(-3), day(0), day(0)])}
        for position_id, url in zip(ids, urls[1:3] + rng.sample(urls[3:], 88))
    ]
    content_by_url = {url: random_content() for url in [None, "u" * 1001, *urls]}
    offers = []
    for card_pos in range(300):
        url = pick([pick(list(content_by_url)), pick(urls[:20]), "u/7"])
        overrides = pick(
            [{}] * 8 + [{"title": "🐕" * pick([500, 501])}, {"source_name": "/" * 201}]
        )
        offers.append(
            pick([content_by_url[url], content_by_url[url], random_content()])
            | overrides
            | {"url": url, "listing_url": pick(["l/a", "l/B"]), "card_pos": card_pos}
            | {
                "fetched_at": make_timestamp(
                    pick([-4, 0, 1, 2, 3, 6, 9, 10, 18]), pick([0, 0, 0.5, 23])
                )
            }
        )
    company_names = [" acme", "ŁOŚ", "Bet", "unused", "Unused ", *pick([[], [""]])]
    scores = ["", '""', "3", " 4 ", "2.5", "-2.5", '"+1.0"'] * 4 + [
        "x",
        " ",
        "2147483647.5",
    ]

    def random_review_csv():
        lines = [pick(["value,id", '\ufeff"my, score"'])]
        for _ in range(rng.randrange(4)):
            position_id = pick([*ids[:15], f"{ids[0] - 1}.5", "", 999, "9" * 28])
            text = pick(["", "a\\", '"a ""b"",\r\nc"', " ż "])
            lines.append(
                f"{pick(scores)},{position_id},,{text}"
                + "," * pick([13] * 20 + [12, 14])
            )
        newline = pick(["\n", "\r\n"])
        return newline.join(lines) + pick(
            [newline] * 6 + [""] * 3 + [newline * 2, newline + '1,"open']
        )

    return {
        "positions": positions,
        "offers": with_duplicates(offers),
        "board_pages": with_duplicates(PageFactory(rng).captures()),
        "candidates": [
            pick(positions)
            | {"position_id": random_id(), "url": pick([None, "a", "b"])}
            | pick([{}, {}, {"company_name": "Acm", "title": "eDev"}])
            for _ in range(60)
        ],
        "companies": [
            {
                "company_id": company_id,
                "company_name": name,
                "score": pick([None, Decimal("2.5"), 4]),
            }
            for company_id, name in enumerate(company_names, start=1)
        ],
        "translation_rules": [
            {"id_": rule_id, "pkey": pick(ATTRIBUTES[:8]), "pvalue": pick(ATTRIBUTES)}
            for rule_id in rng.sample(range(-5, 50), 14)
        ],
        "filter_rules": [
            {
                "id_": rule_id,
                "pkey": pick(FILTER_KEYS),
                "plogic": pick([None, "include", "exclude", "exclude", "exclude"]),
                "pcolumn": pick(FILTER_COLUMNS),
            }
            for rule_id in range(12)
        ],
        "assessments": [
            {"position_id": position_id, "value": pick([None, 1, 1, 1, 2, 5])}
            for position_id in [None, None, 999, *ids[5:70]]
        ],
        "applications": [
            {
                "sendout_id": sendout_id,
                "position_id": random_id(),
                "status": pick(STATUSES),
            }
            | {
                "status_start_date": random_date(),
                "status_end_date": pick([None, random_date()]),
            }
            | {"applied_date": random_date(), "hr_person": pick([None, "H"])}
            | {"comments": pick([None, "", "🐕" * 201])}
            for sendout_id in rng.sample(range(1, 500), 90)
        ],
        "rejection_requests": with_duplicates(
            [
                {"request_id": request_id, "position_id": random_id()}
                | {
                    "comment": pick([None, f"c{request_id}"]),
                    "requested_at": make_timestamp(rng.randrange(4)),
                }
                for request_id in range(15)
            ]
        ),
        "review_files": [
            {
                "file_name": f"f{i}",
                "returned_at": make_timestamp(rng.randrange(3)),
                "csv_text": text,
            }
            for i, text in enumerate(["", *(random_review_csv() for _ in range(40))])
        ],
        "review_rows": [
            {
                "sheet_name": f"s{rng.randrange(25)}",
                "returned_at": make_timestamp(rng.randrange(3)),
            }
            | {"position_id": random_id()}
            | {"value": pick([None, 1, 1, 2, Decimal("2.5"), Decimal("-0.5"), 10**27])}
            for _ in range(40)
        ],
    }
