"""Generate small exports with frequent data quality issues. All data, including the malformed CSV, is synthetic.

Values are drawn from small pools so that ties, key collisions and offsetting amounts are common.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from millrace.functions.channels import NAMED_GROUPS
from tests.support import make_hit, parse_utc, make_visit

# Dates on both sides of each default range boundary, plus enough consecutive days for trailing windows.
DAYS = [
    *map(
        date.fromisoformat,
        (
            "20160731",
            "20160801",
            "20161031",
            "20161231",
            "20170101",
            "20170430",
            "20170501",
        ),
    ),
    *map(
        date.fromisoformat,
        ("20170630", "20170703", "20170704", "20170731", "20170801", "20170802"),
    ),
    *(date(2016, 11, day) for day in range(1, 21)),
]
EDGE_CASE_VISITOR_IDS = (
    "7",
    "7",
    "7",
    "12",
    "123",
    "012",
    "",
    "\uffff",
    "\U0001f600",
    None,
)
EDGE_CASE_VISIT_IDS = (345, 45, -45, 2**63 - 1, -(2**63), None)
EDGE_CASE_SHARDS = ("intraday_20170803", "20170230", "Ü/ =x", "", "007")
CHANNEL_GROUPS = (
    *NAMED_GROUPS,
    "Paid Search",
    "Display",
    "display",
    "\xa0Direct\t",
    "(Other)",
    "",
    None,
)
SOURCES = ("search", "Search", " search", "CAFÉ", "long" * 1_000, "", None)
MEDIA = ("cpc", "CPM", "organic", "", None)
CAMPAIGNS = (
    "spring",
    "spring",
    "Spring",
    "autumn",
    "été",
    "o'clock\\",
    "",
    "(not set)",
    None,
)
SPEND_CHANNELS = (
    "search / cpc",
    "\tSearch / CPC\n",
    "\xa0banner / cpm",
    "Display / cpc",
    "café / ads",
    " ",
    None,
)
AMOUNTS = (None, 0.0, 0.1, 0.2, -0.3, 12.34, 55.5, 55.5, 99.99, 140.0, -20.0)
ARMS = (
    "control",
    "control",
    "search_off",
    "search_off",
    "display_off",
    "Control",
    None,
)
MARKET_DAYS = [
    *map(
        date.fromisoformat,
        ("20160801", "20170604", "20170605", "20170701", "20170730", "20170731"),
    )
]
CSV_TEXTS = (
    "a",
    "b",
    "",
    '""',
    '"x, y"',
    '"say ""hi"""',
    " a",
    "é",
    "a",
    "b",
    "c",
    "d",
    '"open',
    'mid"quote',
    '"x"y',
)
CSV_TIMESTAMPS = (
    "2016-11-05 00:00:00",
    "2017-03-12 02:30:00",
    '"2017-09-01 10:00:00"',
    "2017-09-01 10:00:00",
    "",
    "2017-02-30 00:00:00",
    "2017-09-01 24:00:00",
    "2017-9-1 10:00:00",
)


def generate_dirty_exports(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    sessions = _with_duplicates(rng, [_generate_session(rng) for _ in range(700)])
    return {
        "web_sessions": sessions,
        "restated_sessions": _generate_restated_sessions(rng, sessions),
        "ad_spend": [
            (rng.choice([*DAYS, None]), rng.choice(SPEND_CHANNELS), rng.choice(AMOUNTS))
            for _ in range(400)
        ],
        "campaign_spend": _generate_spend_reports(rng),
        "campaign_extracts": [_generate_campaign_row(rng) for _ in range(45)],
        "campaign_csv_lines": [
            (name, line_no, _generate_csv_line(rng))
            for name in ("a.csv", "b.csv")
            for line_no in range(1, 60)
        ],
        "events": [_generate_event(rng) for _ in range(300)],
        "markets": [
            (market, rng.choice(("north", None)), rng.choice(ARMS))
            for market in range(36)
        ],
        "market_sales": _generate_market_sales(rng),
        "market_spend": [
            tuple(
                map(
                    rng.choice,
                    ([*range(40), None], [*MARKET_DAYS, None], SPEND_CHANNELS, AMOUNTS),
                )
            )
            for _ in range(600)
        ],
    }


def _generate_session(rng: Random) -> dict:
    choice = rng.choice
    day = choice(DAYS)
    row = make_visit(
        visitor=choice(
            (*EDGE_CASE_VISITOR_IDS, *map(str, rng.sample(range(20, 80), 3)))
        ),
        visit_id=choice(
            (
                *EDGE_CASE_VISIT_IDS,
                *rng.sample(range(1, 400), 9),
                10**9 + rng.randrange(10**7),
            )
        ),
        at=f"{day} {choice(('00:00', '00:15', '12:00', '12:00', '23:59:59'))}",
        group=choice(CHANNEL_GROUPS),
        visit_number=choice((None, -3, 0, 1, 2, 500)),
        totals={
            "transactions": choice((None, None, None, 0, 0, 1, 1, 3, -1)),
            "transaction_revenue": choice(
                (None, 0, 1, 100_000, 200_000, 19_990_000, 250_000_000, -300_000)
            ),
        },
        traffic_source={
            "source": choice(SOURCES),
            "medium": choice(MEDIA),
            "campaign": choice((*CAMPAIGNS, "unlisted")),
        },
        device={
            "device_category": choice(("desktop", "mobile", "Mobile", "", None)),
            "operating_system": choice("ab"),
        },
        hits=[_generate_hit(rng) for _ in range(choice((0, 1, 1, 3, 12)))],
        account_id=choice((None, None, None, None, rng.randrange(-5, 150))),
        shard_suffix=choice(
            [f"{day:%Y%m%d}"] * 10 + [f"{choice(DAYS):%Y%m%d}", *EDGE_CASE_SHARDS]
        ),
    )
    for column in (
        "visit_start_time",
        "date_text",
        "totals",
        "traffic_source",
        "device",
        "hits",
    ):
        if rng.random() < 0.05:
            row[column] = None
    return row


def _generate_hit(rng: Random) -> dict | None:
    choice = rng.choice
    hit = make_hit(
        action=choice((*"0223356688", " 2", "", None)),
        time_ms=choice((0, 999, 1_000, 899_999, 900_000, -1, None)),
        path=choice(("/", "/shop?x=1?y", "/shop", "/Shop ", "?only", "", None)),
        kind=choice(("PAGE", "PAGE", "EVENT", "page", None)),
    )
    return choice([hit] * 8 + [{**hit, "page": None, "ecommerce_action": None}, None])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Make rows that share a visit key and start time identical, as in a real export, then add more duplicates."""
    first_by_key: dict[tuple, dict] = {}
    rows = [
        first_by_key.setdefault(
            (row["full_visitor_id"], row["visit_id"], row["visit_start_time"]), row
        )
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_restated_sessions(rng: Random, sessions: list[dict]) -> list[dict]:
    shards = ("20161101", "20161105", "20170801", "20170215", "Ü/ =x", "007")
    retained_rows = [
        row for row in sessions if row["shard_suffix"] in shards and rng.random() < 0.7
    ]
    reassigned_rows = [
        *rng.sample(sessions, 30),
        *(_generate_session(rng) for _ in range(20)),
    ]
    rows = [
        *retained_rows,
        *({**row, "shard_suffix": rng.choice(shards)} for row in reassigned_rows),
    ]
    corrected_rows = [
        {**row, "channel_grouping": rng.choice((row["channel_grouping"], "Social"))}
        for row in rows
    ]
    return _with_duplicates(rng, corrected_rows)


def _generate_spend_reports(rng: Random) -> list[tuple]:
    choice = rng.choice
    reports = {
        (
            rng.randrange(6),
            choice(DAYS),
            parse_utc(f"{choice(DAYS)} {choice(('00:00', '23:30'))}"),
        ): (
            choice(CAMPAIGNS),
            choice(SPEND_CHANNELS),
            choice(AMOUNTS),
        )
        for _ in range(300)
    }
    rows = [
        (ad_group, day, *values, reported_at)
        for (ad_group, day, reported_at), values in reports.items()
    ]
    return rows + rng.choices(rows, k=30)


def _generate_market_sales(rng: Random) -> list[tuple]:
    rows = [
        (market, day, rng.choice(AMOUNTS))
        for market in range(40)
        for day in rng.sample(MARKET_DAYS, 5)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_campaign_row(rng: Random) -> tuple:
    choice = rng.choice
    updated_at = choice(
        (None, *(parse_utc(f"2016-11-{day:02} 12:00") for day in (2, 5, 5, 9, 14, 18)))
    )
    attributes = (choice(("a", "a", "B", "", None)) for _ in range(3))
    return (
        choice(CAMPAIGNS),
        *attributes,
        updated_at,
        date(2017, choice((1, 2, 3, 5, 6, 8)), 1),
    )


def _generate_csv_line(rng: Random) -> str:
    choice = rng.choice
    fields = rng.choices(CSV_TEXTS, k=choice((3, 3, 3, 3, 3, 3, 2, 4)))
    line = ",".join(
        (choice(CAMPAIGNS) or choice(CSV_TEXTS), *fields, choice(CSV_TIMESTAMPS))
    )
    return line if rng.random() < 0.95 else ""


def _generate_event(rng: Random) -> tuple:
    choice = rng.choice
    event_time = parse_utc("2024-01-01") + timedelta(
        hours=3 * rng.randrange(60), microseconds=choice((0, 0, 1, -1))
    )
    return (
        rng.randrange(250),
        choice([event_time] * 15 + [None]),
        choice((1, 1, 2, 3, 4, None)),
        choice(("view", "click", "purchase", "View", "error", None)),
        choice((None, 0.1, 2.5, -1.0)),
    )
