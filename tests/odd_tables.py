"""Generate small input tables that consist mostly of edge cases. All names, texts and malformed documents are synthetic."""

import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tests.support import make_price_line, make_rss

NAN, INF = float("nan"), float("inf")

# The date range covers a month boundary and the start of daylight saving time in the test session's time zone.
FIRST_DAY = datetime(2024, 2, 20)
N_DAYS = 30

UNIVERSE = [
    ("A", "Alpha Works, Inc.", ["Alpha", "alpha", None, " "]),
    ("B.X", "The Beta-Gamma Company", ["Beta-Gamma", "Alpha"]),
    ("^IDX", None, ["Index 300"]),
    ("É", "Énergie S.A.", ["O’Neil", "O'Neil's"]),
    ("LATE", "", None),
    ("A", "Alpha Works, Inc.", ["Alpha", "alpha", None, " "]),
]
LEXICON = {
    "good": 1.9,
    "bad": -2.5,
    "flat": 0.0,
    "ok": 1.2,
    ":)": 2.0,
    ":D": 2.3,
    "très": 0.7,
    "sharply": -1.1,
}
RULE_WORDS = {
    "very": "booster",
    "sharply": "booster",
    "mildly": "dampener",
    "not": "negation",
    "isn't": "negation",
}

WORDS = (
    "good GOOD Good! bad (bad) BAD?? flat ok ok. :) :D TRÈS tre\u0300s very VERY sharply mildly not isn't but BUT, "
    "the year 42 ! ? Alpha ALPHA's alphabet Alpha’s works inc b.x B.Xy beta–gamma beta gamma x^idx ^IDX index 300 "
    "e\u0301nergie s a É O’Neil’s o neil <b>good</b> _alpha a\u200bb 📈"
).split(" ")
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u3000"]
TAG_LISTS = [
    *(None, "", "", " ", ",", "A", "A", "B.X", "É"),
    *("A,A", " B.X , ,A", "a", "\u00a0A,É,^IDX", "LATE", "GONE,NONE"),
]
FEED_TIMES = [
    *(
        None,
        "",
        "yesterday",
        "2024-02-30",
        "Fri, 31 Feb 2024 10:00:00 GMT",
        "2024-03-10T02:30:00",
        "2024-03-12",
    ),
    *(
        "2024-03-11 23:30:00.75-07:00",
        " 9 Mar 2024 21:15 -0530\n",
        "Mon, 11 Mar 2024 01:02:03 PDT",
    ),
]
NUMBERS = [
    None,
    "",
    "NaN",
    "N/A",
    "1,200.5",
    "1d",
    "-Infinity",
    "inf",
    " 7.5 ",
    "+1.25e1",
    "-1.9",
    "0",
    ".5",
    "1e30",
]
NUMBERS += ['1"2', "3\n4", "5\r\n6", "7\\"]
FIELDS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    landing_tables = {
        "feed_entries": [_random_feed_entry(rng, index) for index in range(60)],
        "feed_documents": [
            _random_feed_document(rng, document_id) for document_id in range(24)
        ],
        "price_downloads": [_random_price_line(rng, index) for index in range(160)]
        + _zero_and_infinite_restatements(),
        "price_frames": [_random_price_frame(rng, frame_id) for frame_id in range(60)],
        "date_fixes": [_random_date_fix(rng, fix_id) for fix_id in range(40)],
    }
    return {
        name: rows + rng.sample(rows, 5) for name, rows in landing_tables.items()
    } | {
        "articles": [
            _random_article(rng, article_id) for article_id in range(2, 600, 2)
        ],
        "prices": _random_prices(rng),
        "feeds": [
            {"feed_seq": seq, "name": name, "url": ""}
            for seq, name in [(1, "Wire"), (2, "wire"), (4, "Mute")]
        ],
        "universe": [
            dict(zip(["ticker", "official_name", "aliases"], row)) for row in UNIVERSE
        ],
        "lexicon": [
            {"token": token, "valence": valence} for token, valence in LEXICON.items()
        ],
        "rule_words": [
            {"word": word, "kind": kind} for word, kind in RULE_WORDS.items()
        ],
        "emoji": [{"symbol": "📈", "description": "Very good!"}],
        "idioms": [{"phrase": "not bad", "valence": 1.0}],
        "opinion_articles": [
            _random_article(rng, article_id) for article_id in range(2, 40, 2)
        ],
    }


def generate_edge_case_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, "", "\u00a0", "VERY GOOD"])
    return "".join(
        rng.choice(WORDS) + rng.choice(SPACES) for _ in range(rng.randrange(1, 14))
    )


def _random_day(rng: random.Random) -> datetime:
    return FIRST_DAY + timedelta(days=rng.randrange(-3, N_DAYS + 6))


def _random_fetched_at(rng: random.Random) -> datetime:
    return FIRST_DAY + timedelta(days=N_DAYS + rng.randrange(3, 6))


def _random_link(rng: random.Random) -> str | None:
    overlong_url = "https://news.example/" + "x" * 1010
    return rng.choice(
        [
            None,
            "",
            overlong_url + "1",
            overlong_url + "2",
            *(f"https://news.example/{n}" for n in range(30)),
        ]
    )


def _random_article(rng: random.Random, article_id: int) -> dict:
    published_at = _random_day(rng) + rng.choice(
        [timedelta(), timedelta(hours=2.5), timedelta(days=1, microseconds=-1)]
    )
    return {
        "id": article_id,
        "source": rng.choice(["Wire", "wire", "Wire "]),
        "url": f"https://news.example/{article_id}",
        "published_at": (
            published_at
            if rng.random() < 0.9
            else rng.choice([None, datetime(1970, 1, 1), datetime(2099, 1, 1)])
        ),
        "tickers": rng.choice(TAG_LISTS),
    } | {
        field: generate_edge_case_text(rng)
        for field in ("title", "author", "summary", "text")
    }


def _random_prices(rng: random.Random) -> list[dict]:
    def random_price() -> float:
        return (
            round(rng.uniform(8, 12), 1)
            if rng.random() < 0.88
            else rng.choice([0.0, NAN, INF, -INF, -3.0])
        )

    bar_keys = [
        (ticker, FIRST_DAY + timedelta(days=day, hours=hour))
        for ticker in ("A", "B.X", "É", "GONE")
        for day in range(N_DAYS)
        for hour, probability in ((0, 0.55), (2.5, 0.15), (16, 0.15))
        if rng.random() < probability
    ]
    return [
        {
            "id": bar_id,
            "ticker": ticker,
            "date": date,
            "volume": rng.choice([-1, 0, 2**40]),
        }
        | {
            field: random_price()
            for field in ("open", "high", "low", "adj_close", "close")
        }
        for bar_id, (ticker, date) in enumerate(
            [*bar_keys, ("B.X", datetime(1969, 12, 31))], 1
        )
    ]


def _random_feed_entry(rng: random.Random, index: int) -> dict:
    return {
        "poll_id": index // 4,
        "entry_seq": index % 4,
        "feed_seq": rng.randrange(1, 4),
        "fetched_at": _random_fetched_at(rng),
        "link": _random_link(rng),
        "title": rng.choice([generate_edge_case_text(rng), "📈" * 1030]),
        "published": rng.choice(FEED_TIMES),
        "updated": rng.choice(FEED_TIMES),
        "author": rng.choice([None, "é" * 300]),
        "summary": generate_edge_case_text(rng),
    }


def _random_feed_document(rng: random.Random, document_id: int) -> dict:
    def random_item() -> str:
        fields = {
            "link": _random_link(rng),
            "title": generate_edge_case_text(rng),
            "pubDate": rng.choice(FEED_TIMES),
        }
        fields_xml = "".join(
            f"<{name}>{escape(text)}</{name}>"
            for name, text in fields.items()
            if text is not None
        )
        return f"{fields_xml}<description><![CDATA[{generate_edge_case_text(rng) or '&amp;'}]]></description>"

    valid_body = make_rss(*(random_item() for _ in range(rng.randrange(5))))
    invalid_body = rng.choice(
        [None, "", "<html></html>", valid_body[:-20], valid_body.replace("Wire", "R&D")]
    )
    body = valid_body if rng.random() < 0.7 else invalid_body
    return {
        "document_id": document_id,
        "feed_seq": rng.randrange(1, 4),
        "fetched_at": _random_fetched_at(rng),
        "body": body,
    }


def _random_price_line(rng: random.Random, index: int) -> dict:
    fetched_at = _random_fetched_at(rng)
    boundary_dates = [str(fetched_at - timedelta(days)) for days in (365, 366)]
    edge_case_dates = [
        None,
        "Date",
        "2024-02-30",
        "2024-03-01T00:00:00",
        *boundary_dates,
    ]
    return {
        "download_id": index // 5,
        "line_no": index % 5,
        "ticker": rng.choice(["A", "A", "É", "LATE", "a"]),
        "fetched_at": fetched_at,
        "date": rng.choice(
            [
                str(_random_day(rng)),
                str(_random_day(rng).date()),
                str(_random_day(rng).date()),
                rng.choice(edge_case_dates),
            ]
        ),
    } | {
        field: str(rng.randrange(8, 12)) if rng.random() < 0.75 else rng.choice(NUMBERS)
        for field in ("open", "high", "low", "close", "adj_close", "volume")
    }


def _zero_and_infinite_restatements() -> list[dict]:
    """Return price lines that restate closes to 0, which removes returns, or to infinity, which changes them."""
    closes = {20: "0", 21: "0", 22: "0", 25: "inf", 26: "inf"}
    return [
        make_price_line(
            day,
            str(FIRST_DAY + timedelta(day)),
            close,
            fetched="2024-04-01",
            download_id=999,
            ticker="B.X",
        )
        for day, close in closes.items()
    ]


def _random_price_frame(rng: random.Random, frame_id: int) -> dict:
    fields = rng.sample(FIELDS, rng.choice([5, 6, 6]))
    labels = rng.choice(
        [[None], [None], ["A"], ["B.X", "A"], [""], ["X", "Y"], [None, "A"]]
    )
    headings = [(field, label) for label in labels for field in fields]
    if rng.random() < 0.35:
        headings = [heading[::-1] for heading in headings]

    def random_bar() -> dict:
        cells = [
            rng.uniform(8, 12) if rng.random() < 0.9 else rng.choice([None, NAN, INF])
            for _ in headings
        ]
        return {
            "date": rng.choice(
                [None, _random_day(rng), _random_day(rng), _random_day(rng)]
            ),
            "cells": cells[: rng.choice([4, 99, 99])],
        }

    frame = {
        "headings": [
            {"level0": level0, "level1": level1} for level0, level1 in headings
        ],
        "bars": [
            random_bar(),
            random_bar(),
            rng.choice([None, {"date": _random_day(rng), "cells": None}]),
        ],
    }
    if rng.random() < 0.15:
        frame[rng.choice(list(frame))] = rng.choice([None, []])
    return {
        "frame_id": frame_id,
        "ticker": rng.choice(["A", "A", "GONE"]),
        "fetched_at": _random_fetched_at(rng),
    } | frame


def _random_date_fix(rng: random.Random, fix_id: int) -> dict:
    timestamps = [
        None,
        "unknown",
        "2024-02-30",
        "2024-03-01Z",
        "2024-03-01 10:00:00.1234567",
        " 2024-03-01",
        "2024-03-01",
    ]
    return {
        "fix_id": fix_id,
        "article_id": rng.choice([None, 3, *range(2, 20, 2)]),
        "entered_at": _random_fetched_at(rng),
        "new_time": rng.choice(
            [*timestamps, "2024-03-10T02:30:00Z", "2024-03-02 10:00:00.25"]
        ),
    }
