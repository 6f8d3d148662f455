"""Synthetic input rows and hand-computed expected results for each audit and report."""

import json
from datetime import timedelta
from typing import NamedTuple

from tests.building import (
    ABSENT,
    START,
    START_MS,
    at,
    make_author,
    link,
    page,
    post,
    record,
)

DAY_SECONDS = 86_400


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]


def day(offset_days: int):
    return START.date() + timedelta(offset_days)


def ms(seconds: float) -> int:
    return START_MS + round(1000 * seconds)


def landed(
    tweet_id: object, user_id: object = 1, seconds: float = 0, **overrides: object
) -> dict:
    defaults = {
        "batch_ms": ms(seconds),
        "timestamp_ms": str(ms(seconds)),
        "tweet_id": None if tweet_id is None else str(tweet_id),
        "user_id": None if user_id is None else str(user_id),
        "artist": "A",
        "song_title": "s",
        "type": "music.song",
        "url": link("a"),
        "main_title": "",
        "text_status": "hi",
        "language": "en",
        "device": "App",
        "duration": 100,
        "follower": 10,
    }
    return defaults | overrides


def posts(*rows: dict) -> dict[str, list]:
    return {"landed_posts": list(rows)}


def topic(*records: tuple) -> dict[str, list]:
    return {"topic_records": list(records)}


def make_link_record(offset: int, item_id: str, seconds: float) -> tuple:
    return record(offset, post(url=link(item_id)), seconds=seconds)


def repost(
    tweet_id: int, user_id: int, followers_count: int, seconds: float, of: str = "1"
) -> tuple:
    user = make_author(id_str=str(user_id), followers_count=followers_count)
    fields = {"timestamp_ms": str(ms(seconds)), "retweeted_status": {"id_str": of}}
    return record(tweet_id, post(id_str=str(tweet_id), user=user, **fields))


def limit(total: str) -> str:
    return '{"limit": {"track": %s}}' % total


AUDITS = {
    "batch_counts": Example(
        topic(
            record(0, "é", seconds=0.0009),
            record(1, None, 1, 0.001),
            record(2, "abc", 0, 5),
        ),
        [(ms(0), 1, 2), (ms(5), 2, 3)],
    ),
    "offset_audit": Example(
        topic(
            *(
                record(n, None, 0, time)
                for n, time in [(3, 5), (3, 5), (4, 4), (6, 4), (10, 9)]
            )
        ),
        [(0, 3, 10, 4, 1, 2, 4, 3, 1)],
    ),
    "consumer_lag": Example(
        {
            **topic(record(9, None, seconds=10), record(4, None, seconds=20)),
            "offset_commits": [
                (1, "g", 0, 5, at(9)),
                (2, "g", 0, 12, at(10)),
                (3, "g", 0, 7, at(30)),
                (4, "G", 0, 0, at(30)),
            ],
        },
        [
            (1, "g", 0, at(9), None, None, False),
            (2, "g", 0, at(10), 10, 0, False),
            (3, "g", 0, at(30), 10, 3, True),
            (4, "G", 0, at(30), 10, 10, False),
        ],
    ),
    "delivery_audit": Example(
        {
            "track_terms": [(1, " X ")],
            "feed_lines": [
                (n, 0, at(0), ["x1", "x2", "x2", "x3", "X3", "y"][n]) for n in range(6)
            ],
            **topic(
                *(record(n, ["x2", "x3", "X3", "X3"][n], 0, n) for n in (0, 1, 1, 2, 3))
            ),
        },
        [
            (0, 1, 0, None, "lost"),
            (1, 2, 1, at(0), "short"),
            (3, 1, 1, at(1), "ok"),
            (4, 1, 2, at(2), "surplus"),
        ],
    ),
    "rate_limit_loss": Example(
        {
            "feed_lines": [
                (n, 0, at(3600 * (n // 3)), line)
                for n, line in enumerate(
                    [post(), *map(limit, "9 0 4 -0 7.0 12".split())]
                )
            ]
        },
        [(0, at(0), 1, 2, 9), (0, at(3600), 0, 1, 0), (0, at(7200), 0, 1, 3)],
    ),
    "topic_silences": Example(
        topic(
            *(
                record(n, None, 0, time)
                for n, time in enumerate([0, 600, 1200.5, 1260, 1260.5])
            )
        ),
        [(at(600), at(1200.5), 600, 2)],
    ),
    "schema_drift": Example(
        {
            **topic(record(0, '{"a": null, "user": {"A": 1.5}}'), record(1, "[]")),
            "archived_messages": [(at(0), '{"a": null, "user": []}')],
        },
        [
            (day(0), "message", "a", "null", 2, 1.0),
            (day(0), "message", "user", "object", 1, 0.5),
            (day(0), "message", "user", "array", 1, 0.5),
            (day(0), "user", "A", "number", 1, 0.5),
        ],
    ),
    "landing_quality_daily": Example(
        posts(
            landed(1),
            landed(None, None, url=None),
            landed(2, None, 5, timestamp_ms="", main_title=None),
            landed(1, 1, DAY_SECONDS, url=None),
        ),
        [(day(0), 3, 2, 1, 1, 1, 0, 2, 0.5), (day(1), 1, 1, 0, 0, 0, 1, 0, None)],
    ),
    "fetch_outcomes": Example(
        {
            "page_fetches": [
                (1, "a", at(0), 503, ""),
                (2, "a", at(3600), 500, ""),
                (3, "a", at(3600), 200, ""),
                (4, "b", at(0), 200, None),
                (5, "b", at(0), None, None),
            ]
        },
        [
            (at(0), "server_error", 1, 1, 1),
            (at(0), "other", 1, 1, 0),
            (at(0), "no_answer", 1, 1, 0),
            (at(3600), "server_error", 1, 1, 0),
            (at(3600), "ok", 1, 1, 0),
        ],
    ),
    "meta_tag_coverage": Example(
        {
            "page_fetches": [
                (1, "a", at(0), 200, "<META Name=X property='A&amp;B'><meta name=x>"),
                (
                    2,
                    "a",
                    at(0),
                    200,
                    '<!-- <meta name="y"> --><meta data-name="z" name="x">',
                ),
                (3, "a", at(0), 404, '<meta name="x">'),
            ]
        },
        [(day(0), "name", "x", 2, 1.0), (day(0), "property", "a&b", 1, 0.5)],
    ),
    "blanked_fields": Example(
        topic(
            record(0, post()),
            record(1, post(user=make_author(id_str=7, location=ABSENT))),
        ),
        [("user.id_str", "follower", 1)],
    ),
    "lookalike_hosts": Example(
        topic(
            make_link_record(0, "a", 0),
            *[record(1, post(url="openXtunes.example/a"), 0, 3)] * 2,
        ),
        [("openXtunes.example", 1, 1, at(3), at(3))],
    ),
    "archive_landing_reconciliation": Example(
        {
            "paired_archive": [
                (at(0), post(text="hi")),
                (at(DAY_SECONDS), post(text="edited")),
                (at(2 * DAY_SECONDS), post(text="edited")),
                (at(0), "malformed"),
            ],
            "paired_landed": [
                landed(1, batch_ms=ms(DAY_SECONDS)),
                landed(2, text_status=None),
                landed(None),
            ],
        },
        [
            (day(1), "landed", "1", str(ms(0)), "edited", 2),
            (day(0), "archive", "2", str(ms(0)), None, 1),
        ],
    ),
    "page_cache_savings": Example(
        topic(
            *(
                make_link_record(n, "a", time)
                for n, time in enumerate([3590, 3594, 3595, 3599, 3650])
            )
        ),
        [
            (5, at(0), 4, 2, 0.5),
            *((ttl, at(0), 4, 1, 0.75) for ttl in (60, 600, 3600, DAY_SECONDS)),
            *((ttl, at(3600), 1, 1, 0.0) for ttl in (5, 60)),
            *((ttl, at(3600), 1, 0, 1.0) for ttl in (600, 3600, DAY_SECONDS)),
        ],
    ),
    "stale_pages": Example(
        {
            **topic(
                make_link_record(0, "a", DAY_SECONDS),
                make_link_record(1, "b", DAY_SECONDS + 1),
                make_link_record(2, "never", DAY_SECONDS + 1),
            ),
            "page_fetches": [
                (1, link("a"), at(0), 200, page()),
                (2, link("b"), at(0), 200, ""),
            ],
        },
        [(link("b"), 1, at(DAY_SECONDS + 1), at(0), DAY_SECONDS + 1)],
    ),
}

REPORTS = {
    "daily_song_chart": Example(
        posts(
            *(landed(n, 1) for n in (1, 2, 3)),
            *(landed(None, user, song_title="t") for user in (1, 2)),
            landed(4, 1, DAY_SECONDS),
            landed(5, 1, DAY_SECONDS, song_title="album", type="music.album"),
        ),
        [
            (day(0), 1, "A", "t", 2, 0, None),
            (day(0), 2, "A", "s", 1, 3, None),
            (day(1), 1, "A", "s", 1, 1, 2),
        ],
    ),
    "artist_reach": Example(
        posts(
            *[landed(1, 1, text_status="RT @x: hi")] * 2,
            landed(2, 1, follower=30, song_title=None),
            landed(3, 2, follower=-5),
            landed(4, 3, artist=""),
        ),
        [("A", 3, 1, 2, 1, 30)],
    ),
    "location_top_artists": Example(
        posts(
            landed(1, 1, location=" New\tYORK"),
            *(landed(2, user, location="new york", artist="B") for user in (1, 2)),
            landed(3, 3, location=" "),
        ),
        [("new york", 1, "B", 2, 1.0), ("new york", 2, "A", 1, 0.5)],
    ),
    "audience_breakdown": Example(
        posts(landed(1, 1, type=None), landed(1, None, type=None, language="de")),
        [
            *((level, "en", "App", None, 1, 1) for level in (0, 1)),
            *((level, "de", "App", None, 1, 0) for level in (0, 1)),
            *((level, "en", None, None, 1, 1) for level in (2, 3)),
            *((level, "de", None, None, 1, 0) for level in (2, 3)),
            *((level, None, "App", None, 1, 1) for level in (4, 5)),
            *((level, None, None, None, 1, 1) for level in (6, 7)),
        ],
    ),
    "song_length_profile": Example(
        posts(
            *(
                landed(duration, duration=duration)
                for duration in (0, 10, 20, 30, 100, 100)
            )
        ),
        [("en", 4, 40.0, 10, 20, 100)],
    ),
    "artist_hashtags": Example(
        posts(landed(1, text_status="#É #é a#no #b_1!"), landed(2, text_status="(#é)")),
        [("A", 1, "é", 2), ("A", 2, "b_1", 1)],
    ),
    "breakout_artists": Example(
        posts(
            *(landed(0, user) for user in range(14)),
            *(landed(0, user, 7 * DAY_SECONDS) for user in range(6)),
            *(landed(0, user, 7 * DAY_SECONDS, artist="New") for user in range(5)),
            *(landed(0, user, 7 * DAY_SECONDS, artist="Few") for user in range(4)),
        ),
        [("A", day(7), 6, 2.0, 3.0), ("New", day(7), 5, 0.0, None)],
    ),
    "top_artist_overlap": Example(
        posts(
            *(landed(0, user, artist="a") for user in (1, 1, 2)),
            *(landed(0, user, artist="B") for user in (2, 3, 4)),
            landed(0, 5, artist="C"),
        ),
        [("B", "a", 3, 2, 1, 0.25)],
    ),
    "sharer_retention": Example(
        posts(
            landed(1, 1, -0.001),
            landed(2, 2, -7 * DAY_SECONDS),
            landed(3, 1, 7 * DAY_SECONDS),
            landed(4, 3),
        ),
        [(day(-7), 0, 2, 1.0), (day(-7), 2, 1, 0.5), (day(0), 0, 1, 1.0)],
    ),
    "flooding_accounts": Example(
        posts(
            *(landed(n, user) for n in range(9) for user in ("fast", "slow")),
            landed(9, "fast", 599.999),
            landed(9, "slow", 600),
            landed(10, "fast", -600),
        ),
        [("fast", 11, 10, ms(0))],
    ),
    "chart_campaigns": Example(
        posts(
            *(
                landed(n, n, n, text_status=f"Vote  NOW https://sh.example/{n}")
                for n in range(5)
            ),
            *(landed(n, n, text_status="RT @x: vote now") for n in range(5)),
            *(landed(n, n % 4, text_status="too few") for n in range(9)),
        ),
        [(day(0), link("a"), "vote now", 5, ms(0), ms(4))],
    ),
    "edited_posts": Example(
        topic(
            *(
                record(n, post(text=text), 0, n)
                for n, text in enumerate(["old", "new", "old"])
            )
        ),
        [("1", 2, at(0), at(1), "old", "new")],
    ),
    "repost_spread": Example(
        topic(
            record(0, post()),
            record(1, json.dumps({"retweeted_status": {"id_str": "1"}})),
            *(repost(2, 8, 5, seconds) for seconds in (10, 99)),
            repost(3, 8, 7, 20),
            repost(4, 9, -1, 30),
            repost(5, 9, -1, 40),
            repost(6, 9, 3, 50, of="unseen"),
        ),
        [
            ("1", ms(0), 4, 2, 7, ms(10), ms(20), ms(40), 20_000),
            ("unseen", None, 1, 1, 3, ms(50), ms(50), ms(50), None),
        ],
    ),
}
