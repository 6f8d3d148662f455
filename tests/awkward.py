"""Small synthetic test tables with a high density of edge cases.

Values have low cardinality, so ties, duplicates and edits are frequent. Timestamps fall on or next
to the boundaries that the jobs use. The data is skewed: one link, author, artist and partition each
hold at least a third of the rows. Some messages and pages are deliberately corrupted.
"""

import json
import random
from functools import cache

from songwire.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tests.building import ABSENT, START_MS, at, make_author, link, page, post

LINKS = [
    *[link("hot")] * 7,
    *map(link, ["a", "a?si=1", "a/", "a#t=3", "b", "c", "d", "e", "é"]),
    "https://open.tunes.example/intl-de/album/b",
]
UNFETCHED_LINKS = [
    link("never"),
    "https://openXtunes.example/a",
    "https://open.tunes.example.test/a",
]
USERS = [*["7"] * 6, *map(str, range(10, 20)), ""]
ARTISTS = [*["Band"] * 4, "band", "Édith", "\U0001d400", "Ａ", "Duo", "", None]
TEXTS = [
    *["Vote  NOW https://sh.example/1", "vote now\thttp://x", "VOTE NOW"] * 3,
    "#Tag #tag a#no ##two #é_1 #one#other",
    "RT @Hub: listen",
    "RT @u10: #again",
    "RT @u7: listen",
    "RT @no handle",
    "https://only.example",
    "",
    None,
]
INVALID_TIMESTAMPS = ["", "-5", "12 ", "12\n", "1" * 14, "١٢", None]


@cache
def awkward_tables() -> dict[str, list]:
    rng = random.Random(7)
    messages = [_random_message(rng) for _ in range(260)]
    tables = {
        "track_terms": list(
            enumerate([" Vote ", "vote", "track/HOT", "b.", "É", "", " ", None])
        ),
        "feed_lines": [
            (
                line_number,
                rng.randrange(3),
                _random_timestamp(rng),
                rng.choice(messages),
            )
            for line_number in range(300)
        ],
        "topic_records": _random_records(rng, messages),
        "offset_commits": [_random_commit(rng, commit_id) for commit_id in range(80)],
        "page_fetches": [
            _random_fetch(rng, fetch_id)
            for fetch_id in rng.sample(range(-50, 500), 160)
        ],
        "archived_messages": [
            (
                at(-86400 * rng.randrange(3) - rng.choice([0, 1e-6])),
                rng.choice(messages),
            )
            for _ in range(200)
        ],
        "landed_posts": _with_duplicates(
            rng, [_random_landed_row(rng) for _ in range(1200)]
        ),
    }
    return tables | _random_paired_outputs(rng)


def _random_paired_outputs(rng: random.Random) -> dict[str, list]:
    """Generate one stream's archive and landed outputs, each with missing and duplicate messages."""
    versions = [
        (rng.choice([str(index % 40)] * 9 + [None]), rng.choice(["1", "2", None]), text)
        for index, text in enumerate(rng.choices(["a", "A", ""], k=120))
    ]
    archive = [
        (
            _random_timestamp(rng, days=2),
            post(id_str=tweet_id, timestamp_ms=timestamp_ms, text=text),
        )
        for tweet_id, timestamp_ms, text in rng.choices(versions, k=150)
    ]
    landed = [
        _random_landed_row(rng)
        | {"tweet_id": tweet_id, "timestamp_ms": timestamp_ms, "text_status": text}
        for tweet_id, timestamp_ms, text in rng.choices(versions, k=150)
    ]
    return {"paired_archive": _with_duplicates(rng, archive), "paired_landed": landed}


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: random.Random, days: int = 1):
    minute = rng.choice([0, 1, 11, 21, 22, 59, 60, 70, 140]) + 2880 * rng.randrange(
        days
    )
    return at(60 * minute + rng.choice([0, 0, 1e-6, 0.001, 5, 59.999999]))


def _random_message(rng: random.Random) -> str | None:
    if rng.random() < 0.8:
        return _random_post(rng)
    return rng.choice(
        [
            json.dumps({"delete": {"status": {"id_str": str(rng.randrange(90))}}}),
            '{"\\u0064elete": {"status": {"id_str": "3"}}}',
            json.dumps({"delete": {"status": {"id_str": 4}}}),
            json.dumps({"limit": {"track": rng.randrange(99)}}),
            json.dumps({"limit": {"track": rng.choice([-1, 1.0, "5", 10**18])}}),
            _random_post(rng)[:-9],
            _random_post(rng) + " trailing",
            '{"id_str": "1", "id_str": "2"}',
            rng.choice(["", None, "[]", "plain text", '{"warning": null}']),
        ]
    )


def _random_post(rng: random.Random) -> str:
    def maybe_corrupt(invalid_values: list, valid_value: object) -> object:
        return rng.choice(invalid_values) if rng.random() < 0.06 else valid_value

    posted_ms = (
        START_MS + 15 * MINUTE_MS * rng.randrange(-6, 14) + rng.choice([0, 0, 1, -1])
    )
    entities = {"hashtags": [{"text": "A"}, {"text": 1}, "loose", {"text": "A"}]}
    original_post = {
        "id_str": str(rng.randrange(90)),
        "text": "first",
        "entities": entities,
    }
    user = make_author(
        id_str=maybe_corrupt([None], rng.choice(USERS)),
        screen_name=maybe_corrupt([5], rng.choice(["ada", "Bo"])),
        followers_count=maybe_corrupt(
            ["x", "9", 2.5, 3 * 10**9, True], rng.randrange(3)
        ),
        location=rng.choice(["Lund", "", None]),
    )
    return post(
        id_str=maybe_corrupt([5, ABSENT], str(rng.randrange(90))),
        lang=maybe_corrupt([None], "en"),
        text=rng.choice(TEXTS),
        timestamp_ms=maybe_corrupt(INVALID_TIMESTAMPS, str(posted_ms)),
        source=maybe_corrupt(["web", "abc</a", 1], '<a href="x">App</a>'),
        user=maybe_corrupt(["ada", ABSENT], user),
        url=rng.choice([*LINKS, *UNFETCHED_LINKS, None]),
        in_reply_to_status_id_str=rng.choice([str(rng.randrange(99))] * 5 + [None, 3]),
        retweeted_status=rng.choice([ABSENT] * 8 + [original_post, None]),
        extended_tweet=rng.choice(
            [ABSENT, {"full_text": "long", "entities": entities}, {}]
        ),
    )


def _random_records(rng: random.Random, messages: list) -> list:
    record_ids = {
        (rng.randrange(220), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(400)
    }
    records = [
        (offset, partition, _random_timestamp(rng, days=2), None, rng.choice(messages))
        for offset, partition in sorted(record_ids)
    ]
    return _with_duplicates(rng, records)


def _random_commit(rng: random.Random, commit_id: int) -> tuple:
    consumer_group = rng.choice(["lander", "Lander"])
    partition = rng.choice([0, 0, 1, 2, 9])
    return (
        commit_id,
        consumer_group,
        partition,
        rng.randrange(240),
        _random_timestamp(rng),
    )


def _random_fetch(rng: random.Random, fetch_id: int) -> tuple:
    url = rng.choice(LINKS)
    title = rng.choice([url[-1], url[-1], url[-1].upper(), chr(ord(url[-1]) + 2), ""])
    html = page(
        title, rng.choice(["Band", "A &amp; B", ""]), rng.choice([200, 200, " 1"])
    )
    body = rng.choice(
        [html] * 6 + ["", None, "<META NAME=Viewport><!-- <title>no</title> -->"]
    )
    status = rng.choice([200] * 9 + [404, 429, 503, 302, None])
    return fetch_id, url, _random_timestamp(rng), status, body


def _random_landed_row(rng: random.Random) -> dict:
    days_before_start = rng.choice([35, 34, 28, 27, 27, 27, 20, 15, 14, 13])
    time_of_day_ms = (
        rng.choice([0, 0, 7, 13, 19]) * HOUR_MS + rng.choice([0, 5, 10]) * MINUTE_MS
    )
    posted_ms = (
        START_MS - days_before_start * DAY_MS + time_of_day_ms - rng.choice([0, 0, 1])
    )
    user_id = rng.choice([*USERS, None])
    return {
        "batch_ms": posted_ms // 5000 * 5000,
        "artist": rng.choice(ARTISTS),
        "description": rng.choice(["about", None]),
        "device": rng.choice(["App", "", None]),
        "duration": rng.choice([0, -3, 100, 200, 201, 2**31 - 1]),
        "follower": rng.choice([0, -1, 5, 2**31 - 1]),
        "language": rng.choice(["en", "EN", None]),
        "location": rng.choice([" New\tYork ", "new york", "İzmir", " ", " ", None]),
        "main_title": rng.choice(["Title", "", None]),
        "song_title": rng.choice([*"abcdeé", "", None]),
        "text_status": rng.choice(TEXTS),
        "timestamp_ms": rng.choice([str(posted_ms)] * 70 + INVALID_TIMESTAMPS),
        "tweet_id": rng.choice([str(rng.randrange(700))] * 15 + [None]),
        "type": rng.choice(["music.song"] * 4 + ["music.album", None]),
        "url": rng.choice([*LINKS, *UNFETCHED_LINKS[:1], None]),
        "user": user_id and f"U{user_id}",
        "user_id": user_id,
    }
