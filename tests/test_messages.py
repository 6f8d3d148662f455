"""Tests for message field parsing and link extraction. The malformed messages are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from songwire.functions.links import (
    normalize_link,
    extract_candidate_links,
    shared_link,
)
from songwire.functions.text import extract_device_name, hashtags, slogan
from songwire.operators.messages import (
    POST_FIELDS,
    with_post_fields,
    with_rejection_reason,
)
from songwire.operators.tracking import is_tracked
from tests.building import ABSENT, make_author, evaluate, make_numbered_texts, post

HOST = "open.tunes.example"
POST_FIELD_COUNT = len(POST_FIELDS)

# Case name -> (message, number of fields parsed before the first invalid one, quarantine reason).
MESSAGES = {
    "sound": (post(), POST_FIELD_COUNT, None),
    "leading space and trailing text": (f" \n{post()} }} more", POST_FIELD_COUNT, None),
    "empty strings": (post(id_str="", lang="", text=""), POST_FIELD_COUNT, None),
    "source without a device": (post(source="web"), POST_FIELD_COUNT, None),
    "escaped key": (post().replace('"lang"', '"\\u006cang"'), POST_FIELD_COUNT, None),
    "very long text": (post(text="la " * 400_000), POST_FIELD_COUNT, None),
    "null": (None, 0, "empty"),
    "keep-alive": ("", 0, "empty"),
    "blank": (" ", 0, "malformed"),
    "cut off": (post()[:-1], 0, "malformed"),
    "array": (f"[{post()}]", 0, "malformed"),
    "JSON null": ("null", 0, "malformed"),
    "single quotes": (post().replace('"', "'"), 0, "malformed"),
    "not a standard number": (post(extra=float("nan")), 0, "malformed"),
    "repeated key": (post()[:-1] + ', "lang": "en"}', 0, "malformed"),
    "deep repeated key": (post()[:-1] + ', "x": [{"a": 1, "a": 1}]}', 0, "malformed"),
    "notice": ('{"limit": {"track": 3}}', 0, "notice"),
    "notice with a bad id": ('{"delete": 1, "id_str": null}', 0, "id_str"),
    "empty object": ("{}", 0, "id_str"),
    "numeric id": (post(id_str=1), 0, "id_str"),
    "key in another case": (post(lang=ABSENT, LANG="en"), 1, "lang"),
    "object for text": (post(text={}), 2, "text"),
    "numeric time": (post(timestamp_ms=5), 3, "timestamp_ms"),
    "null source": (post(source=None), 4, "source"),
    "text for user": (post(user="ada"), 5, "user"),
    "array for user": (post(user=[make_author()]), 5, "user"),
    "no handle": (post(user=make_author(screen_name=ABSENT)), 5, "user.screen_name"),
    "numeric user id": (post(user=make_author(id_str=7)), 6, "user.id_str"),
    "bad count": (
        post(user=make_author(followers_count="many")),
        7,
        "user.followers_count",
    ),
    "null location": (post(user=make_author(location=None)), 8, None),
}
FOLLOWER_COUNTS = {
    "7": 7,
    "-7": -7,
    "3.7": 3,
    "-2.7": -2,
    "1e3": 1000,
    "3000000000": -1294967296,
    "9223372036854775807": -1,
    '"12"': 12,
    '"+012"': 12,
    '"-2147483648"': -(2**31),
    **dict.fromkeys(["9223372036854775808", "1e30", "true", "null", "[1]", "{}"]),
    **dict.fromkeys(['"3000000000"', '" 12"', '"12\\n"', '"3.7"', '"١٢"', '""']),
}


@pytest.fixture(scope="module")
def judged(spark):
    messages_df = make_numbered_texts(
        spark, [message for message, _, _ in MESSAGES.values()]
    )
    rows = (
        with_rejection_reason(with_post_fields(messages_df, "text"), "text")
        .drop("text")
        .collect()
    )
    return dict(zip(MESSAGES, sorted(rows)))


@pytest.mark.parametrize("case", MESSAGES)
def test_parsing_stops_at_first_invalid_field(judged, case):
    _, parsed_count, reason = MESSAGES[case]
    row = judged[case]
    assert [row[name] not in (None, 0) for name in POST_FIELDS] == [
        n < parsed_count for n in range(POST_FIELD_COUNT)
    ]
    assert row.follower is not None
    assert row.reason == reason


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    text = ' "é" \\ \U0001f3b5\n&amp; '
    posts_df = with_post_fields(
        make_numbered_texts(spark, [post(text=text)]), "text", through="source"
    )
    assert posts_df.first().text_status == text
    assert posts_df.columns[-1] == "source"


def test_parses_follower_counts(spark):
    template = post(user=make_author(followers_count="?"))
    messages_df = make_numbered_texts(
        spark, [template.replace('"?"', count) for count in FOLLOWER_COUNTS]
    )
    rows = sorted(with_post_fields(messages_df, "text").collect())
    parsed_counts = [row.follower if row.location else None for row in rows]
    assert dict(zip(FOLLOWER_COUNTS, parsed_counts)) == FOLLOWER_COUNTS


def test_extracts_device_names(spark):
    expected = {
        '<a href="x" rel="y"> App &amp; Co </a>': " App &amp; Co ",
        '<a href="x"></a>': "",
        '<a href="x">\U0001f3b5é</a><a href="y">b</a>': "\U0001f3b5é",
        "abc</a": "bc",
        "<a>q</a>": "a>q",
        **dict.fromkeys(
            ['</a><b c="">z', '<a href="x">App</A>', "</a", "web", "", None]
        ),
    }
    assert evaluate(spark, extract_device_name(F.col("text")), expected) == expected


def test_shared_link_selects_longest_candidate(spark):
    expected = {
        f'"{HOST}\\/a" "{HOST}\\/bb"': f"https://{HOST}/bb",
        f'"{HOST}/a" "{HOST}\\/\\b"': f"https://{HOST}/a",
        f'"{HOST}/b" "{HOST}/\U0001f3b5"': f"https://{HOST}/\U0001f3b5",
        f'{HOST}/a?x=1\\u0026y\\" rest"': f"https://{HOST}/a?x=1u0026y",
        'reopenXtunes-example.test"': "https://openXtunes-example.test",
        f'{HOST}/long {HOST}"': f"https://{HOST}",
        **dict.fromkeys(
            [f"{HOST}/unclosed", f'{HOST}/a\n"', f'{HOST.upper()}"', "", None]
        ),
    }
    assert evaluate(spark, shared_link("text"), expected) == expected


def test_link_host_is_configurable(spark):
    text = f'"{HOST}/a" "m+x.example/b"'
    actual = evaluate(spark, shared_link("text", "m+x.example"), [text])
    assert actual == {text: "https://m+x.example/b"}


def test_candidate_links_match_reference_regex_on_random_text(spark):
    tokens = [
        HOST,
        HOST,
        'open"tunes"example',
        "open\rtunes.example",
        *'""\\/aé\n\x85\U0001f3b5',
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    pattern = re.compile(f'({HOST}.*?)"'.replace(".", "[^\n\r\x85  ]"))
    expected = {
        text: [match.replace("\\", "") for match in pattern.findall(text)]
        for text in texts
    }
    assert evaluate(spark, extract_candidate_links("text"), texts) == expected


def test_extracts_link_after_many_unterminated_links(spark):
    text = f"{HOST} " * 100_000 + f'\n{HOST}/last"'
    assert evaluate(spark, shared_link("text"), [text])[text] == f"https://{HOST}/last"


def test_normalizes_links(spark):
    expected = {
        "a/b/?x=/#y": "a/b",
        "a/b//": "a/b/",
        "a#b?c": "a",
        "a/b": "a/b",
        "a?x\ny": "a",
    }
    assert evaluate(spark, normalize_link(F.col("text")), expected) == expected


def test_hashtags_start_at_word_boundaries(spark):
    expected = {
        "#One, #one": ["one", "one"],
        "a#no _#no \U0001d400#no": [],
        "#first#second ##third": ["first", "third"],
        "#é_9! #": ["é_9"],
        "\U0001f3b5#after": ["after"],
    }
    assert evaluate(spark, hashtags(F.col("text")), expected) == expected


def test_slogans_ignore_case_spacing_and_links(spark):
    expected = {
        " Vote\n NOW HTTPS://a.example ": "vote now",
        "see:http://a": "see:http://a",
    }
    assert evaluate(spark, slogan(F.col("text")), expected) == expected


@pytest.mark.parametrize(
    ("terms", "kept"),
    [([" B.SIDE ", "zé", None, ""], {"a b.Side", "ZÉ"}), ([" ", None], set())],
)
def test_term_matching_is_literal_and_case_insensitive(spark, terms, kept):
    texts_df = make_numbered_texts(
        spark, ["a b.Side", "b-side", "ZÉ", "Z\\u00e9", "", None]
    )
    assert {
        row.text for row in texts_df.filter(is_tracked(F.col("text"), terms)).collect()
    } == kept
