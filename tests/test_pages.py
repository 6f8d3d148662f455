"""Tests for HTML page parsing. The malformed and misleading pages are synthetic."""

import html
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from songwire.functions.markup import decode_entities
from songwire.operators.pages import newest_pages, extract_page_fields
from tests.building import at, evaluate, frame, link, page

TAG = '<meta property="og:title" content="yes">'
DECOY = '<meta property="og:title" content="no"><title>no</title>'

# Case name -> (page HTML, column to check, expected value).
PAGES = {
    "no title": ("", "main_title", ""),
    "spaced title": ("<TITLE lang=en>\n A&nbsp; \tB </TITLE >", "main_title", "A B"),
    "first title": ("<title>a</title><title>b</title>", "main_title", "a"),
    "decoded once": (
        "<title>&amp;lt; &#233;&#x1F3B5;</title>",
        "main_title",
        "&lt; é\U0001f3b5",
    ),
    "longer tag name": ("<titles>a</titles>", "main_title", ""),
    "commented title": (f"<!-- {DECOY} --><title>a</title>", "main_title", "a"),
    "no tag": ("<title>a</title>", "song_title", None),
    "name for property": ('<meta name="og:title" content="no">', "song_title", None),
    "longer attribute": (
        '<meta data-property="og:title" content="no">',
        "song_title",
        None,
    ),
    "no content": (f'<meta property="og:title">{TAG}', "song_title", ""),
    "bare content": ("<meta content property=og:title>", "song_title", ""),
    "first tag": (TAG + DECOY, "song_title", "yes"),
    "any case": ("<META CONTENT='It\"s' Property = 'OG:Title'/>", "song_title", 'It"s'),
    "unquoted": ("<meta\ncontent=it's property=og:title>", "song_title", "it's"),
    "untrimmed": ('<meta property="og:title" content=" a>b ">', "song_title", " a>b "),
    "escaped property": (
        '<meta property="og&#58;title" content="yes">',
        "song_title",
        "yes",
    ),
    "decoy in a value": (
        f'<meta content=" property=og:title " name=x>{TAG}',
        "song_title",
        "yes",
    ),
    "decoy in another tag": (f"<a title='{DECOY}'>{TAG}", "song_title", "yes"),
    "decoy in a comment": (f"<!-- - {DECOY} -->{TAG}", "song_title", "yes"),
    "decoy in a script": (
        f"<SCRIPT a='>'>1<2; '{DECOY}'</script >{TAG}",
        "song_title",
        "yes",
    ),
    "decoy in a style": (
        f"<style>/* <!-- {DECOY} */</STYLE>{TAG}",
        "song_title",
        "yes",
    ),
    "script in a comment": (f"<!-- <script> -->{TAG}", "song_title", "yes"),
    "unclosed comment": (f"<!-- {DECOY}", "song_title", None),
    "cut off in a tag": (TAG[:-3], "song_title", None),
    "after a long body": ("<p a=b>x</p>" * 100_000 + TAG, "song_title", "yes"),
    "after a long script": (
        "<script>" + "a<b-" * 300_000 + f"</script>{TAG}",
        "song_title",
        "yes",
    ),
    "signed duration": (page(duration="+12"), "duration", 12),
    "negative duration": (page(duration=-5), "duration", -5),
    "no duration": ("", "duration", 0),
    **{
        f"duration {text!r}": (page(duration=text), "duration", 0)
        for text in (" 12", "12\n", "12.0", "1e3", "2147483648", "")
    },
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [
        (fetch_id, case, at(0), 200, PAGES[case][0])
        for fetch_id, case in enumerate(PAGES)
    ]
    fetches_df = frame(spark, "page_fetches", rows).repartition(2)
    return {row.url: row for row in extract_page_fields(fetches_df).collect()}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_page_fields(parsed, case):
    _, column, expected = PAGES[case]
    assert parsed[case][column] == expected


def test_decode_entities_matches_html_unescape(spark):
    code_points = [0, 65, 128, 129, 150, 233, 0xD800, 0x1F3B5, 0x110000, 10**20]
    texts = [
        *(f"a &{name} b" for name in html5),
        *(
            f"&#{code_point}; &#x{code_point:X}; &#X0{code_point:x} "
            for code_point in code_points
        ),
        "& &; &#; &#x; &unknown; R&B &amp;amp;",
    ]
    expected = {text: html.unescape(text) for text in texts}
    assert evaluate(spark, decode_entities(F.col("text")), texts) == expected


@pytest.mark.parametrize("splits", [1, 4])
def test_all_page_fields_come_from_latest_valid_fetch(spark, either_size, splits):
    fetches = [
        (9, link("a"), at(0), 200, page("old")),
        (1, link("a"), at(1), 200, page("tied")),
        (2, link("a"), at(1), 200, "<title>newest</title>"),
        (3, link("a"), at(2), 404, page("error")),
        (4, link("a"), at(2), 200, None),
        (5, link("b"), at(2), None, page("silent")),
    ]
    pages_df = newest_pages(frame(spark, "page_fetches", fetches).repartition(splits))
    assert pages_df.select("fetch_id", "main_title", "artist").collect() == [
        (2, "newest", None)
    ]
