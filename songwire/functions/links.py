"""Extract and parse music service links from raw message text."""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HOST = "open.tunes.example"
LINK_SCHEME = "https://"

_ITEM_PATH_PATTERN = r"/(track|album|playlist|episode|artist)/([A-Za-z0-9]+)\z"


def extract_candidate_links(text: str, host: str = DEFAULT_HOST) -> Column:
    """Extract each match from ``host`` to the next double quote on its line, removing backslashes.

    Searches the raw ``text`` column, so links are also found in malformed JSON. A dot in the host
    matches any character.
    """
    host_pattern = ".".join(re.escape(label) for label in host.split("."))
    # Match unterminated links too and filter them out afterwards to keep the search linear.
    matches = F.regexp_extract_all(text, F.lit(f'(?m){host_pattern}.*?(?:"|$)'), 0)
    terminated_matches = F.filter(matches, lambda match: match.endswith('"'))
    return F.transform(
        terminated_matches,
        lambda match: F.replace(F.left(match, F.length(match) - 1), F.lit("\\")),
    )


@cache
def shared_link(text: str, host: str = DEFAULT_HOST) -> Column:
    """Return a message's longest candidate link, since display URLs are truncated.

    Length is measured in UTF-16 code units; ties go to the first candidate. Null if there are none.
    """
    candidates = F.transform(
        extract_candidate_links(text, host),
        lambda link, index: F.struct(
            F.length(F.encode(link, "UTF-16BE")).alias("length"),
            (-index).alias("earliness"),
            link.alias("link"),
        ),
    )
    return F.concat(F.lit(LINK_SCHEME), F.array_max(candidates)["link"])


def extract_host(url: Column) -> Column:
    """Extract the text between the scheme and the path, without validating it as a host."""
    return F.regexp_extract(url, rf"\A{LINK_SCHEME}([^/?#]*)", 1)


def normalize_link(url: Column) -> Column:
    """Strip the query string, fragment and one trailing slash from ``url``."""
    return F.regexp_replace(url, r"(?s)/?(?:[?#].*)?\z", "")


def extract_item_kind(url: Column) -> Column:
    """Return KIND from a link ending in /KIND/ID, or an empty string for other links."""
    return F.regexp_extract(normalize_link(url), _ITEM_PATH_PATTERN, 1)


def item_id(url: Column) -> Column:
    """Return ID from a link ending in /KIND/ID, or an empty string for other links."""
    return F.regexp_extract(normalize_link(url), _ITEM_PATH_PATTERN, 2)
