"""Extract titles and meta tags from HTML.

``extract_head_elements`` scans each page once; the other functions operate on the few short strings
it returns. All regex repetition is possessive, giving linear time and constant stack depth on pages
of any length, including truncated ones.
"""

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from songwire.functions.evaluation import let

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*+{_VALUE})*+"


def _text_element_pattern(tag_name: str) -> str:
    """Build a regex for an element containing plain text up to its end tag or the end of input."""
    return (
        rf"{tag_name}{_NAME_END}{_ATTRIBUTES}>(?:[^<]+|<(?!/{tag_name}{_NAME_END}))*+"
    )


_COMMENT = r"!(?=--)(?:[^-]+|-(?!->))*+"
_CAPTURED_MARKUP = rf"meta{_NAME_END}{_ATTRIBUTES}>|{_text_element_pattern('title')}"
_SKIPPED_MARKUP = rf"{_COMMENT}|{_text_element_pattern('script')}|{_text_element_pattern('style')}|[a-z]{_ATTRIBUTES}"
_MARKUP = rf"(?i)<(?:({_CAPTURED_MARKUP})|{_SKIPPED_MARKUP})"

_ENTITY_OR_TEXT = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[a-zA-Z0-9]*;?|[^&]+"
# Spark map lookups are linear scans, so put the common HTML 4 entities first.
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(
            html5, key=lambda name: (name[:-1] not in name2codepoint, len(name))
        )
    }
)
# HTML interprets code points 128 to 159 as Windows-1252, where that encoding defines them.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_C1_CONTROLS_AS_CP1252 = "".join(
    control.encode("latin-1").decode("cp1252", "ignore") or control
    for control in _C1_CONTROLS
)


def extract_head_elements(html: Column) -> Column:
    """Extract meta tags and titles in document order, skipping comments, scripts and styles.

    Each element omits its leading ``<``, and titles also omit their end tag.
    """
    return F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), 1), "")


def extract_title(elements: Column) -> Column:
    """Return the first title's undecoded text from ``extract_head_elements``, or null if absent."""
    titles = F.filter(
        elements, lambda element: element.startswith("t") | element.startswith("T")
    )
    return F.regexp_replace(F.get(titles, 0), rf"\A{_ATTRIBUTES}>", "")


def attribute(tag: Column, name: str) -> Column:
    """Return an attribute's undecoded value; empty if it is absent or ``tag`` is not a meta tag."""
    other_attr_pattern = (
        rf"[\s/]*+(?!{name}[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
    )
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(
        tag,
        rf"\A(?i)meta(?:{other_attr_pattern})*+[\s/]*+{name}\s*+=\s*+{value_pattern}",
        1,
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in one pass, leaving unknown names unchanged."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    decoded = F.transform(
        F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0),
        lambda token: (
            F.when(~token.startswith("&"), token)
            .when(
                token.startswith("&#"),
                let(_parse_numeric_entity(token), _code_point_to_char),
            )
            .otherwise(F.coalesce(F.try_element_at(entity_map, token), token))
        ),
    )
    return F.when(text.contains("&"), F.array_join(decoded, "")).otherwise(text)


def _parse_numeric_entity(entity: Column) -> Column:
    """Parse the code point in ``&#233;`` or ``&#xE9;``; null if far outside the Unicode range."""
    decimal = F.regexp_extract(entity, r"#([0-9]+)", 1)
    hexadecimal = F.regexp_extract(entity, r"#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    return F.coalesce(
        decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
    )


def _code_point_to_char(number: Column) -> Column:
    is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    character = F.translate(
        F.format_string("%c", number), _C1_CONTROLS, _C1_CONTROLS_AS_CP1252
    )
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
