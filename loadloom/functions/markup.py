"""Extract elements and text from non-nested HTML tables whose cells have closing tags."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName

_ATTRIBUTE_TEXT = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""
_TAG_PATTERN = rf"<[A-Za-z/!?]{_ATTRIBUTE_TEXT}*+>"
_INERT_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)(?=[\s>]).*?</\1\s*>)"
_ENTITY_OR_TEXT_PATTERN = r"&#\d+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}+;?|&|[^&]+"
_OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+\z"

# HTML interprets numeric character references 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)


def _opening_tag_pattern(tag: str) -> str:
    return rf"<{tag}(?=[\s>/])"


def _content(tag: str) -> str:
    """Build a regex that matches the rest of an opening tag and captures the element's content.

    The capture ends at the next opening or closing ``tag``.
    """
    return rf"{_ATTRIBUTE_TEXT}*+>((?:[^<]++|<(?!/?{tag}[\s>/]))*+)"


def _first_group(html: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike ``regexp_extract``, return null for no match."""
    return F.get(F.regexp_extract_all(html, F.lit(pattern)), 0)


def without_inert_markup(html: ColumnOrName) -> Column:
    """Replace comments, scripts and styles with an empty tag, as they may contain other markup."""
    return F.regexp_replace(html, _INERT_PATTERN, "<!>")


def first_element(html: ColumnOrName, tag: str) -> Column:
    """Return the inner HTML of the first ``tag`` element; null if there is none."""
    return _first_group(html, f"(?i){_opening_tag_pattern(tag)}{_content(tag)}")


def first_element_of_class(html: ColumnOrName, tag: str, css_class: str) -> Column:
    """Return the inner HTML of the first ``tag`` element whose classes include ``css_class``."""
    class_token = rf"(?-i:\Q{css_class}\E)"
    value_patterns = [
        rf"{q}(?:[^{q}]*\s)?{class_token}(?:\s[^{q}]*)?{q}" for q in "\"'"
    ] + [rf"{class_token}[\s>]"]
    class_lookahead = (
        rf"(?={_ATTRIBUTE_TEXT}*?\sclass\s*=\s*(?:{'|'.join(value_patterns)}))"
    )
    return _first_group(
        html, f"(?i){_opening_tag_pattern(tag)}{class_lookahead}{_content(tag)}"
    )


def elements(html: ColumnOrName, tag: str) -> Column:
    """Return the inner HTML of all ``tag`` elements, in document order."""
    return F.regexp_extract_all(
        html, F.lit(f"(?i){_opening_tag_pattern(tag)}{_content(tag)}")
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric character reference such as ``&#228;`` or ``&#xE4;``."""
    digits = F.btrim(entity, F.lit("&#xX;"))
    code_point = (
        F.when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("long")
    )
    return (
        F.when(~entity.rlike(r"^&#[xX]?0*+\p{XDigit}{1,7};?\z"), "\ufffd")
        .when(code_point.between(0xD800, 0xDFFF) | (code_point > 0x10FFFF), "\ufffd")
        .when(
            code_point.between(0x80, 0x9F),
            F.substr(F.lit(_WINDOWS_1252), code_point - 0x7F, F.lit(1)),
        )
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown names unchanged."""
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(
                F.coalesce(
                    F.try_element_at(entity_map, F.substr(token, F.lit(2))), token
                )
            )
        )

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT_PATTERN), 0)
    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def visible_text(html: ColumnOrName) -> Column:
    """Decode and trim each text node, then concatenate them without a separator."""
    text_nodes = F.transform(
        F.split(html, _TAG_PATTERN),
        lambda node: F.regexp_replace(decode_entities(node), _OUTER_SPACE_PATTERN, ""),
    )
    return F.array_join(text_nodes, "")
