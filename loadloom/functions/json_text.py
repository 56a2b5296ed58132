"""Strict JSON parsing and validation, for cases where Spark is lenient by default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_WITHOUT_QUOTES = r'"(?:[^"\\]++|\\(?!"|u0022).)*+"'


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON with the given schema; fields that are missing or of the wrong type are null."""
    return F.from_json(text, schema, _STRICT)


def is_one_json_object(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one complete JSON object.

    ``from_json`` ignores anything after the closing brace, so the string is parsed as the first
    element of an array to detect trailing content.
    """
    text = as_column(text)
    n_elements = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return text.rlike(r"^\s*\{") & n_elements.eqNullSafe(2)


def without_embedded_json(text: ColumnOrName) -> Column:
    """Replace every JSON string value that contains a double quote with an empty string.

    When read as a string, a nested object is indistinguishable from a JSON-encoded string. After
    this step, no string value can be mistaken for a non-empty object.
    """
    text = as_column(text)
    pattern = rf'({_STRING}\s*:|{_STRING_WITHOUT_QUOTES})|(?=(")){_STRING}'
    return F.when(
        text.contains("\\"), F.regexp_replace(text, pattern, "$1$2$2")
    ).otherwise(text)
