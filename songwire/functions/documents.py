"""Strictly typed accessors for JSON documents stored as VARIANT.

Type mismatches and missing values both return null. Paths are JSON paths such as
``$.user.id_str``, with case-sensitive keys. They are resolved against the document parsed by
``with_json_fields``, unless another VARIANT is passed as ``within``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.functions.evaluation import with_computed_columns
from songwire.functions.text import parse_strict_int

_DOCUMENT_COLUMN = "_document"
# Maps non-numeric Spark types to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Parse ``json_col`` once per row and add the extracted ``fields`` as columns.

    The document is null if the text does not start with standard JSON or if any object has a
    duplicate key. Trailing content after the first value is ignored.
    """
    parsed_df = df.withColumn(_DOCUMENT_COLUMN, F.try_parse_json(json_col))
    return with_computed_columns(parsed_df, fields).drop(_DOCUMENT_COLUMN)


def string_at(path: str, within: Column | str = _DOCUMENT_COLUMN) -> Column:
    # Any JSON value can be cast to STRING, but only a JSON string can be cast to BINARY.
    return F.try_variant_get(within, path, "binary").cast("string")


def get_json_array(path: str) -> Column:
    return F.try_variant_get(_DOCUMENT_COLUMN, path, "array<variant>")


def get_json_map(path: str) -> Column:
    return F.try_variant_get(_DOCUMENT_COLUMN, path, "map<string,variant>")


def is_object(path: str) -> Column:
    return F.try_variant_get(_DOCUMENT_COLUMN, path, "struct<>").isNotNull()


def has_key(path: str) -> Column:
    """Return whether ``path`` exists, even if its value is a JSON null."""
    return F.try_variant_get(_DOCUMENT_COLUMN, path, "variant").isNotNull()


def get_json_integer(path: str, within: Column | str = _DOCUMENT_COLUMN) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent."""
    is_integer = (
        F.schema_of_variant(F.try_variant_get(within, path, "variant")) == "BIGINT"
    )
    return F.when(is_integer, F.try_variant_get(within, path, "bigint"))


def count_at(path: str) -> Column:
    """Extract a 32-bit count from an in-range digit string or a JSON number.

    A number in the 64-bit range is truncated toward zero and narrowed to its low 32 bits.
    """
    string_value = F.try_variant_get(_DOCUMENT_COLUMN, path, "string")
    is_number = string_at(path).isNull() & ~string_value.isin("true", "false")
    bigint_value = F.try_variant_get(_DOCUMENT_COLUMN, path, "bigint")
    low_bits = F.shiftright(F.shiftleft(bigint_value, 32), 32).cast("int")
    return F.coalesce(parse_strict_int(string_value), F.when(is_number, low_bits))


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: 'string', 'object', 'array', 'null', 'boolean' or 'number'."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_names, sql_type), F.lit("number"))
