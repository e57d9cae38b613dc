"""Strict parsing of JSON with loosely typed fields.

Fields are declared as ``string`` and then extracted with typed accessors. To distinguish ``"5"``,
``5`` and ``null`` and to preserve numeric precision, each scalar is first rewritten as a string
tagged with a single quote: a prefix for strings and a suffix for all other scalars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from riskloom.functions import ColumnOrName, as_column

_STRING_CONTENT = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrtu])*+'
_STRICT_TOKENS = rf"""\A(?:[^"']++|"{_STRING_CONTENT}")*+\z"""
_PUNCTUATION = r"\s{}\[\],"
_NEXT_SCALAR = (
    rf'\G((?:[{_PUNCTUATION}]++|"{_STRING_CONTENT}"\s*+:)*+)'
    rf'(?:"({_STRING_CONTENT})"|([^{_PUNCTUATION}]++))'
)


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` into a ``schema`` struct; fields are null unless it is a valid JSON object."""
    return F.from_json(_tag_scalars(text), f"struct<{schema}>")


def with_parsed_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``parse_object`` and add the result as ``output_col``.

    The struct is wrapped in a generator (``explode``), which Spark does not inline into downstream
    filters, so each value is parsed once no matter how many predicates reference it.
    """
    return df.withColumn(output_col, F.explode(F.array(parse_object(json_col, schema))))


def get_first_member(text: ColumnOrName, key: str) -> Column:
    """Return a JSON object's top-level value for ``key``, using the first of any duplicates."""
    return F.from_json(_tag_scalars(text), "map<string, string>")[key]


def as_object(value: ColumnOrName, *field_names: str) -> Column:
    """Extract ``field_names`` from a nested object as a struct; null for non-object values."""
    schema = ", ".join(f"`{name}`: string" for name in field_names)
    return F.from_json(_null_unless_starts_with(value, "{"), f"struct<{schema}>")


def as_entries(value: ColumnOrName) -> Column:
    """Return an object's entries as (``key``, ``value``) structs, in source order."""
    return F.map_entries(
        F.from_json(_null_unless_starts_with(value, "{"), "map<string, string>")
    )


def as_array(value: ColumnOrName) -> Column:
    return F.from_json(_null_unless_starts_with(value, "["), "array<string>")


def as_text(value: ColumnOrName) -> Column:
    return F.substr(_null_unless_starts_with(value, "'"), F.lit(2))


def as_number(value: ColumnOrName) -> Column:
    """Return a numeric literal of any size or precision as its original string."""
    return _extract_literal(value, "-?[0-9][0-9.eE+-]*")


def as_digits(value: ColumnOrName) -> Column:
    """Return an integer literal of any size as its original string."""
    return _extract_literal(value, "-?[0-9]+")


def as_integer(value: ColumnOrName) -> Column:
    return as_digits(value).try_cast("bigint")


def as_boolean(value: ColumnOrName) -> Column:
    return _extract_literal(value, "true|false").cast("boolean")


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize struct, map and array columns to JSON strings. String columns are unchanged."""
    nested_types = ArrayType | MapType | StructType
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    return df.withColumns({name: F.to_json(name) for name in nested_columns})


def _null_unless_starts_with(value: ColumnOrName, prefix: str) -> Column:
    return F.when(as_column(value).startswith(prefix), as_column(value))


def _extract_literal(value: ColumnOrName, pattern: str) -> Column:
    return F.when(
        as_column(value).rlike(rf"\A(?:{pattern})'\z"), F.substring_index(value, "'", 1)
    )


def _tag_scalars(text: ColumnOrName) -> Column:
    return F.when(
        _is_valid_json(text), F.regexp_replace(text, _NEXT_SCALAR, '$1"$3\'$2"')
    )


def _is_valid_json(text: ColumnOrName) -> Column:
    """Check that ``text`` is exactly one JSON value by embedding it in a wrapper object.
    ``json_object_keys`` accepts single quotes and unescaped control characters, so a separate
    regex rejects those."""
    wrapped = F.concat(F.lit('{"text":'), as_column(text), F.lit(',"after text":0}'))
    is_single_value = F.json_object_keys(wrapped) == F.lit(["text", "after text"])
    return is_single_value & as_column(text).rlike(_STRICT_TOKENS)
