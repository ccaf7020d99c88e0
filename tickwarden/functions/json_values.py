"""Strictly typed expressions on single JSON values: a quoted number is a string, and 1.0 is not an integer."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    decode,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    to_json,
    transform,
    trim,
    unhex,
    when,
)

from tickwarden.functions.numbers import as_column

_ESCAPED_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPED_NON_ASCII = r"\\u(?!00[0-7]|[dD][89a-fA-F])\p{XDigit}{4}"
# Splits JSON text into runs of escaped non-ASCII characters, other escapes, and plain text.
_SEGMENT_PATTERN = (
    rf"(?:{_ESCAPED_SURROGATE_PAIR}|{_ESCAPED_NON_ASCII}){{1,64}}|\\.|[^\\]+"
)


class JsonTypeSpec(NamedTuple):
    """The expected type of a JSON value: its target column type and a regex of allowed variant types."""

    column_type: str
    variant_types: str

    def sql(self, variant_sql: str) -> str:
        """Build SQL that casts a variant expression to the column type, or yields null if its type is not allowed."""
        is_allowed = f"schema_of_variant({variant_sql}) RLIKE '^({self.variant_types})'"
        return f"if({is_allowed}, try_cast({variant_sql} AS {self.column_type}), NULL)"

    def read(self, col_name: str) -> Column:
        """Cast the named variant column to the column type, or return null if its type is not allowed."""
        return expr(self.sql(f"`{col_name}`"))


STRING = JsonTypeSpec("string", "STRING")
NUMBER = JsonTypeSpec("double", "BIGINT|DECIMAL|DOUBLE")
# A number without a fraction or exponent that fits in 64 bits.
INTEGER = JsonTypeSpec("bigint", "BIGINT")
ANY = JsonTypeSpec("variant", ".")


def json_type(col_name: str) -> Column:
    """Return the JSON type name of a variant column: string, number, boolean, null, object or array."""
    return expr(f"""CASE left(schema_of_variant(`{col_name}`), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number' END""")


def variant_to_json(col_name: str) -> Column:
    """Serialize a variant column to JSON. Unlike `to_json`, leave numbers that overflow a double unquoted."""
    number_text = NUMBER._replace(column_type="string").read(col_name)
    return coalesce(
        replace(number_text, lit("Infinity"), lit("1e999")), to_json(col_name)
    )


def to_single_line_json(text: Column | str) -> Column:
    """Collapse valid JSON text to one line and unescape non-ASCII characters, leaving the rest unchanged."""

    def unescape(segment: Column) -> Column:
        utf16_bytes = unhex(replace(segment, lit("\\u"), lit("")))
        is_unicode_escape = segment.startswith("\\u") & (octet_length(segment) > 2)
        return when(is_unicode_escape, decode(utf16_bytes, "UTF-16BE")).otherwise(
            segment
        )

    # In valid JSON, raw line breaks occur only between tokens, so they can be removed without parsing.
    single_line = trim(
        replace(replace(as_column(text), lit("\n"), lit("")), lit("\r"), lit(""))
    )
    unescaped = array_join(
        transform(regexp_extract_all(single_line, lit(_SEGMENT_PATTERN), 0), unescape),
        "",
    )
    return when(as_column(text).contains("\\u"), unescaped).otherwise(single_line)
