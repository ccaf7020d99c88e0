"""Strict JSON decoding inside the JVM.

Spark's parsers stop at the end of the first value and ignore trailing content. Both operators here
append a sentinel, the hash of the text, and accept the text only if the parser reaches that sentinel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from tickwarden.functions.json_values import STRING, JsonTypeSpec
from tickwarden.settings import ALLOW_DUPLICATE_JSON_KEYS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

# Any value can be wrapped as `[value,sentinel]`; an object can also take the sentinel as its last field.
_PARSE_WITH_SENTINEL_SQL = (
    "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']'))"
)
_UNWRAP_VALUE_SQL = "if(try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(_text), variant_get(_sealed, '$[0]'), NULL)"
_OBJECT_WITH_SENTINEL_SQL = """if(
    endswith(_text, '}'),
    concat(string(substr(binary(_text), 1, octet_length(_text) - 1)), ',"_seal":', xxhash64(_text), '}'),
    NULL)"""
_DOCUMENT_IS_OBJECT_SQL = r"_document IS NOT NULL AND _text RLIKE r'\A\s*\{'"
# `from_json` coerces any value to text for a string field. Only text starting with one of these characters can come
# from a non-string value; the quote covers numbers that overflow a double, which it renders as "Infinity".
_NON_STRING_START_CHARS = '-0123456789[{tf"'


def with_json_document(df: DataFrame, payload_col: str) -> DataFrame:
    """Add `is_object` and `document`, the payload as a variant (null unless it is exactly one UTF-8 JSON value)."""
    parsed_df = (
        _with_utf8_text(df, payload_col)
        .withColumn("_sealed", expr(_PARSE_WITH_SENTINEL_SQL))
        .withColumn("_document", expr(_UNWRAP_VALUE_SQL))
    )
    return _append_with_pushdown_barrier(
        parsed_df,
        df.columns,
        {"document": "_document", "is_object": _DOCUMENT_IS_OBJECT_SQL},
    )


def with_json_fields(
    df: DataFrame, payload_col: str, field_types: Mapping[str, JsonTypeSpec]
) -> DataFrame:
    """Add `is_json`, `is_object` and one column per requested field of the JSON payload (text or bytes).

    A field is null if it is missing or has the wrong type; for duplicate keys, the last value is used.
    Well-formed messages take the `from_json` fast path. Only ambiguous ones are re-parsed as a variant,
    which distinguishes a malformed message from a type mismatch but is several times more expensive.
    """
    ddl_fields = [
        *(
            f"`{name}` {json_type.column_type}"
            for name, json_type in field_types.items()
        ),
        "_seal bigint",
        "_fault string",
    ]
    fast_path_checks = ["_quick._fault IS NULL", "_quick._seal <=> xxhash64(_text)"]
    column_exprs = {
        "is_json": "_is_sure OR _document IS NOT NULL",
        "is_object": f"_is_sure OR {_DOCUMENT_IS_OBJECT_SQL}",
    }
    for name, json_type in field_types.items():
        fallback_sql = json_type.sql(f"variant_get(_document, '$.{name}')")
        column_exprs[name] = f"if(_is_sure, _quick.`{name}`, {fallback_sql})"
        if json_type == STRING:
            fast_path_checks.append(
                f"contains('{_NON_STRING_START_CHARS}', left(_quick.`{name}`, 1)) IS NOT TRUE"
            )
    parsed_df = (
        _with_utf8_text(df, payload_col)
        .withColumn(
            "_quick",
            from_json(
                expr(_OBJECT_WITH_SENTINEL_SQL),
                ", ".join(ddl_fields),
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("_is_sure", expr(" AND ".join(fast_path_checks)))
        .withColumn("_sealed", expr(f"if(_is_sure, NULL, {_PARSE_WITH_SENTINEL_SQL})"))
        .withColumn("_document", expr(_UNWRAP_VALUE_SQL))
    )
    return _append_with_pushdown_barrier(parsed_df, df.columns, column_exprs)


def _with_utf8_text(df: DataFrame, payload_col: str) -> DataFrame:
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS).lower() != "true":
        raise ValueError(
            f"decoding JSON needs {ALLOW_DUPLICATE_JSON_KEYS}=true; see settings.prepared_for_json"
        )
    return df.withColumn("_text", expr(f"try_validate_utf8(string(`{payload_col}`))"))


def _append_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: list[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Append columns through a generator, so that predicate pushdown cannot duplicate the parsing in later filters."""
    fields = ", ".join(f"{sql} AS `{name}`" for name, sql in column_exprs.items())
    return df.select(*passthrough_cols, expr(f"inline(array(struct({fields})))"))
