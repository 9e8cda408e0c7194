"""Strict, type-aware reading of JSON objects with built-in functions.

``from_json`` alone cannot judge a feed. It accepts trailing text, it cannot tell a missing key from a
null, and it reads any value at all into a string field. So a message is read in up to two passes:

1. One parse with the expected types settles every message that has just those.
2. The few others are parsed again into a *token* per key, and typed from that. A token is empty for a
   missing key, the decoded text between double quotes for a string, and JSON text for anything else.

In both, the text is put in an array between two seals that depend on it. The parser finds them in first
and third place only if the text is exactly one value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.columns import (
    all_not_null,
    extend,
    is_finite,
    project,
    named_struct,
)

_PARSER_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""
_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.]*+(?:[eE][+-]?\d++)?)\z)'
_QUOTED_NUMBER_PATTERN = r'\A"\s*([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*"\z'
_QUOTED_INTEGER_PATTERN = r'\A"\s*([+-]?\d++)\s*"\z'

_TOKEN_PLACEHOLDER = "<token>"
_IS_STRING = f"""startswith({_TOKEN_PLACEHOLDER}, '"')"""
_UNQUOTED = f"substr({_TOKEN_PLACEHOLDER}, 2, length({_TOKEN_PLACEHOLDER}) - 2)"


@dataclass(frozen=True)
class Field:
    """A key, the type that its value is expected to have, and how to get that type from its token."""

    key: str
    sql_type: str
    from_token: str


def string(key: str) -> Field:
    """A JSON string, verbatim."""
    return Field(key, "STRING", f"IF({_IS_STRING}, {_UNQUOTED}, NULL)")


def text_field(key: str) -> Field:
    """A JSON string verbatim, or the JSON text of any other value but null."""
    return Field(
        key,
        "STRING",
        f"IF({_IS_STRING}, {_UNQUOTED}, IF({_TOKEN_PLACEHOLDER} IN ('', 'null'), NULL, {_TOKEN_PLACEHOLDER}))",
    )


def number_field(key: str) -> Field:
    """A finite JSON number."""
    return Field(key, "DOUBLE", f"try_cast({_TOKEN_PLACEHOLDER} AS DOUBLE)")


def lenient_number_field(key: str) -> Field:
    """A finite JSON number, or a string that holds one."""
    digits = f"IF({_IS_STRING}, regexp_extract({_TOKEN_PLACEHOLDER}, r'{_QUOTED_NUMBER_PATTERN}', 1), {_TOKEN_PLACEHOLDER})"
    return Field(key, "DOUBLE", f"try_cast({digits} AS DOUBLE)")


def integer_field(key: str) -> Field:
    """A JSON integer within 64 bits."""
    return Field(key, "BIGINT", f"try_cast({_TOKEN_PLACEHOLDER} AS BIGINT)")


def lenient_integer_field(key: str) -> Field:
    """A JSON number cut toward zero, or a string that holds an integer, within 64 bits."""
    fractional = f"try_cast({_TOKEN_PLACEHOLDER} AS DOUBLE)"
    cut = f"IF(abs({fractional}) < {2**63}D, bigint({fractional}), NULL)"
    from_text = f"try_cast(regexp_extract({_TOKEN_PLACEHOLDER}, r'{_QUOTED_INTEGER_PATTERN}', 1) AS BIGINT)"
    return Field(
        key,
        "BIGINT",
        f"IF({_IS_STRING}, {from_text}, coalesce(try_cast({_TOKEN_PLACEHOLDER} AS BIGINT), {cut}))",
    )


def truthy_field(key: str) -> Field:
    """False for a value that is missing, false, null, zero or empty; true for any other."""
    is_blank = f"""{_TOKEN_PLACEHOLDER} IN ('false', '', 'null', '""', '[]', '{{}}')"""
    return Field(
        key,
        "BOOLEAN",
        f"NOT ({is_blank} OR try_cast({_TOKEN_PLACEHOLDER} AS DOUBLE) <=> 0)",
    )


def integer_map_field(key: str) -> Field:
    """A JSON object as a map, with null for the values that are not integers."""
    map_type = "MAP<STRING, BIGINT>"
    return Field(
        key,
        map_type,
        f"IF(startswith({_TOKEN_PLACEHOLDER}, '{{'), from_json({_TOKEN_PLACEHOLDER}, '{map_type}'), NULL)",
    )


def parse_fields(
    rows: DataFrame, source: str, fields: dict[str, Field], check_keys: bool = False
) -> DataFrame:
    """Add a column per field of the JSON text in ``source``: null where it is missing or of another type.

    Also adds ``is_object``, whether the text is exactly one strict JSON object, and with ``check_keys``
    ``has_all_keys``, for which a key that holds null is present. No text can make this fail.
    """
    first = extend(rows, _first=_parse(source, fields))
    first = extend(first, _expected=_unwrap_object("_first", source))
    expected = {name: f"_expected.`{field.key}`" for name, field in fields.items()}
    beyond_doubt = [
        f"({expected[name]} RLIKE r'{_NON_STRING_PATTERN}') IS NOT TRUE"
        for name, field in fields.items()
        if field.sql_type == "STRING"
    ]
    settled = " AND ".join(
        [
            all_not_null("_expected", *(expected.values() if check_keys else ())),
            *beyond_doubt,
        ]
    )
    found = f"IF({settled}, {named_struct(**expected, has_all_keys='true')}, {_parse_from_tokens(source, fields)})"
    columns = {
        name: _apply_default(f"_found.{name}", field.sql_type)
        for name, field in fields.items()
    }
    checks = ["_found.has_all_keys"] if check_keys else []
    return project(
        extend(first, _found=found),
        *rows.columns,
        *checks,
        is_object="_found IS NOT NULL",
        **columns,
    )


def _parse(source: str, fields: dict[str, Field], sql_type: str | None = None) -> str:
    """Parse the sealed text, reading every field as ``sql_type`` or else as its own type."""
    seal = f"""'{{"_seal":"', {_sentinel(source)}, '"}}'"""
    sealed = f"""concat('{{"items":[', {seal}, ',', {source}, ',', {seal}, ']}}')"""
    members = ", ".join(
        f"`{field.key}`: {sql_type or field.sql_type}" for field in fields.values()
    )
    return f"from_json({sealed}, 'items ARRAY<STRUCT<{members}, _seal: STRING>>, corrupt STRING', {_PARSER_OPTIONS})"


def _sentinel(source: str) -> str:
    return f"string(xxhash64({source}))"


def _unwrap_object(parsed: str, source: str) -> str:
    """The object between the seals, if the parser met no error on its way."""
    items = f"{parsed}.items"
    is_sealed = f"get({items}, 0)._seal = {_sentinel(source)} AND get({items}, 2)._seal = get({items}, 0)._seal"
    return f"IF({parsed}.corrupt IS NULL AND size({items}) = 3 AND {is_sealed}, get({items}, 1), NULL)"


def _parse_from_tokens(source: str, fields: dict[str, Field]) -> str:
    """The fields by way of tokens: one parse tells each value's kind, and another keeps its text."""
    kinds, texts = (
        "array("
        + ", ".join(
            f"get(parsed.{parse}.items, 1).`{field.key}`" for field in fields.values()
        )
        + ")"
        for parse in ("kinds", "texts")
    )
    tokens = f"""zip_with({kinds}, {texts}, (kind, text) -> CASE schema_of_variant(kind)
        WHEN 'STRING' THEN concat('"', text, '"') WHEN 'VOID' THEN 'null' ELSE coalesce(btrim(text, '"'), '') END)"""
    typed = {
        name: field.from_token.replace(_TOKEN_PLACEHOLDER, f"tokens[{index}]")
        for index, (name, field) in enumerate(fields.items())
    }
    found = _let(
        "tokens",
        tokens,
        named_struct(**typed, has_all_keys="NOT array_contains(tokens, '')"),
    )
    parses = named_struct(
        kinds=_parse(source, fields, "VARIANT"), texts=_parse(source, fields, "STRING")
    )
    return _let(
        "parsed",
        parses,
        f"IF({_unwrap_object('parsed.texts', source)} IS NULL, NULL, {found})",
    )


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is computed once and only if this is reached."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _apply_default(value: str, sql_type: str) -> str:
    if sql_type == "DOUBLE":
        return f"IF({is_finite(value)}, {value}, NULL)"
    return f"coalesce({value}, false)" if sql_type == "BOOLEAN" else value
