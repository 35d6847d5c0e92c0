"""Strict JSON parsing on top of ``from_json``, which is lenient in three ways that matter for logs.

It stops after the first value, so two concatenated records would be accepted as one. The functions here
parse ``[<text>,<sentinel>]`` instead, and accept the text only if the sentinel is the second and last element.

It reformats a number with a fraction or an exponent as a Java double. In the few inputs that contain such
numbers, they are wrapped in strings before parsing and unwrapped afterwards.

It also returns the same string for ``42`` and ``"42"``. Where that difference matters, ``mark_strings``
is applied first.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwright.functions.arrays import let

# Randomly generated per process and never persisted, so input data cannot spoof it.
_SENTINEL = f"~{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_STRING_MARKER = " "
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING_VALUE = rf'("{_REST_OF_STRING}\s*+:)|(")({_REST_OF_STRING})'

_NUMBER_START = f"{_SENTINEL}<"
_NUMBER_END = f"{_SENTINEL}>"
_SECRET_STRING_MARK = f"{_SENTINEL}="
_END_OF_VALUE = r"(?=\s*+[,\]}])"
_REFORMATTED_NUMBER = rf"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|-0){_END_OF_VALUE}"
_REFORMATTED_NUMBER_PREFILTER = rf"[-+.eE][0-9]++{_END_OF_VALUE}"
_UP_TO_REFORMATTED_NUMBER = rf'\G((?:"{_REST_OF_STRING}|[^"0-9-]++|(?!{_REFORMATTED_NUMBER})[0-9-][0-9]*+)*+)({_REFORMATTED_NUMBER})'

# Maps the first character of a marked value to its JSON type; any other character starts a number.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    parsed = _parse_with_sentinel(text, "string", f'"{_SENTINEL}"')
    return _is_valid_parse(parsed, lambda sentinel: sentinel).eqNullSafe(True)


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct to read with ``get_field``; null unless the text is exactly one JSON object.

    For duplicate keys, the last value is kept. Select the result as a separate column so that the
    generated code parses each input only once.
    """
    parsed = _parse_with_sentinel(
        _wrap_numbers(text),
        _string_struct_schema(keys),
        f'{{"{keys[0]}":"{_SENTINEL}"}}',
    )
    return _extract_parsed_value(parsed, lambda sentinel: sentinel[keys[0]])


def get_field(fields: Column, key: str) -> Column:
    """Return a parsed field as a string. Non-string values are returned as JSON, with number formatting preserved."""
    return _unwrap_numbers(fields[key])


def parse_json_entries(text: Column) -> Column:
    """Parse all members into ordered ``(key, value)`` strings; null unless the text is exactly one JSON object."""
    parsed = _parse_with_sentinel(text, "map<string,string>", f'{{"":"{_SENTINEL}"}}')
    return F.map_entries(
        let(
            parsed,
            lambda result: _extract_parsed_value(result, lambda sentinel: sentinel[""]),
        )
    )


def parse_json_array(text: Column, keys: Sequence[str]) -> Column:
    """Return a struct whose ``objects`` field holds each element as ``parse_json_object`` would parse it.

    ``objects`` is null unless the text is exactly one JSON array. An array containing only objects is parsed
    in a single pass. Any other element makes that parse fail, triggering a fallback to per-element parsing.
    """
    schema = _string_struct_schema(keys)

    def restore_element_json(marked: Column) -> Column:
        unmarked = F.replace(marked, F.lit(_SECRET_STRING_MARK))
        quoted = F.btrim(F.to_json(F.array(unmarked)), F.lit("[]"))
        return F.when(marked.startswith(_SECRET_STRING_MARK), quoted).otherwise(
            unmarked
        )

    def parse_each_element(texts: Column) -> Column:
        objects = F.transform(
            texts,
            lambda element: F.when(
                element.startswith("{"), F.from_json(element, schema)
            ),
        )
        return F.struct(objects.alias("objects"), texts.alias("texts"))

    def extract_objects(result: Column) -> Column:
        objects = _extract_parsed_value(
            result, lambda sentinel: F.get(sentinel, 0)[keys[0]]
        )
        null_texts = F.lit(None).cast("array<string>")
        return F.when(
            objects.isNotNull(),
            F.struct(objects.alias("objects"), null_texts.alias("texts")),
        )

    def decode(wrapped: Column) -> Column:
        marked = F.regexp_replace(
            wrapped, f'"({_REST_OF_STRING})', f'"{_SECRET_STRING_MARK}$1'
        )
        elements = _parse_with_sentinel(marked, "array<string>", f'["{_SENTINEL}"]')
        texts = F.transform(
            let(
                elements,
                lambda result: _extract_parsed_value(
                    result, lambda sentinel: F.get(sentinel, 0)
                ),
            ),
            restore_element_json,
        )
        parsed = _parse_with_sentinel(
            wrapped, f"array<{schema}>", f'[{{"{keys[0]}":"{_SENTINEL}"}}]'
        )
        return F.coalesce(let(parsed, extract_objects), let(texts, parse_each_element))

    return let(_wrap_numbers(text), decode)


def get_raw_elements(text: Column, parsed_array: Column) -> Column:
    """Return each element's JSON, given ``text`` and its ``parse_json_array`` result. May parse the text again."""
    texts = F.coalesce(
        parsed_array["texts"], F.from_json(_wrap_numbers(text), "array<string>")
    )
    return F.transform(
        texts, lambda element: F.coalesce(_unwrap_numbers(element), F.lit("null"))
    )


def mark_strings(text: Column) -> Column:
    """Prefix each JSON string value with a space to distinguish it from values of other types."""
    return F.regexp_replace(text, _KEY_OR_STRING_VALUE, f"$1$2{_STRING_MARKER}$3")


def unmark_string(value: Column) -> Column:
    """Strip the marker from a value read from marked JSON; null unless the value is a string."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def json_type(value: Column) -> Column:
    """Return a marked JSON value's type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_expr = F.when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def _wrap_numbers(text: Column) -> Column:
    wrapped = F.regexp_replace(
        text, _UP_TO_REFORMATTED_NUMBER, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )
    return F.when(text.rlike(_REFORMATTED_NUMBER_PREFILTER), wrapped).otherwise(text)


def _unwrap_numbers(value: Column) -> Column:
    unwrapped = F.regexp_replace(value, f'"?{_NUMBER_START}|{_NUMBER_END}"?', "")
    return F.when(value.contains(_SENTINEL), unwrapped).otherwise(value)


def _string_struct_schema(keys: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{key}`:string" for key in keys) + ">"


def _parse_with_sentinel(text: Column, value_type: str, sentinel_json: str) -> Column:
    # The outer object gives Spark a corrupt record column in which to flag partially parsed input.
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    return F.from_json(
        wrapped,
        f"`{_SENTINEL}` array<{value_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_parse(
    parsed: Column, extract_sentinel: Callable[[Column], Column]
) -> Column:
    values = parsed[_SENTINEL]
    return (
        parsed["broken"].isNull()
        & (F.size(values) == 2)
        & (extract_sentinel(F.get(values, 1)) == _SENTINEL)
    )


def _extract_parsed_value(
    parsed: Column, extract_sentinel: Callable[[Column], Column]
) -> Column:
    return F.when(
        _is_valid_parse(parsed, extract_sentinel), F.get(parsed[_SENTINEL], 0)
    )
