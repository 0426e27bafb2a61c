"""Strict JSON (RFC 8259) parsing on top of Spark's ``from_json``.

Parser options disable most of its leniency, but two cases remain: it ignores trailing content after
the first value, and it reads ``5`` and ``"5"`` as the same string. Preprocessing handles both.

* Every string in the input gets a one-letter marker after its opening quote. A parsed value, called a
  *token* here, is therefore a string if and only if it starts with the marker. Any other token is the JSON
  text of its value, and JSON null is SQL null.
* The input is parsed as the first element of an array whose second element is an unmarked sentinel. No input
  can forge the sentinel, so finding it in second position proves that the input was exactly one value.

For example, ``{"a":5,"b":"5"}`` is parsed as ``{"items":[{"sa":5,"sb":"s5"},{"end":1}]}`` and yields the tokens
``5`` and ``s5``.

The parser also rejects very deep nesting, very long numbers and very long keys, all of which are valid JSON.
These rare inputs are first rewritten to equivalents within the parser's limits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    lower,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_STRING_MARKER = "s"
_STRING = r'(?s)"((?:[^"\\]+|\\.)*+"?)'
_LONE_SURROGATE = (
    r"(?s)\G((?:[^\\]+|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)"
    r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
_CLOSED_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_DIGITS = rf"(?s)({_CLOSED_STRING}?)|([0-9]{{40}})[0-9]++"
_LONG_KEY = rf'(?s)\G((?:[^"]++|"(?:[^"\\]|\\.){{0,8000}}+"|{_CLOSED_STRING}(?![ \t\r\n]*+:))*+)({_CLOSED_STRING})'
_UP_TO_BRACKET = rf'(?s)(?:{_CLOSED_STRING}?|[^"\[\]{{}}]++)*+(?:[\[\]{{}}]|\z)'
# A member with a long key is split into two members with these unmarked names, holding its key and its value.
_KEY_OF_NEXT, _KEY_BEFORE = "key", "value"
# Nesting depths and number lengths up to this size are safely within the parser's limits.
_SAFE_SIZE = 900

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_PARSER_OPTIONS = _UNLIMITED_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def is_round_trip_equal(text: Column | str, parsed: Column | str) -> Column:
    """Check whether serializing ``parsed`` to JSON reproduces ``text``, ignoring trailing whitespace.

    If so, the lenient parser did not skip or coerce anything, and strict validation is unnecessary.
    """
    return to_json(parsed) == rtrim(text, lit(" \t\r\n"))


def _mark_strings(text: Column) -> Column:
    # A lone surrogate cannot be encoded as UTF-8, so substitute the replacement character.
    sanitized = regexp_replace(text, _LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}")
    return regexp_replace(
        when(text.contains(r"\u"), sanitized).otherwise(text),
        _STRING,
        f'"{_STRING_MARKER}$1',
    )


def _sort_by_nesting_layer(pieces: Column) -> Column:
    """Sort bracket-terminated JSON fragments by ``layer``, where each layer spans ``_SAFE_SIZE`` nesting levels.

    A container that starts a new layer is prefixed with a comma and leaves an empty placeholder in its parent.
    """
    indexed = transform(
        pieces, lambda text, index: struct(index.alias("at"), text.alias("text"))
    )

    def build_fragment(depth: Column, piece: Column, text: Column) -> Column:
        layer = greatest(floor(depth / _SAFE_SIZE), lit(0))
        return struct(layer.alias("layer"), piece["at"].alias("at"), text.alias("text"))

    def expand_opening(piece: Column, prior_openings: Column) -> Column:
        depth = 2 * prior_openings - piece["at"]
        prefix = concat(lit(","), right(piece["text"], lit(1)))
        inner = build_fragment(
            depth + 1, piece, when((depth + 1) % _SAFE_SIZE == 0, prefix)
        )
        return array(build_fragment(depth, piece, piece["text"]), inner)

    def expand_closing(piece: Column, prior_closings: Column) -> Column:
        depth = piece["at"] - 2 * prior_closings
        bracket = right(piece["text"], lit(1))
        outer = build_fragment(
            depth - 1, piece, when((depth > 0) & (depth % _SAFE_SIZE == 0), bracket)
        )
        return array(build_fragment(depth, piece, piece["text"]), outer)

    def is_opening(piece: Column) -> Column:
        return piece["text"].endswith("[") | piece["text"].endswith("{")

    openings = transform(F.filter(indexed, is_opening), expand_opening)
    closings = transform(
        F.filter(indexed, lambda piece: ~is_opening(piece)), expand_closing
    )
    return sort_array(flatten(concat(openings, closings)))


def _truncate_deep_nesting(text: Column) -> Column:
    """Replace very deeply nested containers with empty ones; return null if their contents are invalid."""

    def validate_and_truncate(fragments: Column) -> Column:
        top_layer = array_join(
            F.filter(fragments, lambda fragment: fragment["layer"] == 0)["text"], ""
        )
        deep_layers = array_join(
            F.filter(fragments, lambda fragment: fragment["layer"] > 0)["text"], ""
        )
        wrapped = concat(lit('{"items":[0'), deep_layers, lit('],"end":1}'))
        parsed = from_json(
            wrapped, "items array<string>, end int, broken string", _PARSER_OPTIONS
        )
        return when(
            evaluate_once(
                parsed, lambda doc: doc["broken"].isNull() & (doc["end"] == 1)
            ),
            top_layer,
        )

    return evaluate_once(
        evaluate_once(
            regexp_extract_all(text, lit(_UP_TO_BRACKET), 0), _sort_by_nesting_layer
        ),
        validate_and_truncate,
    )


def _apply_parser_limits(marked: Column) -> Column:
    """Rewrite marked JSON to fit the parser's limits, preserving its validity and value types."""

    def limit_nesting(text: Column) -> Column:
        return when(regexp_count(text, lit(r"[\[{]")) < _SAFE_SIZE, text).otherwise(
            _truncate_deep_nesting(text)
        )

    short_numbers = regexp_replace(marked, _LONG_DIGITS, "$1$2")
    short_keys = regexp_replace(
        short_numbers, _LONG_KEY, f'$1"{_KEY_OF_NEXT}":$2,"{_KEY_BEFORE}"'
    )
    return when(octet_length(marked) < _SAFE_SIZE, marked).otherwise(
        evaluate_once(short_keys, limit_nesting)
    )


def _parse(
    text: Column, data_type: str, sentinel: str, result_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``result_fn`` to the parsed value; return null unless ``text`` is exactly one ``data_type`` value."""
    wrapped = concat(
        lit('{"items":['),
        evaluate_once(_mark_strings(text), _apply_parser_limits),
        lit(f",{sentinel}]}}"),
    )
    schema = f"items array<{data_type}>, broken string"
    expected_sentinel = from_json(lit(f'{{"items":[{sentinel}]}}'), schema)["items"][0]

    def validate_and_extract(doc: Column) -> Column:
        items = doc["items"]
        is_valid = (
            doc["broken"].isNull()
            & (size(items) == 2)
            & (get(items, 1) == expected_sentinel)
        )
        return when(is_valid, result_fn(items[0]))

    return evaluate_once(
        from_json(wrapped, schema, _PARSER_OPTIONS), validate_and_extract
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value."""
    return _parse(text, "string", '"end"', lambda _: lit(True)).isNotNull()


def read_object(
    text: Column, keys: Sequence[str], result_fn: Callable[..., Column]
) -> Column:
    """Apply ``result_fn`` to the tokens for ``keys``; return null unless ``text`` is exactly one object.

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    fields = [_STRING_MARKER + key for key in keys]
    data_type = f"struct<{', '.join(f'{name}: string' for name in (*fields, 'end'))}>"

    def apply_to_fields(parsed: Column) -> Column:
        return when(parsed.isNotNull(), result_fn(*(parsed[name] for name in fields)))

    return _parse(text, data_type, '{"end":1}', apply_to_fields)


def array_tokens(text: Column) -> Column:
    """Return the element tokens, or null unless ``text`` is exactly one array. JSON null yields an empty array."""
    return _parse(
        text, "array<string>", '["end"]', lambda tokens: coalesce(tokens, array())
    )


def casefold_key(key: Column) -> Column:
    """Case-fold a key for case-insensitive matching."""
    return replace(lower(key), lit("\N{LATIN SMALL LETTER LONG S}"), lit("s"))


def _entries(object_token: Column) -> Column:
    return map_entries(
        from_json(object_token, "map<string, string>", _UNLIMITED_STRING_OPTIONS)
    )


def raw_object_members(token: Column) -> Column:
    """Return each member's ``key`` and ``token``, including nulls and duplicates, or null for a non-object token."""

    def restore_members(entries: Column) -> Column:
        def to_member(entry: Column, index: Column) -> Column:
            key = when(
                entry["key"] == _KEY_BEFORE, get(entries, index - 1)["value"]
            ).otherwise(entry["key"])
            member = struct(
                token_to_string(key).alias("key"), entry["value"].alias("token")
            )
            return when(entry["key"] != _KEY_OF_NEXT, member)

        return array_compact(transform(entries, to_member))

    return when(token.startswith("{"), evaluate_once(_entries(token), restore_members))


def object_members(token: Column) -> Column:
    """Return the ``name`` and ``token`` of each non-null member of an object token, in document order.

    Duplicate keys are preserved, and names are case-folded. JSON null has no members; any other
    non-object token returns null.
    """

    def to_member(entry: Column) -> Column:
        return struct(
            casefold_key(token_to_string(entry["key"])).alias("name"),
            entry["value"].alias("token"),
        )

    text = coalesce(token, lit("{}"))
    non_null_entries = F.filter(
        _entries(text), lambda entry: entry["value"].isNotNull()
    )
    return when(text.startswith("{"), transform(non_null_entries, to_member))


def token_to_integer(token: Column) -> Column:
    """Return the token's value if it is a 64-bit integer without fraction, exponent or quotes; otherwise null."""
    return token.try_cast("bigint")


def is_string_token(token: Column) -> Column:
    """Check whether the token is a string."""
    return token.startswith(_STRING_MARKER)


def token_to_string(token: Column) -> Column:
    """Strip the marker from a token that satisfies :func:`is_string_token`."""
    return substr(token, lit(len(_STRING_MARKER) + 1))


def json_type(token: Column) -> Column:
    """Return a token's JSON type, distinguishing 64-bit integers from other numbers."""
    return (
        when(token.isNull(), "null")
        .when(is_string_token(token), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token_to_integer(token).isNotNull(), "integer")
        .otherwise("number")
    )


def type_name(token: Column) -> Column:
    """Return a human-readable description of a non-null token's JSON type."""
    return (
        when(is_string_token(token), "a string")
        .when(token.startswith("{"), "an object")
        .when(token.startswith("["), "an array")
        .when(token.isin("true", "false"), "a boolean")
        .when(~token.rlike("^-?[0-9]+$"), "a fractional number")
        .when(token_to_integer(token).isNull(), "an integer beyond 64 bits")
        .otherwise("an integer")
    )
