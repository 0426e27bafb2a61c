"""The wire format of a topic message: one compact JSON object per event.

Serialization is implemented explicitly because ``to_json`` escapes characters differently, and consumers that
compare or hash messages need identical bytes for the same event.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

_CONTROL_CHARACTERS = [chr(code) for code in range(0x20)]

# Escape sequences for message strings. Escape backslashes first, since the other escapes introduce new ones.
_SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}
# Written as \u and four hex digits: other control characters, and those unsafe in HTML and scripts.
_HEX_ESCAPED = [
    *(char for char in _CONTROL_CHARACTERS if char not in _SHORT_ESCAPES),
    *"<>&\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}",
]
_ESCAPES = _SHORT_ESCAPES | {char: rf"\u{ord(char):04x}" for char in _HEX_ESCAPED}


def _build_char_class(characters: Iterable[str]) -> str:
    """Build the body of a regex character class from ASCII characters.

    Java matches an explicit list with a lookup table, which is several times faster than a class of many ranges.
    """
    return "".join(rf"\x{ord(char):02x}" for char in characters)


_NO_ESCAPE_PATTERN = rf"\A[{_build_char_class(char for char in map(chr, range(0x80)) if char not in _ESCAPES)}]*\z"

_PLAIN_TIME = "(?:0|[1-9][0-9]{0,17})"
_PLAIN_TEXT = rf'"[^"\\{_build_char_class(_CONTROL_CHARACTERS)}]*"'
_PLAIN_MESSAGE = (
    rf'\A\{{"tsclient":{_PLAIN_TIME},"tsserver":{_PLAIN_TIME},'
    rf'"sessid":{_PLAIN_TEXT},"event":{_PLAIN_TEXT},"value":{_PLAIN_TEXT}\}}\z'
)


def message() -> Column:
    """Serialize the row's five event columns to a wire-format message."""
    escapes = lit([list(pair) for pair in _ESCAPES.items()])

    def escape_column(col_name: str) -> Column:
        text = col(col_name)
        escaped = aggregate(
            escapes, text, lambda acc, pair: replace(acc, pair[0], pair[1])
        )
        return when(text.rlike(_NO_ESCAPE_PATTERN), text).otherwise(escaped)

    return concat(
        lit('{"tsclient":'),
        col("tsclient").cast("string"),
        lit(',"tsserver":'),
        col("tsserver").cast("string"),
        lit(',"sessid":"'),
        escape_column("sessid"),
        lit('","event":"'),
        escape_column("event"),
        lit('","value":"'),
        escape_column("value"),
        lit('"}'),
    )


def is_plain_message(text: Column) -> Column:
    """Check whether ``text`` is a wire-format message with no escape sequences, as nearly all messages are."""
    return text.rlike(_PLAIN_MESSAGE)


def parse_plain_message(text: Column) -> Column:
    """Parse a message that satisfies :func:`is_plain_message` into a struct of its five fields.

    All of its quotes are delimiters, so splitting on them extracts the fields without a JSON parser.
    """

    def extract_after_quote(n: int) -> Column:
        return substring_index(substring_index(text, '"', n + 1), '"', -1)

    def extract_time_before_comma(n: int) -> Column:
        return substring_index(substring_index(text, ",", n), ":", -1).cast("bigint")

    return struct(
        extract_time_before_comma(1).alias("tsclient"),
        extract_time_before_comma(2).alias("tsserver"),
        extract_after_quote(7).alias("sessid"),
        extract_after_quote(11).alias("event"),
        extract_after_quote(15).alias("value"),
    )
