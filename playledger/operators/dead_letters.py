"""Dead-letter processing: recover valid events from the invalid log and summarize recurring failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from playledger.functions import strict_json
from playledger.operators.messages import with_pushdown_barrier
from playledger.operators.requests import ENVELOPE_EVENT, parse_elements, record_fault
from playledger.schemas import EVENT_COLUMNS

_STRING_BODY = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][-+]?[0-9]++)?(?![0-9.])"
_LEADING_TOKENS = (
    rf'\A(?:[\[\]{{}}:, \t\r\n]+|"{_STRING_BODY}"|{_NUMBER}|true|false|null)*+'
)
_STRINGS_AND_SPACE = r'(?s)(")(?:[^"\\]+|\\.)*+"?|\s+'


def _is_envelope() -> Column:
    return col("error_reason") == ENVELOPE_EVENT


def _parse_envelopes(invalid: DataFrame) -> DataFrame:
    """Parse ``event`` and ``body`` from each raw payload, defaulting to '' for non-string values."""

    def decode_strings(*tokens: Column) -> Column:
        return array(
            *(
                when(
                    strict_json.is_string_token(token),
                    strict_json.token_to_string(token),
                )
                for token in tokens
            )
        )

    fields = strict_json.read_object(
        col("raw_payload"), ["event", "value"], decode_strings
    )
    parsed = with_pushdown_barrier(
        invalid.select("tsserver", "error_reason", "raw_payload"), held=fields
    )
    return parsed.withColumns({"event": col("held")[0], "body": col("held")[1]}).fillna(
        ""
    )


def recover_valid_events(invalid: DataFrame) -> DataFrame:
    """Extract distinct valid events from rejected request bodies, using the rejection's server time."""
    envelopes = _parse_envelopes(invalid.filter(_is_envelope()))
    elements = envelopes.select("tsserver", inline(parse_elements(col("body"))))
    valid_elements = elements.filter(
        col("mistyped").isNull() & record_fault(col("record")).isNull()
    )
    return (
        valid_elements.select("tsserver", "record.*").select(EVENT_COLUMNS).distinct()
    )


def _classify_syntax_error(unparsed: Column, structure: Column) -> Column:
    """Classify a JSON syntax error by the first matching rule.

    ``unparsed`` is the text from the first invalid JSON token onwards. ``structure`` is the full text
    with each string collapsed to one quote character and whitespace removed.
    """
    is_unclosed = regexp_count(structure, lit(r"[\[{]")) > regexp_count(
        structure, lit(r"[\]}]")
    )
    return (
        when(structure == "", "no body")
        .when(unparsed.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"), "byte order mark")
        .when(structure.startswith("<"), "markup instead of JSON")
        .when(structure.rlike(r"\A\w+="), "form fields instead of JSON")
        .when(unparsed.rlike(r"\A/[*/]"), "comment")
        .when(unparsed.startswith("'"), "single quotes")
        .when(unparsed.rlike(r"\A-?(?:NaN|Infinity)"), "NaN or Infinity")
        .when(~structure.rlike(r"\A[\[{]"), "plain text instead of JSON")
        .when(unparsed.rlike(r"\A[-+.0-9]"), "badly written number")
        .when(
            unparsed.rlike(rf'\A"{_STRING_BODY}[\x00-\x1f]'),
            "control character in a string",
        )
        .when(
            unparsed.rlike(rf'(?s)\A"{_STRING_BODY}\\(?:[^u]|u.{{4}})'),
            "unknown escape in a string",
        )
        .when(structure.rlike(r"\}\](?:[^,}]|,\[)"), "text after the batch")
        .when(unparsed.rlike(r'\A[^"]'), "unquoted text")
        .when((unparsed != "") | is_unclosed, "cut off")
        .when(structure.rlike(r",[,\]}]|[\[{],"), "stray comma")
        .when(
            structure.startswith("{") & structure.contains("}{"),
            "several objects instead of an array",
        )
        .when(structure.rlike(r'[}"0-9][{"]'), "missing comma")
        .otherwise("other broken syntax")
    )


def _diagnosis(category: Column | str, pattern: Column | str) -> Column:
    return struct(lit(category).alias("category"), lit(pattern).alias("pattern"))


def _with_diagnosis(envelopes: DataFrame) -> DataFrame:
    """Add a ``finding`` struct with the reject code (``category``) and error description (``pattern``)."""
    body = col("body")
    event = col("event")
    elements = col("elements")
    type_mismatch = col("mistyped")
    record_error = col("lacking")
    structure = col("outline")
    parsed = with_pushdown_barrier(
        envelopes, elements=parse_elements(body)
    ).withColumns(
        {
            "mistyped": get(array_compact(elements["mistyped"]), 0),
            "lacking": get(
                array_compact(transform(elements["record"], record_fault)), 0
            ),
            "rest": regexp_replace(body, _LEADING_TOKENS, ""),
            "outline": regexp_replace(body, _STRINGS_AND_SPACE, "$1"),
        }
    )
    non_envelope_msg = when(event != "", format_string("%s message", event)).otherwise(
        "message without event"
    )
    non_array_msg = (
        when(~strict_json.is_json(body), _classify_syntax_error(col("rest"), structure))
        .when(structure.startswith("{"), "object instead of an array")
        .otherwise("single value instead of an array")
    )
    wrong_type_msg = format_string(
        "%s is %s", type_mismatch["name"], strict_json.type_name(type_mismatch["token"])
    )
    empty_batch_msg = when(structure == "null", "null batch").otherwise("empty array")
    missing_field_msg = when(
        record_error == "INVALID_TSCLIENT", "tsclient is absent or not positive"
    ).otherwise(
        format_string(
            "%s is absent or empty", lower(substring_index(record_error, "_", -1))
        )
    )
    diagnosis = (
        when(~_is_envelope(), _diagnosis("STRAY", non_envelope_msg))
        .when(elements.isNull(), _diagnosis("MALFORMED_JSON", non_array_msg))
        .when(type_mismatch.isNotNull(), _diagnosis("MALFORMED_JSON", wrong_type_msg))
        .when(array_size(elements) == 0, _diagnosis("EMPTY_BATCH", empty_batch_msg))
        .when(record_error.isNotNull(), _diagnosis(record_error, missing_field_msg))
        .otherwise(_diagnosis("VALID", "valid batch"))
    )
    return parsed.withColumn("finding", diagnosis)


def summarize_failure_patterns(invalid: DataFrame) -> DataFrame:
    """Return one row per failure pattern with its payload count, time range and shortest example.

    Patterns omit IDs, timestamps and values, so all payloads caused by the same client bug are grouped
    together. Messages from other producers are grouped by event under the STRAY category.
    """
    payload = when(_is_envelope(), col("body")).otherwise(col("raw_payload"))
    valid_tsserver = when(col("tsserver") > 0, col("tsserver"))
    diagnosed = _with_diagnosis(_parse_envelopes(invalid))
    patterns = diagnosed.groupBy("finding").agg(
        count("*").alias("payloads"),
        F.min(valid_tsserver).alias("first_tsserver"),
        F.max(valid_tsserver).alias("last_tsserver"),
        F.min(struct(length(payload), payload.alias("text")))["text"].alias("example"),
    )
    return patterns.select(
        "finding.*", "payloads", "first_tsserver", "last_tsserver", "example"
    )
