"""Pure-Python reference implementation that validates request bodies and topic messages one at a time."""

import json
import random

TIME_FIELDS = ("tsclient", "tsserver")
TEXT_FIELDS = ("sessid", "event", "value")
NOT_JSON = object()


class JsonMembers(tuple):
    """A JSON object represented as (key, value) pairs, preserving duplicate keys."""


def _reject_constant(name: str):
    raise ValueError(name)


def parse(text: str | None):
    try:
        return json.loads(
            text, object_pairs_hook=JsonMembers, parse_constant=_reject_constant
        )
    except (TypeError, ValueError):
        return NOT_JSON


def _has_valid_type(name: str, value) -> bool:
    if name in TIME_FIELDS:
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) is str


def _replace_lone_surrogates(value):
    """Replace unpaired UTF-16 surrogates with U+FFFD. Non-string values are returned unchanged."""
    is_string = isinstance(value, str)
    return (
        value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if is_string
        else value
    )


def parse_record(element) -> dict | None:
    """Return the known fields of a request body element, or None if it or a known field has the wrong type."""
    if element is not None and not isinstance(element, JsonMembers):
        return None
    non_null_fields = [
        (key.lower().replace("ſ", "s"), value)
        for key, value in element or ()
        if value is not None
    ]
    known_fields = [
        (name, value)
        for name, value in non_null_fields
        if name in TIME_FIELDS + TEXT_FIELDS
    ]
    return (
        {name: _replace_lone_surrogates(value) for name, value in known_fields}
        if all(_has_valid_type(*pair) for pair in known_fields)
        else None
    )


def get_record_error(record: dict) -> str | None:
    if record.get("tsclient", 0) <= 0:
        return "INVALID_TSCLIENT"
    return next(
        (f"MISSING_{name.upper()}" for name in TEXT_FIELDS if not record.get(name)),
        None,
    )


def validate_body(body: str | None) -> tuple[str | None, int | None, list[dict] | None]:
    """Validate a request body and return (reject code, index of the first invalid record, parsed records)."""
    batch = parse(body)
    if batch is not None and type(batch) is not list:
        return "MALFORMED_JSON", None, None
    records = [parse_record(element) for element in batch or ()]
    if None in records:
        return "MALFORMED_JSON", None, None
    for index, record in enumerate(records):
        if reject_code := get_record_error(record):
            return reject_code, index, records
    return (None if records else "EMPTY_BATCH"), None, records


def decode(message: str | None) -> tuple | str:
    """Decode a raw message into an event tuple, or return an error code if decoding fails."""
    if message is None:
        return "NO_MESSAGE"
    parsed = parse(message)
    if not isinstance(parsed, JsonMembers):
        return "NOT_JSON" if parsed is NOT_JSON else "NOT_OBJECT"
    defaults = dict.fromkeys(TIME_FIELDS, 0) | dict.fromkeys(TEXT_FIELDS, "")
    known_fields = {
        name: value
        for name, value in dict(parsed).items()
        if name in defaults and value is not None
    }
    if not all(_has_valid_type(*pair) for pair in known_fields.items()):
        return "WRONG_TYPE"
    return tuple(map(_replace_lone_surrogates, (defaults | known_fields).values()))


def generate_corrupted_texts(texts: list[str], count: int, seed: int) -> list[str]:
    """Generate deliberately corrupted texts with one or two random mutations each, for fuzz testing only."""
    rng = random.Random(seed)
    fragments = [
        *'"\\{}[],: 0-.es\n\x00é',
        "",
        "",
        "",
        "null",
        '"end"',
        "]}",
        '{"end":1}',
    ]
    fragments += [r"\u0041", r"\ud83d", r"\ude00"]

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(fragments)
            + text[pos + rng.choice([0, 0, 1, 1, 3, 40]) :]
        )

    return [
        mutate(mutate(text) if rng.random() < 0.3 else text)
        for text in rng.choices(texts, k=count)
    ]
