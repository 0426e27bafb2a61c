"""Small edge-case input tables with many ties, duplicates, boundary values and invalid records.

All data is synthetic, including the sessions, devices, IP addresses and deliberately corrupted JSON.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from playledger import schemas
from playledger.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tests.support import append_input_file

START_MS = epoch_ms("2025-10-26")
SHARED_SESSION = "shared-by-many-screens"

VIDEOS = [
    "vd-premiere-01",
    "vd-premiere-01",
    "vd-b",
    "vd-B",
    "é" * 32,
    "x" * 33,
    "😀",
    "\uffee",
]
TITLES = ["Premiere", "premiere ", "😀" * 100, "t" * 101, "\uffee"]
DEVICES = [
    f"Tube/{release} (Sys{unit % 3}; unit {unit})"
    for release in ("1.0", "2.1")
    for unit in range(14)
]
DEVICES += ["bare", " leading space"]
ADDRESSES = [f"192.0.2.{host}" for host in range(25)] + ["198.51.100.7"] * 8
ADDRESSES += ["2001:db8::1", "192.0.2.01", "192.0.2.256", "192.0.2.1\n", "nowhere"]

VALUES = {
    "attempt": ["1", "2", ""],
    "playing": [
        "1,5",
        "1,30.000001",
        "2,29.999999",
        "3,60",
        "4,0",
        "1,1800",
        "1,5\n",
        "5",
        "1,1e3",
        "1,٥",
    ],
    "buffering": [
        "120,connection",
        "5000,connection",
        "0,seek",
        "300,decoder",
        "9,reconnection",
        "-1,seek",
    ],
    "bitrate": ["800", "800.0", "2500.5", "6000", "0", "1234567890", " 800"],
    "framerate": ["25", "29.97", "60.", "NaN"],
    "seek": ["10", "20", ""],
    "ended": ["complete"],
    "error": ["E1", "E1", "E2", "", " E1"],
    "pause": ['<a href="x">&\\\u2028\x00\x1f\t\x7f/é'],
    "SEEK": ["10"],
    "": ["no event"],
}
_EVENT_WEIGHTS = [6, 30, 10, 10, 4, 10, 2, 2, 1, 1, 1]
_STEPS_MS = [
    0,
    0,
    0,
    1,
    999,
    2_000,
    2_001,
    59_999,
    MINUTE_MS,
    MINUTE_MS + 1,
    5 * MINUTE_MS,
]
_PAUSES_MS = [
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS - 1,
    3 * HOUR_MS,
    DAY_MS,
    DAY_MS + 1,
]


def _make_session_rows(rng: random.Random, sessid: str, n_events: int) -> list[tuple]:
    server_ms = (
        START_MS
        + rng.choice([0, 0, 0, 3, 5]) * DAY_MS
        + rng.choice([9, 10, 23]) * HOUR_MS
    )
    server_ms += rng.choice(
        [0, 0, 1, 30 * MINUTE_MS, 30 * MINUTE_MS + 999, HOUR_MS - 1]
    )
    skew_ms = rng.choice([0, 0, 0, -1_500, 700_000, -400 * DAY_MS])
    attributes = {
        "video_id": VIDEOS,
        "video_name": TITLES,
        "uadev": DEVICES,
        "geoip": ADDRESSES,
    }
    event_types = [
        *attributes,
        "attempt",
        *rng.choices(list(VALUES), _EVENT_WEIGHTS, k=n_events),
    ]
    event_types = [event_type for event_type in event_types if rng.random() < 0.92]
    for event_type in rng.sample(list(attributes), rng.choice([0, 0, 2])):
        event_types.insert(rng.randrange(len(event_types) + 1), event_type)
    rows = []
    for event_type in event_types:
        if event_type not in attributes:
            server_ms += rng.choice(_PAUSES_MS if rng.random() < 0.05 else _STEPS_MS)
        if rng.random() < 0.02:
            skew_ms += rng.choice([-HOUR_MS, 2 * DAY_MS])
        delay_ms = rng.choice([1, HOUR_MS, 2 * DAY_MS]) if rng.random() < 0.06 else 0
        value = rng.choice(
            [*attributes[event_type], ""]
            if event_type in attributes
            else VALUES[event_type]
        )
        rows.append(
            (server_ms + skew_ms, server_ms + delay_ms, sessid, event_type, value)
        )
    return rows


def events(seed: int = 1, sessions: int = 150) -> list[tuple]:
    """Generate event log rows in random order. Different seeds give different rows for the same session IDs."""
    rng = random.Random(seed)
    rows = [
        row
        for i in range(sessions)
        for row in _make_session_rows(rng, f"s{i}", rng.choice([0, 2, 20]))
    ]
    rows += [
        row
        for _ in range(sessions // 5)
        for row in _make_session_rows(rng, SHARED_SESSION, 25)
    ]
    for tsclient, tsserver, *rest in rng.sample(rows, len(rows) // 8):
        duplicate_timestamps = [
            (tsclient, tsserver),
            (tsclient, tsserver),
            (tsclient, tsserver + 40),
        ]
        invalid_timestamps = [
            (0, tsserver),
            (-5, tsserver),
            (tsclient, 0),
            (tsclient, tsserver // 1000),
        ]
        rows.append(
            (
                *rng.choice(
                    duplicate_timestamps if rng.random() < 0.9 else invalid_timestamps
                ),
                *rest,
            )
        )
    rows += [
        (tsclient, tsserver, "", *rest)
        for tsclient, tsserver, _, *rest in rng.sample(rows, 5)
    ]
    rng.shuffle(rows)
    return rows


_VALID_FIELDS = '"tsclient":7,"sessid":"a","event":"e","value":"v"'

# Well-formed and slightly malformed JSON objects, each differing from a valid record in one way.
JSON_OBJECTS = [
    "{%s}" % _VALID_FIELDS,
    ' {\t"value" : "v" ,\r\n"event":"e","sessid":"b","tsclient" : 7 } ',
    "{}",
    *(
        "{%s,%s}" % (_VALID_FIELDS, member)
        for member in (
            '"tsclient":0',
            '"tsclient":-0',
            '"tsclient":-3',
            '"tsclient":null',
            '"tsclient":"8"',
            '"tsclient":8.0',
            '"tsclient":8e0',
            '"tsclient":08',
            '"tsclient":+8',
            '"tsclient":true',
            '"tsclient":9223372036854775807',
            '"tsclient":9223372036854775808',
            '"TsClient":9',
            '"tsclient":"x","tsclient":9',
            '"tsserver":1761436800000',
            '"tsserver":null',
            '"tsserver":1.5',
            '"tsserver":"1"',
            '"tsserver":[1]',
            '"TSSERVER":"x"',
            '"sessid":""',
            '"sessid":" "',
            '"sessid":null',
            '"sessid":5',
            '"SESSID":"upper"',
            r'"\u0073essid":"escaped"',
            '"event":""',
            '"event":{}',
            '"event":"","sessid":5',
            '"event":"geoip"',
            '"event":"geoip","value":5',
            r'"value":"\ud83d\ude00\u00e9\u0000"',
            '"event":"uadev","value":null',
            '"value":""',
            '"value":false',
            '"value":["v"]',
            r'"value":"q\"\\\/\b\f\n\r\té😀<&>"',
            r'"value":"\x"',
            r'"value":"\u12"',
            '"value":"raw\ttab"',
            r'"value":"ends in \\"',
            r'"value":"\"tsclient\":"',
            "'value':'v'",
            '"other":{"tsclient":"x","deep":[1,2.5e-3,{"a":null}]}',
            '"other":NaN',
            '"other":[1,]',
            '"other":1 /* note */',
            '"end":1',
            '"":1',
            "other:1",
            "",
        )
    ),
]
NON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "garbage",
    "{",
    "{}{}",
    "{} x",
    "{},{}",
    "\ufeff{}",
]


def as_json(event: tuple, *left_out: str) -> str:
    fields = dict(zip(schemas.EVENT_COLUMNS, event, strict=True))
    return json.dumps(
        {name: fields[name] for name in fields if name not in left_out},
        separators=(",", ":"),
    )


def make_edge_case_bodies() -> list[str | None]:
    valid_record = JSON_OBJECTS[0]
    templates = [
        "[%s] ",
        "[%s]x",
        "[%s][]",
        "[%s],[]",
        "[%s,]",
        "[%s",
        "[[%s]]",
        "[%s,null]",
        "[%s,5]",
        "%s",
    ]
    return [
        *NON_OBJECTS,
        *(template % valid_record for template in templates),
        *(f"[{record}]" for record in JSON_OBJECTS),
        *(f"[{valid_record},{record},{valid_record}]" for record in JSON_OBJECTS),
        *(f'[{record},{{"tsclient":1}}]' for record in JSON_OBJECTS),
    ]


def requests(seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    rows = sorted(events(seed, 60), key=lambda row: row[1])
    batches = [rows[start : start + 3] for start in range(0, len(rows), 3)]
    post_requests = [
        (batch[0][1], f"[{','.join(as_json(row, 'tsserver') for row in batch)}]")
        for batch in batches
    ]
    post_requests += rng.sample(post_requests, 10) + [
        (START_MS + rng.randrange(2 * DAY_MS), body) for body in make_edge_case_bodies()
    ]
    rng.shuffle(post_requests)
    return [
        (
            request_id,
            received_ms,
            rng.choice([None, "192.0.2.1, 192.0.2.2"]),
            rng.choice([None, "", *DEVICES[-4:]]),
            body,
        )
        for request_id, (received_ms, body) in enumerate(post_requests)
    ]


def _make_topic_rows(
    rng: random.Random, messages: list[str | None], n_partitions: int
) -> list[tuple]:
    rng.shuffle(messages)
    start_time = datetime(2025, 11, 1, 17, tzinfo=timezone.utc)
    return [
        (
            i % n_partitions,
            i * 1_000,
            start_time + timedelta(minutes=5 * rng.randrange(60)),
            message,
        )
        for i, message in enumerate(messages)
    ]


def raw_messages(seed: int = 3) -> list[tuple]:
    """Generate raw topic messages. Some duplicate event log rows, and others add events to its sessions."""
    rng = random.Random(seed)
    rows = rng.sample(events(), 200) + events(seed, 40)
    return _make_topic_rows(rng, [*map(as_json, rows), *JSON_OBJECTS, *NON_OBJECTS], 3)


def _make_envelopes(rng: random.Random) -> list[tuple[int, str]]:
    timestamps = [
        epoch_ms("2025-10-30 09:30") + offset
        for offset in (-DAY_MS, 0, 999, 1_000, 2 * DAY_MS)
    ]
    timestamped_bodies = [
        (rng.choice([0, *timestamps]), body or "") for body in make_edge_case_bodies()
    ]
    return [
        (ts_ms, as_json((ts_ms, ts_ms, "MALFORMED_JSON_ERROR", "MALFORMED", body)))
        for ts_ms, body in timestamped_bodies
    ]


def dead_letters(seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    return _make_topic_rows(
        rng,
        [envelope for _, envelope in _make_envelopes(rng)]
        + JSON_OBJECTS * 2
        + NON_OBJECTS,
        1,
    )


def invalid_rows(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    timestamped_payloads = _make_envelopes(rng) + [
        (START_MS, payload) for payload in JSON_OBJECTS + NON_OBJECTS[1:]
    ]
    rows = [
        (ts_ms, "", "", rng.choice(["MALFORMED"] * 8 + ["malformed", ""]), payload)
        for ts_ms, payload in timestamped_payloads
    ]
    return rows + rng.sample(rows, 20)


def history(seed: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    latest_hour = datetime(2025, 10, 26, 12, tzinfo=timezone.utc)
    hour_offsets = [
        *range(40),
        *range(40, 1_000, 13),
        168,
        169,
        336,
        337,
        720,
        721,
        2.5,
    ]

    def generate_metric_value(name: str):
        dtype = schemas.METRICS_HISTORY.columns[name]
        if rng.random() < 0.03:
            return rng.choice(
                [None, -1, *([1.5, float("nan")] if dtype == "float" else [])]
            )
        if dtype == "float":
            return rng.choice([0.0, 0.015625, rng.random() ** 8])
        return rng.uniform(0, 90) if dtype == "double" else rng.randrange(4)

    density_by_video = {
        "vd-premiere-01": 1.0,
        "vd-b": 0.7,
        **{f"vd-{i}": 0.08 for i in range(16)},
    }
    return [
        (
            latest_hour - timedelta(hours=hours_ago),
            video_id,
            rng.choice(TITLES[:3]),
            *map(generate_metric_value, schemas.METRIC_NAMES),
        )
        for video_id, density in density_by_video.items()
        for hours_ago in dict.fromkeys(hour_offsets)
        if rng.random() < density
    ]


TABLE_GENERATORS = {
    schemas.REQUESTS.name: requests,
    schemas.RAW_MESSAGES.name: raw_messages,
    schemas.DLQ_MESSAGES.name: dead_letters,
    schemas.EVENT_LOG.name: events,
    schemas.INVALID_EVENT_LOG.name: invalid_rows,
    schemas.METRICS_HISTORY.name: history,
}


def write_all(data_dir: Path) -> str:
    """Write all six input tables and return the data directory."""
    for layout in schemas.INPUTS:
        append_input_file(data_dir, layout, TABLE_GENERATORS[layout.name]())
    return str(data_dir)
