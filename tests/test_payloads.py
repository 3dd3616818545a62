"""Tests for the collector's payload validation. All payloads, valid or not, are synthetic."""

import json
import math
import random
from collections import Counter

import pytest

from dewline.operators import ingest
from dewline.sources.tables import MESSAGES
from tests.compare import assert_rows
from tests.garden import NOW, make_df

FIELDS = {
    "sensor_id": '"h1"',
    "type": '"humidity"',
    "value": 25.5,
    "latitude": 48,
    "longitude": 2,
}


def payload(**overrides: str | None) -> bytes:
    """Build a payload from valid defaults and raw JSON overrides. None omits a field."""
    members = (
        f'"{key}":{text}'
        for key, text in (FIELDS | overrides).items()
        if text is not None
    )
    return ("{" + ",".join(members) + "}").encode()


ACCEPTED = [
    (payload(timestamp='"2020-01-01"'), "value", 25.5),
    (payload(battery='{"value":3.7,"value":[]}'), "value", 25.5),
    (payload(debug=json.dumps('"\\' * 20_000)), "value", 25.5),
    (b" \n" + payload() + b"\r\t", "value", 25.5),
    (payload(value='"x","value":1'), "value", 1.0),
    (payload().replace(b"value", rb"v\u0061lue"), "value", 25.5),
    (payload(value='" 12.5\\t"'), "value", 12.5),
    (payload(value='"1e3"'), "value", 1000.0),
    (payload(value='"1_000"'), "value", 1000.0),
    (payload(value='"+.5"'), "value", 0.5),
    (payload(value='"5."'), "value", 5.0),
    (payload(value="true"), "value", 1.0),
    (payload(latitude="999"), "latitude", 999.0),
    (payload(sensor_id="7"), "sensor_id", "7"),
    (payload(sensor_id="12345678.5"), "sensor_id", "12345678.5"),
    (payload(sensor_id="false"), "sensor_id", "0"),
    (payload(sensor_id='"false"'), "sensor_id", "false"),
    (payload(sensor_id='"[1]"'), "sensor_id", "[1]"),
    (payload(sensor_id='"1.0E7"'), "sensor_id", "1.0E7"),
    (payload(sensor_id='""'), "sensor_id", ""),
    (payload(sensor_id='" a:b,c} "', type='":"'), "sensor_id", " a:b,c} "),
    (payload(type='" humidit\\u00e9 "'), "type", " humidité "),
]
REJECTED = {
    "bad_encoding": [b"\xff" + payload(), payload().replace(b"h1", b"\xed\xa0\x80")],
    "bad_json": [
        None,
        b"",
        b"12",
        b"null",
        payload()[:-1],
        payload()[:-1] + b",}",
        payload().replace(b'"', b"'"),
        b"\xef\xbb\xbf" + payload(),
        b"[" + payload() + b"]",
        *(
            payload() + suffix
            for suffix in (b" junk", b"]", b",", b",{}]", b',{"seal":"1"}]', b"\0")
        ),
        *(payload(value=text) for text in ("NaN", "-Infinity", "01", "+1", ".5", "5.")),
        *(
            payload(**{key: text})
            for key in ("type", "note")
            for text in ('"a\tb"', r'"\q"')
        ),
    ],
    "missing_field": [
        b"{}",
        payload(longitude=None),
        payload(value=None, Value="1"),
        payload(value='1,"value":null'),
        payload(sensor_id="null", value='"abc"'),
        payload(sensor_id="[1]"),
        payload(type="{}"),
    ],
    "bad_number": [
        *(payload(value=text) for text in ("[1]", "{}", "1e999")),
        *(
            payload(value=f'"{text}"')
            for text in ("", "12,5", "1d", "0x1p3", "nan", "inf", "true")
        ),
        *(
            payload(latitude=f'"{text}"')
            for text in ("1__0", "_1", "1 0", "1e999", "٣")
        ),
    ],
}


def feed(spark, payloads):
    rows = [(seq, NOW, "garden/sensor", body) for seq, body in enumerate(payloads)]
    return make_df(spark, MESSAGES, rows)


def validate_payloads(spark, payloads):
    return {
        row.payload: row
        for row in ingest.parse_and_validate_messages(feed(spark, payloads)).collect()
    }


@pytest.fixture(scope="module")
def verdicts(spark):
    return validate_payloads(
        spark, [body for body, *_ in ACCEPTED] + sum(REJECTED.values(), [])
    )


@pytest.mark.parametrize(
    ("body", "key", "expected"), ACCEPTED, ids=range(len(ACCEPTED))
)
def test_valid_payload_is_accepted(verdicts, body, key, expected):
    assert (verdicts[body].reason, verdicts[body][key]) == (None, expected)


@pytest.mark.parametrize("reason", REJECTED)
def test_invalid_payload_is_rejected_with_first_matching_reason(verdicts, reason):
    assert [body for body in REJECTED[reason] if verdicts[body].reason != reason] == []


def test_negative_zero_is_preserved_only_for_floats_and_strings(spark):
    signs = {"-0": 1, "-0.0": -1, '"-0"': -1}
    for extra in ({}, {"note": "1"}):
        results = validate_payloads(
            spark, [payload(value=text, **extra) for text in signs]
        )
        for text, sign in signs.items():
            assert math.copysign(1, results[payload(value=text, **extra)].value) == sign


def parse_strict_json_object(body: bytes) -> dict | None:
    def reject_constant(name):
        raise ValueError(name)

    try:
        parsed = json.loads(body.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_validate(body: bytes) -> tuple | str:
    """Return the five fields or the rejection reason, using Python's JSON and number parsers."""
    if body.decode(errors="replace").encode() != body:
        return "bad_encoding"
    if (parsed := parse_strict_json_object(body)) is None:
        return "bad_json"
    values = [parsed.get(key) for key in FIELDS]
    if None in values or any(isinstance(label, list | dict) for label in values[:2]):
        return "missing_field"
    try:
        numbers = [float(number) for number in values[2:]]
    except (TypeError, ValueError):
        return "bad_number"
    labels = [
        str(int(label) if isinstance(label, bool) else label) for label in values[:2]
    ]
    return (*labels, *numbers) if all(map(math.isfinite, numbers)) else "bad_number"


@pytest.fixture(scope="module")
def mangled():
    """Generate fuzzed payloads with edge-case values, most also corrupted at random offsets."""
    rng = random.Random(1)
    values = [
        '"true"',
        "true",
        "null",
        '"{"',
        '["]"]',
        '{"a":{}}',
        "-0.0",
        '"\\""',
        '"1_0"',
        "12",
    ]
    fragments = [
        b"",
        *(bytes([byte]) for byte in b'"\\{}[],: \t\n-+._01e\xc3'),
        b'","',
        b'":"',
    ]
    payloads = set()
    while len(payloads) < 20_000:
        override_keys = rng.sample([*FIELDS, *"abcd"], rng.randrange(3))
        body = payload(**{key: rng.choice(values) for key in override_keys})
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randrange(3) :]
            )
        payloads.add(body)
    return sorted(payloads)


def test_fuzzed_payload_validation_matches_strict_parser(spark, mangled):
    for body, row in validate_payloads(spark, mangled).items():
        assert (row.reason or tuple(row[key] for key in FIELDS)) == reference_validate(
            body
        ), body


def test_key_profile_counts_match_strict_parser(spark, mangled):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    expected = Counter(
        (key, json_types.get(type(value), "number"))
        for body in mangled
        for key, value in (parse_strict_json_object(body) or {}).items()
    )
    profile = ingest.payload_key_profile(feed(spark, mangled))
    actual = profile.select("json_key", "kind", "n_messages")
    assert_rows(actual, [(*key, n) for key, n in expected.items()])
