"""Tests for message decoding and encoding. All messages, including corrupt ones, are synthetic."""

import json
import math
import random
from datetime import date

import pytest

from keelwatch.schemas import AMOUNTS, REPORT_FIELDS, report_schema
from keelwatch.sources.messages import decode, encode, parse_iso_date, validate_messages
from tests.helpers import assert_same_rows, create_df, create_input_df
from tests.odd_tables import EDGE_CASE_TICKERS

FIELDS = ("ticker", "year", "report_date", "ebit", "market_cap")
KEYS = [*FIELDS * 3, "Ticker", "note", "_flaw", r"ticker", "value"]
VALUES = [
    *["2020", "-7", "0", "2147483647", "2147483648", "123456789012345678901234567890"],
    *["2020.0", "1.50", "2e3", "-1E-2", "1e999", "NaN", "Infinity", "-Infinity"],
    *[
        '"A"',
        '""',
        '" a "',
        '"2020"',
        '"1.5"',
        '"NaN"',
        '"}"',
        '"INF"',
        r'"\"year\": 1"',
        '"Ｚé"',
    ],
    *[
        "null",
        "true",
        "false",
        "[]",
        "[1,2]",
        "{}",
        '{"a":1}',
        '{"year":1}',
        '{"ticker":5}',
    ],
]
BAD_VALUES = [
    "01",
    "+1",
    "1.",
    ".5",
    "'A'",
    "+INF",
    "-INF",
    "+Infinity",
    "nan",
    "",
    '"a\tb"',
    "[1",
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def as_written(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{key}":{as_written(item)}' for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_written, value)) + "]"
    return str(value) if isinstance(value, RawJsonNumber) else json.dumps(value)


def decode_in_python(text):
    """Decode a message with Python's JSON parser, as a reference implementation of the format."""
    try:
        message = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=RawJsonNumber,
        )
    except (TypeError, ValueError):
        message = None

    def decode_field(name):
        value = message.get(name) if isinstance(message, dict) else None
        if name in ("ticker", "report_date"):
            return value if value is None or type(value) is str else as_written(value)
        if not isinstance(value, RawJsonNumber):
            return None
        if name == "year":
            is_int = value.lstrip("-").isdigit() and -(2**31) <= int(value) < 2**31
            return int(value) if is_int else None
        return float(value) if math.isfinite(float(value)) else None

    return tuple(map(decode_field, FIELDS))


def random_message(rng):
    values = VALUES * 6 + BAD_VALUES
    colon = rng.choice([":", ": ", " : "])
    pairs = [
        f'"{rng.choice(KEYS)}"{colon}{rng.choice(values)}'
        for _ in range(rng.randint(0, 6))
    ]
    text = "{" + ", ".join(pairs) + "}"
    malformed = [
        text[:-1],
        text[: len(text) // 2],
        f"[{text}]",
        text * 2,
        f"{text},",
        f"{text} x",
    ]
    return rng.choice(
        [text] * 30 + [f" {text}\n", f"{text}]}}", f'{text},"a":1', *malformed]
    )


def test_decode_matches_reference_implementation(spark):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"A"',
        "[]",
        *(random_message(rng) for _ in range(6000)),
    ]
    decoded = decode(
        create_df(spark, "value string", [[text] for text in texts]), FIELDS
    ).collect()
    assert len(decoded) == len(texts)
    assert [
        row for row in decoded if tuple(row)[1:] != decode_in_python(row.value)
    ] == []


def test_decodes_fields_after_long_string_value(spark):
    note = json.dumps('a "quoted" } word, ' * 20_000)
    text = f'{{"ticker": "A", "note": {note}, "ebit": "n/a", "year": 2020}}'
    decoded_df = decode(create_df(spark, "value string", [[text]]), FIELDS).drop(
        "value"
    )
    assert_same_rows(decoded_df, [("A", 2020, None, None, None)])


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(7)
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 350000000001.0, 2e23, None]
    reports = [
        (
            ticker,
            2020,
            "2020-12-31",
            *(rng.choice([*amounts, rng.random()]) for _ in AMOUNTS),
        )
        for ticker in [*EDGE_CASE_TICKERS, None, "1.50", "+INF", " 😀\x00"]
    ]
    messages_df = create_df(spark, report_schema(), reports).select(
        encode().alias("value")
    )
    assert set(decode(messages_df).select(*REPORT_FIELDS).collect()) == set(reports)
    assert not any("\n" in row.value for row in messages_df.collect())


def test_encode_omits_non_finite_values(spark):
    fields = ["ticker", "ebit", "market_cap"]
    report_df = create_df(spark, report_schema(fields), [("A", math.nan, -math.inf)])
    assert json.loads(report_df.select(encode(fields)).first()[0]) == {"ticker": "A"}


def test_parse_iso_date_rejects_invalid_dates_and_other_formats(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        "2020-02-29 ",
        "2020-02-29T00",
        "2020",
        "",
    ]
    dates_df = create_df(spark, "text string", [[text] for text in texts]).select(
        parse_iso_date("text")
    )
    assert_same_rows(dates_df.dropna(), [(date(2020, 2, 29),)])


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        ('{"ticker": "", "year": 24}', None),
        ('{"ticker": "A", "year": "2020"}', "no_year"),
        ('{"ebit": 1}', "no_ticker"),
        ('{"ebit": NaN}', "unreadable"),
        ("", "unreadable"),
    ],
)
def test_quarantined_messages_retain_raw_payload(spark, value, reason):
    validated_df = validate_messages(
        create_input_df(spark, "report_messages", [{"msg_offset": 1, "value": value}])
    )
    assert_same_rows(
        validated_df.select("reason", "value"), [(reason, value if reason else None)]
    )
