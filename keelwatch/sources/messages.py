"""Encode, decode and validate JSON report messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import column, finite_or_null
from keelwatch.operators.reports import has_report_key, with_finite_amounts
from keelwatch.schemas import AMOUNTS, FIELD_TYPES, REPORT_FIELDS, report_schema

QUARANTINE_SCHEMA = (
    "msg_offset bigint, reason string, value string, ticker string, year int"
)

# Columns that ``validate_messages`` populates only for quarantined messages.
QUARANTINE_DETAIL_COLUMNS = ("reason", "value")

_CORRUPT_RECORD_COLUMN = "_flaw"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_KEY = r'(?<!\\)"(?:\w|\\u\p{XDigit}{4})++"\s*:'
_NUMBER_AS_TEXT = (
    r'((?<!\\)"(?:ticker|report_date)"\s*:\s*)(-?\d[\d.eE+-]*|NaN|-?Infinity)'
)
_REFORMATTED_NUMBER = r'\d\.\d|"'
_NESTED = r"\A[\[{]"
_NONSTANDARD_INFINITY = r"INF|\+Inf"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def encode(fields: Sequence[str] = REPORT_FIELDS) -> Column:
    """Serialize report fields as strict single-line JSON, omitting null and non-finite values."""
    values = [
        finite_or_null(n) if n in AMOUNTS else F.col(n).cast(FIELD_TYPES[n])
        for n in fields
    ]
    message = F.struct(*(value.alias(name) for value, name in zip(values, fields)))
    return F.to_json(message, {"ignoreNullFields": "true"})


def decode(messages: DataFrame, fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Add the given report fields, parsed from the JSON in ``value``. Also supports streaming.

    All fields are null unless the payload is exactly one JSON object. A mistyped field or
    non-finite amount becomes null without affecting other fields. Duplicate keys use the last
    value. Request only the fields you need: the others are skipped without conversion.

    Almost every message is a flat, well-typed object and is parsed once on the fast path. Only
    the rest take the slow path, which adds the checks that ``from_json`` lacks.
    """
    text, fast_parsed, use_fast_path, strict_parsed = map(
        F.col, ("value", "_quick", "_plain", "_strict")
    )
    string_fields = [name for name in fields if FIELD_TYPES[name] == "string"]
    is_fast_path_safe = (
        fast_parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & _ends_at_first_brace(text)
        & ~_may_have_nonstandard_infinity(text)
        & ~F.concat_ws(" ", *(fast_parsed[name] for name in string_fields)).rlike(
            _REFORMATTED_NUMBER
        )
    )
    reparsed = F.when(
        ~use_fast_path & _is_single_json_value(text),
        _parse(_normalize_json(text), fields),
    )

    # Normalization would alter objects and arrays in string fields, so use the first parse.
    repaired = strict_parsed
    for name in string_fields:
        value = F.when(fast_parsed[name].rlike(_NESTED), fast_parsed[name]).otherwise(
            strict_parsed[name]
        )
        repaired = repaired.withField(name, value)

    # The generator blocks predicate pushdown, so Spark does not reparse the JSON in each filter.
    return with_finite_amounts(
        messages.withColumn("_quick", _parse(text, fields))
        .withColumn("_plain", is_fast_path_safe)
        .withColumn("_strict", reparsed)
        .withColumn("_report", F.when(use_fast_path, fast_parsed).otherwise(repaired))
        .select(*messages.columns, F.inline(F.array("_report")))
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if the format or date is invalid."""
    text = column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode all fields and add a quarantine ``reason``, which is null for accepted messages.

    Only quarantined messages keep their raw text, which makes the result cheap to cache.
    """
    all_fields_null = F.coalesce(
        *(F.col(name).cast("string") for name in REPORT_FIELDS)
    ).isNull()
    reason = (
        F.when(has_report_key(), None)
        .when(all_fields_null, "unreadable")
        .when(F.col("ticker").isNull(), "no_ticker")
        .otherwise("no_year")
    )
    raw_text = F.when(~has_report_key(), F.col("value"))
    decoded_df = decode(messages.select("msg_offset", "sent_at", "value"))
    return decoded_df.withColumns({"reason": reason, "value": raw_text})


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows from ``validate_messages`` that have both a ticker and a year."""
    return validated_df.filter(F.col("reason").isNull()).drop(
        *QUARANTINE_DETAIL_COLUMNS
    )


def quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_messages``, with their reason and raw text."""
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("msg_offset", "reason", "value", "ticker", "year")


def _parse(text: Column, fields: Sequence[str]) -> Column:
    return F.from_json(
        text, f"{report_schema(fields)}, {_CORRUPT_RECORD_COLUMN} string", _JSON_OPTIONS
    )


def _ends_at_first_brace(text: Column) -> Column:
    """Check that nothing follows the first closing brace. ``split`` finds it fastest."""
    return F.get(F.split(text, "}", 2), 1) == ""


def _may_have_nonstandard_infinity(text: Column) -> Column:
    """Check for +INF, -INF and +Infinity, which Spark accepts but the message format forbids."""
    return text.contains("INF") | text.contains("+Inf")


def _is_single_json_value(text: Column) -> Column:
    """Check whether the text is one well-formed JSON value with no trailing content.

    ``from_json`` stops after the first value. Trailing content cannot be valid inside both an
    object and an array, so the text is wrapped and parsed in each. Do not repeat a subexpression
    here: Spark would hoist it out of the branch and evaluate it for every message.
    """
    in_object, in_array = (
        F.from_json(
            F.concat(F.lit(prefix), text, F.lit(suffix)),
            f"{_CORRUPT_RECORD_COLUMN} string",
            _JSON_OPTIONS,
        )
        for prefix, suffix in (('{"value":', "}"), ('{"value":[', "]}"))
    )
    return (
        in_object[_CORRUPT_RECORD_COLUMN].isNull()
        & in_array[_CORRUPT_RECORD_COLUMN].isNull()
        & ~F.regexp_replace(text, _STRING, "").rlike(_NONSTANDARD_INFINITY)
    )


def _normalize_json(text: Column) -> Column:
    """Rewrite well-formed JSON so that ``from_json`` follows the message format's semantics.

    Numbers in string fields are quoted to preserve their formatting. Every key is first set to
    null, so a mistyped value does not fall back to an earlier value of a duplicate key.
    """
    quoted = F.regexp_replace(text, _NUMBER_AS_TEXT, '$1"$2"')
    return F.regexp_replace(quoted, _KEY, "$0null,$0")
