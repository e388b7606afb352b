"""Small synthetic input tables, far dirtier than real data, and empty tables with the same schemas."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keelwatch.operators.assembly import LINE_ITEMS
from keelwatch.schemas import AMOUNTS, SCORING_AMOUNTS, SCORING_FIELDS
from keelwatch.sources.tables import TABLE_SCHEMAS

HOT = "HOT"
EDGE_CASE_TICKERS = [
    "",
    " PAD ",
    "hot",
    "ＨＯＴ",
    'Q,"X"',
    "A\\B",
    "two\nlines",
    "#1",
    "null",
]
TICKERS = [*EDGE_CASE_TICKERS, *(f"T{number}" for number in range(24))]
YEARS = [*range(2016, 2023)] * 12 + [24, 1900, 2204, -5, 2**31 - 1, -(2**31)]
BAD_AMOUNTS = [None, 0.0, -0.0, math.nan, math.inf, -math.inf, -250.0]

# Synthetic messages, deliberately corrupted for the tests.
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "{}",
    "no answer",
    '[{"ticker": "T1", "year": 2020}]',
    '{"ticker": "T1", "year": 2020, "ebit": 1',
    '{"ticker": "T1", "year": "2020", "ebit": 1}',
    '{"ticker": "T1", "year": 2020.0}',
    '{"Ticker": "T1", "year": 2020}',
    '{"ticker": 77, "year": 2020, "ebit": "3", "origin": {"year": 1}}',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_START = datetime(2025, 1, 30, 23, 30)


def write_rows(path, table_name, rows):
    """Write dictionaries as one Parquet file with the schema of the input table ``table_name``."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir, **tables):
    """Write all input tables to ``output_dir``. Omitted tables are written with no rows."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            Path(output_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(output_dir)


def make_amounts_for_score(score):
    """Return amounts that produce exactly this unrounded score, or a null score for None."""
    amounts = dict.fromkeys(SCORING_AMOUNTS, 0.0)
    return {
        **amounts,
        "total_assets": 1.0,
        "total_liabilities": 1.0,
        "total_revenue": score,
    }


def make_message(offset, sent_at=_START, **fields):
    """Build a topic row with the given fields as its JSON payload."""
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "value": json.dumps(fields, default=str),
    }


def generate_edge_case_tables(seed=7):
    """Generate all input tables. One hot ticker has a third of the rows, mostly tied duplicates."""
    rng = random.Random(seed)
    names = [None, "Co"]
    sectors = ["Chips", "chips", "Freight", None]
    return {
        "companies": [
            {
                "ticker": ticker,
                "company_name": rng.choice(names),
                "sector": rng.choice(sectors),
            }
            for ticker in [HOT, "UNSEEN", *TICKERS[:-3]]
        ],
        "annual_reports": [
            {"report_id": report_id, **_report(rng)}
            for report_id in _generate_increasing_sequence(rng, 700)
        ],
        "report_messages": _generate_messages(rng),
        "statement_lines": _generate_statement_lines(rng),
        "daily_prices": _generate_daily_prices(rng),
        "report_csv_lines": _generate_csv_lines(rng),
        "filing_pages": _generate_filing_pages(rng),
    }


def _generate_increasing_sequence(rng, count):
    """Yield increasing integers from a negative starting point, with small and very large gaps."""
    number = -50
    for _ in range(count):
        number += rng.choice([1] * 30 + [1000, 2**24, 2**50])
        yield number


def _generate_amount(rng):
    return (
        rng.choice(BAD_AMOUNTS) if rng.random() < 0.03 else rng.lognormvariate(6, 0.6)
    )


def _report(rng):
    if rng.random() < 0.25:
        fixed_amounts = {**dict.fromkeys(AMOUNTS, 100.0), "market_cap": 2500.0}
        return {
            "ticker": HOT,
            "year": 2020,
            "report_date": date(2020, 12, 31),
            **fixed_amounts,
        }
    return {
        "ticker": rng.choice([HOT] * 4 + [None, *TICKERS]),
        "year": rng.choice([None, None, *YEARS]),
        "report_date": rng.choice([None] + [date(2020, 6, 30)] * 20),
        **{name: _generate_amount(rng) for name in AMOUNTS},
        "ebit": rng.gauss(0, 150),
    }


def _generate_messages(rng):
    rows = []
    for index, offset in enumerate(_generate_increasing_sequence(rng, 700)):
        sent_at = _START + timedelta(
            hours=4 * index, days=rng.choice([0] * 9 + [-45, 400])
        )
        row = make_message(offset, sent_at, **_report(rng))
        if rng.random() < 0.08:
            row["value"] = rng.choice(MALFORMED_MESSAGES)
        elif rng.random() < 0.05:
            invalid_date = rng.choice(["2021-02-30", "2020-6-3"])
            row["value"] = row["value"].replace("2020-06-30", invalid_date)
        rows.append(row)
    return rows


def _generate_statement_lines(rng):
    line_items = [*LINE_ITEMS.values(), ("cash_flow", "Net Income"), ("income", "ebit")]
    dates = [date(year, 12, 31) for year in range(2017, 2023)] + [
        date(2020, 3, 31),
        None,
    ]
    missing_options = [()] * 6 + [
        ("income",),
        ("balance_sheet",),
        ("income", "balance_sheet"),
    ]
    rows = []
    for ticker in [HOT, *TICKERS]:
        missing_types = rng.choice(missing_options)
        for report_date in rng.sample(dates, 6):
            for fetch_index in range(20 if ticker == HOT else rng.randint(1, 2)):
                rows += [
                    {
                        "ticker": ticker,
                        "report_date": report_date,
                        "statement_type": statement_type,
                        "line_item": item,
                        "value": _generate_amount(rng),
                        "fetched_at": _START + timedelta(days=fetch_index),
                    }
                    for statement_type, item in line_items
                    if statement_type not in missing_types and rng.random() < 0.95
                ]
    return _add_duplicates(rng, rows)


def _generate_daily_prices(rng):
    dates = [
        date(year, month, 31) for year in range(2017, 2023) for month in (3, 7, 12)
    ]
    rows = [
        {
            "ticker": ticker,
            "price_date": price_date,
            "close": rng.choice([rng.uniform(5, 50)] * 25 + BAD_AMOUNTS),
            "fetched_at": _START + timedelta(days=fetch_index),
        }
        for ticker in [HOT, "PRICED", *TICKERS[2:]]
        for price_date in rng.sample(dates, 9)
        for fetch_index in range(20 if ticker == HOT else rng.randint(1, 2))
    ]
    return _add_duplicates(rng, rows)


def _generate_csv_lines(rng):
    tickers = [
        "T1",
        "T2",
        " PAD ",
        '"Q,""X"""',
        '"T3"',
        "",
        '""',
        'A"B',
        '"open',
        "A\\B",
        "#1",
    ]
    years = ["2020"] * 6 + ['"2021"', "0024", "FY2020", "20200", " 2020", "", "２０"]
    amounts = ["12.5"] * 9 + [
        "",
        "n/a",
        "NaN",
        "-Infinity",
        "1E+3",
        "1e999",
        '"1,000"',
        " 4",
        "+7",
    ]
    rows = []
    for file_name, num_rows in (("b.csv", 150), ("a.csv", 30), ("header only.csv", 0)):
        lines = [",".join(SCORING_FIELDS)] * 2 + [""]
        for _ in range(num_rows):
            num_amounts = rng.choice([8] * 12 + [0, 7, 9])
            fields = [
                rng.choice(tickers),
                rng.choice(years),
                *rng.choices(amounts, k=num_amounts),
            ]
            lines.append(",".join(fields))
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=1)
        ]
    return _add_duplicates(rng, rows)


def _generate_filing_pages(rng):
    rows = []
    for filing_id in _generate_increasing_sequence(rng, 60):
        table = ""
        for name in rng.choices(SCORING_AMOUNTS, k=3) + rng.sample(SCORING_AMOUNTS, 8):
            label = rng.choice(["{}", "<b>{}</b>", "\n {} "]).format(
                name.replace("_", "&nbsp; ")
            )
            template = rng.choice(
                ["{:,.1f}"] * 30 + ["$ ({:,.0f})", "-{:.0f}", "&mdash;", "({:.0f}"]
            )
            cell = template.format(rng.lognormvariate(7, 1))
            table += f'<TR class="r"><th>{label}</th><TD ALIGN="right">{cell}</TD><td>1</td></TR>'
        html_comment = "<!-- (in millions) <tr><td>ebit</td><td>1</td></tr> -->"
        unit_note = rng.choice(
            ["", "(In Thousands)", "(in millions) and later (in thousands)"]
        )
        page = f"<html>{html_comment}<h2>Accounts {unit_note}</h2><table>{table}</table></html>"
        html = rng.choice([page] * 12 + [None, "", page[:700], page.replace("-->", "")])
        ticker = rng.choice([None, *TICKERS])
        year = rng.choice([None, 2020, 2020, 2021, 2021])
        rows.append(
            {"filing_id": filing_id, "ticker": ticker, "year": year, "html": html}
        )
    return _add_duplicates(rng, rows)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows
