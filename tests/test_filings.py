"""Tests for extracting figures from HTML, PDF and CSV. All filings and lines are synthetic."""

import math
import zlib

import pytest

from keelwatch.jobs import datasets
from keelwatch.jobs.chains import run_filings_pipeline, publish_filings
from keelwatch.jobs.datasets import (
    ingest_filings,
    read_filings,
    store_html_filings,
    store_pdf_filings,
)
from keelwatch.plans.filings import parse_pdf_filings
from keelwatch.plans.filings_sql import FILINGS_TO_LIVE_LEADERBOARD
from keelwatch.schemas import SCORING_AMOUNTS
from keelwatch.sources.csv_reports import CSV_SCHEMA, data_lines, parse_lines, write_csv
from keelwatch.sources.html_filings import extract_html_figures
from keelwatch.sources.pdf_filings import extract_pdf_figures, extract_text_rows
from keelwatch.sources.tables import read_table
from keelwatch.sources.topics import FolderTopic
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    create_df,
    create_input_df,
    create_session,
)
from tests.odd_tables import EDGE_CASE_TICKERS, write_rows


def row(figure, label="EBIT"):
    return f"<tr><td>{label}</td><td>{figure}</td><td>999</td></tr>"


def pdf(*pages, compress=True):
    """Build a minimal PDF that stores an unreferenced draft page, then the pages in reverse."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * n) for n in range(len(pages)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>" % kids,
    }
    for n, page in enumerate([*pages, b"BT (EBIT) Tj (404) Tj ET"]):
        data = zlib.compress(page) if compress else page
        objects[10 + 2 * n] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            11 + 2 * n
        )
        objects[11 + 2 * n] = b"<< /Length %d >>\nstream\n%s\nendstream" % (
            len(data),
            data,
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % entry for entry in reversed(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def cells(figure, label=b"EBIT"):
    return b"BT (%s) Tj 200 0 Td (%s) Tj ET " % (label, figure)


HTML_PAGES = {
    "plain": (row("12.5"), 12.5),
    "loss in parentheses": (row("$&nbsp;(1,204.5)"), -1204.5),
    "loss after a minus": (row("-$ 7"), -7.0),
    "unclosed parenthesis": (row("(7"), None),
    "first row decides": (row("n/a") + row("3"), None),
    "similar label": (row("1", "EBIT margin") + row("2"), 2.0),
    "markup in the label": (row("4", "\n <b>e</b><i>BIT</i>&nbsp;"), 4.0),
    "attributes": (
        '<TR id="a>b"><TH class=x>EBIT</TH><TD align="right">5</TD></TR >',
        5.0,
    ),
    "one cell": ("<tr><td>EBIT</td></tr>" + row("6"), 6.0),
    "unclosed row": ("<tr><td>EBIT</td><td>7</td>", None),
    "draft in a comment": (f"<!-- (in millions) {row('1')} -->{row('8')}", 8.0),
    "unclosed comment": (f"<!-- {row('1')}", None),
    "first unit counts": (
        f"(IN MILLIONS) {row('7,727.04')} (in thousands)",
        7727040000.0,
    ),
    "long page": ("<p>word</p>" * 100_000 + row("0", "Other") * 5000 + row("9"), 9.0),
    "many unclosed rows": ("<tr><td>" * 50_000 + row("10"), 10.0),
    "empty": ("", None),
    "missing": (None, None),
}

PDF_FILES = {
    "side by side": (
        pdf(b"BT 50 700 Td (EBIT) Tj 170 0 Td (12.5) Tj 9 0 Td (9) Tj ET"),
        12.5,
    ),
    "not compressed": (pdf(cells(b"3"), compress=False), 3.0),
    "drawn column by column": (
        pdf(
            b"BT 14 TL 200 700 Td (1) Tj (2) ' ET BT 50 700 Td (Sales) Tj T* (EBIT) Tj ET"
        ),
        2.0,
    ),
    "text matrix": (
        pdf(b"BT 9 0 0 9 200 70 Tm (4) Tj 9 0 0 9 50 79 Tm 0 -1 Td (EBIT) Tj ET"),
        4.0,
    ),
    "nested frames": (
        pdf(
            b"q 1 0 0 1 300 70 cm BT (5) Tj ET Q 2 0 0 2 0 10 cm 1 0 0 1 9 30 cm BT (EBIT) Tj ET"
        ),
        5.0,
    ),
    "flipped page": (
        pdf(b"1 0 0 -1 0 792 cm " + cells(b"6") + b"1 0 0 1 0 9 cm " + cells(b"1")),
        6.0,
    ),
    "kerning": (pdf(b"BT [(EB) 20 (IT)] TJ 90 0 Td [<35>] TJ ET"), 5.0),
    "escaped loss": (pdf(cells(rb"$ \(1,200\)", rb" \105BIT")), -1200.0),
    "unit on an earlier page": (pdf(b"BT ((in thousands)) Tj ET", cells(b"6")), 6000.0),
    "first page decides": (pdf(cells(b"7"), cells(b"1")), 7.0),
    "topmost row decides": (pdf(cells(b"1") + b"1 0 0 1 0 500 cm " + cells(b"7")), 7.0),
    "prose is no row": (
        pdf(b"BT 0 14 Td (EBIT 3 times as high) Tj ET " + cells(b"8")),
        8.0,
    ),
    "similar label": (pdf(cells(b"1", b"EBIT margin"), cells(b"2")), 2.0),
    "absurd position": (
        pdf(b"BT 0 " + b"9" * 400 + b" Td 1 Tm Td <3> Tj ET " + cells(b"2")),
        2.0,
    ),
    "unbalanced strings": (pdf(b"(" * 100_000 + b" " + cells(b"1")), 1.0),
    "unit in a later cell": (
        pdf(b"BT (Item) Tj (2020) Tj ((In Millions)) Tj ET", cells(b"2")),
        2000000.0,
    ),
    "label without a figure": (pdf(b"BT (EBIT) Tj ET", cells(b"3")), 3.0),
    "blank figure decides": (pdf(cells(b""), cells(b"1")), None),
    "only prose": (pdf(b"BT (Accounts) Tj ET"), None),
    "long page": (
        pdf(b"BT " + b"0 9 Td (Other) Tj (1) Tj " * 20_000 + b"ET " + cells(b"4")),
        4.0,
    ),
    "cut off": (pdf(cells(b"9"))[:-30], None),
    "no pdf": (bytes(range(256)), None),
    "missing": (None, None),
}


@pytest.mark.parametrize(
    ("table", "column", "cases", "extract"),
    [
        ("filing_pages", "html", HTML_PAGES, extract_html_figures),
        ("filing_pdfs", "pdf", PDF_FILES, extract_pdf_figures),
    ],
    ids=["html", "pdf"],
)
def test_extracts_figures_and_deduplicates_filings(
    spark, table, column, cases, extract
):
    filings = [
        {"filing_id": filing_id, "ticker": name, column: content}
        for filing_id, (name, (content, _)) in enumerate(cases.items())
    ]
    result_df = extract(create_input_df(spark, table, filings * 2)).select(
        "ticker", "ebit"
    )
    assert_same_rows(result_df, [(name, ebit) for name, (_, ebit) in cases.items()])


def test_pdf_cells_are_grouped_by_file_page_and_baseline(spark):
    files = [pdf(cells(b"1"), b"", cells(b"2", b"Sales"))] * 2 + [pdf(cells(b"3"))]
    filings_df = create_input_df(
        spark, "filing_pdfs", [{"filing_id": 1, "pdf": file} for file in files]
    )
    expected = [(0, ["EBIT", "1"]), (1, []), (2, ["Sales", "2"]), (0, ["EBIT", "3"])]
    assert_same_rows(extract_text_rows(filings_df).select("page", "cells"), expected)


def test_pdf_cell_order_is_preserved_for_edge_case_coordinates(spark):
    page = (
        b"BT 9 0.3 Td (c) Tj ET BT 1 -0.3 Td (b) Tj () Tj (a\t\na) Tj ET BT 0 50 Td () Tj ET "
        b"BT 0 %s Td (far) Tj 0 -%s Td (nowhere) Tj (either) Tj ET"
        % (b"9" * 400, b"9" * 400)
    )
    rows_df = extract_text_rows(
        create_input_df(spark, "filing_pdfs", [{"pdf": pdf(page)}] * 2)
    )
    assert [(str(row.y), row.cells) for row in rows_df.orderBy("y").collect()] == [
        ("-inf", ["far"]),
        ("-50.0", [""]),
        ("0.0", ["b", "", "a a", "c"]),
        ("nan", ["nowhere", "either"]),
    ]


def test_pdfs_with_same_filing_id_use_earliest_table_row(spark):
    files = [pdf(*[cells(b"0", b"Other")] * n, cells(b"%d" % n)) for n in (3, 1, 2, 1)]
    filings_df = create_input_df(
        spark, "filing_pdfs", [{"filing_id": 1, "pdf": file} for file in files]
    )
    assert_same_rows(
        extract_pdf_figures(filings_df).select("filing_id", "ebit"), [(1, 1.0)]
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each CSV dataset write."""
    plans = []

    def write_csv_spy(figures_df, path):
        plans.append(get_executed_plan(figures_df))
        return write_csv(figures_df, path)

    monkeypatch.setattr(datasets, "write_csv", write_csv_spy)
    return plans


@pytest.mark.parametrize(
    ("table", "store", "shuffles"),
    [("filing_pages", store_html_filings, 1), ("filing_pdfs", store_pdf_filings, 2)],
    ids=["html", "pdf"],
)
def test_multi_file_input_is_parsed_without_extra_shuffle(
    spark, tmp_path, written_plans, table, store, shuffles
):
    for n in range(spark.sparkContext.defaultParallelism):
        write_rows(tmp_path / f"{table}.parquet/{n}.parquet", table, [{"filing_id": n}])
    store(read_table(spark, str(tmp_path), table), str(tmp_path / "dataset"))
    assert [plan.count("Exchange") for plan in written_plans] == [shuffles]


def test_single_file_input_is_repartitioned(spark, odd_dir, tmp_path, written_plans):
    session = create_session(spark, {"spark.sql.files.openCostInBytes": "1"})
    cores = spark.sparkContext.defaultParallelism
    store_html_filings(
        read_table(session, odd_dir, "filing_pages").coalesce(cores), str(tmp_path)
    )
    assert ("RoundRobinPartitioning" in written_plans[0]) == (cores > 2)


def test_html_and_pdf_filings_share_one_dataset(spark, tmp_path):
    html_df = create_input_df(
        spark, "filing_pages", [{"filing_id": 1, "html": row("1")}]
    )
    pdf_df = create_input_df(
        spark, "filing_pdfs", [{"filing_id": 2, "pdf": pdf(cells(b"2"))}]
    )
    store_html_filings(html_df, str(tmp_path))
    for _ in range(2):
        store_pdf_filings(pdf_df, str(tmp_path))
    stored_df = read_filings(spark, str(tmp_path))
    assert_same_rows(stored_df.select("filing_id", "ebit"), [(1, 1.0), (2, 2.0)])


def test_sample_pdfs_yield_consistent_figures(spark, data_root):
    reports = parse_pdf_filings(spark, str(data_root / "sf0.1")).collect()
    for name in SCORING_AMOUNTS:
        assert sum(row[name] is not None for row in reports) > 0.85 * len(reports)
    balance_sheets = [row for row in reports if row.total_assets and row.current_assets]
    assert sum(
        row.current_assets <= row.total_assets for row in balance_sheets
    ) > 0.98 * len(balance_sheets)


def test_incremental_ingestion_keeps_one_report_per_company_and_year(spark, tmp_path):
    two_amount_pdf = pdf(cells(b"5"), cells(b"1", b"Market cap"))
    pages = [
        (1, "A", 2020, row("1") + row("1", "Market cap")),
        (2, "A", 2020, row("2")),
    ]
    pages += [
        (3, "A", 2020, "error"),
        (4, "B", 2020, row("3")),
        (5, None, 2020, row("9")),
    ]
    pdfs = [
        (1, "A", 2020, pdf(cells(b"4"))),
        (2, "B", 2020, two_amount_pdf),
        (3, "B", None, None),
    ]

    def ingest_batch(batch_slice):
        tables = zip(
            ("filing_pages", "filing_pdfs"), (pages[batch_slice], pdfs[batch_slice])
        )
        return ingest_filings(
            spark, str(tmp_path), *(create_input_df(spark, *t) for t in tables)
        )

    ingest_batch(slice(1, None))
    columns = "ticker", "source", "filing_id", "filings", "ebit", "market_cap"
    result_df = ingest_batch(slice(2)).select(*columns)
    assert_same_rows(
        result_df, [("A", "html", 2, 3, 2.0, None), ("B", "pdf", 2, 2, 5.0, 1.0)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "source", "filing_id", "reason"
        ),
        [("html", 3, "no_figures"), ("html", 5, "no_ticker"), ("pdf", 3, "no_year")],
    )


def test_pipeline_can_resume_after_any_step(spark, odd_dir, tmp_path):
    html_df = read_table(spark, odd_dir, "filing_pages")
    topic = FolderTopic(str(tmp_path / "topic"))
    store_html_filings(html_df.filter("filing_id % 2 = 0"), str(tmp_path))
    publish_filings(spark, str(tmp_path), topic)
    store_html_filings(html_df, str(tmp_path))
    for _ in range(2):
        leaderboard_df = run_filings_pipeline(html_df, topic, str(tmp_path))
        assert_matches_sql(leaderboard_df, odd_dir, FILINGS_TO_LIVE_LEADERBOARD)
    assert topic.read(spark).count() == html_df.select("filing_id").distinct().count()


def test_csv_round_trip(spark, tmp_path):
    amounts = (0.1 + 0.2, 5e-324, -1.7976931348623157e308, None, 0.0, 350000000001.0)
    tickers = [
        *EDGE_CASE_TICKERS,
        None,
        "ticker",
        '"',
        '""',
        "\\",
        "a\rb",
        "a\r\nb",
        "\t",
        "NaN",
    ]
    reports = [(ticker, -1, *amounts, math.nan, math.inf) for ticker in tickers]
    stored_df = write_csv(create_df(spark, CSV_SCHEMA, reports), str(tmp_path / "csv"))
    assert set(stored_df.collect()) == {
        (ticker, -1, *amounts, None, None) for ticker in tickers
    }
    for path in (tmp_path / "csv").glob("*.csv"):
        assert path.read_text().startswith(
            ",".join(("ticker", "year", *SCORING_AMOUNTS)) + "\n"
        )


def test_parses_and_validates_csv_lines(spark):
    suffix = ",1" * 7
    cases = {
        f'" A,""B""",0024,1e3{suffix}': (None, ' A,"B"', 24, 1000.0),
        f'A,"2020","1,000"{suffix}': (None, "A", 2020, None),
        f"A,2020, 4{suffix}": (None, "A", 2020, None),
        f"A,2020,1e999{suffix}": (None, "A", 2020, None),
        f"A,FY2020,1{suffix}": ("bad_year", "A", None, 1.0),
        f'"",2020,1{suffix}': ("no_ticker", None, 2020, 1.0),
        f"A,2020{suffix}": ("malformed", None, None, None),
        f"A,2020,1,1{suffix}": ("malformed", None, None, None),
        f'A"B,2020,1{suffix}': ("malformed", None, None, None),
        "": ("malformed", None, None, None),
    }
    lines = [
        ("a.csv", n, text) for n, text in enumerate([f"H,1,1{suffix}", *cases], start=1)
    ]
    parsed_df = parse_lines(
        data_lines(create_input_df(spark, "report_csv_lines", lines * 2))
    )
    assert_same_rows(
        parsed_df.select("reason", "ticker", "year", "total_assets"), cases.values()
    )
