"""Tests for ingesting delivered files. All files, including the corrupted ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from keelwatch.jobs.publishing import publish_json_lines
from keelwatch.sources.deliveries import read_html_files, read_lines, read_pdf_files
from keelwatch.sources.topics import FolderTopic
from tests.helpers import assert_same_rows, create_session


def write_delivery(delivery_dir, contents):
    for name, content in contents.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_bytes(content)
    return str(delivery_dir)


@pytest.mark.parametrize("piece_bytes", [700, 2**27])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, piece_bytes):
    long_file_lines = [
        f"line {n} " + "é" * (900 if n == 50 else n % 7) if n % 10 else ""
        for n in range(300)
    ]
    delivery_dir = write_delivery(
        tmp_path,
        {
            "long.csv": "\n".join(long_file_lines).encode(),
            "late/windows.csv": b"a\r\n\r\nb\xff\r\n",
            "packed.csv.gz": gzip.compress(b"c\nd\n"),
            "empty.csv": b"",
        },
    )
    session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(piece_bytes)}
    )
    lines = read_lines(session, delivery_dir).withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    texts = {
        "long.csv": long_file_lines,
        "windows.csv": ["a", "", "b�"],
        "packed.csv.gz": ["c", "d"],
    }
    expected = [
        (name, n, text) for name in texts for n, text in enumerate(texts[name], start=1)
    ]
    assert_same_rows(lines, expected)


def test_json_lines_are_published_in_order_and_unmodified(spark, tmp_path):
    texts = [
        '{"ticker": "A", "year": 2020, "ebit": NaN}',
        "cut {",
        "",
        '{"year": 1, "x": 1.50}',
    ]
    contents = {"1.json": "\n".join(texts).encode(), "2.json": texts[0].encode()}
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_json_lines(
        read_lines(spark, write_delivery(tmp_path / "in", contents)), topic
    )
    published = topic.read(spark).orderBy("msg_offset").collect()
    assert [message.value for message in published] == [*texts, texts[0]]


def test_filing_metadata_is_parsed_from_path(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path,
        {
            "A B/2020/1.html": "<p>§</p>".encode(),
            "C/unknown/02.htm": b"\xff",
            "C/2021/3.pdf": b"%PDF\xff",
            "C/2021/index.txt": b"",
        },
    )
    expected_pages = [(1, "A B", 2020, "<p>§</p>"), (2, "C", None, "�")]
    assert_same_rows(read_html_files(spark, delivery_dir), expected_pages)
    assert_same_rows(read_pdf_files(spark, delivery_dir), [(3, "C", 2021, b"%PDF\xff")])


def test_file_name_without_filing_id_raises(spark, tmp_path):
    with pytest.raises(Exception, match="draft.html is not named by its filing id"):
        read_html_files(
            spark, write_delivery(tmp_path, {"A/2020/draft.html": b"<p></p>"})
        ).collect()
