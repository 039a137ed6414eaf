import csv
import gzip
import random
from datetime import date

import pytest

from tests.support import make_df, in_order, collect_rows
from tillscope.sources.csv_export import CRLF, read_csv, write_csv
from tillscope.sources.schemas import CUSTOMERS, ORDER_ITEMS

HEADER = "customer_id,customer_name,signup_date,city\n"
PARAMETRIZE_LINE_ENDINGS = pytest.mark.parametrize(
    "line_end", ["\n", CRLF], ids=["LF", "CRLF"]
)


def assert_round_trip(spark, output_dir, table, rows, line_end=CRLF):
    original_df = make_df(spark, table.schema, rows)
    write_csv(original_df, f"{output_dir}/export", line_end)
    imported_df = read_csv(spark, f"{output_dir}/export", table.schema)
    assert in_order(collect_rows(imported_df)) == in_order(collect_rows(original_df))


@PARAMETRIZE_LINE_ENDINGS
def test_round_trip_preserves_special_characters(spark, tmp_path, line_end):
    # Synthetic text built from characters that commonly break CSV parsers.
    fragments = [*" ,\"\\\n\r\t#'\0﻿￿ \u0085a", "\r\n", "é", "\U0001f98a", "\\N"]
    rng = random.Random(5)
    texts = [None, "", "null", "NULL", *fragments]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(2, 6))) for _ in range(5000)
    ]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        (i, text, rng.choice(dates), rng.choice(texts)) for i, text in enumerate(texts)
    ]
    rows += [(-1 - i, None, None, text) for i, text in enumerate(texts[:40])]
    assert_round_trip(spark, tmp_path, CUSTOMERS, rows, line_end)


def test_round_trip_preserves_numeric_boundary_values(spark, tmp_path):
    rows = [
        (-(2**63), 2**63 - 1, "Tea", -(2**31), "-99999999.99"),
        (0, 0, "Tea", 0, "0.00"),
        (1, None, None, None, None),
    ]
    assert_round_trip(spark, tmp_path, ORDER_ITEMS, rows)


@PARAMETRIZE_LINE_ENDINGS
def test_reads_database_style_export(spark, tmp_path, line_end):
    records = '1,"",2024-01-02,\n"2"," a ""b"", c",,Rye\n,,,\n3, bare ,, Rye \n4,,,""'
    (tmp_path / "part.csv").write_text(HEADER + records, newline=line_end)
    assert collect_rows(read_csv(spark, str(tmp_path), CUSTOMERS.schema)) == [
        (1, "", date(2024, 1, 2), None),
        (2, ' a "b", c', None, "Rye"),
        (None, None, None, None),
        (3, " bare ", None, " Rye "),
        (4, None, None, ""),
    ]


# Deliberately malformed exports.
@pytest.mark.parametrize(
    "content",
    [
        "customer_id,customer_name,signup_date\n1,Ann,2024-01-02\n",
        "customer_id,city,signup_date,customer_name\n1,Rye,2024-01-02,Ann\n",
        HEADER + "1,Ann,2024-01-02\n",
        HEADER + "1,Ann,2024-01-02,Rye,extra\n",
        HEADER + "one,Ann,2024-01-02,Rye\n",
        HEADER + "1,Ann,2024-02-30,Rye\n",
        HEADER + "1,Ann,2024-02,Rye\n",
    ],
    ids=[
        "no column",
        "swapped",
        "short",
        "long",
        "bad number",
        "bad day",
        "part of a date",
    ],
)
@PARAMETRIZE_LINE_ENDINGS
def test_malformed_export_raises(spark, tmp_path, content, line_end):
    (tmp_path / "part.csv").write_text(content, newline=line_end)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), CUSTOMERS.schema).collect()


def test_missing_file_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, str(path), CUSTOMERS.schema)


def test_each_part_file_is_standard_csv_with_header(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).selectExpr("id", "'a\\nb' AS text")
    write_csv(df, f"{tmp_path}/export")
    records = []
    for file in (tmp_path / "export").glob("part-*"):
        assert file.read_bytes().startswith(
            b"id,text\r\n"
        ) and file.read_bytes().endswith(b"\r\n")
        with file.open(newline="") as csv_file:
            records += [
                (int(row["id"]), row["text"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(records) == collect_rows(df)


@PARAMETRIZE_LINE_ENDINGS
def test_gzip_export_is_smaller_with_identical_content(spark, tmp_path, line_end):
    # Synthetic names with every kind of line break.
    rows = [
        (n, f'é "{n}"\r\n,\r\n\n', None, "" if n % 2 else "\r") for n in range(5000)
    ]
    original_df = make_df(spark, CUSTOMERS.schema, rows)
    write_csv(original_df, f"{tmp_path}/plain", line_end)
    write_csv(original_df, f"{tmp_path}/packed", line_end, gzip=True)
    uncompressed, compressed = (
        b"".join(file.read_bytes() for file in sorted(tmp_path.glob(pattern)))
        for pattern in ("plain/part-*", "packed/part-*.gz")
    )
    assert gzip.decompress(compressed) == uncompressed
    assert len(compressed) < len(uncompressed) / 3
    assert (
        in_order(collect_rows(read_csv(spark, f"{tmp_path}/packed", CUSTOMERS.schema)))
        == rows
    )
