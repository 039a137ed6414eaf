import gzip
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size

from tests.llm.support import SCHEMAS, random_prose, fetch_sql_rows, write_corpus
from tests.support import make_df, in_order, collect_rows
from tillscope.llm import jobs, warc
from tillscope.llm.definitions import ARCHIVED_PAGES_SQL

DUPLICATE_HTML = "<p>" + "é" * 47 + "</p>"
# Synthetic pages, including one whose URL and body attempt WARC header and record injection.
PAGES = [
    (7, "https://a.example/7", DUPLICATE_HTML),
    (3, "https://a.example/ü 3", DUPLICATE_HTML),
    (3, "https://a.example/ü 3", DUPLICATE_HTML),
    (9, None, DUPLICATE_HTML),
    (None, "https://a.example/no-id", DUPLICATE_HTML),
    (10, "", None),
    (11, "https://a.example/11", ""),
    (12, "https://a.example/12", "x" * 99),
    (13, "https://a.example/13", "x" * 99),
    (14, "https://a.example/14", "x" * 100),
    (15, "https://a.example/15", "x" * 100),
    (
        16,
        "http://example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (17, "https://a.example/long", "long page " * 600_000),
    *(
        (100 + i, f"https://c.example/{i}", random_prose(random.Random(i), 9))
        for i in range(40)
    ),
    *((200 + i, f"https://hot.example/{i}", "the same " * 50) for i in range(30)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive")
    pages_df = make_df(spark, SCHEMAS["pages"], PAGES).withColumns(
        {"payload": lit(1), "offset": lit("x"), "refers_to": lit(5)}
    )
    warc.write_archives(
        pages_df,
        archive_dir,
        datetime(2025, 3, 1, tzinfo=timezone.utc),
        file_bytes=9000,
    )
    return archive_dir


def test_round_trip_matches_sql_definition(spark, tmp_path, as_if_large):
    corpus_dir = write_corpus(tmp_path, pages=PAGES)
    records = collect_rows(jobs.warc_round_trip(spark, corpus_dir))
    assert in_order(records) == in_order(fetch_sql_rows(corpus_dir, ARCHIVED_PAGES_SQL))
    refers_to = {row[0]: row[4] for row in records}
    assert [refers_to[page_id] for page_id in (3, 7, 9, None, 13, 15)] == [
        None,
        3,
        3,
        None,
        None,
        14,
    ]


def test_round_trip_preserves_pages(spark, archive):
    pages_df = warc.read_selected_pages(warc.read_index(spark, archive), archive)
    assert in_order(collect_rows(pages_df)) == in_order(
        [(i, url, html or "") for i, url, html in PAGES]
    )


def test_selected_revisit_resolves_payload_from_unselected_response(spark, archive):
    selected_df = warc.read_index(spark, archive).filter("page_id = 7")
    assert collect_rows(warc.read_selected_pages(selected_df, archive)) == [PAGES[0]]


def test_index_covers_files_with_contiguous_valid_warc_records(spark, archive):
    index_entries = warc.read_index(spark, archive).orderBy("file", "offset").collect()
    end_offsets = {}
    for entry in index_entries:
        assert entry.offset == end_offsets.get(entry.file, 0) < 9000
        end_offsets[entry.file] = entry.offset + entry.length
        data = Path(archive, "records", entry.file).read_bytes()
        record = gzip.decompress(data[entry.offset : end_offsets[entry.file]])
        header, _, rest = record.partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert b"\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n" in header
        assert header.endswith(f"Content-Length: {len(rest) - 4}".encode())
    assert end_offsets == {
        file.name: file.stat().st_size for file in Path(archive, "records").iterdir()
    }


def test_coalesces_reads_of_nearby_records(spark):
    byte_ranges = [
        ("a", 300, 50),
        ("a", 0, 100),
        ("a", 110, 90),
        ("a", 1000, 9),
        ("b", 200, 10),
    ]
    selected_df = make_df(
        spark,
        "file string, offset long, length long, payload_digest string",
        byte_ranges,
    )

    def get_planned_reads(**limits):
        reads_df = warc.plan_reads(selected_df, **limits)
        return sorted(
            collect_rows(reads_df.select("file", "start", "stop", size("members")))
        )

    unmerged_reads = [("a", 1000, 1009, 1), ("b", 200, 210, 1)]
    assert get_planned_reads(max_gap=10) == [
        ("a", 0, 200, 2),
        ("a", 300, 350, 1),
        *unmerged_reads,
    ]
    assert get_planned_reads(max_gap=10**6, block_bytes=512) == [
        ("a", 0, 350, 3),
        *unmerged_reads,
    ]


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    index_df = warc.write_archives(
        make_df(spark, SCHEMAS["pages"], PAGES[:1]), str(tmp_path)
    )
    (warc_file,) = (tmp_path / "records").iterdir()
    (tmp_path / "records" / "lost.warc.gz").write_bytes(warc_file.read_bytes())
    assert warc.read_records(index_df, str(tmp_path)).count() == 1


def test_payload_digest_mismatch_raises(spark, archive):
    corrupt_index_df = warc.read_index(spark, archive).withColumn(
        "payload_digest", lit("00")
    )
    with pytest.raises(Exception, match="CorruptRecord"):
        warc.read_records(corrupt_index_df, archive).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert jobs.warc_round_trip(spark, write_corpus(tmp_path)).count() == 0
