from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import write_corpus
from tests.support import make_df, in_order, collect_rows
from tillscope.llm import jobs
from tillscope.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, source string"
SOURCE_SIZES = {"hot": 2003, "books": 701, "code": 97, None: 50}
ROWS = list(enumerate(Counter(SOURCE_SIZES).elements()))


@pytest.fixture(scope="module")
def assigned(spark):
    return collect_rows(assign_shards(make_df(spark, SCHEMA, ROWS), 7))


def test_shards_are_balanced_with_contiguous_slots(assigned):
    counts = Counter(shard for _, _, shard, _ in assigned)
    assert (
        sorted(counts) == list(range(7))
        and max(counts.values()) - min(counts.values()) == 1
    )
    assert {row[2:] for row in assigned} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert sorted(row[:2] for row in assigned) == ROWS


def test_each_shard_and_its_prefix_preserve_source_proportions(assigned):
    for shard in range(7):
        for slot_limit in (60, len(ROWS)):
            source_counts = Counter(
                row[1] for row in assigned if row[2] == shard and row[3] < slot_limit
            )
            for source, size in SOURCE_SIZES.items():
                assert (
                    abs(
                        source_counts[source] - source_counts.total() * size / len(ROWS)
                    )
                    < 2
                )


def test_assignment_depends_on_seed_but_not_partitioning(spark, assigned, as_if_large):
    df = make_df(spark, SCHEMA, ROWS[::-1]).repartition(5)
    assert sorted(collect_rows(assign_shards(df, 7))) == sorted(assigned)
    assert len(set(collect_rows(assign_shards(df, 7, seed=1))) & set(assigned)) < 30


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(i, "hot" if i % 2 else f"site {i}") for i in range(2000)]
    singletons_df = assign_shards(make_df(spark, SCHEMA, rows), 4).filter(
        "source != 'hot'"
    )
    assert all(
        200 < count < 300
        for _, count in collect_rows(singletons_df.groupBy("shard").count())
    )


def test_handles_duplicates_null_keys_and_conflicting_columns(spark):
    df = make_df(spark, SCHEMA, [(1, "a")] * 3 + [(None, None)] * 2).withColumns(
        {"Shard": lit("old"), "row": lit(1), "a.b": lit(2)}
    )
    result_df = assign_shards(df, 2)
    assert result_df.columns == ["doc_id", "source", "row", "a.b", "shard", "slot"]
    assert sorted(row[-2:] for row in collect_rows(result_df)) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]


def test_written_shards_are_in_slot_order(spark, assigned, tmp_path):
    write_shards(
        make_df(spark, f"{SCHEMA}, shard int, slot long", assigned),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row[2] == 3 for row in assigned)))


def test_job_computes_sizes_and_checksums_with_more_shards_than_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, None), (2, "123456789"), (3, "é" * 10**6)]
    )
    rows = in_order(collect_rows(jobs.mixture_shards(spark, corpus_dir)))
    assert [row[1] for row in rows] == [8, 17, 2_000_008]
    assert [row[2] for row in rows[:2]] == [0, 0xCBF43926]
    assert len({row[4] for row in rows}) == 3 and {row[5] for row in rows} == {0}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, SCHEMA, []), 3).count() == 0
