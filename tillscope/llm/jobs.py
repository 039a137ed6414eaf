"""End-to-end corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillscope.llm import (
    chat,
    decontamination,
    fingerprints,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    sharding,
    urls,
    warc,
)
from tillscope.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(model_file: str | None = None) -> pieces.Vocabulary:
    """Load the vocabulary from `model_file`, defaulting to `PIECE_MODEL` in `$TOKENIZER_DIR`."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.load_vocabulary(model_file)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read back their metadata."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by URL, using corpus word counts for word segmentation."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = urls.count_words(pages, col("html"))
    return urls.classify_urls(pages.select("page_id", "url"), word_counts, rules).drop(
        "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities and a `kept` flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.fit_and_score(documents, read_table(spark, data_dir, "labels"))
    return scored.withColumn("kept", col("score") >= quality.MIN_SCORE)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Label each document with its near-duplicate group's smallest id, and mark that id as kept."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(documents, shingle_words)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, verbatim or edited."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as a comma-separated list of `kind:start:stop`.

    The counts and the digest cover only pattern-matched spans.
    """
    documents = read_table(spark, data_dir, "documents")
    tagger = personal_data.train_tagger(documents)

    def count_spans(kind: str) -> Column:
        return size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.stop)
        )
        return array_join(formatted, ",")

    return personal_data.find_personal_data(documents, tagger, keep=["doc_id"]).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's Merkle tree, to be stored and compared against later versions."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", fingerprints.merkle_tree("text").alias("tree"))


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    budget: int = chat.TOKEN_BUDGET,
    history: int = chat.HISTORY_TOKENS,
) -> DataFrame:
    """Split conversations into training windows within a token budget, each with a loss mask."""
    return chat.format_windows(
        read_table(spark, data_dir, "conversations"), budget, history
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode_texts(
        documents, load_default_vocabulary(model_file), keep=["doc_id"]
    )


def mixture_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    The size is the UTF-8 text length plus an eight-byte id. The `law` column records that shards
    are balanced by row count. Adding a shard would reassign all rows, so `grown_shard` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(entries, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )
