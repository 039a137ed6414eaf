"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves its input columns. Null and empty texts pass through all stages
unless the quality model rejects them, and produce no tokens. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillscope.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    pieces,
    quality,
)
from tillscope.llm.jobs import load_default_vocabulary, read_table
from tillscope.sources.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier rejects. No-op unless both classes have labels."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (80% similarity on 5-word shingles).

    Texts with no words and rows with a null id are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    masked_df = personal_data.mask_personal_data(docs, personal_data.train_tagger(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token ids. Encoder output overwrites input columns of the same name."""
    return pieces.encode_texts(
        docs, load_default_vocabulary(), keep=docs.drop("text").columns
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output.

    Each stage's output is written as Parquet to a new directory under `output_dir` (scratch space
    by default) and read back as input to the next stage.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
