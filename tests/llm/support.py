"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
DOCUMENTS_SCHEMA = SCHEMAS["documents"]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences of 5 to 15 words, with a few sentences per line."""
    sentences = [
        " ".join(random_words(rng, rng.randint(5, 15))).capitalize()
        for _ in range(num_sentences)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def random_low_quality_text(rng: random.Random) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol noise or repeated words."""
    words = random_words(rng, rng.randint(30, 150))
    repeated = " ".join(word for word in words[:6] for _ in range(20))
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), "### ".join(words), repeated]
    )


def write_corpus(corpus_dir, **tables) -> str:
    """Write the corpus tables to `corpus_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, ()))
        pq.write_table(table, Path(corpus_dir, f"{name}.parquet"))
    return str(corpus_dir)


def fetch_sql_rows(corpus_dir, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return collect_rows(connection.sql(query).to_arrow_table())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
