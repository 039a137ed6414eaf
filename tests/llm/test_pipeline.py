import random

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    random_low_quality_text,
    random_prose,
    write_corpus,
)
from tests.support import make_df
from tillscope.llm.jobs import load_default_vocabulary
from tillscope.llm.pieces import decode_tokens


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_prose(rng, 4)
    texts = {i: random_prose(rng, rng.randint(5, 30)) for i in range(200)}
    texts |= {i: random_low_quality_text(rng) for i in range(200, 300)}
    # The email address is synthetic.
    texts[300] = texts[0][:90] + " jo@mail.example " + random_prose(rng, 9)
    texts[301] = random_prose(rng, 3000)
    texts |= {
        302: texts[1],
        303: texts[301] + " Ba.",
        304: f"{random_prose(rng, 9)} {benchmark_text}",
    }
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    rows += [rows[2], (305, None), (306, "")]
    labels = [(i, int(i < 200)) for i in range(0, 300, 2)] + [(305, 1), (306, 1)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    encoded_df = corpus_pipeline.run_pipeline(spark, corpus_dir, f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    clean_ids = [*range(200), 300, 301, 305, 306]
    assert [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ] == [
        sorted([*clean_ids, 2, 302, 303, 304]),
        sorted([*clean_ids, 304]),
        *[clean_ids] * 3,
    ]
    assert all(
        df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        for df in stage_dfs[:-1]
    )
    texts[300] = texts[300].replace("jo@mail.example", "[EMAIL]")
    for row in decode_tokens(encoded_df, load_default_vocabulary()).collect():
        assert row.text == texts.get(row.doc_id, "") and (row.n_chars or 0) == len(
            row.text
        )


def test_extra_columns_with_conflicting_names_pass_through_all_stages(spark, tmp_path):
    extra_columns = (
        "score int, kept int, id int, leaks int, spans int, text_hash int, `a.b` int"
    )
    rows = [(1, "ba ke", *[None] * 3, *range(7)), (None, None, *[None] * 3, *range(7))]
    df, corpus_dir = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, {extra_columns}", rows
    ), write_corpus(tmp_path)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
    assert [tuple(row[4:11]) for row in df.collect()] == [tuple(range(7))] * 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).count() == 0
