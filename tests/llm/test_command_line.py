import runpy
import sys

import pytest

from tests.llm.support import write_corpus


@pytest.mark.parametrize(
    "job, options, rows",
    [
        ("chat_windows", ["--budget", "8", "--history", "0"], 2),
        ("document_trees", [], 1),
    ],
)
def test_job_saves_output_as_parquet(spark, tmp_path, monkeypatch, job, options, rows):
    # Synthetic conversation.
    turns = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")]
    corpus_dir = write_corpus(tmp_path, documents=[(1, "Ba.")], conversations=turns)
    monkeypatch.setattr(
        sys, "argv", ["", job, corpus_dir, *options, "--save", f"{tmp_path}/saved"]
    )
    runpy.run_module("tillscope.llm")
    assert spark.read.parquet(f"{tmp_path}/saved").count() == rows
