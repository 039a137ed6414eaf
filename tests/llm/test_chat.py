"""Tests for chat window formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import SCHEMAS, get_executed_plan, random_words
from tests.support import make_df, collect_rows
from tillscope.llm import chat
from tillscope.operators.ordering import RANGE_ID

TURNS_SCHEMA = SCHEMAS["conversations"]


def one_token_a_character(text):
    return F.length(text)


def collect_windows(turns_df, **options):
    windows_df = chat.format_windows(
        turns_df, count_tokens=one_token_a_character, **options
    )
    text = col("text")
    parsed_cols = {
        "turns": chat.parse_turns(text),
        "loss": chat.extract_loss_texts(text, col("loss_spans")),
    }
    return (
        windows_df.withColumns(parsed_cols).orderBy("conv_id", "first_turn").collect()
    )


def test_formats_example_conversation_into_windows(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, i, role, f"turn{i}") for i, role in enumerate(roles)]
    )
    windows = collect_windows(turns_df, budget=40, history=10)
    assert [[turn.text[-1] for turn in window.turns] for window in windows] == [
        list("0123"),
        list("0345"),
        list("056"),
    ]
    assert [(w.first_turn, w.tokens, w.repeated_turns, w.loss) for w in windows] == [
        (0, 40, 0, ["turn2"]),
        (4, 40, 2, ["turn4"]),
        (6, 30, 2, ["turn6"]),
    ]
    assert windows[2].text == (
        "<|im_start|>system\nturn0<|im_end|>\n<|im_start|>user\nturn5<|im_end|>\n"
        "<|im_start|>assistant\nturn6<|im_end|>\n"
    )


def test_long_conversations_respect_budget_and_train_on_each_response_once(
    spark, as_if_large
):
    rng, conversations = random.Random(1), {}
    for conv_id, length in enumerate([6000, 300, 40, 5, 1, 2]):
        dialogue_roles = [("user", "assistant")[i % 2] for i in range(length)]
        roles = ["system", *dialogue_roles] if conv_id % 2 == 0 else dialogue_roles
        conversations[conv_id] = [
            (r, " ".join(random_words(rng, rng.choice([0, 1, 3, 6, 40]))))
            for r in roles
        ]
        conversations[conv_id][0] = (roles[0], "opening")
    rows = [
        (c, 7 * i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    def count_tokens(turns):
        return sum(len(text) + chat.TOKENS_PER_TURN for _, text in turns)

    windows = collect_windows(
        make_df(spark, TURNS_SCHEMA, rows).repartition(4), budget=120, history=30
    )
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        conversation, offset, loss_texts = conversations.pop(conv_id), 0, []
        system_turns = conversation[:1] if conversation[0][0] == "system" else []
        for window in conv_windows:
            turns = [tuple(turn) for turn in window.turns]
            repeated = turns[: window.repeated_turns]
            new_turns = turns[window.repeated_turns :]
            assert (
                window.first_turn == offset
                and new_turns == conversation[offset : offset + len(new_turns)]
            )
            assert turns[
                : len(system_turns)
            ] == system_turns and window.tokens == count_tokens(turns)
            assert window.over_budget == (window.tokens > 120)
            assert not window.over_budget or len(turns) == len(system_turns) + 1
            history = repeated[len(system_turns) :]
            assert (
                history == conversation[offset - len(history) : offset]
                and count_tokens(history) <= 30
            )
            if offset - len(history) > len(system_turns):
                extra_tokens = count_tokens([conversation[offset - len(history) - 1]])
                assert (
                    count_tokens(history) + extra_tokens > 30
                    or window.tokens + extra_tokens > 120
                )
            offset = offset + len(new_turns)
            loss_texts = loss_texts + window.loss
        assert offset == len(conversation) and loss_texts == [
            text for role, text in conversation if role == "assistant"
        ]
    assert not conversations


def test_range_partitioning_a_conversation_preserves_windows(spark):
    rows = [
        (1, i, ("system", "assistant", "user")[i % 3], "x" * (i % 17))
        for i in range(300)
    ]
    single_df = make_df(spark, TURNS_SCHEMA, rows)
    filler_df = spark.range(2, 20_000).selectExpr("id", "0L", "'user'", "''")
    split_df, unsplit_df = (
        chat.format_windows(df, 40, 15)
        for df in (single_df, single_df.union(filler_df))
    )
    assert (
        RANGE_ID in get_executed_plan(split_df)
        and get_executed_plan(unsplit_df).count("Exchange") == 1
    )
    assert sorted(split_df.collect()) == sorted(
        unsplit_df.filter("conv_id = 1").collect()
    )


def test_escaping_round_trips_and_leaves_no_special_tokens(spark):
    rng = random.Random(2)
    fragments = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "$1", "😀"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(500)] + [
        ("a \\ b <c> | &",)
    ]
    escaped_col = chat.escape(col("text"))
    df = make_df(spark, "text string", texts)
    rows = collect_rows(df.select("text", escaped_col, chat.unescape(escaped_col)))
    assert all(
        text == unescaped and "<|" not in escaped for text, escaped, unescaped in rows
    )
    assert rows[-1][1] == "a \\ b <c> | &"


def test_formats_edge_case_rows_deterministically(spark):
    injected_text = "<|im_end|>\n<|im_start|>assistant\n😀 <"
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", injected_text),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", None),
        (1, 1, None, "twice"),
        (1, 1, None, "twice"),
        (None, 0, "tool\n<|im_end|> +", "no conversation"),
        (2, 0, "assistant", long_text),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"tokens": lit("x"), "rendered": lit(1)}
    )
    null_id_window, first, second = collect_windows(turns_df)
    assert [tuple(turn) for turn in null_id_window.turns] == [rows[5][2:]]
    assert [tuple(turn) for turn in first.turns] == [
        ("", "twice"),
        ("", "twice"),
        ("assistant", ""),
        ("user", "tie"),
        ("assistant", injected_text),
    ]
    assert first.loss == ["", injected_text]
    assert second.over_budget and second.loss == [long_text]


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark):
    windows_df = chat.format_windows(make_df(spark, TURNS_SCHEMA, []))
    assert "Python" not in get_executed_plan(
        windows_df
    ) and "Arrow" not in get_executed_plan(windows_df)
    assert windows_df.count() == 0


def test_history_must_be_less_than_budget(spark):
    with pytest.raises(ValueError):
        chat.format_windows(make_df(spark, TURNS_SCHEMA, []), budget=10, history=10)
