"""Format conversations as training windows within a token budget, using only Spark built-ins.

A turn is rendered as `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`. Running token totals determine the
window boundaries. Every window starts with the system turn and repeats some recent history, and
only the first occurrence of an assistant turn counts towards the loss.

Windows are packed within segments several budgets long, so no row holds a whole long conversation.
The texts are shuffled once. Only conversations large enough to overload a task are range
partitioned to compute their running totals, which does not affect the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    url_decode,
    url_encode,
    when,
)

from tillscope.operators.ordering import with_running_totals
from tillscope.operators.skew import hot_key_filter

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers, the role and two line feeds.
TOKENS_PER_TURN = 5
TOKEN_BUDGET = 2048
HISTORY_TOKENS = 256

_BUDGETS_PER_SEGMENT = 16
_SEGMENTS_PER_REPLICA = 64
_SIZE_COLUMNS = ["turns", "tokens", "chars"]


def escape(text: Column) -> Column:
    r"""Escape turn markers by adding a backslash to each `<|`, `<\|`, `<\\|` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per six letters of a word, symbol, line feed or longer whitespace run."""
    return regexp_count(text, lit(r"\p{L}{1,6}|\S|\s{2,16}|\n"))


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    rendered = concat(
        lit(TURN_START), url_encode(role), lit("\n"), escape(text), lit(TURN_END)
    )
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        rendered.alias("rendered"),
        unhex(md5(text)).alias("digest"),
        lit(1).alias("turns"),
        (coalesce(count_tokens(text), lit(0)) + TOKENS_PER_TURN).alias("tokens"),
    ).withColumn("chars", length("rendered"))


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "digest"]


def _assign_segments(
    totals_df: DataFrame, segment_tokens: int, history: int
) -> DataFrame:
    """Return each `turn` with its offsets and the `first` and `last` segment that may use it."""
    start = col("running_tokens") - col("tokens")
    is_system = (col("role") == "system") & (col("running_turns") == 1)
    turn = struct(
        (col("running_turns") - 1).alias("number"),
        start.alias("start"),
        col("running_tokens").alias("stop"),
        col("running_chars").alias("char_stop"),
        "chars",
        (col("role") == "assistant").alias("is_target"),
        is_system.alias("is_system"),
        "rendered",
    )
    needed_until = when(is_system, col("total_tokens") - 1).otherwise(start + history)
    first = floor(start / segment_tokens)
    last = floor(needed_until / segment_tokens)
    return totals_df.select(
        "conv_id", turn.alias("turn"), first.alias("first"), last.alias("last")
    )


def _group_by_segment(assigned_df: DataFrame) -> DataFrame:
    """Collect each segment's `turns` in order, including earlier turns that it may repeat."""
    exploded_df = assigned_df.withColumn("stretch", explode(sequence("first", "last")))
    turns = sort_array(collect_list("turn")).alias("turns")
    return exploded_df.groupBy("conv_id", "stretch").agg(turns)


def _segment_regular_conversations(
    rendered_df: DataFrame, segment_tokens: int, history: int
) -> DataFrame:
    """Segment conversations, using one shuffle for both the running totals and the grouping."""
    conv_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    running_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    conv_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in _SIZE_COLUMNS
    }
    totals_df = rendered_df.withColumns(
        running_totals | {"total_tokens": F.sum("tokens").over(conv_window)}
    )
    return _group_by_segment(_assign_segments(totals_df, segment_tokens, history))


def _segment_large_conversations(
    rendered_df: DataFrame, segment_tokens: int, history: int
) -> DataFrame:
    """Build the same segments for skewed conversations using range partitioning. The system turn is
    replicated in two stages so that the second can run across many tasks."""
    tagged_df = rendered_df.withColumn("origin", spark_partition_id())
    totals_df = with_running_totals(
        tagged_df, ["conv_id"], [*_turn_order(), "origin"], _SIZE_COLUMNS
    )
    replica_starts = explode(sequence("first", "last", lit(_SEGMENTS_PER_REPLICA)))
    replicated_df = _assign_segments(totals_df, segment_tokens, history).withColumn(
        "first", replica_starts
    )
    last = least("last", col("first") + _SEGMENTS_PER_REPLICA - 1)
    return _group_by_segment(
        replicated_df.repartition("conv_id", "first").withColumn("last", last)
    )


def _pack_windows(
    turns: Column, segment_start: Column, budget: int, history: int
) -> Column:
    """Greedily pack a segment into windows and return their (history, new, stop) token offsets."""
    system_tokens = when(turns[0].is_system, turns[0].stop).otherwise(0)
    available_tokens = budget - system_tokens

    def add_turn(spans: Column, turn: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        extended_spans = array_append(
            F.slice(spans, 1, size(spans) - 1), current.withField("stop", turn.stop)
        )
        min_start = greatest(turn.start - history, turn.stop - available_tokens)
        history_start = get(F.filter(turns.start, lambda start: start >= min_start), 0)
        new_span = struct(
            greatest(least(history_start, turn.start), system_tokens).alias("history"),
            turn.start.alias("new"),
            turn.stop.alias("stop"),
        )
        fits = (turn.stop - current.history <= available_tokens) | (
            current.stop == system_tokens
        )
        return when(fits, extended_spans).otherwise(array_append(spans, new_span))

    empty_spans = array().cast("array<struct<history: long, new: long, stop: long>>")
    return aggregate(
        F.filter(turns, lambda turn: turn.start >= segment_start), empty_spans, add_turn
    )


def format_windows(
    turns: DataFrame,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Convert rows of (conv_id, turn, role, text) into one row per training window.

    The output columns are conv_id; `first_turn`, the zero-based index of the window's first new
    turn; `text`; `tokens`; `repeated_turns`, the number of leading turns already included in an
    earlier window; `loss_spans`, the code point ranges of `text` to train on; and `over_budget`.
    In addition to a leading system turn, a window repeats the latest whole turns that fit in
    `history` tokens. Turns are never split, so an oversized turn gets its own window, flagged
    `over_budget`. For exact budgets, have `count_tokens` return a column of counts from your
    tokenizer.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and then by the text's MD5. Duplicate rows are kept as separate turns. Rows with a null
    conv_id form one conversation. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    segment_tokens = budget * _BUDGETS_PER_SEGMENT
    rendered_df = _render_turns(turns, count_tokens)
    is_hot_key = hot_key_filter(turns, ["conv_id"])
    regular_df = rendered_df if is_hot_key is None else rendered_df.filter(~is_hot_key)
    segments_df = _segment_regular_conversations(regular_df, segment_tokens, history)
    if is_hot_key is not None:
        segments_df = segments_df.union(
            _segment_large_conversations(
                rendered_df.filter(is_hot_key), segment_tokens, history
            )
        )

    def build_window(span: Column) -> Column:
        def is_in_window(turn: Column) -> Column:
            return turn.is_system | (
                (turn.start >= span.history) & (turn.stop <= span.stop)
            )

        return struct(
            span.new.alias("new"), F.filter("turns", is_in_window).alias("shown")
        )

    spans = _pack_windows(
        col("turns"), col("stretch") * segment_tokens, budget, history
    )
    window_turns = col("shown")
    new_turns = col("fresh")
    zero = lit(0).cast("long")
    windows_df = segments_df.select(
        "conv_id", inline(transform(spans, build_window))
    ).withColumns(
        {
            "fresh": F.filter(window_turns, lambda turn: turn.start >= col("new")),
            "tokens": aggregate(
                window_turns, zero, lambda total, turn: total + turn.stop - turn.start
            ),
            "chars": aggregate(
                window_turns, zero, lambda total, turn: total + turn.chars
            ),
        }
    )

    def get_loss_span(turn: Column) -> Column:
        stop = col("chars") - (element_at(window_turns, -1).char_stop - turn.char_stop)
        start = stop - turn.chars + len(f"{TURN_START}assistant\n")
        return struct(start.alias("start"), (stop - len(TURN_END)).alias("stop"))

    return windows_df.select(
        "conv_id",
        new_turns[0].number.alias("first_turn"),
        array_join(window_turns.rendered, "").alias("text"),
        "tokens",
        (size(window_turns) - size(new_turns)).alias("repeated_turns"),
        transform(
            F.filter(new_turns, lambda turn: turn.is_target), get_loss_span
        ).alias("loss_spans"),
        (col("tokens") > budget).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original (role, text) of each turn."""

    def parse_turn(turn: Column) -> Column:
        line_end = instr(turn, "\n")
        role = substring(turn, len(TURN_START) + 1, line_end - len(TURN_START) - 1)
        body = substr(turn, line_end + 1)
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    parts = split(text, rf"\Q{TURN_END}\E")
    return transform(F.filter(parts, lambda part: part != ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.stop - span.start)),
    )
