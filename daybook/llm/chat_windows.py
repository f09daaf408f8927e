"""Split conversations into training windows that fit a token budget.

Window boundaries come from prefix sums of token counts, so no step iterates over or collects a
whole conversation. A window contains the conversation's system turn, a few repeated history turns
and a span of new turns. Only new assistant turns count towards the loss, so each is a training
target exactly once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import chat_template as template
from daybook.llm.columns import text_or_empty

# Prefix sums are computed within blocks of 2**10 turn numbers, then across the block totals.
_BLOCK_BITS = 10
_MAX_TURN_NUMBER = 2**63 - 1
_DELIMITER_TOKEN_COUNT = 2
_BOS_TOKEN_COUNT = 1


def rough_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary by counting alphanumeric runs and single symbols."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = rough_tokens,
) -> DataFrame:
    """Format the ``conv_id, turn, role, text`` rows in ``turns`` as one row per training window.

    - ``conv_id`` and ``first_turn``, the position of the first new turn, identify a window.
    - ``text`` is the formatted window and ``n_tokens`` its token count, including special tokens.
    - ``n_repeated`` counts the leading turns repeated from earlier windows: the system turn, if
      the conversation starts with one, and up to ``history`` tokens of the previous window.
    - ``loss_spans`` holds the ``start, end`` code point offsets of the new assistant texts.

    Turns are never truncated. A turn that does not fit alongside the system turn gets its own
    window, flagged ``over_budget``. A null text or role is treated as empty, null turn numbers sort
    last, and null ids form one conversation. Ties are ordered by role and text, and duplicate rows
    are kept as separate turns. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    rendered = _render_turns(turns, count_tokens)
    spans = _spans(_add_prefix_sums(rendered), budget, history)
    return _build_windows(_add_history(spans, history), budget)


def extract_new_turns() -> Column:
    """Parse the ``role, text`` of a window's new turns from its formatted text."""
    return F.filter(
        template.parse_turns(F.col("text")),
        lambda _, index: index >= F.col("n_repeated"),
    )


def extract_loss_texts() -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role = F.coalesce(F.col("role"), F.lit(""))
    text = text_or_empty()
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN_NUMBER))
    token_count = (count_tokens(text) + _DELIMITER_TOKEN_COUNT).cast("bigint")
    return turns.select(
        F.struct(
            "conv_id", F.shiftright(turn_number, _BLOCK_BITS).alias("range")
        ).alias("block"),
        F.struct(
            turn_number.alias("number"),
            role.alias("role"),
            text.alias("text"),
            token_count.alias("tokens"),
        ).alias("turn"),
    )


def _add_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's position (``place``), token offset (``start``) and the ``system`` turn."""
    block_totals = turns.groupBy("block").agg(
        F.count("*").alias("turns"),
        F.sum("turn.tokens").alias("tokens"),
        F.min("turn").alias("first"),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block.range")
    system_turn = F.when(F.col("first.role") == "system", F.col("first"))
    block_offsets = block_totals.select(
        "block",
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        (F.sum("tokens").over(conversation_window) - F.col("tokens")).alias(
            "tokens_before"
        ),
        F.first(system_turn).over(conversation_window).alias("system"),
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    token_count = F.col("turn.tokens")
    return turns.join(block_offsets, "block").select(
        "block.conv_id",
        "turn",
        "system",
        (F.col("turns_before") + F.row_number().over(block_window) - 1).alias("place"),
        (
            F.col("tokens_before") + F.sum(token_count).over(block_window) - token_count
        ).alias("start"),
    )


def _spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns into spans by bucketing their end token offsets with a fixed stride.

    The stride reserves ``history`` tokens of a window's capacity, up to half of it. A turn that
    starts further before its bucket than this reserve gets its own span, so a multi-turn span
    never exceeds the capacity.
    """
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    capacity = F.greatest(budget - _BOS_TOKEN_COUNT - system_tokens, F.lit(1))
    stride = F.greatest(capacity - history, F.ceil(capacity / 2))
    start = F.col("start") - system_tokens
    bucket = F.greatest(F.floor((start + F.col("turn.tokens") - 1) / stride), F.lit(0))
    needs_own_span = (start >= 0) & (start < (bucket + 1) * stride - capacity)
    return turns.groupBy(
        "conv_id", bucket.alias("index"), needs_own_span.alias("apart")
    ).agg(
        F.min("place").alias("first_turn"),
        F.min("start").alias("start"),
        F.sum("turn.tokens").alias("tokens"),
        F.first("system").alias("system"),
        F.first(capacity).alias("room"),
        F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("turns"),
    )


def _add_history(spans: DataFrame, history: int) -> DataFrame:
    """Add ``repeated``: the system turn and the last turns of the previous span that still fit."""
    start = F.col("start")
    end = F.col("start") + F.col("tokens")
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    tail_start = F.greatest(end - history, system_tokens)
    tails = spans.select(
        F.struct("conv_id", end.alias("at")).alias("seam"),
        F.filter("turns", lambda turn: turn["start"] >= tail_start).alias("tail"),
    )
    keyed_spans = spans.withColumn("seam", F.struct("conv_id", start.alias("at")))
    history_turns = F.filter("tail", lambda turn: turn["start"] >= end - F.col("room"))
    repeated_turns = F.concat(F.array_compact(F.array("system")), history_turns["turn"])
    return keyed_spans.join(tails, "seam", "left").select(
        "conv_id",
        "first_turn",
        F.coalesce(repeated_turns, F.array()).alias("repeated"),
        F.col("turns.turn").alias("new"),
    )


def _build_windows(spans: DataFrame, budget: int) -> DataFrame:
    def flag_turns(column_name: str, is_new: bool) -> Column:
        return F.transform(
            column_name, lambda turn: turn.withField("is_new", F.lit(is_new))
        )

    def append_turn(window: Column, turn: Column) -> Column:
        with_prefix = F.concat(window["text"], template.turn_prefix(turn["role"]))
        with_content = F.concat(with_prefix, template.escape(turn["text"]))
        content_span = F.struct(
            F.length(with_prefix).alias("start"), F.length(with_content).alias("end")
        )
        is_target = turn["is_new"] & (turn["role"] == "assistant")
        loss_spans = window["loss_spans"]
        return F.struct(
            F.concat(with_content, template.turn_suffix(turn["role"])).alias("text"),
            (window["n_tokens"] + turn["tokens"]).alias("n_tokens"),
            F.when(is_target, F.array_append(loss_spans, content_span))
            .otherwise(loss_spans)
            .alias("loss_spans"),
        )

    initial_window = F.struct(
        F.lit(template.BOS_TOKEN).alias("text"),
        F.lit(_BOS_TOKEN_COUNT).cast("bigint").alias("n_tokens"),
        F.array().cast("array<struct<start: int, end: int>>").alias("loss_spans"),
    )
    window = F.aggregate(
        F.concat(flag_turns("repeated", False), flag_turns("new", True)),
        initial_window,
        append_turn,
    )
    return spans.select(
        "conv_id",
        "first_turn",
        F.size("repeated").alias("n_repeated"),
        F.inline(F.array(window)),
    ).withColumn("over_budget", F.col("n_tokens") > budget)
