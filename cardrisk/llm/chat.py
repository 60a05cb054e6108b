"""Split conversations into training windows that fit a token budget, with a loss mask.

Window boundaries are chosen from prefix sums of token counts and always fall between turns. Every
window starts with the conversation's system turn and repeats some recent history. Only turns that
appear for the first time contribute to the loss. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.corpus import bind_once
from cardrisk.operators.ordering import (
    preceding_sum,
    first_preceding_value,
    with_running_aggregates,
)

SYSTEM, ASSISTANT = "system", "assistant"

# One token each for the opening, separator and closing markers, plus one for the role.
_TURN_OVERHEAD_TOKENS = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within a role or text, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after their first character, even if backslashes are already present there. All other
    text is unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|sep|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls()}
        suffixes = [control[1:] for control in self._controls()]
        if (
            "\\" in first_chars
            or not all(suffixes)
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters, no backslash and no overlap"
            )

    def render(self, role: Column, text: Column) -> tuple[Column, Column]:
        """Return a turn's header and escaped text. The caller appends ``closing``."""
        header = concat(lit(self.opening), self.escape(role), lit(self.separator))
        return header, self.escape(text)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.opening) + 1))
            return struct(
                self.unescape(substring_index(body, self.separator, 1)).alias("role"),
                self.unescape(substring_index(body, self.separator, -1)).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_heads("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_heads("+") + r"\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _control_heads(self, backslash_quantifier: str) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\{backslash_quantifier}{re.escape(control[1:])})"
            for control in self._controls()
        )
        return f"({'|'.join(patterns)})"


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for a training window.

    A window holds up to ``tokens`` tokens, including repeated history of at most ``history_turns``
    turns and ``history_tokens`` tokens. A new window also starts at every multiple of
    ``segment_turns``, so an arbitrarily long conversation can be split across tasks.
    """

    tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 256

    def __post_init__(self):
        if self.tokens < 1 or self.history_tokens < 0:
            raise ValueError("tokens must be positive, and history_tokens not negative")
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("history_turns must be from 0 to below segment_turns")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one token per four UTF-8 bytes, rounded up."""
    return ceil(octet_length(text) / 4)


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format a table of ``conv_id, turn, role, text`` into one row per training window.

    Output columns:

    - ``conv_id``: the conversation id.
    - ``first_turn``: the zero-based position of the window's first new turn.
    - ``text``: the formatted window.
    - ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each new
      assistant text.
    - ``n_repeated``: the number of leading turns repeated from an earlier window.
    - ``n_tokens``: the token count. Turns are never truncated, so this exceeds the budget when a
      single turn plus the system turn does, and only then.

    A conversation's first turn is its system turn if it has that role. Turns are ordered by
    ``turn`` (nulls last), then role and text. A null role or text is treated as empty, null ids
    form one conversation, and duplicate rows count as separate turns. Other columns are ignored,
    and empty input produces no windows.
    """
    segments_df = _split_into_segments(
        _render_turns_with_offsets(turns_df, template, count_tokens), budget
    )
    spans_df = segments_df.select("conv_id", "system", inline(_choose_spans(budget)))
    system_turn = col("system")
    new_turns = col("fresh")
    has_system = system_turn.isNotNull().cast("int")
    first_position = coalesce(get(new_turns, 0)["place"], lit(1))
    is_first_window = first_position == has_system
    windows_df = spans_df.select(
        "conv_id",
        when(is_first_window, 0).otherwise(first_position).alias("first_turn"),
        when(is_first_window, 0)
        .otherwise(size("history") + has_system)
        .alias("n_repeated"),
        concat(array_compact(array(system_turn)), "history", new_turns).alias("turns"),
    )
    rendered = transform(
        "turns", lambda t: concat(t.header, t.body, lit(template.closing))
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        array_join(rendered, "").alias("text"),
        _loss_spans(len(template.closing)).alias("loss_spans"),
        "n_repeated",
        aggregate("turns", lit(0).cast("long"), lambda acc, t: acc + t.tokens).alias(
            "n_tokens"
        ),
    )


def parse_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` and its loss-span text as ``targets``."""
    escaped_targets = transform(
        "loss_spans", lambda s: substr("text", s.start + 1, s.length)
    )
    return windows_df.withColumns(
        {
            "turns": F.filter(
                template.parse(col("text")), lambda _, i: i >= col("n_repeated")
            ),
            "targets": transform(
                escaped_targets, lambda target: template.unescape(target)
            ),
        }
    )


def conversation_digests(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and targets from its windows.

    Intended for auditing: matching digests show that formatting dropped and duplicated nothing.
    Partial digests can't be merged, so unlike formatting, this collects each conversation into a
    single row.
    """

    def concat_field(field: str) -> Column:
        return array_join(col("parts")[field], "")

    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    window_struct = struct(
        "first_turn",
        array_join(lines, "").alias("lines"),
        array_join("targets", "").alias("loss"),
    )
    conversations_df = (
        parse_windows(windows_df, template)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window_struct)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(concat_field("lines"), 256).alias("turns_sha256"),
        F.length(concat_field("loss")).cast("long").alias("loss_chars"),
        sha2(concat_field("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").cast("long").alias("n_windows"),
    )


def _render_turns_with_offsets(
    turns_df: DataFrame,
    template: ChatTemplate,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Render each ``turn`` with its position and token offset, and attach the ``system`` turn."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalized_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    tokens = (
        count_tokens(template.escape(col("text"))).cast("long") + _TURN_OVERHEAD_TOKENS
    )
    current_turn = struct("role", "text", "tokens")
    ordered_df = with_running_aggregates(
        normalized_df.withColumns(
            {"unplaced": isnull("turn"), "row": xxhash64("*"), "tokens": tokens}
        ),
        ["conv_id"],
        ["unplaced", "turn", "role", "text", "row"],
        place=preceding_sum(lit(1)),
        before=preceding_sum(col("tokens")),
        opener=first_preceding_value(array(when(col("role") == SYSTEM, current_turn))),
    )

    def render_turn(turn: Column) -> Column:
        header, body = template.render(turn.role, turn.text)
        fields = {"tokens": turn.tokens, "is_target": turn.role == ASSISTANT}
        fields |= {"header": header, "body": body}
        return struct(
            "place", "before", *(value.alias(name) for name, value in fields.items())
        )

    is_system = (col("place") == 0) & (col("role") == SYSTEM)
    system_turn = when(is_system, current_turn).otherwise(get("opener", 0))
    return ordered_df.select(
        "conv_id",
        "place",
        when(~is_system, render_turn(current_turn)).alias("turn"),
        when(system_turn.isNotNull(), render_turn(system_turn)).alias("system"),
    )


def _split_into_segments(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group turns into bounded segments, one per row, each prefixed with the history it may need.

    Unless a conversation is a hot key, this reuses the shuffle that ordered the turns.
    """
    primary_segment = expr(f"place div {budget.segment_turns}")
    last_segment = expr(f"(place + {budget.history_turns}) div {budget.segment_turns}")
    is_segment_start = col("place") == col("segment") * budget.segment_turns
    return (
        turns_df.withColumn("segment", explode(sequence(primary_segment, last_segment)))
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.max(when(is_segment_start, col("system"))).alias("system"),
            count_if(col("segment") != primary_segment).cast("int").alias("n_borrowed"),
            bool_or(is_segment_start).alias("has_own_turns"),
        )
        .filter("has_own_turns")
    )


def _choose_spans(budget: TokenBudget) -> Column:
    """Greedily pack a segment into windows of ``history`` (repeated) and ``fresh`` (new) turns."""
    turns = col("turns")
    num_overlap_turns = col("n_borrowed")
    available_tokens = budget.tokens - coalesce(col("system.tokens"), lit(0))

    def sum_tokens(first: Column, last: Column) -> Column:
        return (
            get(turns, last).before + get(turns, last).tokens - get(turns, first).before
        )

    def start_window(start: Column) -> Column:
        history_starts = sequence(greatest(start - budget.history_turns, lit(0)), start)
        valid_starts = F.filter(
            history_starts,
            lambda i: (sum_tokens(i, start - 1) <= budget.history_tokens)
            & (sum_tokens(i, start) <= available_tokens),
        )
        return struct(
            coalesce(get(valid_starts, 0), start).alias("first"), start.alias("start")
        )

    def add_turn(windows: Column, position: Column) -> Column:
        current = element_at(windows, -1)
        exceeds_budget = (position > current.start) & (
            sum_tokens(current.first, position) > available_tokens
        )
        return when(
            exceeds_budget, array_append(windows, start_window(position))
        ).otherwise(windows)

    def slice_windows(windows: Column) -> Column:
        def slice_window(window: Column, index: Column) -> Column:
            end = coalesce(get(windows, index + 1).start, size(turns))
            return struct(
                F.slice(turns, window.first + 1, window.start - window.first).alias(
                    "history"
                ),
                F.slice(turns, window.start + 1, end - window.start).alias("fresh"),
            )

        return transform(windows, slice_window)

    positions = sequence(num_overlap_turns, size(turns))
    return bind_once(
        aggregate(positions, array(start_window(num_overlap_turns)), add_turn),
        slice_windows,
    )


def _loss_spans(closing_length: int) -> Column:
    def make_state(turns_seen: Column, offset: Column, spans: Column) -> Column:
        return struct(
            turns_seen.alias("seen"), offset.alias("offset"), spans.alias("spans")
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(turn.header)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        is_new_target = turn.is_target & (acc.seen >= col("n_repeated"))
        spans = when(is_new_target, array_append(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.seen + 1, start + length + closing_length, spans)

    empty_spans = array().cast("array<struct<start int, length int>>")
    return aggregate(
        "turns",
        make_state(lit(0), lit(0), empty_spans),
        add_turn,
        lambda acc: acc.spans,
    )
