"""Format conversations as training windows that fit a token budget.

A window contains whole turns: the conversation's initial system turn, a few turns of history, and
as many new turns as fit. The loss mask covers only assistant text in the new turns, so each
assistant turn is trained on exactly once.

Conversations may be of any length. Turns in long conversations are numbered with a distributed sort
and split into segments. Each segment includes its own history and is formatted independently.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.chat_template import MARKUP_TOKENS, TURN_START, marked, turn_body
from shelfcast.llm.tokens import Tokenizer
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.numbering import number_rows

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "is_last": pa.bool_(),
    }
)


class TurnSpan(NamedTuple):
    """A window's turn indices: ``history:first`` is repeated context and ``first:end`` is new."""

    history: int
    first: int
    end: int


@dataclass(frozen=True)
class WindowBudget:
    """Token and history limits for a window. A window never spans two segments."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("the history must be shorter than a segment")

    def spans(
        self, sizes: Sequence[int], first: int, reserved: int
    ) -> Iterator[TurnSpan]:
        """Yield spans from turn ``first`` onward, leaving ``reserved`` tokens for a system turn.

        History is trimmed to fit the first new turn, which is included even if over budget.
        """
        offsets = list(accumulate(sizes, initial=0))
        capacity = self.tokens - reserved
        while first < len(sizes):
            min_offset = max(
                offsets[first] - self.history_tokens, offsets[first + 1] - capacity
            )
            history = bisect_left(
                offsets, min_offset, max(first - self.history_turns, 0), first
            )
            end = max(bisect_right(offsets, offsets[history] + capacity) - 1, first + 1)
            yield TurnSpan(history, first, end)
            first = end


def format_conversations(
    turns_df: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build training windows from ``(conv_id, turn, role, text)`` rows.

    Returns ``conv_id``, ``first_turn`` (the number of turns in earlier windows), the formatted
    ``text``, its ``loss_spans`` in code points, ``n_repeated`` (the number of leading turns
    repeated from earlier windows), ``n_tokens`` and ``is_last`` (true for a conversation's final
    window).

    Turns are ordered by ``turn`` with nulls last, breaking ties by role and text. Duplicate rows
    are kept as separate turns, a null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Text is never truncated: an oversized turn produces a window
    that exceeds the budget.
    """

    def format_bodies(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(turn_body, roles.to_pylist(), texts.to_pylist()), pa.string()
        )

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                window
                for segment in batch.to_pylist()
                for window in _build_windows(budget, **segment)
            ]
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)

    body = arrow_udf(format_bodies, "string")("role", "text")
    formatted_df = _assign_segments(turns_df, budget).withColumn("body", body)
    n_tokens = tokenizer.count("body") + MARKUP_TOKENS
    turn_struct = struct(*_TURN_SORT_COLUMNS, "number", n_tokens.alias("size"))
    segments_df = formatted_df.groupBy("conv_id", "start", "total").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    return segments_df.mapInArrow(
        build_window_batches, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _assign_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Explode each turn into one row per segment that uses it, keyed by the segment's ``start``.

    Turns in multi-segment conversations also get their ``number`` and the ``total`` turn count.
    """
    turns_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    counts_df = turns_df.groupBy("conv_id").agg(count("*").alias("total"))
    long_convs = _conversation_lookup(
        counts_df.where(col("total") > budget.segment_turns)
    )
    numbered_df = number_rows(
        long_convs.attach(turns_df, "inner"), ["conv_id", *_TURN_SORT_COLUMNS]
    ).rows
    conv_offsets = _conversation_lookup(
        numbered_df.groupBy("conv_id").agg(F.min("position").alias("first"))
    )

    turn_idx = col("position") - col("first")
    last_idx = col("total") - 1
    is_system_prompt = (turn_idx == 0) & (col("role") == "system")
    needed_until = when(is_system_prompt, last_idx).otherwise(
        least(turn_idx + budget.history_turns, last_idx)
    )
    step = lit(budget.segment_turns)
    starts = explode(sequence(turn_idx - turn_idx % step, needed_until, step)).alias(
        "start"
    )
    multi_segment_df = conv_offsets.attach(numbered_df).select(
        "conv_id", *_TURN_SORT_COLUMNS, starts, "total", turn_idx.alias("number")
    )
    single_segment_df = long_convs.attach(turns_df, "anti").withColumn("start", lit(0))
    return single_segment_df.unionByName(multi_segment_df, allowMissingColumns=True)


def _conversation_lookup(df: DataFrame) -> Lookup:
    return Lookup.computed(df, ["conv_id"], match_nulls=True)


def _build_windows(
    budget: WindowBudget,
    conv_id: int | None,
    start: int,
    total: int | None,
    turns: list[dict],
) -> Iterator[dict]:
    if total is None:
        total, turns = len(turns), [
            turn | {"number": n} for n, turn in enumerate(turns)
        ]
    system_turns = (
        turns[:1] if (turns[0]["number"], turns[0]["role"]) == (0, "system") else []
    )
    chat_turns = turns[len(system_turns) :]
    first_new = sum(turn["number"] < start for turn in chat_turns)
    sizes = [turn["size"] for turn in chat_turns]
    reserved = sum(turn["size"] for turn in system_turns)
    for span in list(budget.spans(sizes, first_new, reserved)) or [TurnSpan(0, 0, 0)]:
        window_turns = system_turns + chat_turns[span.history : span.end]
        end = window_turns[-1]["number"] + 1
        yield _render_window(window_turns, start) | {
            "conv_id": conv_id,
            "is_last": end == total,
        }
        start = end


def _render_window(turns: list[dict], first_turn: int) -> dict:
    bodies = [turn_body(turn["role"], turn["text"]) for turn in turns]
    rendered_turns = list(map(marked, bodies))
    body_starts = accumulate(map(len, rendered_turns), initial=len(TURN_START))
    return {
        "first_turn": first_turn,
        "text": "".join(rendered_turns),
        "loss_spans": [
            (start + body.index("\n") + 1, start + len(body))
            for turn, body, start in zip(turns, bodies, body_starts)
            if turn["role"] == "assistant" and turn["number"] >= first_turn
        ],
        "n_repeated": sum(turn["number"] < first_turn for turn in turns),
        "n_tokens": sum(turn["size"] for turn in turns),
    }
