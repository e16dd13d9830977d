"""Format conversations as training examples within a token budget, using only DataFrame functions.

Conversations are split into windows of whole turns using prefix sums of token counts. Each window after
the first repeats the system turn and as much recent history as fits. Repeated turns are context only:
every assistant message is covered by the loss mask exactly once.

Very long conversations are first split into sections with a bounded number of turns. Each section includes
copies of the context turns it may need, so no task has to hold more than one section of a conversation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.corpus import text_or_empty
from tidymill.operators.joins import lookup_join
from tidymill.operators.ordering import running_totals
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import prevent_filter_pushdown

SECTION_TURNS = 256

_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    These markers and the ``reserved`` strings are control strings. To prevent turn injection, they are escaped
    in roles and text by inserting a backslash after their first character, and literal backslashes are doubled.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no start of another inside it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{'|'.join(map(re.escape, self.controls))})(.)", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted window into the original ``role`` and ``text`` of each turn."""

        def parse_turn(rendered: Column) -> Column:
            role, text = (
                self.unescape(F.split_part(rendered, F.lit(self.separator), F.lit(n)))
                for n in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        turn_pattern = F.lit(
            f"(?s){re.escape(self.opening)}(.*?){re.escape(self.closing)}"
        )
        return F.transform(F.regexp_extract_all(formatted, turn_pattern, 1), parse_turn)

    def read_targets(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the messages covered by a window's loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four letters or digits of a word, plus one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_chats(
    turns_df: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build one row per window from ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each row contains ``conv_id``, the zero-based ``position`` of the first new turn, the number of context
    turns before it (``n_repeated``), ``n_tokens``, the formatted ``text``, and ``loss_spans``: the zero-based
    ``start`` and ``end`` code point offsets of new assistant messages. ``is_whole`` flags windows that contain
    an entire conversation. Later windows reserve ``history_tokens`` for up to ``history_turns`` earlier turns.

    Turns are never truncated: an oversized turn gets its own window, the only case that exceeds the budget.
    Null roles and text are treated as empty, and rows with a null ``conv_id`` form one conversation. Rows with
    a null ``turn`` sort last, with ties broken by role and text. Duplicate rows count as separate turns. Empty
    input returns no rows.
    """
    if history_turns < 0 or not 0 <= history_tokens < budget:
        raise ValueError(
            "history must not be negative, and must leave room in the budget"
        )
    role = F.coalesce("role", F.lit("")).alias("role")
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        role,
        text_or_empty(),
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        )

    sections_df = prevent_filter_pushdown(
        _split_into_sections(normalized_df, history_turns).withColumn(
            "turns", F.transform("turns", escape_turn)
        )
    )
    token_counts = F.transform(
        "turns", lambda turn: count_tokens(turn["text"]) + _MARKERS_PER_TURN
    )
    n_system = (F.col("turns")[0]["role"].eqNullSafe("system")).cast("int")
    with_counts_df = prevent_filter_pushdown(
        sections_df.withColumns(
            {"before": _prefix_sums(token_counts), "n_system": n_system}
        )
    )
    return _render_windows(
        _build_windows(with_counts_df, budget, history_turns, history_tokens), template
    )


def _split_into_sections(turns_df: DataFrame, history_turns: int) -> DataFrame:
    """Return ``conv_id`` and the sorted ``turns`` of each section, where the first ``n_copied`` are context.

    ``offset`` is the position of the first non-context turn. Context consists of the conversation's
    first turn and the turns immediately preceding the section.
    """
    sort_cols = ["is_unnumbered", "turn", "role", "text"]
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    long_convs_df = materialize(
        keyed_df.groupBy("conversation").count().filter(F.col("count") > SECTION_TURNS)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")

    def build_single_sections(short_convs_df: DataFrame) -> DataFrame:
        constant_cols = {
            "offset": F.lit(0).cast("long"),
            "n_copied": F.lit(0),
            "is_whole": F.lit(True),
        }
        return (
            short_convs_df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns(constant_cols)
        )

    if long_convs_df.isEmpty():
        return build_single_sections(turns_df)
    numbered_df = running_totals(
        lookup_join(keyed_df, long_convs_df, ["conversation"]),
        ["conv_id"],
        sort_cols,
        {"number": F.lit(1)},
    )
    position = F.col("number") - 1
    last_position = F.col("count") - 1
    needed_until = F.when(position == 0, last_position).otherwise(
        F.least(position + history_turns, last_position)
    )
    offsets = F.sequence(
        position - position % SECTION_TURNS,
        needed_until,
        F.lit(SECTION_TURNS).cast("long"),
    )
    sections_df = (
        numbered_df.withColumn("offset", F.explode(offsets))
        .groupBy("conv_id", "offset")
        .agg(
            F.count_if(position < F.col("offset")).cast("int").alias("n_copied"),
            sorted_turns,
        )
        .withColumn("is_whole", F.lit(False))
    )
    return sections_df.unionByName(
        build_single_sections(
            lookup_join(keyed_df, long_convs_df, ["conversation"], "left_anti")
        )
    )


def _build_windows(
    sections_df: DataFrame, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Pack each section's ``turns`` into windows, using the token count prefix sums in ``before``."""
    token_offsets = F.col("before")
    n_system = F.col("n_system")
    n_copied = F.col("n_copied")
    system_tokens = F.get(token_offsets, n_system)

    def count_tokens_between(start: Column, stop: Column) -> Column:
        return F.get(token_offsets, stop) - F.get(token_offsets, start)

    def update_starts(starts: Column, turn_index: Column) -> Column:
        start = F.element_at(starts, -1)
        capacity = F.when(start == 0, budget).otherwise(
            budget - system_tokens - history_tokens
        )
        is_new_window = (turn_index > F.greatest(start, n_system)) & (
            count_tokens_between(start, turn_index + 1) > capacity
        )
        return F.when(is_new_window, F.array_append(starts, turn_index)).otherwise(
            starts
        )

    starts = F.aggregate(
        F.sequence(n_copied, F.size("turns") - 1), F.array(n_copied), update_starts
    )
    with_starts_df = prevent_filter_pushdown(sections_df.withColumn("starts", starts))

    def build_window(start: Column, index: Column) -> Column:
        stop = F.coalesce(F.get("starts", index + 1), F.size("turns"))
        candidate_starts = F.sequence(
            F.least(F.greatest(start - history_turns, n_system), start), start
        )
        valid_starts = F.filter(
            candidate_starts,
            lambda i: system_tokens + count_tokens_between(i, stop) <= budget,
        )
        history_start = F.coalesce(F.array_min(valid_starts), start)
        n_retained = F.least(n_system, start)
        return F.struct(
            (F.col("offset") + start - n_copied).alias("position"),
            (n_retained + start - history_start).alias("n_repeated"),
            (
                F.get(token_offsets, n_retained)
                + count_tokens_between(history_start, stop)
            ).alias("n_tokens"),
            F.concat(
                F.slice("turns", 1, n_retained),
                F.slice("turns", history_start + 1, stop - history_start),
            ).alias("turns"),
        )

    is_whole = (F.col("is_whole") & (F.size("starts") == 1)).alias("is_whole")
    return with_starts_df.select(
        "conv_id", is_whole, F.inline(F.transform("starts", build_window))
    )


def _render_windows(windows_df: DataFrame, template: ChatTemplate) -> DataFrame:
    opening, separator, closing = map(
        F.lit, (template.opening, template.separator, template.closing)
    )
    rendered_turns = F.transform(
        "turns",
        lambda turn: F.concat(opening, turn["role"], separator, turn["text"], closing),
    )
    end_offsets = _prefix_sums(F.transform("written", lambda text: F.length(text)))
    rendered_df = prevent_filter_pushdown(
        windows_df.withColumn("written", rendered_turns).withColumn("ends", end_offsets)
    )

    def build_loss_span(turn: Column, index: Column) -> Column:
        end = (F.get("ends", index + 1) - len(template.closing)).cast("int")
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(
            (turn["role"] == "assistant") & (index >= F.col("n_repeated")), span
        )

    text = F.array_join("written", "").alias("text")
    loss_spans = F.array_compact(F.transform("turns", build_loss_span)).alias(
        "loss_spans"
    )
    return rendered_df.select(
        "conv_id", "position", "n_repeated", "n_tokens", text, loss_spans, "is_whole"
    )


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an array, starting with 0."""
    initial = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        values,
        initial,
        lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
    )
