"""Format conversations as training windows within a token budget, using only built-in DataFrame functions.

A turn is rendered as ``<turn><role>ROLE</role>TEXT</turn>`` followed by a newline. If one of those four tags occurs
in a role or text, it is escaped with a backslash after its ``<``; an already escaped tag gets one more backslash.
This prevents text from injecting a turn and keeps the escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.columns import index_range, let, null_to_empty, prefix_sums
from leadloom.operators.ordered import OrderedGroups, group_sum, position, running_sum

TURN_OPEN = "<turn><role>"
ROLE_CLOSE = "</role>"
TURN_CLOSE = "</turn>\n"
# Per-turn token overhead: the four tags, the role and the newline.
TEMPLATE_TOKENS = 6
# Long conversations are split into sections of this many token budgets, so no task has to hold one in full.
SECTION_BUDGETS = 32

_TOKEN = r" ?\p{L}{1,4}| ?\p{N}{1,3}| ?\S|\s"


def escape(text: Column) -> Column:
    """Escape any template tags in ``text``."""
    return F.regexp_replace(text, r"<(\\*/?(?:turn|role)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*/?(?:turn|role)>)", r"<$1")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count without a vocabulary: one per four letters, three digits or other character."""
    return F.regexp_count(text, F.lit(_TOKEN))


def format_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns and render them.

    New turns are packed greedily up to ``max_tokens``. Each window after the first starts with the conversation's
    opening system turn and repeats the most recent turns that fit in ``history_tokens``. Only new assistant turns are
    targets, so each is trained on exactly once. ``tokens`` supplies per-turn token counts from a tokenizer; missing
    counts are estimated.

    Returns ``conv_id``, ``first_turn`` (1-based position of the first new turn), ``text``, ``loss_spans``
    (``start`` and ``end`` of each target in code points), ``n_repeated`` (number of leading turns repeated from an
    earlier window) and ``n_tokens``.

    Turns are never truncated or dropped: an oversized turn gets its own window, which exceeds the budget. The system
    turn takes priority over history, and is omitted only if it uses more than half the budget and the new turn does
    not fit with it. A null role or text is treated as empty. Turns are ordered by number (nulls last), then role and
    text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError("The repeated history must be shorter than the window")
    sections = _split_into_sections(
        _with_token_offsets(turns, tokens), max_tokens, history_tokens
    )
    window_spans = sections.select(
        "*", F.inline(_compute_window_spans(max_tokens, history_tokens))
    )

    is_first_window = (F.col("section") == 0) & (F.col("new") == 0)
    drop_system = (F.col("stop") > F.col("new")) & _should_drop_system_turn(
        F.get("turns", F.col("new")), max_tokens
    )
    system = F.when(drop_system, F.array()).otherwise(F.col("system"))
    n_repeated = F.size(system) + F.col("new") - F.col("history")
    windows = window_spans.select(
        "conv_id",
        F.concat(
            system,
            F.slice("turns", F.col("history") + 1, F.col("stop") - F.col("history")),
        ).alias("shown"),
        F.when(is_first_window, 0).otherwise(n_repeated).alias("n_repeated"),
    )
    window_turns = F.col("shown")
    return windows.select(
        "conv_id",
        window_turns[F.col("n_repeated")]["position"].alias("first_turn"),
        F.array_join("shown.rendered", "").alias("text"),
        _loss_spans(window_turns, F.col("n_repeated")).alias("loss_spans"),
        "n_repeated",
        F.aggregate(
            window_turns,
            F.lit(0).cast("long"),
            lambda acc, x: acc + x["end"] - x["start"],
        ).alias("n_tokens"),
    )


def _with_token_offsets(turns: DataFrame, tokens: Column | None) -> DataFrame:
    """Add each turn's ``position``, ``start`` and ``end`` token offsets, and its conversation's ``total`` tokens."""
    text = null_to_empty("text")
    token_count = (
        estimated_tokens(text)
        if tokens is None
        else F.coalesce(tokens, estimated_tokens(text))
    )
    rows = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        F.left(text, F.lit(16)).alias("sort_key"),
        text.alias("text"),
        (token_count.cast("long") + TEMPLATE_TOKENS).alias("tokens"),
    )
    conversations = OrderedGroups(
        rows,
        ["conv_id"],
        ["unnumbered", "turn", "role", "sort_key"],
        ["text", "tokens"],
    )
    size = F.col("tokens")
    annotated = conversations.annotate(
        rows, position=position(), end=running_sum(size), total=group_sum(size)
    )
    return annotated.withColumn("start", F.col("end") - size)


def _split_into_sections(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Collect each section's ``system`` turn, if any, and the ``turns`` that start in it or may serve as history."""
    section_tokens = SECTION_BUDGETS * max_tokens

    def get_section(offset: Column) -> Column:
        return F.floor(offset / section_tokens)

    fits_budget = F.col("tokens") + TEMPLATE_TOKENS <= max_tokens
    is_system = (F.col("position") == 1) & (F.col("role") == "system") & fits_budget
    last_needed_offset = F.when(is_system, F.col("total") - 1).otherwise(
        F.col("start") + history_tokens
    )
    content = escape(F.col("text"))
    rendered = F.concat(
        F.lit(TURN_OPEN),
        escape(F.col("role")),
        F.lit(ROLE_CLOSE),
        content,
        F.lit(TURN_CLOSE),
    )
    target_chars = F.when(F.col("role") == "assistant", F.length(content))
    replicated_turns = turns.select(
        "conv_id",
        F.explode(
            F.sequence(get_section(F.col("start")), get_section(last_needed_offset))
        ).alias("section"),
        is_system.alias("is_system"),
        F.struct(
            "position",
            "start",
            "end",
            rendered.alias("rendered"),
            target_chars.alias("target"),
        ).alias("turn"),
    )
    return replicated_turns.groupBy("conv_id", "section").agg(
        F.collect_list(F.when(F.col("is_system"), F.col("turn"))).alias("system"),
        F.sort_array(F.collect_list(F.when(~F.col("is_system"), F.col("turn")))).alias(
            "turns"
        ),
    )


def _system_tokens() -> Column:
    return F.coalesce(F.get("system", 0)["end"], F.lit(0))


def _should_drop_system_turn(turn: Column, max_tokens: int) -> Column:
    """Return whether the system turn exceeds half the budget and does not fit in a window with ``turn``."""
    return (_system_tokens() > max_tokens // 2) & (
        _system_tokens() + turn["end"] - turn["start"] > max_tokens
    )


def _compute_window_spans(max_tokens: int, history_tokens: int) -> Column:
    """Compute a section's windows as turn indexes: the ``history`` and ``new`` starts, and an exclusive ``stop``."""
    turns = F.col("turns")
    budget = max_tokens - _system_tokens()
    section_start = F.col("section") * (SECTION_BUDGETS * max_tokens)

    def make_window(history_start: Column, new_start: Column) -> Column:
        return F.struct(history_start.alias("history"), new_start.alias("new"))

    def add_turn(windows: Column, index: Column) -> Column:
        turn = turns[index]
        current = F.try_element_at(windows, F.lit(-1))
        fits_budget = turn["end"] - F.get(turns, current["history"])["start"] <= budget
        new_window_budget = F.when(
            _should_drop_system_turn(turn, max_tokens), max_tokens
        ).otherwise(budget)
        min_offset = F.greatest(
            turn["start"] - history_tokens, turn["end"] - new_window_budget
        )
        history_start = F.least(
            index, F.size(F.filter(turns, lambda x: x["start"] < min_offset))
        )
        with_new_window = F.array_append(windows, make_window(history_start, index))
        return F.when((turn["start"] < section_start) | fits_budget, windows).otherwise(
            with_new_window
        )

    def with_stops(windows: Column) -> Column:
        stops = F.slice(
            F.array_append(windows["new"], F.size(turns)), 2, F.size(windows)
        )
        return F.zip_with(
            windows, stops, lambda window, stop: window.withField("stop", stop)
        )

    only_system = (F.col("section") == 0) & (
        (F.size(turns) == 0) | _should_drop_system_turn(F.get(turns, 0), max_tokens)
    )
    initial = F.when(only_system, F.array(make_window(F.lit(0), F.lit(0)))).otherwise(
        F.array()
    )
    return F.aggregate(
        index_range(F.size(turns)),
        initial.cast("array<struct<history:int,new:int>>"),
        add_turn,
        with_stops,
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def build_spans(turn_ends: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = turn_ends[index] - len(TURN_CLOSE)
            is_target = (index >= n_repeated) & turn["target"].isNotNull()
            return F.when(
                is_target,
                F.struct((end - turn["target"]).alias("start"), end.alias("end")),
            )

        return F.array_compact(F.transform(turns, build_span))

    return let(
        prefix_sums(F.transform(turns, lambda turn: F.length(turn["rendered"]))),
        build_spans,
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substring_index(
            F.substring_index(rendered, ROLE_CLOSE, 1), TURN_OPEN, -1
        )
        content = F.substring_index(rendered, ROLE_CLOSE, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_CLOSE), ""), parse_turn)


def target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to validate windows against their source.

    ``turns_sha256`` covers the role and text of every turn once, each followed by a newline. ``loss_sha256`` covers
    all text in the loss mask. Digests cannot be partially aggregated, so unlike formatting, this check requires each
    conversation to fit in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    parsed = windows.select(
        "conv_id",
        "first_turn",
        F.transform(
            new_turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        ).alias("turns"),
        F.array_join(target_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "targets"
        ),
        F.length("text").alias("chars"),
    )
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("first_turn", "turns", "targets"))
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(F.flatten(sorted_windows["turns"]), ""), 256).alias(
            "turns_sha256"
        ),
        F.sum(F.length("targets")).alias("loss_chars"),
        F.sha2(F.array_join(sorted_windows["targets"], ""), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
