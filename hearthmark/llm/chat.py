"""Chat formatting with round-trip validation, using only Spark SQL expressions.

The grammar is ``text = (opener body closer)*``, where no body contains a control string:

    <<SYS>>system text<</SYS>>[INST]user text[/INST]<s>assistant text</s>[TURN]other role:its text[/TURN]

Each turn is rendered verbatim, parsed back and compared with the original. On a mismatch, the escape
level is increased until the round trip is lossless. Most texts therefore need no escaping.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    forall,
    get,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from hearthmark.llm.frames import let
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number

TRAINED_ROLE = "assistant"
# Opening and closing markers per standard role. Other roles use the fallback markers and a role prefix.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
FALLBACK_MARKERS = ("[TURN]", "[/TURN]")
CONTROL_STRINGS = tuple(
    marker for pair in (*ROLE_MARKERS.values(), FALLBACK_MARKERS) for marker in pair
)
# Character entities in escaping order; unescaping applies them in reverse.
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", ":": "&colon;"}
VERBATIM, CONTROLS_ESCAPED, ALL_ESCAPED = range(3)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def _escape(text: Column, level: Column) -> Column:
    """Escape according to ``level``: nothing, each control string's first character, or also ampersands."""
    escaped = when(
        level == ALL_ESCAPED, replace(text, lit("&"), lit(ENTITIES["&"]))
    ).otherwise(text)
    for char in "<[":
        escaped = regexp_replace(
            escaped, f"(?={_CONTROL_PATTERN}){re.escape(char)}", ENTITIES[char]
        )
    return when(level == VERBATIM, text).otherwise(escaped)


def unescape(text: Column) -> Column:
    """Decode character entities."""
    for char, entity in reversed(ENTITIES.items()):
        text = replace(text, lit(entity), lit(char))
    return text


def _get_role_marker(role: Column, marker_index: int) -> Column:
    standard_cases = (
        when(role == name, pair[marker_index]) for name, pair in ROLE_MARKERS.items()
    )
    return coalesce(*standard_cases, lit(FALLBACK_MARKERS[marker_index]))


def _render_turn(turn: Column, level: Column) -> Column:
    role_label = concat(
        replace(_escape(turn.role, level), lit(":"), lit(ENTITIES[":"])), lit(":")
    )
    prefix = when(~turn.role.isin(*ROLE_MARKERS), role_label)
    return concat_ws(
        "",
        _get_role_marker(turn.role, 0),
        prefix,
        _escape(turn.text, level),
        _get_role_marker(turn.role, 1),
    )


def parse(formatted: Column) -> Column:
    """Parse formatted text into (role, text) turns, or return null if it does not match the grammar."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(opener: Column, body: Column, closer: Column) -> Column:
        def has_markers(pair: tuple[str, str]) -> Column:
            return (opener == pair[0]) & (closer == pair[1])

        standard_cases = (
            when(has_markers(pair), build_turn(lit(role), body))
            for role, pair in ROLE_MARKERS.items()
        )
        fallback = let(
            split(body, ":", 2),
            lambda fields: build_turn(unescape(fields[0]), fields[1]),
        )
        return coalesce(
            *standard_cases,
            when(has_markers(FALLBACK_MARKERS) & body.contains(":"), fallback),
        )

    def parse_turns(tokens: Column) -> Column:
        markers, segments = tokens.markers, tokens.gaps
        openers = F.filter(markers, lambda _, i: i % 2 == 0)
        turns = transform(
            openers,
            lambda opener, i: parse_turn(
                opener, segments[2 * i + 1], get(markers, 2 * i + 1)
            ),
        )
        no_stray_text = (
            size(F.filter(segments, lambda segment, i: (i % 2 == 0) & (segment != "")))
            == 0
        )
        return let(
            turns,
            lambda parsed: when(
                no_stray_text & forall(parsed, lambda t: t.isNotNull()), parsed
            ),
        )

    markers = regexp_extract_all(formatted, lit(_CONTROL_PATTERN), 0)
    segments = split(formatted, _CONTROL_PATTERN)
    return let(struct(markers.alias("markers"), segments.alias("gaps")), parse_turns)


def _render_lossless(turn: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips, returning the text and level."""

    def try_level(acc: Column, level: Column) -> Column:
        def keep_if_lossless(text: Column) -> Column:
            return when(
                parse(text) == array(turn),
                struct(text.alias("text"), level.alias("level")),
            )

        return coalesce(acc, let(_render_turn(turn, level), keep_if_lossless))

    levels = sequence(lit(VERBATIM), lit(ALL_ESCAPED))
    return aggregate(
        levels, lit(None).cast("struct<text string, level int>"), try_level
    )


def _compute_loss_spans(turns: Column) -> Column:
    """Compute the character span of each assistant text within the concatenated rendered turns."""
    opener_len, closer_len = map(len, ROLE_MARKERS[TRAINED_ROLE])

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + length(turn.rendering.text)
        span = struct(
            (acc.end + opener_len).alias("start"), (end - closer_len).alias("end")
        )
        spans = when(
            turn.role == TRAINED_ROLE, concat(acc.spans, array(span))
        ).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    initial_state = expr(
        "CAST((0, array()) AS struct<end int, spans array<struct<start int, end int>>>)"
    )
    return aggregate(turns, initial_state, accumulate_spans).spans


def _split_into_parts(turns: DataFrame, max_turns: int) -> list[DataFrame]:
    """Assign each turn a ``part``, computing row numbers only for conversations over ``max_turns``."""
    oversized_ids = LookupTable.of(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > max_turns)
        .select("conv_id")
    )
    if not oversized_ids.row_count:
        return [turns.repartition("conv_id").withColumn("part", lit(0).cast("bigint"))]
    numbered_df = with_row_number(
        oversized_ids.join(turns, ["conv_id"], "semi"),
        ["conv_id"],
        _TURN_ORDER,
        "part",
        start=0,
    )
    return [
        oversized_ids.join(turns, ["conv_id"], "anti").withColumn("part", lit(0)),
        numbered_df.withColumn("part", expr(f"part DIV {max_turns}")),
    ]


def format_conversations(df: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Format ``df`` (conv_id, turn, role, text) into one row per conversation and ``part``.

    Conversations with more than ``max_turns`` turns are split into parts that concatenate to the full
    text. The output columns are ``conv_id``, ``part``, ``formatted``, ``escaped_turns`` and
    ``loss_spans``, the ``[start, end)`` character offsets of each assistant text. Each assembled part
    is parsed again, and the job fails if it does not round-trip to the original turns.

    A null role or text becomes an empty string. Turns are ordered by ``turn`` (nulls last), then by role
    and text; duplicates are kept. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turns = df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    parts = (
        reduce(DataFrame.unionByName, _split_into_parts(turns, max_turns))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    )
    source_turns = transform(
        "turns", lambda turn: turn.dropFields("unnumbered", "turn")
    )

    def assemble_part(rendered: Column) -> Column:
        def validate_round_trip(text: Column) -> Column:
            error_message = concat(
                lit("The round trip changed conversation "),
                col("conv_id").cast("string"),
            )
            return when(parse(text) == source_turns, text).otherwise(
                raise_error(error_message)
            )

        return struct(
            let(array_join(rendered.rendering.text, ""), validate_round_trip).alias(
                "formatted"
            ),
            size(
                F.filter(rendered, lambda turn: turn.rendering.level > VERBATIM)
            ).alias("escaped_turns"),
            _compute_loss_spans(rendered).alias("loss_spans"),
        )

    rendered = transform(
        source_turns, lambda turn: turn.withField("rendering", _render_lossless(turn))
    )
    return parts.select(
        "conv_id", "part", inline(transform(array(rendered), assemble_part))
    )


def summarize_formatted_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from the formatted output alone.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text within the loss spans. Hashing needs the complete input,
    so this audit, unlike formatting, collects all parts of a conversation into one row.
    """
    lines = transform(
        parse(col("formatted")),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(
            substring("formatted", span.start + 1, span.end - span.start)
        ),
    )
    parsed_part = struct(
        "part", lines.alias("lines"), array_join(loss_texts, "").alias("trained")
    )
    conversations = parts.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("read"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(read.lines))) AS n_turns",
        "sha2(array_join(flatten(read.lines), ''), 256) AS turns_sha256",
        "bigint(length(array_join(read.trained, ''))) AS loss_chars",
        "sha2(array_join(read.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
        "escaped_turns",
    )
