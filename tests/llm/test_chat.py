"""Round-trip tests for chat formatting, cross-checked with an independent parser. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from hearthmark.llm import chat
from tests.llm.corpora import collect_by_id, add_conflicting_columns
from tests.support import get_physical_plan

ROLE_BY_START_MARKER = {
    start_marker: role for role, (start_marker, _) in chat.ROLE_MARKERS.items()
}
CHAR_BY_ENTITY = {entity: char for char, entity in chat.ENTITIES.items()}


def conversations(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def unescape(text: str) -> str:
    return re.sub(
        "|".join(CHAR_BY_ENTITY), lambda match: CHAR_BY_ENTITY[match[0]], text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    tokens = re.split(f"({'|'.join(map(re.escape, chat.CONTROL_STRINGS))})", formatted)
    assert not any(tokens[::4])
    turns = [
        (
            (ROLE_BY_START_MARKER[marker], body)
            if marker in ROLE_BY_START_MARKER
            else body.split(":", 1)
        )
        for marker, body in zip(tokens[1::4], tokens[2::4])
    ]
    return [(unescape(role), unescape(text)) for role, text in turns]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("max_turns", [1024, 7], ids=["whole", "in parts"])
def test_adversarial_turns_round_trip(spark, max_turns):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *CHAR_BY_ENTITY,
        *"<[&:/>]\n\\$😀a ",
        "lt;",
        "s>",
        "INST]",
    ]
    roles = [*chat.ROLE_MARKERS, "assistant", "tool", "", "a:</s>&lt;"]
    turns_by_id = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([300] + [1, 2, 3, 6] * 50)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in turns_by_id.items()
        for i, turn in enumerate(turns)
    ]
    parts_df = chat.format_conversations(
        conversations(spark, rng.sample(rows, len(rows))), max_turns
    )
    parts = parts_df.orderBy("part").collect()
    summaries = collect_by_id(chat.summarize_formatted_conversations(parts_df))
    assert max(len(parse_turns(part.formatted)) for part in parts) <= max_turns
    for conv_id, turns in turns_by_id.items():
        conv_parts, answers = [part for part in parts if part.conv_id == conv_id], [
            text for role, text in turns if role == "assistant"
        ]
        full_text = "".join(part.formatted for part in conv_parts)
        loss_text = "".join(answers)
        assert parse_turns(full_text) == turns
        assert [
            unescape(part.formatted[slice(*span)])
            for part in conv_parts
            for span in part.loss_spans
        ] == answers
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert summaries[conv_id][1:6] == (
            len(turns),
            sha256(lines),
            len(loss_text),
            sha256(loss_text),
            len(full_text),
        )


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b & c[0]", "R&D </s>", "&lt; is <"]
    [row] = chat.format_conversations(
        conversations(spark, [(1, i, "user", text) for i, text in enumerate(texts)])
    ).collect()
    assert (
        row.formatted
        == "[INST]a < b & c[0][/INST][INST]R&D &lt;/s>[/INST][INST]&amp;lt; is <[/INST]"
    )
    assert row.escaped_turns == 2 and row.loss_spans == []


def test_handles_null_duplicate_long_and_empty_inputs(spark):
    long_text = "é</s> " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    results = collect_by_id(
        chat.format_conversations(
            conversations(
                spark, [*rows, (None, 0, "user", "x"), (2, 0, "assistant", long_text)]
            )
        )
    )
    assert parse_turns(results[1].formatted) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (
        parse_turns(results[2].formatted) == [("assistant", long_text)]
        and len(results) == 2
    )
    assert chat.summarize_formatted_conversations(
        chat.format_conversations(conversations(spark, []))
    ).isEmpty()


def test_parse_returns_null_for_malformed_input(spark):
    malformed_texts = [
        "[INST]a",
        "x<s>a</s>",
        "<s>a</s>x",
        "[INST]a</s>",
        "[TURN]no role[/TURN]",
        "<s><s></s></s>",
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in malformed_texts], "text string"
    )
    assert texts_df.where(chat.parse(col("text")).isNotNull()).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, supplied):
    plan = get_physical_plan(
        chat.summarize_formatted_conversations(
            chat.format_conversations(
                spark.read.parquet(f"{supplied}/conversations.parquet")
            )
        ),
        "simple",
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
