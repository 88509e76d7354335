"""Tests for chat layout normalization and the chat template round trip. All conversations are synthetic."""

import json
import random
from hashlib import sha256

from tests.llm.corpora import add_colliding_columns
from toteflow.llm.chat_layouts import (
    normalize_turns,
    aggregate_messages,
    build_layout_catalog,
)
from toteflow.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_chats,
    parse_formatted_chats,
)
from toteflow.llm.queries import build_chat_report

SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]
TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


def records(spark, values):
    rows = [
        (json.dumps(value) if isinstance(value, dict) else value,) for value in values
    ]
    return spark.createDataFrame(rows, "record string").coalesce(1)


def test_normalizes_every_layout_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "a"}, {"type": "image"}]
    cases = [
        (
            {
                "messages": [
                    {"role": "user", "content": "q"},
                    {"role": "assistant", "content": parts},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {
                "contents": [
                    {"role": "user", "parts": [{"text": "q"}]},
                    {"role": "model", "parts": parts},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "q", "input": "", "output": "a", "meta": {"by": 1}},
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "do", "context": "it", "response": 5},
            [("user", "do\n\nit"), ("assistant", "5")],
        ),
        (
            {"system": "s", "prompt": "q", "completion": "a"},
            [("system", "s"), *SAMPLE_TURNS],
        ),
        ({"system": None, "question": "q", "answer": "a"}, SAMPLE_TURNS),
        (
            {"prompt": "é" * 500_000, "response": None},
            [("user", "é" * 500_000), ("assistant", "")],
        ),
        ({"messages": [{"role": None, "content": None}, {}]}, [("", ""), ("", "")]),
        *[
            (malformed, None)
            for malformed in [
                {"prompt": "q"},
                {"messages": []},
                '{"prompt": ',
                "[]",
                "",
                None,
            ]
        ],
    ] * 2
    input_df = records(spark, [record for record, _ in cases]).selectExpr(
        "*", "1 AS key", "2 AS turns"
    )
    actual = normalize_turns(input_df).collect()
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == [
        turns for _, turns in cases
    ]
    assert {row.key for row in actual} == {1}


def test_21_million_character_turn_is_not_truncated(spark):
    text = "word <|é" * 2_625_000
    record_sql = "to_json(named_struct('prompt', 'q', 'completion', repeat('word <|é', int(id)))) AS record"
    (row,) = build_chat_report(
        spark.range(2_625_000, 2_625_001, 1, 1).selectExpr("7L AS conv_id", record_sql)
    ).collect()
    turns_hash, loss_hash = [
        sha256(part.encode()).hexdigest()
        for part in (f"user\nq\nassistant\n{text}\n", text)
    ]
    assert row[:5] == (7, 2, turns_hash, 21_000_000, loss_hash)


def test_handles_path_like_keys_and_unpaired_surrogates(spark):
    inputs = [
        {"messages[].role": 1, "messages[].content": 2},
        '{"prompt": "\\ud83d", "completion": true, "\\ud83d": 1}',
    ]
    path_key_row, surrogate_row = normalize_turns(records(spark, inputs)).collect()
    assert path_key_row.turns is None and list(map(tuple, surrogate_row.turns)) == [
        ("user", "?"),
        ("assistant", "true"),
    ]


def test_fingerprints_depend_on_nested_paths_only(spark):
    same_layout = [
        {"prompt": "q", "completion": "a"},
        {"completion": None, "prompt": 1},
    ]
    catalog = build_layout_catalog(
        records(
            spark, [*same_layout, {"chat": [{"who": "x"}, {"said": {"text": "y"}}]}]
        )
    )
    assert {
        (row.layout, tuple(row.paths), row.records) for row in catalog.collect()
    } == {
        ("prompt_completion", ("completion", "prompt"), 2),
        (None, ("chat", "chat[].said", "chat[].said.text", "chat[].who"), 1),
    }


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "%0A",
        "assistant",
        "😀",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(n % 5)
        ]
        for n in range(500)
    ]
    formatted_df = format_chats(
        add_colliding_columns(
            spark.createDataFrame([(chat,) for chat in chats], TURNS_SCHEMA),
            "formatted",
        )
    )
    for chat, row in zip(
        chats, parse_formatted_chats(formatted_df.drop("turns")).collect(), strict=True
    ):
        assert list(map(tuple, row.turns)) == chat
        assert (
            row.formatted.count(TURN_START)
            == row.formatted.count(TURN_END)
            == len(chat)
        )
        assert row.loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )


def test_format_chats_renders_template_and_loss_mask(spark):
    chats_df = spark.createDataFrame(
        [([("user", "😀\\n"), ("assistant", "<|x"), (None, None)],), (None,)],
        TURNS_SCHEMA,
    )
    row, null_row = format_chats(chats_df).collect()
    expected_turns = ["user\n😀\\n", "assistant\n<\\|x", "\n"]
    assert row.formatted == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\|x"]
    assert tuple(null_row) == (None, None, None)


def test_aggregates_messages_in_turn_order_with_ties_and_nulls(spark):
    rows = [
        (1, 10, "user", "c"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, None, None, None),
    ]
    df = spark.createDataFrame(
        [*rows, (None, 0, "user", "x")],
        "conv_id long, turn long, role string, text string",
    )
    actual = {
        row.conv_id: [message.content for message in row.messages]
        for row in aggregate_messages(df).collect()
    }
    assert actual == {1: ["", "a", "a", "b", "c"], None: ["x"]}


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_formatted_chats(
            format_chats(normalize_turns(records(spark, [])))
        ).collect()
        == []
    )
