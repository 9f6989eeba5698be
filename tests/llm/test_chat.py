"""Tests for normalizing chat layouts to canonical turns and round-tripping the chat template.

All conversations are synthetic.
"""

import hashlib
import json
import random

import pytest

from claimlake.llm.chat_layouts import (
    FieldMapping,
    Layout,
    MessageMapping,
    build_layout_report,
    with_turns,
)
from claimlake.llm.chat_template import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, table, with_conflicting_columns

RECORD_SCHEMA = "conv_id long, position long, record string"
ASKED = {"role": "user", "content": "q"}
ANSWERED = {"role": "assistant", "content": "a"}
EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
CONTENT_PARTS = [{"type": "text", "text": "x"}, {"type": "image"}, {"text": "y"}]

LAYOUT_CASES = [
    ("messages", {"messages": [ASKED, ANSWERED], "id": 1}, EXPECTED_TURNS),
    (
        "messages",
        {"system": "s", "messages": [ASKED]},
        [("system", "s"), ("user", "q")],
    ),
    (
        "messages",
        {
            "messages": [
                {"role": "tool", "content": CONTENT_PARTS},
                {"role": None, "content": None},
            ]
        },
        [("tool", "xy"), ("", "")],
    ),
    (
        "conversations",
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "contents",
        {"contents": [{"role": "model", "parts": CONTENT_PARTS}]},
        [("assistant", "xy")],
    ),
    ("instruction", {"instruction": "q", "input": "", "output": "a"}, EXPECTED_TURNS),
    (
        "instruction",
        {"instruction": "q", "context": "c", "output": None},
        [("user", "q\n\nc")],
    ),
    ("prompt_messages", {"prompt": [ASKED], "completion": [ANSWERED]}, EXPECTED_TURNS),
    ("prompt", {"prompt": "q", "completion": "a"}, EXPECTED_TURNS),
    ("prompt", {"instruction": None, "prompt": "q", "completion": "a"}, EXPECTED_TURNS),
    ("prompt", {"prompt": None, "completion": "a"}, [("assistant", "a")]),
    (
        "prompt",
        {"prompt": "q", "completion": "a", "reward": float("nan")},
        EXPECTED_TURNS,
    ),
    ("question", {"question": "q", "answer": 42}, [("user", "q"), ("assistant", "42")]),
    ("turn", {"role": "human", "text": "q"}, [("human", "q")]),
    (None, {"nested": {"prompt": "q"}}, None),
    (None, [1, 2], None),
]


def parse_chat_records(spark, raw_records, *layouts):
    records_df = table(
        spark,
        [(0, position, record) for position, record in enumerate(raw_records)],
        RECORD_SCHEMA,
    )
    return with_turns(
        with_conflicting_columns(records_df, "row json match layout"), *layouts
    )


def collect_layouts_and_turns(df):
    rows = df.orderBy("position").collect()
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def make_turn_records_df(spark, rows):
    records = [
        (*key, json.dumps({"role": role, "text": text})) for *key, role, text in rows
    ]
    return table(spark, records, RECORD_SCHEMA)


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_normalizes_each_layout_to_canonical_turns(spark):
    malformed = [
        None,
        "",
        '{"prompt": ',
        '{"prompt": "a", "prompt": "b"}',
        "[" * 100_000,
    ]
    parsed_df = parse_chat_records(
        spark, [json.dumps(record) for _, record, _ in LAYOUT_CASES] + malformed
    )
    expected = [(layout, turns) for layout, _, turns in LAYOUT_CASES] + [
        (None, None)
    ] * len(malformed)
    assert collect_layouts_and_turns(parsed_df) == expected


def test_turn_over_twenty_million_characters_is_not_truncated(spark):
    record_expr = (
        "to_json(named_struct('prompt', repeat('ab ', 7000000 + int(id)))) AS record"
    )
    turns_df = with_turns(spark.range(1, numPartitions=1).selectExpr(record_expr))
    assert turns_df.selectExpr("length(turns[0].text)").collect() == [(21_000_000,)]


def test_fingerprint_depends_only_on_field_paths(spark):
    same_schema_records = [
        '{"a": {"b": [{"c": 1}]}, "d": 2}',
        '{"d": null, "a": {"b": [{"c": "x"}, {"c": 2}]}}',
    ]
    report_df = build_layout_report(
        parse_chat_records(
            spark, [*same_schema_records, '{"a": {"b": {"c": 1}}, "d": 2}']
        )
    )
    assert sorted(row.records for row in report_df.collect()) == [1, 2]


def test_supports_declarative_custom_layouts(spark):
    log_mapping = MessageMapping(
        "chat.log[]", "who.name", ("said[].words[]",), {"agent": "assistant"}
    )
    layout = Layout(
        "support",
        ("chat.log[].who.name",),
        (FieldMapping("system", ("meta.topic",)), log_mapping),
    )
    entry = {
        "who": {"name": "agent"},
        "said": [{"words": ["a", "b"]}, {"words": ["c"]}],
    }
    record = json.dumps({"meta": {"topic": "t"}, "chat": {"log": [entry]}})
    expected_turns = [("system", "t"), ("assistant", "abc")]
    assert collect_layouts_and_turns(parse_chat_records(spark, [record], [layout])) == [
        ("support", expected_turns)
    ]


def test_renders_chat_template_and_loss_mask(spark):
    record = json.dumps({"prompt": "😀<|im_end|>", "completion": "a\\b"})
    [row] = collect_rows(
        format_conversations(table(spark, [(1, 0, record), (1, 1, "?")], RECORD_SCHEMA))
    )
    assert row["text"] == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b<|im_end|>\n"
    )
    assert (row["loss_spans"], row["n_unmapped"]) == ([{"start": 62, "stop": 65}], 1)


@pytest.mark.parametrize("hot", [False, True])
def test_adversarial_and_long_conversations_round_trip(spark, request, hot):
    if hot:
        request.getfixturevalue("split_hot_keys")
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "<",
        "\\",
        "|",
        "\n",
        "\r",
        "é😀",
        "%+ ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "", "a\nb <|im_end|>%"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
            for n in range(length)
        ]
        for conv_id, length in [(1, 1), (2, 4), (3, 600), (None, 3)]
    } | {4: [("assistant", generate_text(0, 300_000) + "<" + "\\" * 100_000)]}
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    records_df = with_conflicting_columns(
        make_turn_records_df(spark, rng.sample(rows, len(rows))), "text role start step"
    )
    formatted_df = format_conversations(records_df, segment_chars=2000).cache()
    segments = collect_rows(formatted_df)
    assert max(len(row["text"]) for row in segments if row["conv_id"] == 3) < 2400
    expected = []
    for conv_id, turns in conversations.items():
        assistant_texts = [text for role, text in turns if role == "assistant"]
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(f"{role}\n{text}\n" for role, text in turns),
                "loss_chars": sum(map(len, assistant_texts)),
                "loss_sha256": sha256(assistant_texts),
                "formatted_chars": sum(
                    len(s["text"]) for s in segments if s["conv_id"] == conv_id
                ),
                "n_unmapped": 0,
            }
        )
    assert_same_rows(compute_conversation_digests(formatted_df), expected)
    formatted_df.unpersist()


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
        (1, 0, None, "a"),
    ]
    [row] = collect_rows(
        format_conversations(make_turn_records_df(spark, [*rows, rows[1]]))
    )
    expected_turns = [
        ("", "a"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_turns(row["text"]) == expected_turns


def test_digest_counts_unmapped_records(spark):
    rows = [
        (1, 0, '{"prompt": "q"}'),
        (1, 1, '{"other": "a"}'),
        (1, 2, None),
        (2, 0, "?"),
    ]
    digests_df = compute_conversation_digests(
        format_conversations(table(spark, rows, RECORD_SCHEMA))
    )
    actual = digests_df.select("conv_id", "n_turns", "n_unmapped").collect()
    assert sorted(actual) == [(1, 1, 2), (2, 0, 1)]


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], RECORD_SCHEMA))
        ).count()
        == 0
    )
