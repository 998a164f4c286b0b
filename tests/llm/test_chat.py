"""Tests for chat formatting. All conversations are synthetic."""

import json
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stampbook.llm.chat import (
    compute_chat_digests,
    format_chats,
    parse_turns,
    to_turn_records,
)
from stampbook.llm.chat_layouts import (
    LAYOUTS,
    FixedRoleTurn,
    normalize_turns,
    index_layouts_by_fingerprint,
)
from stampbook.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, add_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def create_records_df(*records):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return create_df("conv_id long, position long, record string", rows)


def to_role_text_pairs(turns: list[dict]) -> list[tuple]:
    return [(turn["role"], turn["text"]) for turn in turns]


def reference_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def compute_digests(turns, **options):
    return compute_chat_digests(format_chats(to_turn_records(turns), **options)).drop(
        "formatted_chars"
    )


def test_detects_each_layout_ignoring_extra_fields():
    messages = [{"content": text, "role": role, "id": 1} for role, text in QA_TURNS]
    speaker_turns = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    posts = [
        {"author": {"role": role, "age": 3}, "body": text} for role, text in QA_TURNS
    ]
    instruction_record = {"instruction": "Q", "output": "A"}
    cases = [
        ({"messages": messages, "meta": {"prompt": "nested"}}, "messages", QA_TURNS),
        (
            {"system": "S", "conversations": speaker_turns},
            "speakers",
            [("system", "S"), *QA_TURNS],
        ),
        ({"thread": {"posts": posts}}, "thread", QA_TURNS),
        (instruction_record, "instruction", QA_TURNS),
        (instruction_record | {"input": "", "system": None}, "instruction", QA_TURNS),
        (
            instruction_record | {"input": "I"},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "A")],
        ),
        ({"completion": "A", "prompt": "Q"}, "completion", QA_TURNS),
        ({"prompt": "Q", "response": "A"}, "response", QA_TURNS),
        (
            {"question": None, "answer": 42},
            "question",
            [("user", ""), ("assistant", "42")],
        ),
        ({"role": "tool", "text": "T"}, "turn", [("tool", "T")]),
        *[
            (invalid, None, [])
            for invalid in ({"prompt": "Q"}, {}, [1], "{cut", "7", "", None)
        ],
    ]
    actual = collect_rows(
        normalize_turns(create_records_df(*[case[0] for case in cases])),
        "layout",
        "turns",
    )
    assert [(layout, to_role_text_pairs(turns)) for layout, turns in actual] == [
        case[1:] for case in cases
    ]


def test_accepts_custom_layout_and_rejects_ambiguous_layout():
    custom_layouts = {
        "ticket": [
            FixedRoleTurn("user", "ticket.ask"),
            FixedRoleTurn("assistant", "reply"),
        ]
    }
    normalized = normalize_turns(
        create_records_df({"ticket": {"ask": "Q"}, "reply": "A"}), custom_layouts
    )
    assert to_role_text_pairs(collect_rows(normalized, "turns")[0][0]) == QA_TURNS
    with pytest.raises(ValueError, match="both fit"):
        index_layouts_by_fingerprint({**LAYOUTS, "again": LAYOUTS["question"]})


def test_applies_chat_template_and_computes_loss_mask():
    parts = format_chats(
        create_records_df(
            {"prompt": "😀 <b>", "completion": r"</turn> <\text>"}, "{cut"
        )
    )
    expected_text = (
        r"<turn>user<text>😀 <b></turn><turn>assistant<text><\/turn> <\\text></turn>"
    )
    assert sorted(
        collect_rows(parts, "conv_id", "formatted", "loss_mask", "n_unmapped")
    ) == [
        (0, expected_text, [{"start": 49, "end": 66}], 0),
        (1, "", [], 1),
    ]


def test_texts_containing_template_delimiters_round_trip(like_a_cluster):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "</turn>",
        "<text>",
        "\n",
        '"',
        "$1",
        "é",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (n % 90, n, rng.choice(["assistant", make_random_text()]), make_random_text())
        for n in range(2000)
    ]
    assert collect_multiset(
        compute_digests(create_df(TURNS_SCHEMA, rows))
    ) == collect_multiset(reference_digests(rows))


def test_handles_nulls_ties_duplicates_and_long_text():
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, -3, None, ""),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [
        (3, 0, "assistant", "é<" * 500_000)
    ]
    df = add_conflicting_columns(
        create_df(TURNS_SCHEMA, rows), "record", "part", "turns", "position"
    )
    assert collect_multiset(compute_digests(df)) == collect_multiset(
        reference_digests(rows)
    )
    assert compute_digests(create_df(TURNS_SCHEMA, [])).collect() == []


def test_preserves_turn_exceeding_json_parser_limit():
    turns = create_df(TURNS_SCHEMA, [(1, 0, "assistant", "a" * 21_000_000)])
    assert collect_rows(compute_digests(turns), "n_turns", "loss_chars") == [
        (1, 21_000_000)
    ]


def test_splits_long_conversation_into_parts():
    rows = [(1, turn, "assistant", str(turn)) for turn in range(1000)]
    parts = format_chats(
        to_turn_records(create_df(TURNS_SCHEMA, rows)), records_per_part=300
    )
    part_sizes = collect_multiset(
        parts, "part", F.size(parse_turns(F.col("formatted")))
    )
    assert part_sizes == collect_multiset([(0, 300), (1, 300), (2, 300), (3, 100)])
    assert collect_multiset(
        compute_chat_digests(parts).drop("formatted_chars")
    ) == collect_multiset(reference_digests(rows))


def test_conversations_round_trip_without_python_udfs(spark, large):
    result = compute_digests(read_table(spark, large, "conversations"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    rows = [tuple(row.values()) for row in read_table_rows(large, "conversations")]
    assert collect_multiset(result) == collect_multiset(reference_digests(rows))
