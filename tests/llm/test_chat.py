"""All conversations in these tests are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    with_conflicting_columns,
)
from threadlens.llm.chat import ChatTemplate, audit_examples, expand_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<t>", "<r>", "<e>", reserved=("[INST]",))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_one_example_with_all_prior_turns(spark):
    messages = [
        ("user", "é<e>"),
        ("assistant", "😀[INST]"),
        ("assistant", "a\\"),
        ("user", "bye"),
    ]
    turns_df = create_df(
        spark,
        SCHEMA,
        [(7, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    rows = expand_conversations(turns_df, SHORT_TEMPLATE).orderBy("n_turns").collect()
    first_example = "<t>user<r>é<\\e><e><t>assistant<r>😀[\\INST]<e>"
    second_example = first_example + "<t>assistant<r>a\\\\<e>"
    assert [row.text for row in rows] == [
        first_example,
        second_example,
        second_example + "<t>user<r>bye<e>",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in rows] == [
        "😀[\\INST]",
        "a\\\\",
        "",
    ]
    flags = [(row.n_turns, row.trainable, row.is_last) for row in rows]
    assert flags == [(2, True, False), (3, True, False), (4, False, True)]


@pytest.mark.parametrize("template", [ChatTemplate(), SHORT_TEMPLATE])
def test_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "<",
        "|",
        ">",
        "\\",
        "\\\\E",
        "\n",
        "\r",
        "$1",
        "im_end",
        "é",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, template.role_end]
    rows = [
        (
            rng.choice([None, *range(40), *[99] * 20]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for _ in range(400)
    ]
    rows += [
        (50, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [(51, 0, "user", "unanswered"), *rows[:30]]
    turns_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "body end n_turns target first"
    )
    audits_by_id = collect_by_id(
        audit_examples(expand_conversations(turns_df, template), template), "conv_id"
    )

    assert audits_by_id.keys() == {row[0] for row in rows}
    for conv_id, audit in audits_by_id.items():
        conv_turns = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        messages = [turn[2:] for turn in sorted(conv_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        assert audit[1:5] == (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_long_conversation_is_split_across_partitions(spark):
    turns_df = create_df(
        spark, SCHEMA, [(1, turn, "assistant", "ok") for turn in range(200)]
    )
    rows = (
        expand_conversations(turns_df, SHORT_TEMPLATE)
        .select(spark_partition_id(), "text")
        .collect()
    )
    assert sorted(text for _, text in rows) == [
        "<t>assistant<r>ok<e>" * n for n in range(1, 201)
    ]
    assert len({partition_id for partition_id, _ in rows}) > 3


def test_empty_table(spark):
    assert (
        audit_examples(expand_conversations(create_df(spark, SCHEMA, []))).collect()
        == []
    )


@pytest.mark.parametrize("turn_end", ["#", "a\\b", "##", "<|im_start|>", "x<|", "<s>!"])
def test_rejects_ambiguous_markers(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
