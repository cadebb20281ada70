"""Tests for chat formatting and reply trees. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from paystrata.llm.chat import ChatTemplate, format_conversations, extract_masked_text
from paystrata.llm.queries import chat_digests, read_corpus_table
from paystrata.llm.reply_trees import best_branches
from tests.llm.corpus import (
    has_no_python_operators,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_dir, records

MESSAGES_SCHEMA = (
    "message_id bigint, parent_id bigint, role string, text string, score double"
)
CONVERSATIONS_SCHEMA = "number int, turns array<struct<role: string, text: string>>"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    result = Counter()
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        result[conv_id, len(turns), digests[0], len(loss_text), digests[1]] = 1
    return result


def paths(branches_df) -> dict[tuple, list]:
    return {
        (row["root_id"], row["rank"]): [turn["text"] for turn in row["turns"]]
        for row in records(branches_df)
    }


def test_best_branches_handles_deep_chain_and_parent_skew(spark, scratch):
    rng, parents = random.Random(0), {}
    for node in range(900):
        candidate_parents = (
            [node - 1] if node < 100 else [100, 100, node // 2, node - 1]
        )
        parents[node] = rng.choice(candidate_parents) if node % 100 else None
    scores = {node: float(rng.randrange(4)) for node in parents}
    branches_by_root = defaultdict(list)
    for leaf in set(parents) - set(parents.values()):
        path = [leaf]
        while parents[path[0]] is not None:
            path.insert(0, parents[path[0]])
        branches_by_root[path[0]].append(
            (-sum(scores[node] for node in path) / len(path), leaf, [*map(str, path)])
        )
    expected = {
        (root, rank): path
        for root in branches_by_root
        for rank, (*_, path) in enumerate(sorted(branches_by_root[root])[:40], 1)
    }
    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [(node, parents[node], "user", str(node), scores[node]) for node in parents],
    )
    assert paths(best_branches(messages_df, scratch, branches=40)) == expected


def test_best_branches_handles_edge_case_messages(spark, scratch):
    rows = [
        *[(1, None, None, None, None)] * 2,
        (2, 1, "assistant", "worse", 1.0),
        (2, 1, "assistant", "better", 2.0),
        (3, 1, "assistant", "unscored", float("nan")),
        (4, 99, "user", "orphan", 0.0),
        (None, 1, "user", "no id", 9.0),
        *[
            (node, parent, "user", "on or below a cycle", 0.0)
            for node, parent in ((5, 5), (6, 7), (7, 6), (8, 7))
        ],
    ]
    branches_df = best_branches(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows)),
        scratch,
        branches=5,
    )
    assert paths(branches_df) == {
        (1, 1): ["", "better"],
        (1, 2): ["", "unscored"],
        (4, 1): ["orphan"],
    }


def test_formats_conversations_with_loss_spans(spark):
    turns = [("user", "é [INST]"), ("assistant", "ok"), ("tool", None)]
    conversations_df = with_conflicting_columns(
        table(spark, CONVERSATIONS_SCHEMA, [(0, turns), (1, None), (2, [])])
    )
    first_row, *other_rows = records(
        format_conversations(conversations_df, ChatTemplate(escape="\\")).orderBy(
            "number"
        )
    )
    assert (
        first_row["formatted"]
        == r"<s>[INST]é [\INST][/INST][ANSWER]ok</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert (first_row["loss_spans"], first_row["spans"]) == (
        [{"start": 33, "length": 2}],
        "extra",
    )
    assert [(row["formatted"], row["loss_spans"]) for row in other_rows] == [
        ("<s>", [])
    ] * 2


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(escape="\\", trains_closing=True)]
)
def test_turns_containing_control_tokens_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.escape,
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "\r",
        "$1",
        "\ufeff",
        "\U0001f600",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(num_turns)
        ]
        for num_turns in range(140)
    ]
    formatted_df = format_conversations(
        table(spark, CONVERSATIONS_SCHEMA, enumerate(conversations)), template
    )
    formatted_col = col("formatted")
    loss_text_col = template.unescaped(
        extract_masked_text(formatted_col, col("loss_spans"))
    )
    eos_suffix = "</s>" if template.trains_closing else ""
    for conv_id, turns, loss_text in formatted_df.select(
        "number", template.read_turns(formatted_col), loss_text_col
    ).collect():
        assert [tuple(turn) for turn in turns] == conversations[conv_id]
        assert loss_text == "".join(
            text + eos_suffix
            for role, text in conversations[conv_id]
            if role == "assistant"
        )


@pytest.mark.parametrize(
    "change",
    [{"begin": "<<s>"}, {"begin": "[INST]x"}, {"begin": "[INST]"}, {"escape": "s"}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_sample_conversations_match_reference(spark):
    result_df = chat_digests(
        read_corpus_table(spark, data_dir("sf0.01"), "conversations")
    )
    rows = sorted(sample("conversations", "conv_id", "turn", "role", "text"))
    assert collect_multiset(result_df.drop("formatted_chars")) == reference_digests(
        rows
    )
    assert has_no_python_operators(result_df)


def test_chat_digests_handles_edge_case_turns(spark):
    ordered_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        *[(1, 5, "assistant", "c")] * 2,
        (1, 5, None, None),
    ]
    ordered_turns += [
        (1, None, "assistant", "é" * 1_000_000),
        (None, 0, "assistant", ""),
    ]
    result_df = chat_digests(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, reversed(ordered_turns)))
    )
    assert collect_multiset(result_df.drop("formatted_chars")) == reference_digests(
        ordered_turns
    )
    assert chat_digests(table(spark, TURNS_SCHEMA, [])).isEmpty()
