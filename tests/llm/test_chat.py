import random
from collections import defaultdict

import pytest

from reachpoint.llm import ChatTemplate, format_chats, maximal_conversations, queries
from tests.llm.support import table
from tests.support import collect_sorted_rows

# All conversations in this file are synthetic.
COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def assert_rendered(result_df, rows):
    chats = defaultdict(tuple)
    for id_, _, *message in sorted(set(rows)):
        chats[id_] += (tuple(message),)
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    ids_by_chat = defaultdict(list)
    for id_, chat in chats.items():
        ids_by_chat[chat].append(id_)
    expected = {
        min(ids): (
            len(ids),
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat),
            [f"{text}<|im_end|>" for role, text in chat if role == "assistant"],
        )
        for chat, ids in ids_by_chat.items()
        if chat not in prefixes
    }
    actual = {}
    for part in sorted(result_df.collect()):
        _, text, loss_texts = actual.get(part.conv_id, (0, "", []))
        loss_texts += [part.text[start:end] for start, end in part.loss_spans]
        actual[part.conv_id] = part.n_copies, text + part.text, loss_texts
    assert actual == expected


def test_query_matches_reference_on_corpus(spark, corpus):
    rows = corpus.sql("SELECT conv_id, turn, role, text FROM conversations").fetchall()
    assert_rendered(queries.chat_texts(spark, corpus.folder), rows)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_prefixes_branches_and_duplicates_with_arbitrary_turn_numbers(
    spark, turns_per_part
):
    rng, rows = random.Random(0), []
    for id_ in range(300):
        turns = sorted(rng.sample(range(-5, 30), rng.randint(1, 7)))
        messages = [
            (rng.choice(["user", "assistant"]), rng.choice(["", "", "é🦉"]))
            for _ in turns
        ]
        rows += [(id_, turn, *message) for turn, message in zip(turns, messages)]
    rows += [
        (id_, n, "assistant", str(n)) for id_ in (1000, 1001) for n in range(id_ * 2)
    ]
    rows += [(2000, 0, "assistant", "long " * 300_000), *rows[:40]]
    assert_rendered(
        format_chats(table(spark, rows, COLUMNS), turns_per_part=turns_per_part), rows
    )


def test_null_fields_with_custom_template(spark):
    rows = [
        (1, None, "bot", "oops"),
        (1, 0, None, None),
        (1, 1, "bot", "hi"),
        (None, 0, "bot", ""),
    ]
    spans = [{"start": 6, "end": 14}, {"start": 34, "end": 40}]
    template = ChatTemplate("[", "] ", "</s>", "", trained_role="bot")
    assert collect_sorted_rows(
        format_chats(table(spark, rows, COLUMNS), template).drop("part")
    ) == [(1, 3, 1, "[bot] oops</s>[unknown] </s>[bot] hi</s>", spans)]


def test_dedup_ignores_tied_turn_order_and_separates_role_from_text(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 5, "u", "b"), (2, 5, "u", "a")]
    rows += [(3, 0, "x:", "y"), (4, 0, "x", ":y")]
    deduped_df = maximal_conversations(table(spark, rows, COLUMNS))
    assert collect_sorted_rows(deduped_df) == [(1, 2), (3, 1), (4, 1)]


def test_empty_table(spark):
    assert format_chats(table(spark, [], COLUMNS)).isEmpty()
