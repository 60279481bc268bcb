"""All messages in these tests are synthetic."""

import pytest

from basketcover.llm.quotations import format_chats, thread_messages
from basketcover.runtime import session_settings, create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("only_native_plans")

MESSAGE_SCHEMA = "message_id bigint, sent_at bigint, role string, text string"
THREAD_COLUMNS = ["message_id", "parent_id", "conversation_id", "turn"]


def create_messages_df(spark, texts):
    roles = ["user", "assistant"]
    rows = [(i, i, roles[i % 2], text) for i, text in enumerate(texts)]
    return create_local_df(spark, rows, MESSAGE_SCHEMA)


def get_parent_ids(spark, texts):
    threaded_df = thread_messages(create_messages_df(spark, texts))
    return [
        parent_id
        for _, parent_id in collect_sorted_rows(threaded_df, "message_id", "parent_id")
    ]


def test_matches_replies_with_rewrapped_partial_and_nested_quotations(spark):
    texts = [
        "How do I bake bread? My oven is old.",
        "On Monday, Kim wrote:\r\n> how do I\r\n>   bake bread?\r\n\r\nUse a hot stone.",
        "Thanks a lot!\n>Use a hot stone.\n> > How do I bake bread?\nIt worked, 2 > 1.",
        "> My oven is old.\nThen buy a new one.",
        "> A message that was lost.\n>> Thanks a lot!\nGlad to hear it.",
        "Something else entirely.\n> Written only later on.",
        "Written only later on.",
    ]
    assert collect_sorted_rows(
        thread_messages(create_messages_df(spark, texts)), *THREAD_COLUMNS, "text"
    ) == [
        (0, None, 0, 0, texts[0]),
        (1, 0, 0, 1, "Use a hot stone."),
        (2, 1, 0, 2, "Thanks a lot!\nIt worked, 2 > 1."),
        (3, 0, 3, 0, "Then buy a new one."),
        (4, 2, 0, 3, "Glad to hear it."),
        (5, None, 5, 0, "Something else entirely."),
        (6, None, 6, 0, texts[6]),
    ]


def test_shared_boilerplate_does_not_cause_false_matches(spark, any_sizing):
    footer = "This footer is much longer than any question."
    questions = [f"Question number {i}? {footer}" for i in range(50)]
    messages_df = create_messages_df(
        spark, questions + [f"> {question}\nYes." for question in questions]
    )
    replies_df = thread_messages(messages_df).filter("turn = 1")
    assert collect_sorted_rows(replies_df, "message_id", "parent_id") == [
        (50 + i, i) for i in range(50)
    ]


def test_nested_quotations_disambiguate_parents_with_shared_text(spark):
    # Synthetic (text, expected parent ID) pairs.
    turns = [
        ("How do I pick a lock? It is mine.", None),
        ("What will the weather be? I want to hike.", None),
        ("Why does my tap drip?", None),
        ("> How do I pick a lock? It is mine.\nSorry, I cannot help. Ask again.", 0),
        (
            "> What will the weather be? I want to hike.\nSorry, I cannot help. Ask again.",
            1,
        ),
        ("> Why does my tap drip?\nSorry, I cannot help. Call a plumber.", 2),
        (">> Why does my tap drip?\n> Sorry, I cannot help.\nA pity.", 5),
        (">> I want to hike.\n> Ask again.\nWill it rain?", 4),
        (
            ">> How do I pick a lock? It is mine.\n> Sorry, I cannot help. Ask again.\nWhy not?",
            3,
        ),
        ("Call a plumber. It is mine.", None),
        ("> Call a plumber. It is mine.\nBoth were said before.", 9),
    ]
    assert get_parent_ids(spark, [text for text, _ in turns]) == [
        parent_id for _, parent_id in turns
    ]


def test_identical_conversations_are_threaded_separately(spark, any_sizing):
    # Synthetic conversation turns.
    turns = [
        "Tell me a joke.",
        "> Tell me a joke.\nI know none.",
        "> I know none.\nA pity.",
    ]
    texts = [text for text in turns for _ in range(40)]
    assert get_parent_ids(spark, texts) == [None] * 40 + list(range(80))


def test_reply_matches_earliest_preceding_unanswered_duplicate(spark):
    # A synthetic question (q) and its reply (r), repeated according to `send_order`.
    texts = {"q": "Is anybody there?", "r": "> Is anybody there?\nI am."}
    send_order = "qrrrqqrqrrrrqqqrqrrrrqr"
    unanswered_ids = []
    expected = []
    for i, kind in enumerate(send_order):
        unanswered_ids += [i] * (kind == "q")
        expected.append(
            None if kind == "q" else unanswered_ids.pop(0) if unanswered_ids else 0
        )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert get_parent_ids(spark, [texts[kind] for kind in send_order]) == expected


def test_reply_with_thread_context_takes_priority_over_ambiguous_reply(spark):
    # Synthetic conversation turns.
    texts = [
        "The first question.",
        "The second question.",
        "> The first question.\nSorry, I cannot help.",
        "> The second question.\nSorry, I cannot help.",
        "> Sorry, I cannot help.\nThis fits either.",
        ">> The first question.\n> Sorry, I cannot help.\nThis fits one.",
    ]
    assert get_parent_ids(spark, texts) == [None, None, 0, 1, 3, 2]


def test_short_quotation_requires_full_text_match_or_thread_context(spark):
    # Synthetic (text, expected parent ID) pairs.
    turns = [
        ("What is the capital of France?", None),
        ("> What is the capital of France?\nParis.", 0),
        (">> What is the capital of France?\n> Paris.\nIs it large?", 1),
        ("> Is it large?\nYes. Millions live there.", 2),
        (">> Is it large?\n> Yes.\nThanks.", 3),
        ("> Thanks.\nBye.", 4),
        ("> Yes.\nThis could answer anything.", None),
        ("Bye.", None),
        (">> This could answer anything.\n> Bye.\nMy parent was lost.", 6),
        ("> Bye.\nSee you.", 5),
        ("> Bye.\nFarewell.", 7),
    ]
    assert get_parent_ids(spark, [text for text, _ in turns]) == [
        parent_id for _, parent_id in turns
    ]


def test_long_conversation_is_ordered_and_split_at_max_turns(spark):
    messages_df = create_messages_df(
        spark, [f"Message {i}.\n> Message {i - 1}." for i in range(21)]
    )
    chats = sorted(
        format_chats(thread_messages(messages_df), "%s: %s\n", max_turns=19).collect()
    )
    assert [chat[:2] for chat in chats] == [(0, 0), (0, 1)]
    assert [message.turn for chat in chats for message in chat.messages] == list(
        range(21)
    )
    assert chats[1].chat == "assistant: Message 19.\nuser: Message 20.\n"


def test_edge_case_rows(spark):
    long_text = "\n".join(f"{generate_text(8, i)}." for i in range(5_000))
    rows = [
        (1, None, None, long_text),
        *[(2, 5, "assistant", f"> {long_text.splitlines()[-1]}\nQuite a lot to read.")]
        * 2,
        (2, 6, "assistant", "Sent again with another text."),
        (3, 5, "user", "> Quite a lot to read."),
        (4, 7, "user", None),
        (5, 7, "user", ""),
        *[(None, 8, "user", "> Quite a lot to read.\nWho am I?")] * 2,
    ]
    messages_df = with_conflicting_columns(
        create_local_df(spark, rows, MESSAGE_SCHEMA), "turn", "lines"
    )
    threaded_df = thread_messages(messages_df)
    assert collect_sorted_rows(threaded_df, *THREAD_COLUMNS, "text") == [
        *[(None, None, None, 0, "Who am I?")] * 2,
        (1, None, 1, 0, long_text),
        (2, 1, 1, 1, "Quite a lot to read."),
        (3, 2, 1, 2, ""),
        (4, None, 4, 0, ""),
        (5, None, 5, 0, ""),
    ]
    chats = format_chats(threaded_df).collect()
    assert len(chats) == 5 and all(chat.chat.startswith("<|user|>\n") for chat in chats)


def test_empty_table(spark):
    assert format_chats(thread_messages(create_messages_df(spark, []))).collect() == []
