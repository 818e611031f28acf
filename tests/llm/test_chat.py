"""All chat turns in this module, including the turn injection attempts, are synthetic test data."""

import hashlib
import random

import pytest
from quartermill.llm import chat, queries
from quartermill.llm.chat_audit import compute_conversation_digests
from quartermill.llm.tokenizer_files import resolve_tokenizer_path
from quartermill.sources.scratch import create_small_dataframe, stage
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def encoding():
    return chat.load_encoding(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_concatenates_token_ids_and_loss_mask_covers_responses(spark, encoding):
    long_text = generate_text(0, 20_000)
    turns_df = create_small_dataframe(
        spark,
        [(1, 2, "assistant", f"\n{long_text}"), (1, 1, "user", "Hi")],
        TURN_SCHEMA,
    )
    (row,) = chat.format_conversations(turns_df, encoding).collect()
    start = [50257]
    end = [50258]
    newline = [198]
    encode = encoding.encode_ordinary
    prompt = (
        start
        + encode("user")
        + newline
        + encode("Hi")
        + end
        + newline
        + start
        + encode("assistant")
        + newline
    )
    response = encode(f"\n{long_text}") + end
    assert row.input_ids == prompt + response + newline
    assert row.loss_mask == [False] * len(prompt) + [True] * len(response) + [False]


def test_arbitrary_content_round_trips_without_turn_injection(spark, encoding):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.END,
        "<|endoftext|>",
        "<",
        "\\",
        "|",
        "\n",
        "\r",
        " ",
        "%",
        "+",
        "assistant",
        "😀",
        "\0",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice([make_random_text(), "assistant"]), make_random_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        create_small_dataframe(spark, rows, TURN_SCHEMA), encoding, learn_end=False
    )
    decoded = (
        chat.decode_conversations(formatted_df, encoding).orderBy("conv_id").collect()
    )
    assert [list(map(tuple, row.turns)) for row in decoded] == chats
    responses = [
        [text for role, text in turns if role == "assistant" and text]
        for turns in chats
    ]
    assert [row.learned for row in decoded] == responses
    assert all(row.formatted.count("<|") == 8 for row in decoded)


def test_splits_skewed_conversation_into_parts(strained, encoding):
    messages = [
        ("assistant" if turn % 2 else "user", generate_text(turn, 8))
        for turn in range(300)
    ]
    rows = [(7, turn, *pair) for turn, pair in enumerate(messages)] + [
        (n, 0, "user", "Hi") for n in range(100, 700)
    ]
    turns_df = create_small_dataframe(strained, rows[::-1], TURN_SCHEMA).repartition(4)
    formatted_df = stage(
        chat.format_conversations(
            turns_df, encoding, learn_end=False, part_bytes=1_000
        ),
        "test",
    )
    assert (
        formatted_df.where("NOT is_whole").count() > 20
        and formatted_df.where("size(input_ids) > 1000").isEmpty()
    )

    assistant_text = "".join(text for _, text in messages[1::2])
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    length = len(transcript) + 300 * len(chat.START + chat.END)
    digests_df = compute_conversation_digests(
        chat.decode_conversations(formatted_df, encoding)
    )
    assert_rows_equal(
        digests_df.where("conv_id = 7"),
        [
            (
                7,
                300,
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                length,
            )
        ],
    )


def test_handles_edge_case_rows(spark, encoding):
    long_text = " " * 1_200_000 + "x" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "user", "b")] * 2,
        (1, 1, "user", "a"),
    ]
    turns_df = create_small_dataframe(
        spark,
        [*rows, (None, 0, "assistant", ""), (None, 1, "user", long_text)],
        TURN_SCHEMA,
    )
    turns_df = with_conflicting_columns(turns_df, "part", "turns", "copy", "reached")
    decoded = chat.decode_conversations(
        chat.format_conversations(turns_df, encoding, learn_end=False), encoding
    ).collect()
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.learned) for row in decoded
    } == {
        1: (
            [("", ""), ("user", "a"), ("user", "b"), ("user", "b"), ("user", "last")],
            [],
        ),
        None: ([("assistant", ""), ("user", long_text)], []),
    }
    assert queries.audit_chats(turns_df.limit(0)).collect() == []
