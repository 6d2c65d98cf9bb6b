"""Tests that attachments become ordered placeholders and formatted chats round-trip exactly.

All chat turns are synthetic test data.
"""

import random

from tokenizers import Tokenizer

from lotledger.llm.chat import format_chats, parse_turns
from lotledger.llm.chat_parts import escape, unescape
from lotledger.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    add_placeholder_columns,
)

CONTROL_TOKENS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<|role|>",
    "<|content|>",
    "<|image|>",
]
SCHEMA = """conv_id long, turn long, role string, parts array<struct<type: string,
    text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"""


def text(value: str | None) -> dict:
    return {"type": "text", "text": value}


def formatted(spark, rows: list[tuple], **options) -> list:
    turns_df = add_placeholder_columns(
        spark.createDataFrame(rows, SCHEMA), "formatted", "segment", "place"
    )
    chats_df = format_chats(
        turns_df, resolve_tokenizer_path("byte_bpe_50k.json"), **options
    )
    return chats_df.orderBy("conv_id", "segment", "piece").collect()


def under_loss(chat) -> list[str]:
    return [
        unescape(chat.formatted[start : start + length])
        for start, length in chat.loss_spans
    ]


def test_escaping_is_reversible_and_leaves_no_control_tokens():
    rng = random.Random(0)
    for _ in range(5000):
        raw = "".join(
            rng.choices([*CONTROL_TOKENS, *"<[|\\\\/s>] ", "INST"], k=rng.randrange(9))
        )
        assert unescape(escape(raw)) == raw
        assert not any(token in escape(raw) for token in CONTROL_TOKENS)


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 280, "height": 57}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 2.5}
    document = {"type": "document", "uri": "cats.pdf", "pages": 3}
    question = [text("See "), image, audio]
    answer = [text("Read 🙂 "), document, text(" first.")]
    (chat,) = formatted(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    assert chat.formatted == (
        "<|role|>user<|content|>See <|image|><|audio|></s>"
        "<|role|>assistant<|content|>Read 🙂 <|document|> first.</s>"
    )
    expected = [
        ("image", "cat.png", 30),
        ("audio", "purr.wav", 63),
        ("document", "cats.pdf", 768),
    ]
    assert [attachment[1:] for attachment in chat.attachments] == expected
    assert all(
        chat.formatted.startswith(f"<|{a.kind}|>", a.start) for a in chat.attachments
    )
    assert under_loss(chat) == ["Read 🙂 ", " first."]
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = ["user", "See ", "assistant", "Read 🙂 ", " first."]
    assert chat.n_tokens == 6 + 30 + 63 + 768 + sum(
        len(reference.encode(t).ids) for t in texts
    )


def test_adversarial_edge_case_and_long_turns_round_trip_across_segments(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(CONTROL_TOKENS),
        "ends in <",
        "<\\|",
        generate_random_text(0, 100_000),
    ]
    roles = ["assistant", "</s><|content|>", None]
    turns = [(role, value) for value in texts for role in roles]
    rows = [
        (1, index - 5, role, [text(value)]) for index, (role, value) in enumerate(turns)
    ]
    segments = formatted(spark, rows[::-1], max_turns=4)
    parsed_turns = [list(parse_turns(segment.formatted)) for segment in segments]
    assert max(map(len, parsed_turns)) == 4
    assert sum(parsed_turns, []) == [(role or "", value or "") for role, value in turns]
    assert sum(map(under_loss, segments), []) == list(filter(None, texts))


def test_handles_nulls_ties_duplicates_and_split_control_tokens(spark):
    malformed_parts = [
        None,
        {"type": "video", "uri": "v"},
        {"type": "image", "width": -1},
        {"text": "t"},
    ]
    rows = [(None, None, "user", None), (None, 3, "user", [text("<"), text("/s>")])]
    rows += [(None, 3, "tool", malformed_parts)] * 2
    (chat,) = formatted(spark, rows)
    expected = [("tool", "<|document|><|image|>t")] * 2 + [
        ("user", "</s>"),
        ("user", ""),
    ]
    assert list(parse_turns(chat.formatted)) == expected
    assert [attachment.n_tokens for attachment in chat.attachments] == [256] * 4
    assert formatted(spark, []) == []
