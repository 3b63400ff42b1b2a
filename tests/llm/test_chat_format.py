"""Chat formatting: exact round trips and masks. All conversations are made up."""

from __future__ import annotations

import hypothesis.strategies as st
import numpy as np
import pytest
from hypothesis import given, settings

from shoplens.llm import chat_format as chat
from shoplens.llm.tokens import vocabulary_file

# Pieces that could be taken for marks, split characters or merge with white space.
TEXTS = st.lists(st.sampled_from(
    ["<|turn|>", "<|text|>", "<|end|>", "<\\|end|>", "<\\\\|", "<|endoftext|>", "</s>[INST] ok [/INST]", "<", "|", "\\",
     " ", "\n", "\r\n", "a", " word", "é", "日本", "🙂", "‍", "\0"])).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "", "<|end|>", "assistant "])
SCHEMA = "conv_id long, turn long, role string, text string, ids string"


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file("byte_bpe_50k.json")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLES, TEXTS)))
def test_turns_and_learnt_texts_come_back(turns):
    tokenizer = chat.chat_tokenizer(vocabulary_file("byte_bpe_50k.json"))
    text, spans = chat.render(turns)
    tokens = tokenizer.encode(text, add_special_tokens=False)
    assert chat.read_turns(text) == turns
    assert chat.read_turns(tokenizer.decode(tokens.ids, skip_special_tokens=False)) == turns
    mask = chat.loss_mask(spans, tokens.offsets)
    learnt = chat.learnt_texts(tokenizer, np.array(tokens.ids), mask)
    assert learnt == [words for role, words in turns if role == "assistant" and words]
    by_hand = [any(a <= start and end <= b for a, b in spans) for start, end in tokens.offsets]
    assert mask.tolist() == by_hand


def test_learning_the_end_adds_one_token_a_turn(spark, vocabulary):
    rows = spark.createDataFrame([(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (1, 2, "assistant", "", "")], SCHEMA)
    (plain,), (ended,) = (chat.format_conversations(rows, vocabulary, end).collect() for end in (False, True))
    assert plain.ids == ended.ids
    assert sum(ended.loss) == sum(plain.loss) + 2


def test_odd_rows(spark, vocabulary):
    long = "word " * 200_000
    rows = [(1, 1, "assistant", long), (1, 0, None, None), (2, 0, "user", "a"), (2, 0, "user", "a"), (2, None, "assistant", "b"),
            (None, 0, "user", "lost"), (2**60 + 1, 0, "assistant", "")]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    got = {row.conv_id: chat.read_turns(row.text) for row in chat.format_conversations(table, vocabulary).collect()}
    assert got == {1: [("", ""), ("assistant", long)], 2: [("assistant", "b"), ("user", "a"), ("user", "a")],
                   2**60 + 1: [("assistant", "")]}
    assert chat.format_conversations(table.limit(0), vocabulary).count() == 0
