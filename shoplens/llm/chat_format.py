"""Conversations as training texts, with a mask over what the model shall learn.

A conversation is rendered whole and encoded once, as the model will see it. Only
the assistant's words count for the loss, so the places of these turns in the
text are matched with the places of the tokens, both in order, by binary search.

A turn reads ``<|turn|>role<|text|>words<|end|>``. The marks are tokens of their own,
so no token reaches over the border of a turn. Where ``<|`` stands in a role or
text, a backslash is put between the two characters (one more where there are
some), so that no text can pass for a mark or another control token.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
FORMATTED = "conv_id long, text string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """The text without ``<|``; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.cache
def chat_tokenizer(path: str) -> Tokenizer:
    """The vocabulary with the three marks added behind its own ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def render(turns: Sequence[tuple[str, str]], learn_end: bool = False) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the assistant's words start and end in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, words = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, words, END]
        start = length + len(head)
        length = start + len(words) + len(END)
        if role == ASSISTANT:
            spans.append((start, length if learn_end else length - len(END)))
    return "".join(parts), spans


def loss_mask(spans: Sequence[tuple[int, int]], tokens: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are in order and no token crosses a border."""
    mask = np.zeros(len(tokens) + 1, dtype=np.int8)
    starts = np.array([start for start, _ in tokens], dtype=np.int64)
    bounds = np.searchsorted(starts, np.array(spans, dtype=np.int64).reshape(-1, 2))
    np.add.at(mask, bounds[:, 0], 1)
    np.add.at(mask, bounds[:, 1], -1)
    return np.cumsum(mask[:-1]).astype(bool)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    turns = [turn.removesuffix(END).split(TEXT, 1) for turn in text.split(TURN)[1:]]
    return [(unescape(role), unescape(words)) for role, words in turns]


def learnt_texts(tokenizer: Tokenizer, ids: np.ndarray, loss: np.ndarray) -> list[str]:
    """Texts under the loss mask, one for each run of tokens."""
    changes = np.flatnonzero(np.diff(loss.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return [unescape(tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False)) for start, end in changes]


def format_conversations(rows: DataFrame, vocabulary: str, learn_end: bool = False) -> DataFrame:
    """Token ids and loss mask of every conversation.

    ``rows`` holds conv_id, turn, role and text; ``vocabulary`` is the file of a
    byte-level tokenizer. Returns one row per conv_id: its rendered text, the ids
    and, for each id, whether the assistant said it. ``learn_end`` includes the
    mark that ends the assistant's turn, so that a model learns to stop.

    Turns are taken in order, those without a number first, equal numbers by role
    and text; repeated rows are turns of their own. A null role or text counts as
    empty. Rows without a conv_id belong to no conversation and are left out.
    Other columns are ignored; an empty table gives an empty result. A
    conversation is one training text and has to fit into a task's memory.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts, ids, masks = [], [], []
                for turns in part.column("turns").to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in turns], learn_end)
                    tokens = tokenizer.encode(text, add_special_tokens=False)
                    texts.append(text)
                    ids.append(np.array(tokens.ids, dtype=np.int32))
                    masks.append(loss_mask(spans, tokens.offsets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "text", "ids", "loss"],
                )

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.filter(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(said)).alias("turns"))
    return whole.mapInArrow(encode, FORMATTED)
