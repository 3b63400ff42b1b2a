"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see, since
a token may reach over a section's end. Here the whole text is encoded once, the
tokens' places follow from the bytes each id stands for, and the places are
joined to the sections' intervals. A token that reaches over a boundary counts
for the section that holds its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import encoder

LINE_FEED = 10


def section_ends(text: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text end, line feeds included."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == LINE_FEED) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute_tokens(ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach over the section's end.

    ``ends`` are the sections' end offsets, ``sizes`` the tokens' bytes.
    """
    token_ends = np.cumsum(sizes)
    section = np.searchsorted(ends, token_ends - sizes, side="right")
    crossing = section[token_ends > ends[section]] if len(sizes) else section
    return np.bincount(section, minlength=len(ends)), np.bincount(crossing, minlength=len(ends))


def section_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each line of each document under a byte-level vocabulary.

    Returns doc_id, section (from 0), start and end (code points, end
    exclusive, the line feed included), n_tokens and n_crossing (those of them
    that reach into the next section). The counts of a document add up to the
    tokens of its whole text. A null or empty text is one empty section without
    tokens. Repeated rows and null ids get their own rows; other columns are
    ignored; an empty table gives an empty result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        bytes_of = words.byte_lengths()
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), -(-len(batch) // 512)):
                columns, repeats = [], []
                for text in batch["text"].iloc[part]:
                    raw = (text or "").encode()
                    ends = section_ends(raw)
                    tokens, crossing = attribute_tokens(ends, bytes_of[words.ids(text)])
                    # A code point starts at each byte that continues none.
                    points = ends if len(raw) == len(text or "") else np.append(
                        0, np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80))[ends]
                    columns.append((np.arange(len(ends)), np.append(0, points[:-1]), points, tokens, crossing))
                    repeats.append(len(ends))
                out = dict(zip(("section", "start", "end", "n_tokens", "n_crossing"), map(np.concatenate, zip(*columns, strict=True)), strict=True))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].repeat(repeats).array, **out})

    # Ids pass through pandas as text: beside a null, large numbers would be rounded.
    schema = "doc_id string, section long, start long, end long, n_tokens long, n_crossing long"
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
