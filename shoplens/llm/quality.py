"""Quality rules for documents: plain counts and tokeniser fertility.

Text that a public vocabulary was made for falls into long tokens, few of them
single bytes, many of them different. Markup, shouted or garbled text does not.
Each document's characters per token, byte share and token entropy are compared
with bands around what is usual for its language in the same corpus.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged

SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\v\f\r"
WINDOW = 5  # words in a repeated passage

LEAST_TEXTS = 30  # distinct texts from which a language has a band of its own; rarer ones share one
IQR_WIDTH = 2.5  # a band's reach beyond the quartiles of characters per token
LEAST_WIDTH = 0.06  # its least reach from the median, as a share of it
SHORT_TEXT = 1.5  # extra reach over the root of the token count: short texts vary more
BYTE_SHARE = 0.2  # byte tokens above the language's median share
ENTROPY_SHARE = 0.7  # of the median entropy, or of what so few tokens can have

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)


@functools.cache
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found more than once."""
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.uint64)
    if len(known) == len(words) or len(words) <= WINDOW:
        return 0
    keys = np.zeros(len(ids) - WINDOW + 1, dtype=np.uint64)
    for i in range(WINDOW):  # a 64-bit hash of each window
        keys = (keys ^ (ids[i : len(ids) - WINDOW + 1 + i] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(ids), dtype=bool)
    for i in range(WINDOW):
        covered[repeated + i] = True
    return int(covered.sum())


def measure(text: str, path: str) -> tuple:
    """The values of ``MEASURES`` for one whole text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    pieces, is_byte = _pieces(path)
    ids = np.array(pieces.encode(text, num_threads=1), dtype=np.int64)
    counts = np.bincount(ids)
    shares = counts[counts > 0] / max(1, len(ids))
    return (
        len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(ids), len(text) / max(1, len(ids)),
        float(is_byte[ids].mean()) if len(ids) else 0.0, float(-(shares * np.log2(shares)).sum()),
    )


def measures(text: Column, path: str) -> Column:
    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t or "", path) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    return run(text)


def _bands(measured: DataFrame) -> DataFrame:
    """Median and quartiles per language, over distinct texts so that copies don't narrow them.

    The band of all languages with fewer than ``LEAST_TEXTS`` texts has a null language.
    """
    texts = measured.filter("m.n_tokens > 0").select("lang", "m.n_tokens", "m.chars_per_token", "m.byte_share", "m.entropy").distinct()
    usual = [
        F.percentile_approx("chars_per_token", [0.25, 0.5, 0.75], 1000).alias("chars"),
        F.percentile_approx("byte_share", 0.5, 1000).alias("bytes"),
        F.percentile_approx("entropy", 0.5, 1000).alias("entropy"),
    ]
    common = texts.groupBy("lang").agg(F.count("*").alias("n"), *usual).filter(F.col("n") >= LEAST_TEXTS)
    common = staged(common.select("lang", F.struct("chars", "bytes", "entropy").alias("band")), "bands")
    rare = texts.join(common.select("lang"), "lang", "left_anti").agg(*usual)
    return common.unionByName(rare.select(F.lit(None).cast("string").alias("lang"), F.struct("chars", "bytes", "entropy").alias("band")))


def judged(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (which has text and lang).

    Returns ``row`` (the row as a struct), ``m`` (its measures), ``base_failed``
    (under ten words, or over a fifth of the words in repeated passages) and
    ``kept``. A null text counts as empty, and so fails; null languages share a
    band, and so do all languages with fewer than ``LEAST_TEXTS`` distinct texts.
    Repeated rows each keep a row; an empty table gives an empty result.
    """
    measured = staged(
        docs.select(F.struct("*").alias("row"), F.coalesce("lang", F.lit("")).alias("lang"), measures(F.col("text"), vocabulary).alias("m")),
        "measured",
    )
    low, middle, high = (F.col("band.chars")[i] for i in range(3))
    spread, short = IQR_WIDTH * (high - low), SHORT_TEXT / F.sqrt(F.greatest("m.n_tokens", F.lit(1)))
    least, chars = LEAST_WIDTH * middle, F.col("m.chars_per_token")
    usual = (
        (chars >= F.least(low - spread, middle - least) - short)
        & (chars <= F.greatest(high + spread, middle + least) + short)
        & (F.col("m.byte_share") <= F.col("band.bytes") + BYTE_SHARE + short)
        & (F.col("m.entropy") >= ENTROPY_SHARE * F.least("band.entropy", F.log2(F.greatest("m.n_tokens", F.lit(1)))))
    )
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    bands = staged(_bands(measured), "all-bands")  # a row per language; small enough to broadcast unless labels run wild
    shared = bands.filter("lang IS NULL").select(F.col("band").alias("shared"))
    with_bands = (
        measured.join(bands.withColumnRenamed("band", "own"), "lang", "left")
        .crossJoin(F.broadcast(shared))
        .withColumn("band", F.coalesce("own", "shared"))
    )
    return with_bands.select("row", "m", failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"))


def good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that pass all quality rules, with their columns unchanged."""
    return judged(docs, vocabulary).filter("kept").select("row.*")
