"""Token files: ids of whole corpora in a compact binary format.

A token folder holds three Parquet tables. ``codebook`` has the code length of
each id; the codes are canonical Huffman codes of at most ``MAX_BITS`` bits,
built from the counts over all documents. ``blocks`` has runs of whole
documents in ascending id order: the documents' ids and sizes, the block's part
of the corpus and the tokens before it there, one bit stream, and the bit offset
of every ``STRIDE``-th code. ``parts`` has the number of corpus tokens before each
part. A block decodes without any other, and the offsets let all its stretches
decode side by side, one table lookup per code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import staged
from shoplens.llm.tokens import encoder

MAX_BITS = 20
STRIDE = 128
BLOCK_TOKENS = 1 << 18  # a block ends with the document that reaches this size
PART_TOKENS = 1 << 24  # about what one task encodes
BLOCKS = "part int, first_token long, doc_ids array<long>, sizes array<long>, offsets array<long>, stream binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` bits, by package-merge; 0 for unused ids."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    row, levels = single, [np.ones(len(used), dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((single, pairs))
        order = np.argsort(merged, kind="stable")
        row = merged[order]
        levels.append(order < len(single))
    take = 2 * (len(used) - 1)
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, each one after the code before it."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    width = int(sizes.max(initial=0))
    starts = np.concatenate(([0], np.cumsum(1 << (width - sizes))[:-1])) if len(sizes) else sizes
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = starts >> (width - sizes)
    return codes


def encode_stream(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes end to end, and the bit offset of every ``STRIDE``-th."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    at = ends - sizes
    # A code lies in one or two 32-bit words; no two codes share a bit, so sums
    # put them together exactly.
    word, shifted = at >> 5, codes[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
    count = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    words = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), count)
    words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
    return words.astype(">u4").tobytes(), at[::STRIDE]


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """For every value of the next ``MAX_BITS`` bits, 32 times the id plus the code's length."""
    codes, used = canonical_codes(lengths), np.flatnonzero(lengths)
    order = used[np.argsort(codes[used] << (MAX_BITS - lengths[used]).astype(np.uint64))]
    repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    spare = (1 << MAX_BITS) - int(repeats.sum())
    ids = np.concatenate((np.repeat(order, repeats), np.zeros(spare, dtype=np.int64)))
    return (ids << 5 | lengths[ids]).astype(np.uint32)


def decode_stream(stream: bytes, offsets: np.ndarray, total: int, table: np.ndarray) -> np.ndarray:
    """The ``total`` ids of a stream; each stretch between offsets is a column."""
    words = np.frombuffer(stream, dtype=">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:] if len(words) else words
    out = np.zeros((STRIDE, len(offsets)), dtype=np.uint32)
    at, last = offsets.astype(np.int64), total - STRIDE * (len(offsets) - 1)
    for step in range(STRIDE):
        if step == last:
            at = at[:-1]
        if not len(at):
            break
        shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
        value = (pairs[at >> 5] >> shift) & np.uint64((1 << MAX_BITS) - 1)
        code = table[value]
        out[step, : len(at)] = code >> 5
        at = at + (code & 31)
    return out.T.reshape(-1)[:total]


def _tokens(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        end = np.array([end_id], dtype=words.dtype).tobytes()
        for batch in batches:
            ids = [words.encode(text) + end for text in batch["text"]]
            sizes = [len(x) // words.dtype.itemsize for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "ids": ids})

    # Ids pass through pandas as text: beside a null, large numbers would be rounded.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, size long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _counts(tokens: DataFrame, vocabulary: str) -> np.ndarray:
    """How often each id occurs in the corpus; gathers one number per id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        total = np.zeros(words.tokenizer.get_vocab_size(), dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=words.dtype))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    found = tokens.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    counts = np.zeros(encoder(vocabulary).tokenizer.get_vocab_size(), dtype=np.int64)
    counts[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every document's whole text, ``end_id`` after it, into a new token folder.

    Null and empty texts are their end id alone. Null ids come first; rows that
    repeat an id stay, next to each other. An empty table gives a folder that
    reads back empty. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    tokens = staged(_tokens(docs, vocabulary, end_id), "tokens")
    counts = _counts(tokens, vocabulary)
    lengths = code_lengths(counts)
    codes, dtype = canonical_codes(lengths), encoder(vocabulary).dtype
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "token long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            joined = np.frombuffer(b"".join(texts), dtype=dtype)
            stream, offsets = encode_stream(joined, codes, lengths)
            sizes = [len(t) // dtype.itemsize for t in texts]
            row = (part, start, doc_ids, sizes, offsets, stream)
            return pd.DataFrame([row], columns=["part", "first_token", "doc_ids", "sizes", "offsets", "stream"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                if held >= BLOCK_TOKENS:
                    yield block()
                    start, doc_ids, texts, held = start + held, [], [], 0
                doc_ids.append(None if doc_id is None else int(doc_id))
                texts.append(ids)
                held += len(ids) // dtype.itemsize
        if texts:
            yield block()

    # Range partitions are numbered in the order of their ids.
    parts = max(1, -(-int(counts.sum()) // PART_TOKENS))
    in_order = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = in_order.select(F.col("doc_id").cast("string"), "ids").mapInPandas(encode, BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")

    held = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    totals = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum(held).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    book = spark.read.schema("token long, bits int").parquet(f"{path}/codebook").collect()  # one row per id
    lengths = np.zeros(1 + max((r["token"] for r in book), default=0), dtype=np.uint8)
    for r in book:
        lengths[r["token"]] = r["bits"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = decode_table(lengths)
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.asarray(row.sizes, dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = decode_stream(row.stream, np.asarray(row.offsets), int(ends[-1]), table)
                raw = ids.astype("<u4").tobytes()
                texts = [raw[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                start = row.part_start + row.first_token + ends - sizes
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": start, "n_tokens": sizes, "ids": texts})

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    starts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    placed = blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>")).join(starts, "part")
    found = placed.mapInPandas(decode, "doc_id string, start long, n_tokens long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
