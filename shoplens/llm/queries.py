"""Jobs over a folder of corpus tables, each taking (spark, folder).

They apply the operators of this package to whole tables with production
settings and return digests of the results that are easy to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    chat_format,
    decontamination,
    hard_negatives,
    html_text,
    merkle,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_filters,
)
from shoplens.llm.tokens import vocabulary_file
from shoplens.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Hosts and paths that are always allowed or blocked, whatever the blocklist says.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block every page by ``URL_RULES`` and a list of blocked keys."""
    return url_filters.judge_urls(pages, listed, URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes; the law leaves no shard for growth."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=40, overhead=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    rows = quality.judged(table(spark, folder, "documents").select("doc_id", "text", "lang"), vocabulary_file("piece_bpe_32k.model"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fertility = ["n_tokens", "chars_per_token", "byte_share", "entropy"]
    return rows.select("row.doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept", *[f"m.{c}" for c in fertility])


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens to token files, and check them as read back."""
    path = f"{run_folder(spark, 'llm')}/token-files"
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary_file("byte_bpe_50k.json"), end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = table(spark, folder, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    return found.select("doc_id", *[f"found.{c}" for c in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as the model will see them."""
    return token_counts.section_token_counts(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each anchor, every hundredth vector, and positive."""
    named = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(named, F.col("id") % 100 == 0)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and digest what their ids and loss masks say."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_format.chat_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for ids, loss in zip(batch.column("ids"), batch.column("loss"), strict=True):
                ids, loss = (x.values.to_numpy(zero_copy_only=False) for x in (ids, loss))
                text = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                said = chat_format.read_turns(text)
                whole = "".join(f"{role}\n{words}\n" for role, words in said)
                learnt = "".join(chat_format.learnt_texts(tokenizer, ids, loss))
                rows.append((len(said), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat_format.format_conversations(turns, vocabulary).select("conv_id", "ids", "loss").mapInArrow(digest, schema)


#: What the manifest vouches for, in the order in which a row is hashed.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_checks(docs: DataFrame, text_now: Column) -> DataFrame:
    """Check every document, with its text as found now, against the manifest.

    ``docs`` are the documents as recorded; ``text_now`` gives the text found.
    """
    now = merkle.leaf_hash([*MANIFEST_COLUMNS[:-1], text_now])
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), merkle.leaf_hash(MANIFEST_COLUMNS).alias("leaf"), now.alias("now"))
    checked = merkle.verified_rows(rows)
    proof = merkle.proof_hash(F.col("proof")).alias("proof_sha256")
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", "verified")
