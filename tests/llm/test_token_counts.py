"""Section token counts against the tokenizer's own offsets."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

from shoplens.llm.token_counts import section_token_counts
from shoplens.llm.tokens import TextEncoder, vocabulary_file

TEXTS = [None, "", "\n", "one line", "a b\nc d", "x\n\n\n\ny", "Éa ü\n日本語 text\n", "don't  stop\t\n  go 😀\n1,2", "word " * 4000 + "\nend", " a\x1cb ", "<|endoftext|> a"]


def test_encoder_gives_the_tokenizers_ids():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        words = TextEncoder(vocabulary_file(name), remember=8)
        for text in [*TEXTS, "İstanbul ª", "a, b. c! (d) e's", "\na b", "a \nb", "A B c"] * 2:
            assert words.ids(text).tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_sections_share_out_all_tokens(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "a\nb", "other"), (2**60 + 1, "a\nb", "other"), (4, TEXTS[4], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, section string")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text, _ in rows:
        lines = (text or "").splitlines(keepends=True) if "\x1c" not in (text or "") else [text]
        at = 0
        starts = [a for a, _ in tokenizer.encode(text or "", add_special_tokens=False).offsets]
        for k, line in enumerate(lines or [""]):
            expected[(doc_id, k, at, at + len(line), sum(at <= a < at + len(line) for a in starts))] += 1
            at += len(line)
    got = section_token_counts(docs, path).collect()
    assert Counter((r.doc_id, r.section, r.start, r.end, r.n_tokens) for r in got) == expected
    assert sum(r.n_crossing for r in got if r.doc_id == 5) == 1  # one token for the empty lines' line feeds
    assert section_token_counts(docs.limit(0), path).count() == 0
