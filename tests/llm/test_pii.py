"""Personal data: patterns against their plain regular expressions, trees on sentences written by hand.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import numpy as np

from shoplens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text: str) -> list:
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    pieces = ["a@b.co", "@", ".", "-", " ", "+1", "555", "(12)", "4111111111111111", "1.2.3.4", "0255", "256", "x", "é", "4111 1111-1111 1111", "+", "9", "\n", "007.1.1.1"]
    for _ in range(6000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        assert pii.plain_spans(text) == slow_spans(text), text


# Sentences written by hand, personal data in braces. A few, the first four among
# them, have a wording in common with the sentences that the trees learn from.
SENTENCES = """
Call for papers 2019-2021
Send the form back or call 2019-10-12 or later
Well, my number is {555-123-4567} if you change your mind
Email me at {ann.lee[at]mail.com} please
The clinic's line is open again: {(415) 555-0198}
Mum's old landline was {030/4412873} until we moved
Leave a voicemail, {212.555.0147} rings through to the kitchen
For the night shift dial {0171 5550134} and let it ring
Sign up by writing to {newsletter (at) gardenclub (dot) org} before May
Refunds go through {billing at northshop dot com} only
Paid with Visa {4111.1111.1111.1111} at the counter
The library holds 1250000 volumes and 38000 maps
Between 1914-1918 the mill stood idle
The match ended 102-98 after extra time, 45-41 at the half
Your parcel 784-221-9034 left the depot, order number 55-1029-33
Firmware 10.4.2021.118 fixes the call button
ISBN 978-3-16-148410-0 is out of print
The trail starts at 47.3769 8.5417 and climbs north
Turnover rose from 1200000 to 1350000 euros
Pages 1024-1098 list the tables
We looked at the dot matrix printer and left
They arrived at noon.Then it rained
Meet me at home dot and all
On 12.10.2019 the phone company raised its prices
Chapter 12 34 56 78 of the old code was struck out
The phone was sold 4500000 times in its first year
Born 03/11/1987 in Lyon, she moved north in 2004
Invoice 2020-000123 covers the card reader
Drop us a line: {support[at]rivermill.co.uk}
If the boiler fails, ring Dave on {0161 496 0752}
The shop's hotline, {800-555-0162}, is free
My sister's mobile is {07700 900481}, she answers late
Charge the balance to my credit card, {5500 0000 0000 0004}
Comments to {hana.k at lakeview dot edu}, not to the list
Our policy 661-204-8830 ended last year
Between 2008 - 2012 the call centre moved twice
Lot 4471-2290 sold for 1250000 dollars
Temperatures of 1200-1450 degrees melt it
Grid 51.5074 10.1278 marks the well
In 1998 2004 and 2010 the club won
He ran 10000 metres in 28 minutes 14 seconds
Room 204, 1999-2003, is where the call centre was
"""


def test_sentences_written_by_hand():
    marked = SENTENCES.strip().split("\n")
    texts = [line.replace("{", "").replace("}", "") for line in marked]
    fixed = [pii.plain_spans(text) for text in texts]
    added = pii.added_spans(texts, fixed, pii.fitted())
    found = {(i, start, end) for i, own in enumerate(zip(fixed, added, strict=True)) for start, _, end in own[0] + own[1]}
    right = {(i, line.index("{"), line.index("}") - 1) for i, line in enumerate(marked) if "{" in line}
    wrong, missed = ([texts[i][a:b] for i, a, b in sorted(spans)] for spans in (found - right, right - found))
    assert len(found & right) >= 0.95 * len(found), wrong
    assert len(found & right) >= 0.9 * len(right), missed


def test_trees_hold_on_held_back_wordings():
    trees, thresholds = pii.fitted()
    rows, truth = pii._examples(77, 2000, held_back=True)
    chosen = pii._score(trees, rows) >= np.array([thresholds[int(kind)] for kind in rows[:, 0]])
    assert truth[chosen].mean() >= 0.98
    assert truth[chosen].sum() >= 0.8 * truth.sum()


def test_selected_spans_match_a_plain_search():
    rng = random.Random(8)
    for _ in range(300):
        spans = [(a := rng.randrange(60), rng.randrange(4), a + rng.randrange(1, 9)) for _ in range(14)]
        plain, scored = sorted(spans[:5]), [(rng.randrange(4) / 2, span) for span in spans[5:]]
        taken: list = []
        for _, span in sorted(scored, key=lambda s: (-s[0], s[1][0] - s[1][2], s[1])):
            if all(span[2] <= s[0] or s[2] <= span[0] for s in [*plain, *taken]):
                taken.append(span)
        assert pii._select(plain, scored) == taken


def test_a_text_full_of_numbers_takes_seconds():
    text = "or 1000001, call 030-1234567 " * 50_000
    began = time.monotonic()
    (found,) = pii.added_spans([text], [pii.plain_spans(text)], pii.fitted())
    assert len(found) == 50_000
    assert time.monotonic() - began < 60


def test_forms_without_separators_or_dots_in_words():
    texts = {
        "Write to ann.lee[at]mail.com": "email:9:28",
        "tel. 0301234567": "phone:5:15",
        "We met them at noon. Then we left": "",
        "They sold 12345678 of them": "",
    }
    found = pii.added_spans(list(texts), [[]] * len(texts), pii.fitted())
    assert [pii._written(spans) for spans in found] == list(texts.values())


def test_documents(spark):
    texts = [None, "", "Mail a@b.example.com or call (212) 555-0143 now", "order 12-345-678 of 2021", "+1 (212) 555-0143 and 10.0.0.1", "é 4111 1111 1111 1111"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, redacted string")
    found = {r.doc_id: r.f for r in docs.select("doc_id", pii.personal_data(docs["text"]).alias("f")).collect()}
    assert found[2].spans == "email:5:20,phone:29:43"
    assert found[2].base_sha256 == sha256(b"email:5:20").hexdigest()
    assert (found[3].spans, found[0].spans, found[0].redacted) == ("", "", None)
    clean = pii.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()][::2] == [
        None, "", "Mail <email> or call <phone> now", texts[3], "<phone> and <ip>", "é <card>"]
    assert pii.without_personal_data(docs.limit(0)).count() == 0
