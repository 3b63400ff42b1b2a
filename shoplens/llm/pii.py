"""Personal data in documents: fixed patterns, and boosted trees for the rest.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their plain forms. Other forms (phone numbers without a country
code, cards written with dots, addresses with "at" and "dot") can't be told from
order numbers or versions by a pattern alone. Generous generators propose them
as candidate spans, overlapping ones included; gradient-boosted trees score each
by its format and the words around it; a threshold per kind, set on sentences
whose wordings are held back from training, selects the spans to add.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_right
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pii_examples import made_up_sentences

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's number, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit: no later start can match more.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: groups of digits with separators, or one long group; address-like words
# from every word on, so that an address is also tried where "me at" stands before it.
_NUMBER = re.compile(
    r"(?<![0-9A-Za-z])(?:\(?[0-9]{1,8}(?:\)? ?[ ./-] ?\(?[0-9]{2,8}|\) ?[0-9]{2,8})+|[0-9]{7,15})(?![0-9A-Za-z])"
)
_WRITTEN = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?=([A-Za-z0-9._%+-]{1,64}(?:@| ?[\[(] ?at ?[\])] ?| at )[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(] ?dot ?[\])] ?| dot )[A-Za-z0-9-]{2,63}){1,4}))"
)
_GROUP = re.compile(r"\(?[0-9]+\)?")
_AROUND = 40  # characters before and after a span whose words count

_PHONE_WORDS = re.compile(r"\b(?:phone|landline|hotline|voicemail|tel|call|fax|mobile|cell|dial|ring|reach|text|number is|telefon|ruf|handy|téléphone|tél|appelez|teléfono|llama|móvil|sms|whatsapp)\b", re.I)
_CARD_WORDS = re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta|cc)\b", re.I)
_MAIL_WORDS = re.compile(r"\b(?:e-?mail|mail|contact|write|reach|address|correo|courriel|schreib|escribe)\b", re.I)
_OTHER_WORDS = re.compile(r"\b(?:order|invoice|ticket|tracking|parcel|shipment|policy|licen[cs]e|batch|account|case|version|isbn|issn|part|model|serial|ref|patent|bestellung|commande|pedido|pages?|score|no|id|item|range|code|grid|position)\b|[$€£#=]", re.I)
_UNITS = re.compile(r"^ ?(?:copies|people|users|dollars|euros?|units|rows|items|points|votes|bytes|km|metres|years|times|%|[$€£])", re.I)
_NO_NAMES = frozenset("me us them him her you it there here look stay met meet again sat was is are be and write call".split())
_ENDINGS = frozenset("com org net edu gov info io de fr es it eu uk co ch at nl us ca".split())


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Spans of the four patterns, leftmost and without overlap within a kind."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, 0, end))
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data in another form; they may overlap."""
    found = set()
    for match in _NUMBER.finditer(text):
        # Numbers may stand next to each other: try the run, the run without its
        # first or last group, and what stands between its spaces.
        groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, match.start(), match.end())]
        runs = [groups, groups[1:], groups[:-1]] if len(groups) <= 8 else []
        own = groups[:1]
        for group in groups[1:]:
            if " " in text[own[-1][1] : group[0]]:
                runs.append(own)
                own = []
            own = [*own, group] if len(own) < 8 else own
        for run in [*runs, own]:
            if run:
                start, end = run[0][0], run[-1][1]
                size = len(_digits(text[start:end]))
                found.update([(start, 3, end)] * (7 <= size <= 15) + [(start, 2, end)] * (12 <= size <= 19))
    found.update((match.start(1), 0, match.end(1)) for match in _WRITTEN.finditer(text))
    return sorted(found)


def _is_date(sizes: list[int], numbers: list[int]) -> bool:
    """Whether the groups start as a calendar date does, in either order."""
    if len(numbers) < 3:
        return False
    year, month, day = numbers[:3] if sizes[0] == 4 else numbers[2::-1]
    return 1000 <= year < 2200 and 1 <= min(month, day) <= 12 and max(month, day) <= 31


def features(text: str, span: Span) -> list[float]:
    """Format of the span, and what the words around it are about."""
    start, kind, end = span
    inside, before, after = text[start:end], text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
    words = [len(p.findall(before)) for p in (_PHONE_WORDS, _CARD_WORDS, _MAIL_WORDS, _OTHER_WORDS)]
    if kind == 0:
        names = re.findall(r"[A-Za-z0-9-]+", inside)
        written = len(re.findall(r"[\[(] ?(?:at|dot) ?[\])]", inside)), len(re.findall(r" (?:at|dot) ", inside))
        return [kind, *written, inside.count("@"), names[0].lower() in _NO_NAMES, names[-1].lower() in _ENDINGS, " the " in inside, *words, *[0] * 16]
    groups = re.findall(r"[0-9]+", inside)
    sizes, digits = [len(g) for g in groups], "".join(groups)
    years = sum(len(g) == 4 and g[:2] in ("17", "18", "19", "20") for g in groups)
    near = before[-3:].strip(" ()./-")[-1:].isdigit() or after[:3].strip(" ()./-")[:1].isdigit()  # part of a longer run
    return [
        kind, 0, 0, 0, 0, 0, 0, *words, len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes), luhn(digits),
        years, _is_date(sizes, [int(g) for g in groups]), sizes[-3:] == [3, 3, 4], digits[0] == "0", inside[0] == "(",
        inside.count("."), inside.count(" "), near, bool(_UNITS.match(after)),
    ]


def _examples(seed: int, size: int, held_back: bool) -> tuple[np.ndarray, np.ndarray]:
    """Features of the candidates in made-up sentences, and which are personal data."""
    rows, labels = [], []
    for text, kind, start, end in made_up_sentences(random.Random(seed), size, held_back, luhn):
        for span in candidates(text):
            rows.append(features(text, span))
            labels.append(kind is not None and span == (start, KINDS.index(kind), end))
    return np.array(rows, dtype=np.float64), np.array(labels)


Tree = list[tuple[int, float, float]]  # feature, bound, value by node; children of i are 2i+1 and 2i+2


def _fit_tree(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Tree:
    """A regression tree for one boosting step, with Newton leaf values."""
    tree: Tree = [(-1, 0.0, 0.0)] * (2 ** (depth + 1) - 1)
    rows = {0: np.arange(len(x))}
    for node in range(len(tree)):
        if node not in rows:
            continue
        own = rows[node]
        g, h = gradient[own].sum(), weight[own].sum()
        best = (1e-6, -1, 0.0)
        for f in range(x.shape[1]) if 2 * node + 2 < len(tree) else ():
            for bound in np.unique(x[own, f])[:-1]:
                left = own[x[own, f] <= bound]
                gl, hl = gradient[left].sum(), weight[left].sum()
                best = max(best, (gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1), f, float(bound)))
        tree[node] = (best[1], best[2], g / (h + 1))
        if best[1] >= 0:
            low = x[own, best[1]] <= best[2]
            rows[2 * node + 1], rows[2 * node + 2] = own[low], own[~low]
    return tree


def _score(trees: list[Tree], rows: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """The trees' summed values for each row."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for tree in trees:
        feature, bound, value = (np.array(column) for column in zip(*tree, strict=True))
        node = np.zeros(len(rows), dtype=np.int64)
        while (inner := feature[node] >= 0).any():
            below = rows[every, feature[node]] <= bound[node]
            node = np.where(inner, 2 * node + np.where(below, 1, 2), node)
        total += rate * value[node]
    return total


Model = tuple[list[Tree], dict[int, float]]


@functools.cache
def fitted(size: int = 6000, rounds: int = 40, depth: int = 4, precision: float = 0.99) -> Model:
    """Boosted trees fitted on ``size`` sentences, and the threshold of each kind.

    A threshold is the lowest score from which at least ``precision`` of the
    candidates in held-back sentences are personal data.
    """
    x, y = _examples(1, size, held_back=False)
    score, trees = np.zeros(len(x)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        trees.append(_fit_tree(x, y - chance, chance * (1 - chance), depth))
        score += _score(trees[-1:], x)
    held, truth = _examples(2, size, held_back=True)
    scores, thresholds = _score(trees, held), {}
    for kind in range(len(KINDS)):
        own = held[:, 0] == kind
        order = np.argsort(-scores[own], kind="stable")
        value, right = scores[own][order], np.cumsum(truth[own][order])
        last = np.append(value[1:] != value[:-1], True)[: len(value)]  # equal scores pass together
        good = value[last & (right >= precision * np.arange(1, len(value) + 1)) & (value > 0)]
        thresholds[kind] = float(good.min()) if len(good) else np.inf
    return trees, thresholds


def _select(plain: list[Span], scored: list[tuple[float, Span]]) -> list[Span]:
    """The best-scored spans that touch neither a plain one nor a better one."""
    starts, ends, taken = [], [], []  # the places in use, in order and apart
    for start, _, end in plain:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for _, span in sorted(scored, key=lambda s: (-s[0], s[1][0] - s[1][2], s[1])):
        at = bisect_right(ends, span[0])
        if at == len(ends) or span[2] <= starts[at]:
            starts.insert(at, span[0])
            ends.insert(at, span[2])
            taken.append(span)
    return taken


def added_spans(texts: list[str], plain: list[list[Span]], model: Model) -> list[list[Span]]:
    """For each text, the candidates above their threshold that touch no other span."""
    trees, thresholds = model
    found = [(i, span) for i, text in enumerate(texts) for span in candidates(text)]
    scored: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for at in range(0, len(found), 10_000):  # long texts don't hold all features at once
        part = found[at : at + 10_000]
        scores = _score(trees, np.array([features(texts[i], span) for i, span in part], dtype=np.float64))
        for (i, span), score in zip(part, scores.tolist(), strict=True):
            if score >= thresholds[span[1]]:
                scored[i].append((score, span))
    return [_select(*own) for own in zip(plain, scored, strict=True)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(text: Column) -> Column:
    """Struct of counts per plain kind, ``base_sha256``, ``spans`` and ``redacted``.

    Spans are written ``kind:start:end`` in code points, in order; ``redacted``
    is the text with every span replaced by its kind in angle brackets. A null
    text has no spans and stays null.
    """
    model = fitted()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, redacted string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows, whole = [], [text or "" for text in texts]
        fixed = [plain_spans(text) for text in whole]
        for text, plain, added in zip(texts, fixed, added_spans(whole, fixed, model), strict=True):
            spans = sorted(plain + added)
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(KINDS))]
            rows.append((*counts, sha256(_written(plain).encode()).hexdigest(), _written(spans), redact(text, spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "redacted"])

    return find(text)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced; of overlapping spans the first names the gap."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; all rows and columns stay."""
    found = docs.select(F.struct("*").alias("row"), personal_data(F.col("text"))["redacted"].alias("redacted"))
    return found.select(*[F.col("redacted").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
