"""Main text of web pages by wrapper induction.

Pages of a host share a template. One page of each host is its reference; every
other page's tree is aligned with it by simple tree matching, the pairing of
nodes that keeps order and nesting and matches most of them. Blocks of the
reference whose partners say the same on nearly all pages belong to the template
and are left out; those that vary are content slots. Menus, footers, adverts and
the like may vary too, so elements that declare such a role are left out as well.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged
from shoplens.llm.url_filters import url_host

LEAST_PAGES = 8  # aligned pages of different content from which a block can be called constant
CONSTANT_SHARE = 0.9  # of them that say the same
DEEPEST = 150  # nested elements; what lies deeper counts as part of the element at this depth
CELLS = 250_000  # pairs of siblings looked at one by one; more are weighed by kind, with the same result

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>?|[^<]++|<""", re.S
)
_COMMENTS = re.compile(r"(?<!\S)comments?(?:list\b|[-_])")  # comment-list, comments-area, ...
_ROLE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
CONTENT = frozenset(("article", "main"))
WRAPPERS = frozenset(("form",))  # usually no content, but some sites wrap whole pages in one
DROPPED = frozenset("head nav footer aside button select dialog menu search svg math object audio video canvas".split())
DROPPED_ROLES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p section".split())  # their ids are often made from headings
# An open element that a new one ends, and the elements that keep it open.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
HOLDS_P = ("td", "th", "table", "button", "li", "div", "article", "section", "main", "body")


class Node:
    """A block element, or a run of text (tag "#") between block elements."""

    __slots__ = ("tag", "dropped", "kids", "text", "number")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped, self.kids, self.text, self.number = tag, dropped, [], "", -1


def _declares_dropped_role(tag: str, attributes: str, outside: bool) -> bool:
    """Whether a class, role or id names a dropped role; within content elements only whole names count."""
    found = [(name.lower(), next(filter(None, values), "")) for name, *values in _ROLE.findall(attributes)]
    names = " ".join(value for name, value in found if name != "id" or tag not in TITLED).lower()
    return not DROPPED_ROLES.isdisjoint(re.split(r"[\s_-]+" if outside else r"\s+", names)) or bool(_COMMENTS.search(names))


def _holds_content(node: Node) -> bool:
    """Whether an element, or one in it, is marked as content and not left out."""
    return not node.dropped and (node.tag in CONTENT or any(map(_holds_content, node.kids)))


def _text_size(node: Node) -> int:
    return len(node.text) + sum(_text_size(kid) for kid in node.kids if not kid.dropped)


def parse(html: str) -> Node:
    """The page's block elements and their text; unclosed and stray tags are tolerated."""
    root = Node("html")
    open_nodes: list[Node] = [root]  # block elements and dropped inline ones
    by_role: list[Node] = []
    texts: list[str] = []
    at, size = 0, len(html)

    def end_text() -> None:
        if texts:
            if text := " ".join(unescape("".join(texts)).split()):
                leaf = Node("#")
                leaf.text = text
                open_nodes[-1].kids.append(leaf)
            texts.clear()

    def close(tags: tuple[str, ...], stops: tuple[str, ...]) -> None:
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag in tags:
                end_text()
                del open_nodes[i:]
                return
            if open_nodes[i].tag in stops:
                return

    while at < size:
        token = _TOKEN.match(html, at)
        at = token.end()
        if token[2] is None:
            if token[0][0] != "<" or token[0] == "<":
                texts.append(token[0])
            continue
        tag = token[2].lower()
        if token[1]:
            if tag in BLOCKS or tag in DROPPED:
                close((tag,), ())
        elif tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else size
        elif tag in BLOCKS or tag in DROPPED:
            end_text()
            if tag in BLOCKS:
                close(("p",), HOLDS_P)
            if tag in ENDS:
                close(*ENDS[tag])
            outside = not any(n.tag in CONTENT for n in open_nodes)
            node = Node(tag, tag in DROPPED or (tag == "header" and outside))
            by_name = not node.dropped and (tag in WRAPPERS or (
                bool(token[3]) and tag not in ("html", "body", *CONTENT) and _declares_dropped_role(tag, token[3], outside)))
            parent = open_nodes[-1]
            if len(open_nodes) < DEEPEST:
                parent.kids.append(node)
                if by_name:
                    by_role.append(node)
            elif (node.dropped or by_name) and not parent.dropped:
                node.dropped = True
                parent.kids.append(node)
            else:  # its text goes to the element above
                node.kids, node.dropped = parent.kids, parent.dropped
            if tag not in VOID and not token[3].endswith("/"):
                open_nodes.append(node)
        elif tag == "br":
            texts.append(" ")
    end_text()
    # A page-wide wrapper may carry such a name too: it holds the content and most of the text.
    most = _text_size(root) / 2 if by_role else 0
    for node in by_role:
        node.dropped = not (_holds_content(node) and _text_size(node) > most)
    return root


def _compact(node: Node) -> list:
    """The tree as nested lists: tag with children, or a hash of a text run."""
    return [node.tag, [crc32(k.text.encode()) if k.tag == "#" else _compact(k) for k in node.kids if not k.dropped]]


def _numbered_size(tree: list) -> int:
    return sum(1 if isinstance(k, int) else _numbered_size(k) for k in tree[1])


@functools.lru_cache(64)
def _reference(text: str) -> list:
    return json.loads(text)


def _texts(tree: int | list) -> set[int]:
    """Hashes of all text runs in a compact tree."""
    return {tree} if isinstance(tree, int) else set().union(*map(_texts, tree[1]))


def _only(tree: int | list, texts: set[int], other: int) -> int | list:
    """The tree with ``other`` in place of all text runs but ``texts``."""
    if isinstance(tree, int):
        return tree if tree in texts else other
    return [tree[0], [_only(kid, texts, other) for kid in tree[1]]]


def _weight(theirs: int | list, ours: int | list) -> int:
    """The number of matched nodes of two compact trees, equal texts counting twice."""
    if isinstance(theirs, int) or isinstance(ours, int):
        return 1 + (theirs == ours) if isinstance(theirs, int) and isinstance(ours, int) else 0
    if theirs[0] != ours[0]:
        return 0
    rows, columns = theirs[1], ours[1]
    if len(rows) * len(columns) > CELLS:
        return 1 + _best_pairs_of_long_rows(rows, columns)[0]
    return 1 + _best_pairs(len(rows), len(columns), lambda i, j: (_weight(rows[i], columns[j]), []))[0]


def _best_pairs_of_long_rows(theirs: list, ours: list) -> tuple[int, list[tuple[int, int]]]:
    """What ``_best_pairs`` finds, for rows with too many pairs to look at one by one.

    Most siblings differ only in texts that they don't share, so pairs are weighed
    once per kind of sibling; those with a common text are weighed by themselves,
    unless it is so frequent that it makes a kind. The table is filled by whole
    rows, of which a few are kept; the others are made again on the way back.
    """
    texts = [[_texts(kid) for kid in side] for side in (theirs, ours)]
    counts = [Counter(text for found in side for text in found) for side in texts]
    common = counts[0].keys() & counts[1].keys()
    frequent = {text for text in common if counts[0][text] * counts[1][text] > len(theirs) + len(ours)}
    kinds: list[dict[str, int]] = [{}, {}]
    samples: list[list] = [[], []]
    kind_of: list[list[int]] = [[], []]
    for side, kids in enumerate((theirs, ours)):
        for kid in kids:
            plain = _only(kid, frequent, -1 - side)
            number = kinds[side].setdefault(str(plain), len(samples[side]))
            if number == len(samples[side]):
                samples[side].append(plain)
            kind_of[side].append(number)
    columns = np.array(kind_of[1])
    places: dict[int, list[int]] = {text: [] for text in common - frequent}
    for j, found in enumerate(texts[1]):
        for text in found & places.keys():
            places[text].append(j)

    @functools.cache
    def by_kind(kind: int) -> np.ndarray:
        return np.array([_weight(samples[0][kind], sample) for sample in samples[1]])

    @functools.cache
    def with_common_text(i: int) -> tuple[list[int], list[int]]:
        found = sorted({j for text in texts[0][i] & places.keys() for j in places[text]})
        return found, [_weight(theirs[i], ours[j]) for j in found]

    def following(above: np.ndarray, i: int) -> np.ndarray:
        weights = by_kind(kind_of[0][i])[columns]
        found, own = with_common_text(i)
        weights[found] = own
        now = above.copy()
        np.maximum(above[1:], above[:-1] + weights, out=now[1:])
        return np.maximum.accumulate(now)

    every = isqrt(len(theirs)) + 1
    row, kept = np.zeros(len(ours) + 1, int), []
    for i in range(len(theirs)):
        if i % every == 0:
            kept.append(row)
        row = following(row, i)
    total, chosen, j = int(row[-1]), [], len(ours)
    for part in reversed(range(len(kept))):
        best = [kept[part]]
        for i in range(part * every, min((part + 1) * every, len(theirs))):
            best.append(following(best[-1], i))
        i = len(best) - 1
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((part * every + i, j))
    return total, chosen


def match(tree: list, node: Node, first: int = 0) -> tuple[int, list[tuple[Node, int, bool]]]:
    """Simple tree matching of a reference tree with a page's.

    Returns the number of matched nodes, equal texts counting twice, and the
    matched text runs: the page's, the reference's number and whether they are equal.
    """
    if tree[0] != node.tag:
        return 0, []
    theirs, ours = tree[1], [k for k in node.kids if not k.dropped]
    starts, number = [], first
    for kid in theirs:
        starts.append(number)
        number += 1 if isinstance(kid, int) else _numbered_size(kid)
    hashes = [crc32(k.text.encode()) if k.tag == "#" else None for k in ours]

    def pair(i: int, j: int) -> tuple[int, list[tuple[Node, int, bool]]]:
        kid, own = theirs[i], ours[j]
        if not isinstance(kid, int):
            return match(kid, own, starts[i]) if hashes[j] is None else (0, [])
        if hashes[j] is None:
            return 0, []
        equal = hashes[j] == kid
        return 1 + equal, [(own, starts[i], equal)]

    if len(theirs) * len(ours) > CELLS:
        weight, chosen = _best_pairs_of_long_rows(theirs, [crc if crc is not None else _compact(k) for crc, k in zip(hashes, ours)])
        return 1 + weight, [run for i, j in chosen for run in pair(i, j)[1]]
    weight, matched = _best_pairs(len(theirs), len(ours), pair)
    return 1 + weight, matched


def _best_pairs(rows: int, columns: int, pair: Callable[[int, int], tuple[int, list]]) -> tuple[int, list]:
    """The pairing of two rows of siblings, in order, with the most matched nodes."""
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    pairs = {}
    for i in range(1, rows + 1):
        above, now = best[i - 1], best[i]
        for j in range(1, columns + 1):
            found = pair(i - 1, j - 1)
            if found[0]:
                pairs[i, j] = found[1]
            now[j] = max(above[j], now[j - 1], above[j - 1] + found[0] if found[0] else 0)
    matched, i, j = [], rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            matched += pairs[i, j]
            i, j = i - 1, j - 1
    return best[-1][-1], matched


def _text_runs(node: Node, inside: bool) -> Iterator[Node]:
    """Text runs in page order, within content elements only if ``inside``."""
    for kid in node.kids:
        if kid.tag == "#":
            if not inside:
                yield kid
        elif not kid.dropped:
            yield from _text_runs(kid, inside and kid.tag not in CONTENT)


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of each page, with the equal reference block's number or -1, and all pairings."""
    for batch in batches:
        rows = []
        for html, reference in zip(batch["html"], batch["reference"], strict=True):
            page = parse(html or "")
            same, differing = [], []
            for run, number, equal in match(_reference(reference), page)[1] if reference else ():
                (same if equal else differing).append(number)
                run.number = number if equal else -1
            runs = list(_text_runs(page, _holds_content(page)))
            rows.append(([r.text for r in runs], [r.number for r in runs], same, differing))
        out = pd.DataFrame(rows, columns=["blocks", "numbers", "same", "differing"])
        yield pd.concat([batch[["page_id", "url", "host"]].reset_index(drop=True), out], axis=1)


def _references(pages: DataFrame) -> DataFrame:
    """The shortest real page of each host as a compact tree."""

    def compact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trees = [json.dumps(_compact(parse(html))) for html in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "reference": trees})

    sized = pages.filter("length(html) >= 512 AND host <> ''").select("host", "page_id", F.length("html").alias("size"))
    chosen = staged(sized.groupBy("host").agg(F.min_by("page_id", F.struct("size", "page_id")).alias("page_id")), "chosen")
    trees = pages.join(chosen, ["host", "page_id"], "left_semi").select("host", "html").mapInPandas(compact, "host string, reference string")
    return staged(trees.groupBy("host").agg(F.min("reference").alias("reference")), "references")


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url, text and its length in code points.

    Blocks are in page order, joined by line feeds; white space within a block
    is one space. A null or empty page, or one with no article text, has an
    empty text. Pages without a host, and hosts with few pages, are cleaned by
    the elements' declared roles alone. Pages may be of any length and depth. Repeated rows keep their rows; an empty
    table gives an empty result; other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    schema = (
        "page_id long, url string, host string, blocks array<string>, numbers array<int>, same array<int>, differing array<int>"
    )
    with_reference = hosted.join(_references(hosted), "host", "left")
    aligned = staged(with_reference.mapInPandas(_aligned, schema).withColumn("content", F.xxhash64("blocks")), "aligned")
    # Copies of a page count once, or what they say would seem to be the template.
    distinct = aligned.filter("size(same) + size(differing) > 0").groupBy("host", "content")
    distinct = staged(distinct.agg(F.min(F.struct("same", "differing")).alias("pairs")).select("host", "pairs.*"), "distinct-pages")
    pairings = distinct.select("host", F.explode("same").alias("number"), F.lit(1).alias("equal")).unionByName(
        distinct.select("host", F.explode("differing").alias("number"), F.lit(0).alias("equal"))
    )
    constant = pairings.groupBy("host", "number").agg(F.count("*").alias("n"), F.avg("equal").alias("share"))
    constant = constant.filter((F.col("n") >= LEAST_PAGES) & (F.col("share") >= CONSTANT_SHARE))
    templates = staged(constant.groupBy("host").agg(F.collect_set("number").alias("template")), "templates")
    kept = F.filter("blocks", lambda _, i: ~F.coalesce(F.array_contains("template", F.get("numbers", i)), F.lit(False)))
    text = F.array_join(kept, "\n")
    found = aligned.join(templates, "host", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
