"""Main text: markup cases, alignment, and templates learned from a host's pages."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from shoplens.llm import html_text

CASES = {
    None: "", "": "", "plain text": "plain text",
    "<p>a &amp; b&nbsp; c<p>d<br>e <b>f</b>g<ul><li>x<li>y</ul>": "a & b c\nd e fg\nx\ny",
    "<header>h</header><article><header><h1>T</h1></header><p>a</p><div class='comments'><p>no</p></div></article><p>out</p>": "T\na",
    "<body class='has-sidebar'><div class='sidebar-left'><main>kept &lt;b&gt;</main></div><div id=ad-1>no": "kept <b>",
    "<article><section id='related-work'><h2 id=search-and-rescue>A</h2><p class='social-history'>b</p></section><div class='x related'>no</div></article>": "A\nb",
    "<h2 id='notices'>C</h2><p>d</p><div id='social-links'>no</div>": "C\nd",
    "<script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><div>1 < 2</div><form>no</form>": "1 < 2",
    "<form class=page><div>Menu</div><article><h1>T</h1><p>in a form</p></article></form>": "T\nin a form",
    "<div><p>The story of the day.</p></div><aside><article>Teaser</article></aside>": "The story of the day.",
    "<div><p>Another story of the day.</p></div><div class=related><article>Teaser</article></div>": "Another story of the day.",
    "<article><p>a b</p><div class='comment-list'>no</div><div class=comments-area>no</div><p class=commentary>c</p></article>": "a b\nc",
    "<table><tr><td>a<td>b<tr><td>c</table><a title='x>y'>d</a></zz><p": "a\nb\nc\nd<p",
}


def test_markup_cases(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.com/", h, "x") for i, h in enumerate(CASES)] * 2, "page_id long, url string, html string, host string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(pages).collect()}
    assert got == {i: (t, len(t)) for i, t in enumerate(CASES.values())}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_constant_blocks_are_template_and_varying_ones_content(spark):
    words = ["one", "two", "three", "four", "five", "six"]

    def page(i: int) -> str:
        paragraphs = "".join(f"<p>Text {words[(i + k) % 6]} of page {i}. {'More words. ' * 40}</p>" for k in range(1 + i % 4))
        return f"<div><span>Our shop</span></div><div><ul><li>Home<li>News</ul></div><div>{paragraphs}</div><div>All rights reserved</div>"

    rows = [(i, "http://shop.com/a", page(i)) for i in range(24)] + [(99, None, page(1)), (100, "http://few.com/", page(2))]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(24):
        assert len(got[i].split("\n")) == 1 + i % 4
        assert "shop" not in got[i] and "Home" not in got[i] and "reserved" not in got[i]
    assert got[99].startswith("Our shop\nHome\nNews\nText")
    assert got[100].endswith("All rights reserved")


def test_an_article_on_most_pages_of_a_host_is_no_template(spark):
    page = lambda i: f"<div>Menu</div><article><h1>Title {i}</h1><p>{f'Words of page {i}. ' * 40}</p></article>"
    rows = [(i, f"http://copies.com/{i}", page(0)) for i in range(10)]
    rows += [(100 + i, f"http://mixed.com/{i}", page(max(0, i - 90))) for i in range(100)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 110
    for r in found:
        i = max(0, r.page_id - 190)
        assert r.text == f"Title {i}\n" + " ".join([f"Words of page {i}."] * 40)


def test_matching_keeps_order_and_counts_nodes():
    tree = html_text._compact(html_text.parse("<div>a</div><div><p>b</p><p>c</p></div>"))
    size, matched = html_text.match(tree, html_text.parse("<div>x</div><div><p>c</p></div><div>a</div>"))
    assert size == 1 + (1 + 1) + (1 + 1 + 2)
    assert sorted((n.text, number, same) for n, number, same in matched) == [("c", 2, True), ("x", 0, False)]


def most_matched(tree: list, node) -> int:
    """Tree matching by trying every pairing of children that keeps their order."""
    if tree[0] != node.tag:
        return 0
    def weight(kid, own):
        if isinstance(kid, int) or own.tag == "#":
            leaf = html_text._compact(html_text.parse(own.text))[1][0] if own.tag == "#" else None
            return 0 if leaf is None or not isinstance(kid, int) else 1 + (leaf == kid)
        return most_matched(kid, own)
    theirs, ours = tree[1], node.kids
    return 1 + max(
        sum(weight(a, b) for a, b in zip(left, right))
        for n in range(min(len(theirs), len(ours)) + 1)
        for left in itertools.combinations(theirs, n) for right in itertools.combinations(ours, n))


@pytest.mark.parametrize("cells", [html_text.CELLS, 4])
def test_matching_equals_trying_every_pairing(monkeypatch, cells):
    """However many siblings are looked at one by one."""
    monkeypatch.setattr(html_text, "CELLS", cells)
    rng = random.Random(4)

    def page(depth: int) -> str:
        kids = [rng.choice(["a", "b", "<hr>"]) if depth == 0 or rng.random() < 0.4 else page(depth - 1) for _ in range(rng.randint(0, 4))]
        return f"<{(tag := rng.choice(['div', 'section']))}>{'<hr>'.join(kids)}</{tag}>"

    for _ in range(60):
        tree, other = html_text._compact(html_text.parse(page(1))), html_text.parse(page(1))
        found, best = html_text.match(tree, other)[0], most_matched(tree, other)
        assert found == best


def test_long_rows_of_siblings_are_matched_like_short_ones(monkeypatch):
    """The same text runs are paired, whatever number of siblings counts as long."""
    rng = random.Random(6)

    def page(n: int) -> str:
        kinds = ["<p>{}</p>", "<div><p>{}</p><p>Reply</p></div>", "{}<hr>", "<div>{}<ul><li>{}<li>Share</ul></div>"]
        return "".join(rng.choice(kinds).replace("{}", f"Text {rng.randrange(30)}") for _ in range(n))

    for _ in range(30):
        tree, other = html_text._compact(html_text.parse(page(rng.randint(5, 40)))), page(rng.randint(5, 40))
        found = []
        for cells in (html_text.CELLS, 30, 0):
            with monkeypatch.context() as patch:
                patch.setattr(html_text, "CELLS", cells)
                size, runs = html_text.match(tree, html_text.parse(other))
                found.append((size, sorted((number, run.text, equal) for run, number, equal in runs)))
        assert found[0] == found[1] == found[2]


def test_deep_and_long_pages(spark):
    deep = "<div>" * 5_000 + "<p>deep</p><nav>no</nav>" + "</div>" * 5_000 + "<p>end</p>"
    words = lambda i: "".join(f"<p>Paragraph {k} of page {i}.</p>" for k in range(20_000))
    rows = [(0, "http://deep.com/", deep)] + [(i, "http://long.com/", f"<div>Menu</div>{words(i)}<div>Imprint</div>") for i in range(1, 11)]
    start = time.time()
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "deep\nend"
    for i in range(1, 11):
        assert got[i] == "\n".join(f"Paragraph {k} of page {i}." for k in range(20_000))
    assert time.time() - start < 120
