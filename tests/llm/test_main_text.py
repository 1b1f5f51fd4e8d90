"""Main text of pages: layouts the classifier has not seen, broken markup and odd rows."""

from __future__ import annotations

import time

import pytest

from saleslake.llm.main_text import grow, labelled, main_text, with_main_text

TREE = grow(*labelled())
LONG = "Harbour towns of the north kept their records in two languages for nearly three hundred years."


def test_tree_learns_its_sketches():
    rows, labels = labelled()
    assert (TREE.decide(rows) == labels).all()


@pytest.mark.parametrize("html, want", [
    # Made-up pages.
    (f"""<!doctype html><title>T</title><body class="has-sidebar"><header><h1>Site</h1></header>
     <div id="side-menu"><a href=/>Home</a></div><article class='post comments-open'><h1>A &lt;b&gt; &amp; c</h1>
     <p>One<br>two\n\t three<b>four</b><p>{LONG}<script>if (a<b) "</p>"</script><!-- <p>no --></p>
     <div class="google-ad">{LONG}</div><p><a href="x>y">Short</a></p></article>
     <section class="comment-list"><article><p>{LONG}</p></article></section><footer>&copy; {LONG}</footer>""",
     f"A <b> & c\nOne two threefour\n{LONG}\nShort"),
    (f"<nav><a>Home</a><article><p>Menu never closed</p><p>{LONG}</article><form>Name <input></form>",
     f"Menu never closed\n{LONG}"),
    # No part is marked: words and links decide.
    (f"<div><a>News</a> <a>Sport</a></div><div><h1>Records of the northern towns</h1><div>{LONG * 3}</div>"
     f"<div>{LONG * 4}</div></div><ul><li><a>More news</a><li><a>Older news</a></ul>",
     f"Records of the northern towns\n{LONG * 3}\n{LONG * 4}"),
    ("<main>5 < 6 &nbsp;&eacute;&#x41 &am", "5 < 6 \xa0éA &am"),
    ("plain words", ""), ("", ""), (None, ""),
])
def test_page(html, want):
    assert main_text(html, TREE) == want


@pytest.mark.parametrize("part", ["<", '<a href="', "<!--", "<b>", "<p class='", "<div>", "</p>", "&#", "<a b='c\""])
def test_hostile_pages_take_linear_time(part):
    start = time.perf_counter()
    main_text(part * (1_000_000 // len(part)), TREE)
    assert time.perf_counter() - start < 20


def test_table_with_odd_rows(spark):
    long = " ".join(["word"] * 300_000)
    rows = [(1, "<main><p>a</p>", "clash"), (1, "<main><p>a</p>", "clash"), (None, None, None), (2, "", ""),
            (3, f"<article>{long}</article>", "")]
    df = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = sorted((r.page_id or 0, r.main_text) for r in with_main_text(df).collect())
    assert got == [(0, ""), (1, "a"), (1, "a"), (2, ""), (3, long)]
    assert with_main_text(df.limit(0)).isEmpty()
