"""Tests for main text extraction. All inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from nightaudit.llm import main_text, queries
from nightaudit.llm.dom import Forest
from nightaudit.llm.layouts import generate_labelled_pages
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support.compare import collect_tuples

TITLE = "A day by the sea"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 90)
BODY = f"<p>{FIRST}</p><h2>Later</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE = "\n\n".join([TITLE, FIRST, "Later", SECOND, "The end."])
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
MENU = f"<nav><ul>{LINKS}</ul></nav>"
FOOTER = "<footer>© 2026 The Site</footer>"
TEASER = f"<article><h3><a href=/>Read this next</a></h3><p>{generate_text(4, 20)}</p></article>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under <a href=/>travel</a></footer>
        </article><section id=comments><h2>Two replies</h2><article><p>{OTHER}</p></article>
        <article><p>{OTHER} too</p></article></section></main><aside><p>{OTHER}</p></aside>
        <footer><p>All rights reserved</p></footer>""",
    "named": f"""<body class="single has-sidebar"><div id="cookieNotice">We use cookies, as all do.
        </div><div class="layout with-sidebar"><ul class="mainMenu">{LINKS}</ul><div class="post">
        <h1>{TITLE}</h1><div class="ad-box">Buy one, get one free</div><div class="post-text">{BODY}
        <form><p>Sign up for our letter</p><input></form></div></div><div class="comments">
        <div><p>{OTHER}</p></div></div><div id="sidebar"><p>{OTHER}</p></div></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><div class=q1><h1>{TITLE}</h1>{BODY}</div>
        <div class=q2><h3>More</h3><ul>{LINKS}</ul></div></div><div>© 2026 <a href=/>Imprint</a>""",
    "table": f"""<table><tr><td colspan=2>The Site<tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}
        <tr><td colspan=2>© 2026 The Site</table>""",
    "blog": f"""<div class="content-sidebar-wrap"><article class="post tag-social"><h2>{TITLE}</h2>
        {BODY}</article><div>{TEASER * 3}</div></div>""",
    "plain": f"<h1>{TITLE}</h1>{BODY}",
    "described": f"""{MENU}<h1>{TITLE}</h1><div class="post comments-open">{BODY}</div>{FOOTER}""",
    "within a form": f"<form>{MENU}<div><h2>{TITLE}</h2>{BODY}</div>{FOOTER}</form>",
    "titled comments": f"""{MENU}<article><h1>{TITLE}</h1>{BODY}</article><section class=comments>
        <h1>Comments</h1><p>{OTHER}</p><p>{OTHER} too</p></section>{FOOTER}""",
    "compound names": f"""{MENU}<article><h1>{TITLE}</h1><div class=sharebar>Tell your friends</div>
        {BODY}<div class=cookiebanner>We use cookies</div><div class=usercomments><p>{OTHER}</p>
        </div><div aria-hidden=true>Loading more stories</div></article>{FOOTER}""",
    "open link target": f"{MENU}<a name=top><div><h1>{TITLE}</h1>{BODY}</div>{FOOTER}",
}


@pytest.fixture(scope="module")
def extractor() -> main_text.Extractor:
    return main_text.default_extractor()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(extractor, layout):
    assert extractor.texts([LAYOUTS[layout]]) == [ARTICLE]


def test_boilerplate_only_page_has_no_main_text(extractor):
    page = f"<nav><ul>{LINKS}</ul></nav><article></article><footer>{OTHER}</footer>"
    assert extractor.texts([page, '<div class="ad">Buy now</div>', "Hello"]) == [
        "",
        "",
        "Hello",
    ]


def test_accuracy_on_held_out_layouts(extractor):
    pages, texts = zip(*generate_labelled_pages(300, seed=1))
    assert (
        np.mean(np.array(extractor.texts(pages), object) == np.array(texts, object))
        > 0.93
    )


def test_extracts_articles_from_dataset_pages(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", page[page.index("<article>") : page.index("</article>")]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = queries.read_table(spark, str(data_root / "sf0.01"), "pages")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in collect_tuples(pages)
    ]
    assert (
        collect_tuples(queries.main_texts(spark, str(data_root / "sf0.01"))) == expected
    )


def test_parses_text_blocks_from_malformed_html():
    page = """<title>a <p> title</title><script>x = "</p>"</script><![odd]><!-- <p>no --><p>A &amp;
        <b>b&#111;ld</b>er<br>line<p hidden>unseen<p>two<br> <br>three<ul><li><i>x<li>y &lt;z&gt;
        </ul></div><svg/><select><option>no</select>tail"""
    blocks = [text for text in Forest([page]).texts if text]
    assert blocks == ["A & bolder line", "two", "three", "x", "y <z>", "tail"]


def test_unmatched_end_tags_preserve_word_boundaries():
    texts = Forest(["<div>one</p>two</br>three<br/>four</div>"]).texts
    assert [text for text in texts if text] == ["one", "two three four"]


def test_decode_hierarchy_finds_optimal_consistent_labelling():
    forest = Forest(["<div><p>a</p>b<div><p>c</p>d</div></div>e", "f"])
    parent = forest.parent
    internal_nodes = np.flatnonzero(forest.chars == 0)
    masks = [np.array(labels) for labels in product([False, True], repeat=len(forest))]
    consistent_masks = [
        mask
        for mask in masks
        if (mask <= mask[parent]).all()
        and all(
            mask[(parent == node) & (forest.depth > 0)].any()
            for node in internal_nodes
            if mask[node]
        )
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest))):
        best_mask = max(consistent_masks, key=log_odds.dot)
        assert (
            main_text.decode_hierarchy(forest, log_odds).tolist() == best_mask.tolist()
        )


def test_fit_learns_from_labelled_pages(spark):
    pages = [
        (
            f"<p>{generate_text(i)}</p><aside>{generate_text(-i)}</aside>",
            generate_text(-i),
        )
        for i in range(1, 60)
    ]
    labelled = spark.createDataFrame([*pages, (None, "x")], "html string, text string")
    assert main_text.fit(labelled, max_pages=50).texts([pages[0][0]]) == [pages[0][1]]
    assert main_text.fit(labelled.limit(0)) is main_text.default_extractor()


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    paragraphs = [generate_text(i, 20) for i in range(3_000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}</article>"
    pages = [
        long_page,
        long_page,
        None,
        "",
        "<div>" * 5_000 + FIRST,
        "<<a <",
        *EDGE_CASE_TEXTS,
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*enumerate(pages)], "n int, html string")
    )
    actual = collect_tuples(extractor.extract(df), "n", "text", "row")
    assert [text for _, text, _ in actual[:4]] == ["\n\n".join(paragraphs)] * 2 + [
        "",
        "",
    ]
    assert len(actual) == len(pages) and all(text is not None for _, text, _ in actual)
    assert extractor.extract(df.limit(0)).count() == 0
