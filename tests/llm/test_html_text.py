import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm.html_text import blocks, extract_text, leanings, learn_blocks, main_text, minimum_cut, neighbours, train_blocks

WEIGHTS = train_blocks(np.zeros((0, 8)), np.zeros(0))
TEXT = "A long sentence, with some words in it. And another one, as long as that."


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=7), st.data())
def test_the_cut_is_the_cheapest_labelling(leaning, data):
    nodes = st.integers(0, len(leaning) - 1)
    edges = [(a, b, w) for a, b, w in data.draw(st.lists(st.tuples(nodes, nodes, st.integers(1, 4)), max_size=10))
             if a != b]

    def cost(labels):
        return (sum(abs(x) for x, stays in zip(leaning, labels) if stays != (x > 0) and x)
                + sum(w for a, b, w in edges if labels[a] != labels[b]))

    assert cost(minimum_cut(list(leaning), edges)) == min(map(cost, product((True, False), repeat=len(leaning))))


@pytest.mark.parametrize("page, expected", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple text, no markup at all.", "plain & simple text, no markup at all."),
    (f"<body><nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>Title</h1><p>{TEXT}<p>x<b>y</b>\n z</article>"
     f"<div class='comments'><p>{TEXT}</p></div><footer>{TEXT}</footer>", f"Title\n{TEXT}\nxy z"),
    (f"<script>var t='</p>';</script><style>p{{}}</style><!-- <p>no</p> --><main><p>{TEXT}</p></main>"
     f"<aside>{TEXT}</aside><div id=\"cookie-notice\">{TEXT}</div><form>{TEXT}</form>", TEXT),
    (f"<div><div><a href=1>one</a> <a href=2>two</a></div><div><p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p></div></div>",
     f"{TEXT}\nYes.\n{TEXT}"),
    (f"<article><p>{TEXT}", TEXT), ("<article><p>1 < 2 &lt; 3</article>", "1 < 2 < 3")])
def test_main_text(page, expected):
    assert main_text(page, WEIGHTS) == expected


@pytest.mark.parametrize("start, end", [
    ("<form id=aspnetForm>", "</form>"), ('<div class="content-sidebar-wrap">', "</div>"),
    ("<form><div class='layout has-sidebar'>", "</div></form>"),
    ("<div class='layout has-sidebar'><article>", "</article></div>")])
def test_a_wrapper_of_the_whole_page_is_no_boilerplate(start, end):
    page = f"<nav><a href=x>Home</a></nav>{start}<p>{TEXT}</p><p>{TEXT}</p><div class=sidebar>{TEXT}</div>{end}<footer>{TEXT}</footer>"
    assert main_text(page, WEIGHTS) == f"{TEXT}\n{TEXT}"


@pytest.mark.parametrize("page", [
    f"<article><p>{TEXT}</p></article><div class=comments><p>{TEXT}</p><p>{TEXT}</p><p>{TEXT}</p></div>",
    f"<article><p>{TEXT}</p></article><div class=related><article>{TEXT}</article><article>{TEXT}</article></div>",
    f"<div class=layout-sidebar><main><p>{TEXT}</p></main></div><aside><article>{TEXT}</article></aside>"])
def test_boilerplate_stays_out_even_if_it_is_longer(page):
    assert main_text(page, WEIGHTS) == TEXT


@pytest.mark.parametrize("before", [
    "<head><title>No</title><meta charset=utf-8><body>", "<html><head><title>No</title><script>no</script>",
    "<svg width='1'/>", "<svg-icon name=x></svg-icon>", "<button-group></button-group>", "<title>No</title>",
    "<svg><path d='M0'><title/><style/></svg>", "<svg><path d='M0'>", "<div><button>No</div>", "<select><option>No</select>",
    "<head><template><p>No</p></template></head>", "<script>'<p>no</p>'</script >", "<button>No<button>No</button>",
    "<svg><foreignObject><p>No</p></foreignObject></svg>"])
def test_hidden_elements_end_where_browsers_end_them(before):
    assert main_text(f"{before}<p>{TEXT}</p><p>{TEXT}</p>", WEIGHTS) == f"{TEXT}\n{TEXT}"


@pytest.mark.parametrize("page, expected", [
    (f"<article><header class='entry-header'><h1>Title</h1></header><p>{TEXT}</p></article>", f"Title\n{TEXT}"),
    (f"<article><p>{TEXT}</p><section id='related-work'><h2>Related work</h2><p>{TEXT}</p></section></article>",
     f"{TEXT}\nRelated work\n{TEXT}"),
    (f"<article class='post comments-open'><p>{TEXT}</p></article><article class='post comments-open'><p>{TEXT}</p></article>",
     f"{TEXT}\n{TEXT}"),
    (f"<article><p>{TEXT}</p><div class='ad-slot'>{TEXT}</div><ul class='share-buttons'><li>Mail</ul><p>{TEXT}</p></article>"
     f"<div class='site-header'>{TEXT}</div><ol class=comment-list><li>{TEXT}</ol>", f"{TEXT}\n{TEXT}"),
    (f"<article><p>{TEXT}</p><ul><li>One</li><li><a href=x>Two</a></li></ul><p>{TEXT}</p></article>", f"{TEXT}\nOne\nTwo\n{TEXT}")])
def test_names_say_what_they_end_in(page, expected):
    assert main_text(page, WEIGHTS) == expected


def test_the_cut_keeps_short_blocks_between_long_ones():
    page = blocks(f"<div><p>{TEXT}</p><p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p><p>{TEXT}</p></div>")
    assert [x > 0 for x in leanings(page, WEIGHTS)] == [True, True, False, True, True]
    assert all(minimum_cut(leanings(page, WEIGHTS), neighbours(page)))


def test_blocks_rebuild_the_text_of_a_long_page():
    page = "<article>" + "".join(f"<p>Paragraph {i}, with text.</p>" for i in range(5_000)) + "</article>"
    assert len(blocks(page)) == 5_000
    assert main_text(page, WEIGHTS).count("\n") == 4_999


def test_pages_in_a_table(spark):
    rows = [(i, f"<nav><a>menu</a></nav><article><p>{TEXT} {i}</p></article><footer>{TEXT}</footer>", "x")
            for i in range(30)] + [(None, None, None), (7, "", None), (7, "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = pages.select("page_id", extract_text(learn_blocks(pages), "html").alias("found")).collect()
    assert sorted(r.found for r in found) == sorted([f"{TEXT} {i}" for i in range(30)] + [""] * 3)
    assert pages.limit(0).select(extract_text(learn_blocks(pages.limit(0)), "html")).collect() == []


def test_the_cut_helps_where_elements_state_no_role(spark, sf001):
    """The pages with all their elements turned into div: their texts alone must tell."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    weights = learn_blocks(pages)
    alone = cut = total = 0
    for (html,) in pages.select("html").collect():
        stated = [b.role > 0 for b in blocks(html)]
        page = blocks(re.sub(r"<(/?)(article|nav|footer)\b", r"<\1div", html))
        leaning = leanings(page, weights)
        alone += sum((x > 0) == content for x, content in zip(leaning, stated))
        cut += sum(stays == content for stays, content in zip(minimum_cut(leaning, neighbours(page)), stated))
        total += len(page)
    assert alone > 0.9 * total and cut > 0.99 * total and cut > alone
