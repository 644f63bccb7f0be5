"""Tests for main-text extraction. All pages in this file are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextbuy.llm.extraction.examples import generate_synthetic_pages
from nextbuy.llm.extraction.main_text import (
    KINDS,
    WORD_KINDS,
    find_best_region,
    extract,
    learn_weights,
    main_text,
)
from nextbuy.llm.jobs import extract_main_text
from nextbuy.sources.workspace import create_local_dataframe
from tests.llm.texts import generate_prose, with_conflicting_columns
from tests.shops import read_rows

FIRST, SECOND, OTHER = (
    generate_prose(random.Random(seed), n_words)
    for seed, n_words in enumerate([70, 60, 25])
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nPart\n{SECOND}\nEnd."
MENU_HTML = (
    '<a href="/">Home</a> | <a href="/a">All the news</a> | <a href="/b">About us</a>'
)
COMMENTS_HTML = f"<div><b>Reader</b><p>{OTHER}</p></div>" * 12
LAYOUTS = {
    "elements": f"<header><h1>Site</h1></header><main><article>{BODY_HTML}</article><aside>{OTHER}</aside></main>",
    "classes": f'<div class="topNav">{MENU_HTML}</div><div class="post">{BODY_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "no names": f"<div>{OTHER}</div><div>{MENU_HTML}</div><div><div>{BODY_HTML}</div><div>{COMMENTS_HTML}</div></div><div>© Us</div>",
    "table": f"<table><tr><td colspan=2>{OTHER}<tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{OTHER}</table>",
    "nested articles": f'<article>{BODY_HTML}<section class="comments"><article>{COMMENTS_HTML}</article></section></article>',
    "unnamed comments": f"<main><article>{BODY_HTML}</article><section><h3>Replies</h3>{COMMENTS_HTML}</section></main>",
    "comments under a heading": f"<div>{BODY_HTML}</div><div><h3>12 Comments</h3>{f'<p>{OTHER}' * 12}</div>",
    "no container": f"<div>{OTHER}</div>{BODY_HTML}<div>© Us</div>",
    "run-together names": f'<div class="cookiebar"><p>{OTHER}</div>{BODY_HTML}<section id="sidenav"><p>{OTHER}</section>',
    "line breaks": "<div>{}</div><div>{}</div><div>© Us</div>".format(
        MENU_HTML, EXPECTED_TEXT.replace("\n", "<br><br>")
    ),
    "two parts": '<div class="story">{}</div>'.format(
        BODY_HTML.replace("<h2>", '</div><div class="story"><h2>')
    ),
    "misleading class": f'<article class="comments-open">{BODY_HTML}</article><aside>{COMMENTS_HTML}</aside>',
    "more links than words": f"<body><div>{MENU_HTML * 99}</div><div>{BODY_HTML.replace('h1', 'h2')}</div></body>",
    "teasers": f"<div><article><p>{OTHER}</p></article></div><div>{BODY_HTML}</div>",
    "wrapping form": f'<body class="sidebar"><form><div class="page has-sidebar">{BODY_HTML}</div><footer>x</footer></form>',
    "interruptions": "<div>{}</div>".format(
        BODY_HTML.replace(
            "<h2>",
            f'<div class="ad-slot"><p>{OTHER}</div><form>Join <input></form><ul>{MENU_HTML}</ul><h2>',
        )
    ),
    "hidden parts": f"<title>x</title><script>a='</p>{OTHER}'</script><!-- <p>x --><p hidden>x</p>{BODY_HTML}<style>p{{}}",
    "own header": f"<article>{BODY_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}<footer>Tags</footer>",
}


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(generate_synthetic_pages(spark))


def test_find_best_region_matches_brute_force():
    rng = random.Random(1)
    for n_blocks in range(1, 40):
        scores = [
            score
            for _ in range(n_blocks)
            for score in (-9 * rng.random(), rng.uniform(-2, 9))
        ]
        sums = [
            sum(scores[start:stop])
            for stop in range(2, len(scores) + 1, 2)
            for start in range(1, stop, 2)
        ]
        assert sum(scores[find_best_region(scores)]) == pytest.approx(max(0, *sums))


def test_learned_weights_have_expected_signs_and_generalize(spark, weights):
    assert all(
        (weight > 0) == (index % len(KINDS) in WORD_KINDS)
        for index, weight in enumerate(weights)
    )
    pages = generate_synthetic_pages(spark, 200, seed=1).collect()
    assert np.mean([extract(page, weights) == text for page, text in pages]) > 0.93


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extract(LAYOUTS[layout], weights) == EXPECTED_TEXT


def test_decodes_entities_and_normalizes_whitespace(weights):
    page = '<ARTICLE><P id="a>b">x &lt;i&gt;\n\t&amp;amp; <b>bo</b>ld&#33;<br>1 < 2<li> <a href=/>caf&eacute;</a><li>'
    assert extract(page, weights) == "x <i> &amp; bold!\n1 < 2\ncafé"


def test_handles_empty_malformed_and_very_long_pages(spark, weights):
    expected = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        "<div>" * 30_000 + "deep": "deep",
        "<p>end</p>" + "</span>" * 30_000 + '<a b="' * 30_000: "end",
        f"<p>&#{'9' * 5000};": "�",
        f"<p>{OTHER}" * 10_000: "\n".join([OTHER] * 10_000),
    }
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [(page,) for page in expected] * 2, "html string")
    )
    assert (
        dict(pages_df.select("html", main_text(F.col("html"), weights)).collect())
        == expected
    )


def test_learn_weights_handles_no_usable_examples(spark):
    weights = learn_weights(
        create_local_dataframe(
            spark, [(None, "a"), ("<p>b", "c")], "html string, text string"
        )
    )
    assert extract(f"<p>{FIRST}</p><p>{SECOND}</p>", weights) == f"{FIRST}\n{SECOND}"


def test_job_returns_article_text_for_each_page(spark, medium_shop):
    expected = []
    for page in read_rows(medium_shop, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(extract_main_text(spark, medium_shop).collect()) == sorted(expected)
