"""HTML extraction tests. The pages are synthetic and held out from the decision tree's training set."""

import html
import random
import re

import numpy as np
import pytest

from claimstar.llm.decision_tree import Split, fit_tree
from claimstar.llm.html_extraction import (
    extract_main_text,
    load_labelled_pages,
    train_block_tree,
)
from claimstar.llm.jobs import page_texts, read_table
from tests.llm.corpora import make_documents, collect_results
from tests.llm.layouts import WRAPPERS, random_page
from tests.support import to_tuples

LONG_SENTENCE = "The keeper climbed the stairs every evening to wind the clockwork that turned the great lens until morning."
BODY = f"<p>{LONG_SENTENCE}</p><p>It never failed.</p><p>{LONG_SENTENCE} See <a href='/l'>the log</a>.</p>"
ARTICLE = f"<h1>The light</h1>{BODY}"
POST = f"<h2>The light</h2>{BODY}"
EXPECTED_TEXT = (
    f"The light {LONG_SENTENCE} It never failed. {LONG_SENTENCE} See the log."
)
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/x'>Other things</a></li></ul>"
READER_COMMENT = "<p>What a fine piece, and it reminds me of a holiday that we once had by the sea in the rain.</p>"
LAYOUTS = {
    "semantic": f"<header>{MENU}</header><article>{ARTICLE}</article><aside>{READER_COMMENT}</aside><footer>{READER_COMMENT}",
    "named": f"""<div id=cookieNotice>{READER_COMMENT}</div><div class=entry>{ARTICLE}<div class=ad>{READER_COMMENT}</div></div>
        <div class=comments>{READER_COMMENT * 9}</div>""",
    "unnamed": f"""<div>{MENU}</div><div>{READER_COMMENT}</div>
        <div><div>{ARTICLE}</div><div>{READER_COMMENT * 6}</div></div><div>Imprint</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{READER_COMMENT}</table>",
    "flat": f"<title>Site</title>{MENU}{ARTICLE}<p><a href='/n'>Next page</a></p><p>Made by us</p>",
    "replies inside": f"""<main><article>{ARTICLE}
        <section class=replies><article>{READER_COMMENT}</article></section></article>{MENU}</main>""",
    "unseen": f"""<article>{ARTICLE}<script>a='</p>x'</script>
        <p hidden>{LONG_SENTENCE}</p><form>{READER_COMMENT}</form><!-- {LONG_SENTENCE} --></article>""",
    "flat with furniture": f"<div class=cookies>{READER_COMMENT}</div>{MENU}{ARTICLE}<aside>{READER_COMMENT}</aside><footer>{LONG_SENTENCE}",
    "sections": f"""{MENU}<h1>The light</h1><section><p>{LONG_SENTENCE}</section>
        <section><h2>It never failed.</h2><p>{LONG_SENTENCE} See the log.</section>""",
    "inline adverts": f"""<article>{ARTICLE}<span class=ad>Buy <b>now</b></span>
        <div aria-label=Advertisement>{LONG_SENTENCE}</div><ins class=adslot>Sale</ins></article>""",
    "own header": f"{MENU}<div class=post><header><h1>The light</h1></header>{BODY}</div><div>{READER_COMMENT}</div>",
    "topic classes": f"""<article class='category-social tag-cookies'><h2>The light</h2>{BODY}</article>
        <div class=comments>{READER_COMMENT * 5}</div>""",
    "comments by heading": f"<div>{ARTICLE}<div><h3>3 Comments</h3>{READER_COMMENT * 3}</div></div>",
    "linked headline": f"{MENU}<article><h1><a href='/light'>The light</a></h1>{BODY}</article>",
    "box of links": f"<article>{ARTICLE}<div><h3>See also</h3>{MENU}</div></article>",
    "menu with bars": f"<div><p><a href=/a>Home</a> | <a href=/b>News</a> | <a href=/c>About</a></p>{ARTICLE}</div>",
    "open cells": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{LONG_SENTENCE}</table>",
    "open menu": f"<nav>{MENU}<article>{ARTICLE}</article>",
    "frame named after its sidebar": f"<div class=sidebar-left>{MENU}<div>{POST}</div><div class=sidebar>{READER_COMMENT}",
    "frame between header and footer": f"""<header>{MENU}</header><div class='layout right-sidebar'>
        <article>{POST}</article><aside>{READER_COMMENT}</aside></div><footer>{READER_COMMENT}""",
    "frame outweighed by comments": f"""<div class=content-sidebar-wrap><article>{ARTICLE}</article></div>
        <div id=comments>{READER_COMMENT * 9}</div>""",
    "form as frame": f"<form><nav>{MENU}</nav><div>{POST}</div><div id=footer>{READER_COMMENT}</div></form>",
    "widget as frame": f"<div class=widget><div itemprop=articleBody>{POST}</div></div><div class=widget>{READER_COMMENT}",
    "state classes": f"<article class='post comments-open'>{POST}</article><div id=comments>{READER_COMMENT * 4}</div>",
    "comments without a box": f"<div>{ARTICLE}<h3>3 Comments</h3>{READER_COMMENT * 3}</div>",
    "comments by property": f"<article>{ARTICLE}<div itemprop=comment>{READER_COMMENT}</div></article>",
    "header of lower rank": f"{MENU}<article><header><h2>The light</h2></header>{BODY}<footer>Tags</footer></article>",
    "teasers with headlines": f"""<article>{ARTICLE}</article>
        <div class=related><article><h1>Other things</h1>{READER_COMMENT * 5}</article></div>""",
    "fields without a form": f"<article>{ARTICLE}<fieldset>{READER_COMMENT}</fieldset><label>Mail <input></label></article>",
    "labelled advert": f"<article>{ARTICLE}<div>Advertisement</div><div aria-hidden=true>{READER_COMMENT}</div></article>",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(load_labelled_pages(spark))

    def extract_texts(rows):
        pages_df = make_documents(spark, rows).selectExpr("*", "text AS html")
        return [
            text
            for (text,) in collect_results(extract_main_text(pages_df, tree), "text")
        ]

    return extract_texts


def test_extracts_article_from_unseen_layouts(extract):
    assert dict(
        zip(LAYOUTS, extract(enumerate(LAYOUTS.values())), strict=True)
    ) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_exact_match_rate_on_random_held_out_pages(extract, wrapper):
    rng = random.Random(wrapper)
    pages, articles = zip(*(random_page(rng, wrapper) for _ in range(200)), strict=True)
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                extract(enumerate(pages)), articles, strict=True
            )
        )
        >= 196
    )


def test_keeps_content_with_boilerplate_like_ids_and_classes(extract):
    page = """<article><h1>Notes</h1><h2 id=related-work><a href=#related-work>Related work</a></h2>
        <pre><span class=comment># count</span></pre><p>An <span class=legal>act</span> of 1890</p></article>"""
    assert extract([(1, page), (2, "<p>Hello."), (3, LONG_SENTENCE)]) == [
        "Notes Related work # count An act of 1890",
        "Hello.",
        LONG_SENTENCE,
    ]


def test_keeps_section_headings_and_link_dense_sentences(extract):
    expected_by_fragment = {
        f"<section><header><h2>Part</h2></header><p>{LONG_SENTENCE}</section>": f"Part {LONG_SENTENCE}",
        f"<h2 class=section-header>Part</h2><p>{LONG_SENTENCE}": f"Part {LONG_SENTENCE}",
        f"<h2>Comments</h2><p>{LONG_SENTENCE}<h2>Loops</h2><p>{LONG_SENTENCE}": f"Comments {LONG_SENTENCE} Loops {LONG_SENTENCE}",
        "<p>See <a href=/a>the report of the board</a> and <a href=/b>its annex</a>.": (
            "See the report of the board and its annex."
        ),
    }
    pages = [
        f"<article>{ARTICLE}{fragment}</article>" for fragment in expected_by_fragment
    ]
    assert extract(enumerate(pages)) == [
        f"{EXPECTED_TEXT} {text}" for text in expected_by_fragment.values()
    ]


def test_boilerplate_only_pages_return_empty_text(extract):
    pages = [
        f"<header>{MENU}</header><div id=sidebar><h3>About</h3>{READER_COMMENT * 3}</div><footer>{READER_COMMENT}</footer>",
        f"{MENU}<div class=comments><article>{READER_COMMENT}<footer>A reader</footer></article></div>",
    ]
    assert extract(enumerate(pages)) == ["", ""]


def test_tree_does_not_overfit_label_noise():
    features = np.arange(40.0).reshape(-1, 1)
    labels = (features[:, 0] >= 20) ^ np.isin(features[:, 0], [7, 8, 31])
    assert fit_tree(features, labels, depth=8, leaf_size=1) == Split(
        0, 19.5, False, True
    )


def test_normalizes_html_entities_whitespace_and_inline_markup(extract):
    page = "<article><h1> Fish &amp;\n chips </h1><p>H<sub>2</sub>O<br>caf&eacute;&#33; <b>&lt;b&gt;<p><![if x]>end"
    assert extract([(1, page)]) == ["Fish & chips H2O café! <b> end"]


def test_handles_edge_cases_and_deeply_nested_html(extract):
    nested_html = "<article>" + "<div><b>one more word " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, LAYOUTS["flat"]),
        (3, LAYOUTS["flat"]),
        (4, f"<nav>{MENU}</nav></p></x><"),
        (None, nested_html),
    ]
    assert extract(rows) == [
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "",
        " ".join(["one more word"] * 20_000),
    ]
    assert extract([]) == []


def test_tree_rejects_all_blocks_when_training_set_is_empty(spark):
    assert train_block_tree(load_labelled_pages(spark).limit(0)) is False


def test_job_extracts_all_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, markup in to_tuples(read_table(spark, sample_dir, "pages")):
        article = re.search("(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(to_tuples(page_texts(spark, sample_dir))) == sorted(expected)
