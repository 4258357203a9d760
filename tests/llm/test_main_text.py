"""Test main-text extraction on hand-written and held-out pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    generate_text,
    read_rows,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir
from tickloom.llm import jobs
from tickloom.llm.boosting import fit_boosted_trees
from tickloom.llm.main_text import (
    decode,
    fit_main_text_model,
    extract_main_texts,
    with_main_text,
)
from tickloom.llm.page_examples import MARKER, generate_synthetic_pages
from tickloom.llm.tables import read_corpus_table

A, B, C = (generate_text(seed, 60) for seed in "abc")
ARTICLE_HTML = f"<h1>A title</h1><p>{A}</p><h2>Part two</h2><p>{B}</p><p>Short one.</p>"
ARTICLE_TEXT = "\n\n".join(["A title", A, "Part two", B, "Short one."])
NAV_LINKS = "<a href=/>Home</a> <a href=/n>News</a> <a href=/a>About us</a>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>A slogan</p></header><nav>{NAV_LINKS}</nav><main><article>{ARTICLE_HTML}
        <aside>{generate_text(1, 20)}</aside></article><section id="comments"><h3>Comments</h3><article><p>{C}</p></article>
        </section></main><footer><p>{generate_text(2, 15)}</p></footer>""",
    "classes": f"""<div id="cookieBanner">{generate_text(3, 20)}<button>OK</button></div><div class="topMenu">{NAV_LINKS}</div>
        <div class="layout has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad_slot">{generate_text(4, 9)}</div></div>
        <div class="sidebar"><p>{C}</p></div></div><div id="footer">{generate_text(5, 9)}</div>""",
    "bare": f"<div><div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div><ul><li>{NAV_LINKS}<li>{NAV_LINKS}</ul></div></div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td class=footer>{generate_text(6, 9)}</table>",
    "all in a form": f"<form><nav>{NAV_LINKS}</nav><div id=content>{ARTICLE_HTML}</div><footer>{generate_text(7, 9)}</footer></form>",
    "long comments": f"<article>{ARTICLE_HTML}</article><div class=comments>{f'<div class=comment><p>{C}</div>' * 30}</div>",
    "form": f"<article>{ARTICLE_HTML}<form><label>Your name please</label><input><textarea>Type</textarea></form></article>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text_model(read_corpus_table(spark, data_dir("sf0.01"), "pages"))


def extract_text(page, model):
    return extract_main_texts(pa.array([page]), model)[0].as_py()


@pytest.mark.parametrize("corpus", ["sample", "empty"], indirect=True)
def test_html_extraction_job_returns_article_text(spark, corpus):
    expected = []
    for page_id, url, page in read_rows(corpus, "pages", "page_id", "url", "html"):
        blocks = re.search("(?s)<article>(.*)</article>", page)[1].split("<p>")
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.html_extraction(spark, corpus), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layouts_not_in_corpus(model, layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_text(page, model) == ARTICLE_TEXT


def test_block_precision_and_recall_on_held_out_layouts(model):
    pages = generate_synthetic_pages(
        [[generate_text(f"{n} {m}", 8 + 9 * m) for m in range(9)] for n in range(40)],
        300,
        seed=1,
    )
    texts = extract_main_texts(pa.array(pages), model).to_pylist()
    blocks = [block for text in texts for block in text.split("\n\n")]
    assert np.mean([MARKER in block for block in blocks]) > 0.95
    assert "".join(texts).count(MARKER) > 0.97 * "".join(pages).count(MARKER)


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_elements(model):
    page = f"""<article><p>{A}<p> Fish &amp;amp;\n chips&#33;<br>Un<b>break</b>able <!-- <p>no --><i>caf&eacute;</i>
        <script>write("</p>")</script><span hidden>no</span><style>p {{}}</style> 1 < 2<p>{B}</article>"""
    assert (
        extract_text(page, model)
        == f"{A}\n\nFish &amp; chips! Unbreakable café 1 < 2\n\n{B}"
    )


def test_handles_edge_case_pages(spark, tmp_path):
    expected_by_page = {
        None: "",
        "": "",
        "<p> </p><![x <": "",
        A: A,
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    expected_by_page[f"</b>{'<div>' * 20_000}{A}"] = A
    rows = [(None, None, page) for page in expected_by_page] * 2
    result_df = jobs.html_extraction(spark, write_corpus(tmp_path, pages=rows))
    assert_same_rows(
        result_df,
        [(None, None, text, len(text)) for text in expected_by_page.values()] * 2,
    )


def test_preserves_passthrough_columns(spark, model):
    result_df = with_main_text(
        with_passthrough_columns(
            table(spark, "pages", [(1, "u", LAYOUTS["bare"])]), "text"
        ),
        model,
    )
    assert (
        passthrough_columns_preserved(result_df)
        and result_df.first().text == ARTICLE_TEXT
    )


def test_tree_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        parents, logits = np.array([rng.integers(n + 1) for n in range(8)]), rng.normal(
            size=8
        )
        valid_masks = [
            mask
            for mask in map(np.array, product([False, True], repeat=8))
            if (mask <= mask[parents]).all()
        ]
        assert (decode(parents, logits) == max(valid_masks, key=logits.dot)).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)
    trees = fit_boosted_trees(features[:3_000], labels[:3_000])
    assert np.mean((trees.logits(features[3_000:]) > 0) == labels[3_000:]) > 0.93
