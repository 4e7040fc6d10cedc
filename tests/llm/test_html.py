"""Tests for HTML leaf parsing, the BiLSTM, and text extraction from held-out synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows
from trialframe.llm import jobs, lstm
from trialframe.llm.html_blocks import read_leaves
from trialframe.llm.html_extraction import extract_main_text, standard_labeller
from trialframe.llm.html_layouts import generate_pages

ARTICLE_BLOCKS = [
    "Harbour bridge reopens",
    "The harbour bridge reopened on Monday after two years of repairs, the city council said, and"
    " the first buses crossed it shortly before dawn.",
    "Engineers replaced every cable.",
    "Tolls will stay as they are until spring, when the council means to review them together with"
    " the ferry fares & the price of parking in the old town.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>" for text in ARTICLE_BLOCKS[1:]
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = "<p>I drove over it this morning and must say that the whole thing took far too long.</p>"
MALFORMED_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <button> </b> <b> <![x <!-- <a &#x x".split()
)
PAGES = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><h2>2 responses</h2><article>{COMMENT_HTML}</article>
        <article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside>
        <footer>© Daily</footer>""",
    "named": f"""<div id="cookieBanner"><p>This site stores small files on your device.</p></div>
        <div class="menu">{NAV_LINKS_HTML}</div><div class="wrap"><div class="post-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><h3>About us</h3>{COMMENT_HTML}</div>
        <div class="comment">{COMMENT_HTML}</div></div>
        <div class="footer">Made in the harbour district.</div>""",
    "furniture inside the article": f"""<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.replace(
        "</p><p>", '</p><div class="ad-slot">Fine boots, half price.</div><p>', 1)}
        <form><label>Get our letter</label><input><button>Go</button></form>
        <div class="comments">{COMMENT_HTML}</div></article>""",
    "opaque names": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3">{NAV_LINKS_HTML}</div><div class="x4">© 2020 The Daily</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr></table>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b&#33; &copy;<p> c\n\t<b>d</b>e<br>f ",
            ["a &amp; b! ©", "c de f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        (
            'a<span hidden>b</span><div style="display: none">c</div>d<svg><text>e</svg>',
            ["ad"],
        ),
        ('<a title="a > b">c</a> 1 < 2</i></div>', ["c 1 < 2"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("a<![odd]>b&#" + "9" * 5000 + ';<a href="cut', ["ab�"]),
    ],
    ids=["references", "unseen", "nested", "hidden", "stray marks", "deep", "damaged"],
)
def test_read_leaves_returns_visible_text(page, expected):
    assert [leaf.text for leaf in read_leaves(page)] == expected


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_FRAGMENTS)))
def test_read_leaves_handles_malformed_html(fragments):
    assert all(leaf.text for leaf in read_leaves("".join(fragments)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    shapes = (4, 3), (2, 3, 12), (2, 3, 12), (2, 1, 12), (3,), (2, 1, 3)
    model = lstm.BiLstm(*[rng.normal(size=shape) for shape in shapes])

    def compute_loss(perturbed_model: lstm.BiLstm) -> float:
        logits = perturbed_model.logits(features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = lstm._ForwardPass(model, features, lengths).gradients(labels)
    for name, weights, gradient in zip(model._fields, model, gradients):
        delta = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_lstm_learns_bidirectional_context():
    rng = np.random.default_rng(0)
    masks = [rng.random(rng.integers(5, 20)) < 0.15 for _ in range(400)]
    features = [np.column_stack([mask, ~mask]).astype(np.float32) for mask in masks]
    labels = [(mask.cumsum() > 0) & (mask[::-1].cumsum()[::-1] > 0) for mask in masks]
    model = lstm.train_lstm(features[:300], labels[:300], n_steps=300, width=8)
    logits = model.logits(
        np.concatenate(features[300:]), np.array([*map(len, masks[300:])])
    )
    assert np.mean((logits > 0) == np.concatenate(labels[300:])) > 0.99


def test_accuracy_on_held_out_layouts():
    pages = [read_leaves(page) for page in generate_pages(300, seed=99)]
    true_labels = [leaf.element.label for leaves in pages for leaf in leaves]
    assert (
        np.mean(np.concatenate(standard_labeller().label(pages)) == true_labels) > 0.97
    )


def test_extracts_main_text_from_handwritten_layouts(spark):
    empty_pages = {
        "null": None,
        "empty": "",
        "only a menu": f"<nav>{NAV_LINKS_HTML}</nav>",
    }
    pages_df = spark.createDataFrame(
        [*(PAGES | empty_pages).items()], "layout string, html string"
    )
    actual = dict(collect_rows(extract_main_text(pages_df).select("layout", "text")))
    assert actual == dict.fromkeys(PAGES, "\n\n".join(ARTICLE_BLOCKS)) | dict.fromkeys(
        empty_pages, ""
    )


def test_long_article_is_not_truncated(spark):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 2000}</article><footer>© Daily</footer>"
    actual = (
        extract_main_text(spark.createDataFrame([(page,)], "html string")).first().text
    )
    assert actual.split("\n\n") == ARTICLE_BLOCKS * 2000


def test_report_extracts_article_text_from_sample_pages(spark, larger_sample_dir):
    expected = []
    for page in read_rows(larger_sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, larger_sample_dir), expected)
