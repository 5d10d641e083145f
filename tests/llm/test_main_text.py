"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterdeal.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import create_partitioned_df
from tests.support import collect_sorted_rows

PROSE = "The river rose, slowly at first, and then all at once. Nobody, it seems, had expected it."
ARTICLE = f"<h1>Flood</h1><p>{PROSE}</p><h2>Later</h2><ul><li>Sand<li>Bags</ul><p>{PROSE}<p>End"
TEXT = f"Flood {PROSE} Later Sand Bags {PROSE} End"
MENU = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in ("Home", "News", "Sport")
)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>"
        f"<article>{ARTICLE}</article><aside><p>{PROSE * 9}</aside><footer>{PROSE}</footer>",
        f"<div id=top><ul>{MENU}</ul></div><div class=post>{ARTICLE}</div>"
        f"<div class='user-comments'><p>{PROSE * 9}</p></div><div class=cookieBar>{PROSE}</div>",
        f"<div><ul>{MENU}</ul></div><div>Buy now</div><div><div>{ARTICLE}</div></div>"
        "<div><span>All rights reserved.</span></div>",
        f"<div><div>Site</div><div>{ARTICLE}</div><div><p>About us.</p><p>Jobs</p></div></div>",
        f"<div>Site</div><ul class=top>{MENU}</ul>{ARTICLE}<div>All rights reserved.</div>",
        f"<div class=col-8>{ARTICLE}</div><div class=col-4><p>About us.<p>Jobs</div>",
        f"<table><tr><td class=l><p>Weather: fine<td class=c>{ARTICLE}</table>Imprint",
        f"<form><div class=has-sidebar>{ARTICLE}</div><select><option>A, b.</select></form>",
        f"<main><article>{ARTICLE}<div class=ad>{PROSE}</div><ol>{MENU}</ol>"
        f"<form><p>{PROSE}</form></article></main><div><p>{PROSE * 3}</p></div>",
    ],
    ids="semantic named anonymous columns bare grid table wrapped interrupted".split(),
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == TEXT


def test_punctuation_breaks_tie_between_tag_paths_with_equal_text_length():
    keywords = " ".join(["word"] * 18)
    page = f"<div><p>{PROSE}<p>{PROSE}</div><dl><dd>{keywords}<dd>{keywords}</dl>"
    assert extract_page_text(page) == f"{PROSE} {PROSE}"


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "a &amp;amp; b &lt;p&gt; &#233;&#x41; &copy &bogus;",
            "a &amp; b <p> éA © &bogus;",
        ),
        (
            "<p> un<b>bro</b>ken\n\t line<br>next&nbsp;one </p>",
            "unbroken line next one",
        ),
        ("<p><b>one<br><p>two</p>three", "one two three"),
        ("<p>a<script>x = '</p>'</SCRIPT><style>p {}</style><!-- <p>no -->b", "ab"),
        (
            "<p title='a > b'>1 < 2 <span hidden>no</span><i style='display: none'>no</i>",
            "1 < 2",
        ),
        ("<p>a <svg><path d='m'/><text>no</text></svg>b</div></b>", "a b"),
        ("<header><h1>Own title</h1></header><p>Cut <a href='of", "Own title Cut"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_strips_markup_decodes_entities_and_normalizes_whitespace(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;a!-", "<p>", "</p>", "<td>", "<a>", "<svg>", "<li"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a '", "<!--", "</i>", "<div>x.", "<p a=b c='"]
)
def test_parses_adversarial_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    long_page = f"<p>{PROSE}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (None, "\N{TOOTH}"),
        *[(4, long_page)] * 2,
    ]
    pages_df = create_partitioned_df(
        spark, pages, "page_id int, html string"
    ).withColumn("text", F.lit(0))
    long_text = " ".join([PROSE] * 5000)
    assert collect_sorted_rows(extract_main_text(pages_df).drop("html")) == [
        (None, "\N{TOOTH}", 1),
        *((page_id, "", 0) for page_id in (1, 2, 3)),
        *[(4, long_text, len(long_text))] * 2,
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.where("page_id < 0"))) == []
