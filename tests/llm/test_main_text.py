"""Tests for main-text extraction on synthetic, hand-written HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import frame

FIRST_PARAGRAPH = "The harbour, which froze in January, reopened on Monday, and the first ferries left at dawn."
SECOND_PARAGRAPH = "Crews said that the ice, thick as it was, had done little harm to the piers or the boats."
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour opens\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
COMMENT_HTML = "<p>Well, I think, honestly, that this, too, is wrong, and I will say so, again.</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another page, number {n}</a></li>' for n in range(20)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>c",
        f'<div><ul>{LINKS_HTML}</ul></div><div class="x1">{ARTICLE_HTML}</div><div>All rights reserved.</div>',
        f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML * 40}</div>',
        f'<main><article>{ARTICLE_HTML}</article><div class="commentList"><article>{COMMENT_HTML * 9}',
        f'<div class="page with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}',
        f'<article class="post comments-open">{ARTICLE_HTML}</article><div id="replies">{COMMENT_HTML * 9}',
        f"<form><div>{ARTICLE_HTML}</div><select><option>Choose</select><button>Send</button></form>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><aside>{COMMENT_HTML}</aside>',
        f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><form>Mail",
        f'<div class="cookie-notice">{COMMENT_HTML * 3}</div><p hidden>x</p><section>{ARTICLE_HTML}</section>',
        f"<div><h1>Harbour opens</h1><div><p>{FIRST_PARAGRAPH}</p></div><p>Yes.</p><div><p>{SECOND_PARAGRAPH}</p></div>",
        f"<article><header><h1>Harbour opens</h1></header><div>{FIRST_PARAGRAPH}<br>Yes.</div><div>{SECOND_PARAGRAPH}",
        f'<title>T</title><script>a="</p><p>"</script><style>p{{}}</style><!-- <p>x -->{ARTICLE_HTML}',
    ],
)
def test_extracts_article_and_drops_boilerplate(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F642; &am 1 < 2</p>",
            "a &lt; b é🙂 &am 1 < 2",
        ),
        (
            "<p>  un<b>bro</b>ken \n\t <a href='x>y'>link</a> here </p>",
            "unbroken link here",
        ),
        (
            "<article><p><b>open<br><p>next<ul><li>one<li>two</ul>",
            "open\nnext\none\ntwo",
        ),
        ("<P>upper</P><SCRIPT>never closed <p>text", "upper"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ('<nav>Home</nav><div class="ad">Buy now, today</div><article></article>', ""),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("just text", "just text"),
        ("", ""),
        (None, ""),
    ],
    ids=range(10),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert (
        extract_main_text("<div><span>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = \" ' & p a li td div article script x ,".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_extracts_main_text_for_every_row(spark):
    schema = "page_id long, html string"
    pages_df = frame(
        spark, [(1, ARTICLE_HTML), (1, ARTICLE_HTML), (None, None)], schema
    )
    assert sorted(pages_df.select(main_text("html")).collect()) == [
        ("",),
        (ARTICLE_TEXT,),
        (ARTICLE_TEXT,),
    ]
    assert frame(spark, [], schema).select(main_text("html")).collect() == []
