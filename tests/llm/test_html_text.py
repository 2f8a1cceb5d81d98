"""The pages here are made up for the tests."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_capture_rows
from tests.support import assert_same_rows, make_df, physical_plan, capture_dir
from ticklane.llm import html_text, queries
from ticklane.llm.html_lines import strip_markup
from ticklane.llm.html_text import extract_main_text

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town was under a foot of water."
SECOND_PARAGRAPH = "Nobody was hurt, though the bakery on the corner will stay shut until its ovens are dry."
BOILERPLATE_TEXT = "Here stands a sentence that belongs to no article, and is long enough to look like prose."
BODY = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Then rain.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nThen rain.\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/a?x=>'>Another page</a></li>" * 8 + "</ul>"

LAYOUTS = {
    "named by tag": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named by class": f"<div id=cookieNotice>{BOILERPLATE_TEXT}</div><div class='post has-sidebar'>{BODY}"
    f"<div class='ad-slot'>{BOILERPLATE_TEXT}</div><div id='comments'><p>{BOILERPLATE_TEXT * 9}</p></div></div>",
    "named both ways": f"<div class='entry-content share-enabled'>{BODY}</div><p>{BOILERPLATE_TEXT}</p>",
    "unnamed": f"<div>{BOILERPLATE_TEXT}</div><div>{LINKS}</div><div>{BODY}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
    "unnamed comments": f"<main><div><h1>Flood</h1></div><div>{BODY[14:]}<div class=k>"
    + f"<div class=z><b>Reader</b><p>{BOILERPLATE_TEXT}</p></div>" * 9,
    "wrapped paragraphs": "<div>"
    + re.sub("(<p>.*?</p>)", r"<div class=w>\1</div>", BODY),
    "flat": f"<p>Hello!</p>{LINKS}{BODY}{LINKS}<p>Made by us</p>",
    "table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td>{BOILERPLATE_TEXT}</td></tr></table>",
    "sections": f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}<p>Then rain.</section>"
    f"<section><p>{SECOND_PARAGRAPH}</section></div><div>{BOILERPLATE_TEXT}</div>",
    "divs as paragraphs": f"<div>{BODY.replace('p>', 'div>')}</div><div>{BOILERPLATE_TEXT}</div>",
    "inside a form": f"<form><div>{LINKS}</div><div>{BODY}</div><button>Send</button></form>",
    "comments as articles": f"<main><article>{BODY}</article><article>{BOILERPLATE_TEXT * 9}</article></main>",
    "article header": f"<article><header><h1>Flood</h1>By us</header>{BODY[14:]}"
    f"<form>Write to us<input></form><p hidden>{BOILERPLATE_TEXT}</p></article>",
    "scripts": f"<title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><script>x='</p>{BOILERPLATE_TEXT}'</script>"
    f"<!-- <p>{BOILERPLATE_TEXT}</p> -->{BODY}<noscript>{BOILERPLATE_TEXT}</noscript><p class='cut",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_dense_spans_extend_from_density_spike_to_next_drop():
    lines, _ = strip_markup(
        f"<p>Hi</p>{LINKS}<p>So.</p><p>{FIRST_PARAGRAPH}</p>{LINKS}<p>{SECOND_PARAGRAPH}</p>"
    )
    spans = html_text.find_dense_spans(lines, window=3, surge=80)
    texts = [[line.text for line in lines[span] if line.text] for span in spans]
    assert texts == [["So.", FIRST_PARAGRAPH], [SECOND_PARAGRAPH]]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_links_within_the_article_are_kept(tag):
    body = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2><a href='#x'>Results</a></h2>{LINKS}<p>{SECOND_PARAGRAPH}</p>"
    page = (
        f"{LINKS}<{tag}>{body}<p>See <a href=x>the whole report</a></p></{tag}>{LINKS}"
    )
    expected = [
        "Flood",
        FIRST_PARAGRAPH,
        "Results",
        *["Another page"] * 8,
        SECOND_PARAGRAPH,
        "See the whole report",
    ]
    assert extract_main_text(page).split("\n") == expected


def test_article_element_keeps_leading_and_trailing_links():
    body = f"<h2><a href=x>Results</a></h2><p>{FIRST_PARAGRAPH}</p><p><a href=y>{SECOND_PARAGRAPH}</a></p>"
    assert (
        extract_main_text(f"{LINKS}<article>{body}</article>{LINKS}")
        == f"Results\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a &amp;lt;\n\t<b>b</b>c &lt;p&gt; <a href=x>d</a> &#233;&#x1F600; 1 < 2 <br>e"
    assert extract_main_text(page) == "a &lt; bc <p> d é😀 1 < 2\ne"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_main_text(f"<p>{FIRST_PARAGRAPH}" * 5000) == "\n".join(
        [FIRST_PARAGRAPH] * 5000
    )
    assert extract_main_text("<div><b>" * 5000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_main_text("<p>&#" + "9" * 5000) == "\ufffd"


HTML_FRAGMENTS = '<p> </p> <div> </div> <article> <h1> <td> <a> </a> <nav> <!-- <![ < > " = & word'.split()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "x"),
        ("", None),
        ("<nav>Menu</nav>", "x"),
        ("<p>Hi", "x"),
        ("<p>Hi", "x"),
    ]
    pages = make_df(spark, rows, "html STRING, text STRING")
    expected = [(page, "Hi" if page == "<p>Hi" else "") for page, _ in rows]
    assert_same_rows(html_text.with_main_text(pages), expected)
    assert html_text.with_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_captured_pages_without_a_shuffle(spark):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    texts = queries.page_texts(spark, capture_dir("sf0.01"))
    assert "Exchange" not in physical_plan(texts)
    assert_same_rows(texts, map(build_expected_row, read_capture_rows("pages")))
