"""Tests for exact article extraction across page layouts. All pages are synthetic, some deliberately malformed."""

import random

import pytest

from reelspark.llm.main_text import extract_content_blocks, extract_main_text
from tests.llm.corpora import TextGenerator, add_conflicting_columns
from tests.support import assert_rows_equal, create_df

_TEXT_GENERATOR = TextGenerator(12)
_TEXTS = [
    _TEXT_GENERATOR.text(60),
    "Short.",
    _TEXT_GENERATOR.text(90),
    _TEXT_GENERATOR.text(40),
]
_PARAGRAPHS = "".join(f"<p>{text}</p>" for text in _TEXTS)
_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in _TEXT_GENERATOR.words(12))
    + "</ul>"
)
_COMMENT_TEMPLATE = (
    '<div><div><a href="/reader">Reader</a> on Monday</div><p>{}</p></div>'
)


def _generate_boilerplate(template: str, n_blocks: int = 1, n_words: int = 25) -> str:
    return "".join(
        template.format(_TEXT_GENERATOR.text(n_words)) for _ in range(n_blocks)
    )


LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{_LINKS}</header><main><article><header><h1>Title</h1><p>By A</p></header>
        {_PARAGRAPHS}{_generate_boilerplate("<footer><p>{}</p></footer>")}</article>{_generate_boilerplate("<aside><p>{}</p></aside>", 1, 400)}
        <section id="comments">{_generate_boilerplate("<article><p>{}</p></article>", 30)}</section></main>
        <form><p>Sign up, today.</p><input><button>Go</button></form>""",
    "named containers": f"""<div class="page has-sidebar"><div class="cookieNotice">{_generate_boilerplate("<p>{}</p>")}</div>
        <div class="story"><h1>Title</h1><div class="text">{_PARAGRAPHS}<div class="ad-box"><p>Buy, now.</p></div></div>
        </div><div class="sidebar">{_generate_boilerplate("<p>{}</p>", 12)}</div></div>""",
    "meaningless names": f"""<div class="xa">{_LINKS}</div>{_generate_boilerplate('<div class="xb"><p>{}</p></div>')}
        <div class="xc"><h1>Title</h1>{_PARAGRAPHS}<div class="xd">Buy, now.</div>{_LINKS}</div>
        <div class="xe"><h3>Replies</h3>{_generate_boilerplate('<div class="xf"><b>Reader</b><p>{}</p></div>', 10)}</div>""",
    "one long reply and two titles": f"""<div class="xa"><h1>Site</h1></div><div class="xc"><h1>Title</h1>{_PARAGRAPHS}
        </div>{_generate_boilerplate('<div class="xe"><p>{}</p></div>', 1, 220)}""",
    "title apart and loose text": f"""<div class="xa"><h1>Title</h1></div>
        <div class="xc"><p>{_TEXTS[0]}</p>{_TEXTS[1]}<p>{_TEXTS[2]}</p></div>{_generate_boilerplate('<div class="xd">{}</div>')}
        <div class="xc"><p>{_TEXTS[3]}</p></div>""",
    "replies in a list": f"""<div class="xc"><h1>Title</h1>{_PARAGRAPHS}</div>
        <div class="xe"><ol>{_generate_boilerplate("<li>{}</li>", 8)}</ol></div>""",
    "no names": f"""<div>{_LINKS}</div>{_generate_boilerplate("<div><p>{}</p></div>")}<div><h1>Title</h1>{_PARAGRAPHS}</div>
        {_generate_boilerplate("<div><p>{}</p></div>")}""",
    "no names in a wrapper": f"""<div><div>{_LINKS}</div>{_generate_boilerplate("<div><p>{}</p></div>")}
        <div><h1>Title</h1>{_PARAGRAPHS}</div>{_generate_boilerplate("<div><p>{}</p></div>")}</div>""",
    "table and line breaks": f"""<table><tr><td>{_LINKS}<td><h1>Title</h1>{"<br><br>".join(_TEXTS)}
        {_generate_boilerplate("<td>{}")}<tr>{_generate_boilerplate("<td>{}")}</table>""",
    "paragraphs as divs": f"""<div class="a">{_LINKS}</div><div class="b"><h1>Title</h1>
        {"".join(f'<div class="c">{text}</div>' for text in _TEXTS)}</div>{_generate_boilerplate('<div class="d">{}</div>')}""",
    "sections": f"""<article><h1>Title</h1><p>{_TEXTS[0]}</p><section><h2>{_TEXTS[1]}</h2><p>{_TEXTS[2]}</p></section>
        <div class="more"><blockquote><p>{_TEXTS[3]}</p></blockquote></div></article>""",
    "numbered columns": f"""<div class="row"><div class="col-8"><h1>Title</h1>{_PARAGRAPHS}</div>
        <div class="col-4"><h3>About</h3>{_generate_boilerplate("<p>{}</p>", 2)}</div></div>""",
    "numbered ids": f"""{_generate_boilerplate('<div id="c1"><p>{}</p></div>')}<div id="c2"><h1>Title</h1>{_PARAGRAPHS}</div>
        {_generate_boilerplate('<div id="c3"><p>{}</p></div>')}""",
    "numbered paragraphs": f"""<div class="b"><h1>Title</h1>
        {"".join(f'<div class="part-{i}">{text}</div>' for i, text in enumerate(_TEXTS))}</div>""",
    "long replies beside the article": f"""<main><article><h1>Title</h1>{_PARAGRAPHS}</article>
        <section><h3>Replies</h3>{_generate_boilerplate("<div><p>{}</p></div>", 12, 150)}</section></main>""",
    "title before the article": f"""<main><h1>Title</h1><article>{_PARAGRAPHS}</article>
        <section>{_generate_boilerplate("<article><p>{}</p></article>", 12, 150)}</section></main>""",
    "replies and links inside the article": f"""<article><h1>Title</h1>{_PARAGRAPHS}<div><h3>More</h3>{_LINKS}</div>
        <section><h3>Replies</h3>{_generate_boilerplate(_COMMENT_TEMPLATE, 2, 150)}</section></article>""",
    "all inside a form": f"""<form><nav>{_LINKS}</nav><div><h1>Title</h1>
        {_PARAGRAPHS.replace("</p>", "")}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_content_blocks(page) == ["Title", *_TEXTS]


def test_keeps_short_sibling_sections_with_links():
    sections = "".join(
        f'<div><h2>Part <a href="#top">↑</a></h2><p>{text}</p></div>' for text in _TEXTS
    )
    expected = [block for text in _TEXTS for block in ("Part ↑", text)]
    assert extract_content_blocks(
        f"<div>{_LINKS}</div><div><h1>Title</h1>{sections}</div>"
    ) == ["Title", *expected]


def test_keeps_posts_on_thread_only_page():
    posts = "".join(map(_COMMENT_TEMPLATE.format, _TEXTS))
    assert extract_content_blocks(f"<div><h1>Title</h1>{posts}</div>") == [
        "Title",
        *_TEXTS,
    ]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><p>Fish &amp; chips,\n\tin<b>deed</b>&nbsp;&#8364;5 &lt;p&gt; <a href="/x" title="a>b">here</a>.
        <script>var end = "</p>";</script><!-- <p>no</p> --><span hidden>unseen</span> Done.
        <p><b>Crossed, tags.<p>Still</b> fine.</i></div><ul><li>One<li>Two</ul>
        <table><tr><th>Year<td>1999</table><pre>a\n  b</pre></article>"""
    first_block = "Fish & chips, indeed €5 <p> here. Done."
    assert extract_content_blocks(page) == [
        first_block,
        "Crossed, tags.",
        "Still fine.",
        "One",
        "Two",
        "Year",
        "1999",
        "a b",
    ]


def test_handles_malformed_html():
    rng = random.Random(13)
    fragments = (
        "< > </ <p> </p> <li> <td> </table> <b> </b> <a\thref> <svg> </svg> <h1>".split(
            " "
        )
    )
    fragments += ["<![", "<!--", "-->", "&", "&#", "'", "\x00", "text."]
    for page in [
        "&#" + "9" * 5000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]:
        assert all(
            block == " ".join(block.split()) != ""
            for block in extract_content_blocks(page)
        )
    assert extract_content_blocks("<div><span>" * 20_000 + "Deep, down.") == [
        "Deep, down."
    ]


def test_handles_edge_case_pages(spark):
    long_page = "<p>Again, and again.</p>" * 20_000
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{_LINKS}</nav>": "",
        " just  text ": "just text",
    }
    expected_by_html[long_page] = "\n".join(["Again, and again."] * 20_000)
    df = add_conflicting_columns(
        create_df(spark, "html string", zip([*expected_by_html, *expected_by_html])),
        "text",
    )
    assert_rows_equal(
        df.select("html", extract_main_text("html")), [*expected_by_html.items()] * 2
    )


def test_extracts_all_text_from_pages_with_many_unclosed_tags():
    count = 50_000
    assert extract_content_blocks("<i><div>" + "<b>word " * count + "</i>" * count) == [
        " ".join(["word"] * count)
    ]
    assert (
        extract_content_blocks("<div>" * count + "<li>An item.</li>" * count)
        == ["An item."] * count
    )
