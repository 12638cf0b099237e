import html
import random
import re
import time
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableprep.llm import queries
from tableprep.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows, table

# All pages in this module are synthetic.
ARTICLE_PARAGRAPHS = [
    f"{generate_text(n, 25)}, {generate_text(n + 50, 20)}." for n in range(4)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(30))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div class=c{n}><b>ann</b><p>{generate_text(n, 30)}, yes.</div>"
    for n in range(25)
)
NOTE = f"<p>{generate_text(70, 14)}.</p>"
TAG_SOUP = [
    *"<article> </article> <header> <h1> </h2> <p> <b> </b> <td> <li> <a <br>".split()
]
TAG_SOUP += " &#;'\"=/!-<>x.\n"
PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><h1>Title</h1>"
    f"{BODY}<aside>{NOTE * 20}</aside></article><section id=comments>{COMMENTS}</section></main>"
    f"<footer>{NOTE}</footer>",
    "labelled": f'<div class="cookie-notice">{NOTE * 9}</div><div class="page has-sidebar">'
    f'<div class=post><h1>Title</h1>{BODY}<div class="ad-slot">{NOTE}</div></div>'
    f"<div id=sidebar>{NOTE * 30}</div></div>",
    "unlabelled": f"<div class=a>{MENU}</div><div class=b><div class=x><h1>Title</h1>{BODY}</div>"
    f"<div class=y>{COMMENTS}</div><div class=z>{NOTE}</div></div><div class=d>{NOTE}</div>",
    "title apart": f"<div class=top>{NOTE}</div><div class=w><h1>Title</h1><div class=t>{BODY}",
    "table": f"<table><tr><td class=l>{MENU}<td class=m><h1>Title</h1>{BODY}<td class=r>{NOTE}",
    "wrapped in a form": f"<form><div>{MENU}</div><div class=m><h1>Title</h1>{BODY}</div></form>",
    "own header": f"<article><header><h1>Title</h1><p class=byline>By Ann, today.</header>{BODY}"
    f"<form><label>Mail</label>{NOTE}<button>Go</button></form></article>",
    "misleading labels": f'<a name=top><article class="post comments-open"><div class=post-header>'
    f"<h1>Title</h1><p class=byline>By Ann, today.</div>{BODY}</article>"
    f"<div id=comments>{COMMENTS}</div>",
    "form, no title": f"<form><div>{MENU}</div><div class=m><h2>Title</h2>{BODY}</div></form>",
    "nested comments": f"<article><h1>Title</h1>{BODY}<div>{f'<article>{BODY * 3}</article>' * 2}",
    "sibling comments": f"<article><h1>Title</h1>{BODY}</article><article>{BODY * 3}</article>",
    "adverts": f"<article><h1>Title</h1><ins class=adsbygoogle>Buy, now.</ins>{BODY}"
    f"<div class=related-posts>{NOTE}</div><div id=related-reading>{MENU}</div></article>",
    "teaser": f"<div class=a><h1>Title</h1>{BODY}</div><div class=b><article>{NOTE}</article>",
    "main": f"<main><div class=a><p>Title</div><div class=b>{BODY}</div></main><div>{NOTE * 99}",
    "form with a search box": f"<form><div id=nav>{MENU}</div><input><div><h2>Title</h2>{BODY}",
    "wrapping article": f"<article><article><h2>Title</h2>{BODY}</article></article>",
    "no end tags": f"<nav>{MENU}</nav><article><h1>Title<p><b>{'<br><p>'.join(ARTICLE_PARAGRAPHS)}",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]).split("\n\n") == ["Title", *ARTICLE_PARAGRAPHS]


def test_preserves_short_blocks_in_document_order():
    page = (
        f"<div>{MENU}</div><div class=m><p>{ARTICLE_PARAGRAPHS[0]}<h2>Part</h2><ul><li>one<li>two</ul><p>Ok"
        f"<blockquote><p>Said</blockquote><table><tr><td>1<td>2</table><p>{ARTICLE_PARAGRAPHS[1]}</div>"
    )
    expected = [
        ARTICLE_PARAGRAPHS[0],
        "Part",
        "one",
        "two",
        "Ok",
        "Said",
        "1",
        "2",
        ARTICLE_PARAGRAPHS[1],
    ]
    assert main_text(page).split("\n\n") == expected


@pytest.mark.parametrize(
    "part",
    [
        "<div><div><p>{}</p></div></div>",
        "<div class=a><div class=b><pre>{}</pre></div></div>",
        "<div><div><table><tr><td>{}</table></div></div>",
        "<div class=lead><p>{}</div>",
        "<section id=related-work><p>{}</section>",
        "<div id=binary-search><p>{}</div>",
        "<section id=header-files><p>{}</section>",
        "<ul><li><a href=x>{}</a></ul>",
        "<div><p><a href=x>{}</a></div>",
        "<header><p>{}</header>",
    ],
)
def test_keeps_article_content_without_boilerplate_signals(part):
    page = f"<div>{MENU}</div><article>{part.format('Kept')}{BODY}</article><div>{NOTE}</div>"
    assert main_text(page).split("\n\n") == ["Kept", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize("length", [1, 990, 1001, 50_000])
def test_distinguishes_forms_from_articles_at_any_length(length):
    text = "x" * length
    assert main_text(f"<form><input><article><p>{text}</article></form>") == text
    assert main_text(f"<form><input type=hidden><div><p>{text}</div></form>") == text
    assert (
        main_text(f"<div><p>Short.</div><form><p>{text}<p><input name=mail></form>")
        == "Short."
    )
    assert main_text(f"<article>Hi</article><div><p>{text}, {text}.</div>") == "Hi"


def extract_by_text_density(page):
    """Return the paragraphs on the tag path with the most text and punctuation per parent element."""
    texts_by_path = defaultdict(list)
    parents_by_path = defaultdict(set)

    def visit(element, path):
        for child in element:
            child_path = (*path, child.tag, child.get("class"))
            visit(child, child_path)
            if child.text:
                texts_by_path[child_path].append(child.text)
                parents_by_path[child_path].add(element)

    def compute_density(path):
        text = "".join(texts_by_path[path])
        return (
            len(text) * len(re.findall("[.,]", text)) / len(parents_by_path[path]) ** 2
        )

    visit(ElementTree.fromstring(page), ())
    return texts_by_path[max(texts_by_path, key=compute_density)]


@pytest.mark.parametrize("seed", range(20))
def test_unlabelled_pages_fall_back_to_text_density(seed):
    rng = random.Random(seed)
    comments = "".join(
        f"<div><p>{generate_text(n, 12)}.</p></div>" for n in range(rng.randint(1, 40))
    )
    sections = [BODY * rng.randint(1, 3), comments, NOTE, NOTE]
    rng.shuffle(sections)
    for index, class_name in enumerate("abcd"):
        for _ in range(rng.randint(1, 4)):
            sections[index] = f'<div class="{class_name}">{sections[index]}</div>'
    page = f"<body>{''.join(sections)}</body>"
    assert main_text(page).split("\n\n") == extract_by_text_density(page)


def test_strips_markup_and_decodes_entities_once():
    page = (
        '<title>T</title><style>p{}</style><script>var t="</p><p>no";</script><!-- <p>no</p> -->'
        '<P title="a>b">  A&amp;lt;B\n&eacute;&#x1F600;&#33; <i>it</i>al<a href=x>ic</a><br>1 < 2 '
        "<span hidden>no</span><svg><text>no</text></svg></P><p style='display: none'>no"
        "<p>&lt;p&gt;"
    )
    assert main_text(page) == "A&lt;B é😀! italic 1 < 2\n\n<p>"


def test_page_without_article_returns_empty_string():
    assert main_text(f"<nav>{MENU}</nav><div>{MENU}</div><footer>{NOTE}</footer>") == ""


@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_handles_malformed_html(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b><p>x",
        "<b><div></b>",
        "<a x='",
        '<a x="y ',
        "<!--",
        "</i>",
        "&#9",
        "9",
    ],
)
def test_parses_pathological_input_in_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_text_for_every_edge_case_row(spark):
    long_page = "<p>Some words here.</p>" * 20_000
    rows = [(1, None), (2, ""), (3, "plain 😀"), (3, "plain 😀"), (None, long_page)]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string")
    )
    result_df = extract_main_text(pages_df)
    expected = [(1, 0), (2, 0), (3, 7), (3, 7), (None, 18 * 20_000 - 2)]
    assert to_multiset(result_df.select("page_id", "n_chars")) == to_multiset(expected)
    assert (
        preserves_conflicting_columns(result_df)
        and extract_main_text(pages_df.limit(0)).count() == 0
    )


def test_sample_page_text_matches_article_element(spark, data_root):
    def extract_article_text(page):
        blocks = re.split(
            r"<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    folder = f"{data_root}/sf0.01"
    pages = collect_rows(
        spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "html"
    )
    actual = dict(collect_rows(queries.main_texts(spark, folder), "page_id", "text"))
    assert actual == {page_id: extract_article_text(page) for page_id, page in pages}
