"""Tests for main-text extraction. All sites, ads and comments are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studyloom.llm.html_extraction import extract_main_text
from studyloom.llm.markup import Page
from studyloom.llm.pruning import select_main_blocks
from studyloom.llm.queries import page_texts
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import create_df, rows

PAGES = "page_id long, url string, html string"
MENU_HTML = "".join(f'<a href="/{n}">{generate_text(n, 2)}</a> ' for n in range(5))
LEGAL_TEXT = generate_text("legal", 150)

# Only the first layout uses semantic markup. The others require cross-page comparison.
LAYOUTS = {
    "declared": """
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-bar">{legal}</div><main>
        <article><header><h1>{title}</h1></header>{body}<div class="ad">{other}</div></article>
        <section id="comments"><article><p>{other}</p></article></section></main>
        <aside><p>{other}</p></aside><form><label>Mail</label><input></form><footer>{legal}</footer>
    """,
    "bare": """
        <div>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1>{body}
        <div>Tell your friends about page {number}</div></div><div><div><p>{other}</p></div></div>
    """,
    "flat": """
        <p class="k1">{legal}</p><h1>{title}</h1>{body}<p>Thank you for reading.</p>
        <div class="k2"><p>{legal}</p><div>{title}</div></div>
    """,
    "split": """
        <form><div class="c1">{legal}</div><div id="post-{number}"><h1 class="c2">{title}</h1>
        <div class="c3">{body}</div><ul><li><a href="/x">{other}</a></ul></div></form>
    """,
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}<tr><td>{legal}</table>",
}


def site(layout, page_ids):
    """Yield a (page row, expected text) pair for each page ID, using the given layout."""
    for page_id in page_ids:
        title, *paragraphs = (
            generate_text(f"{page_id} {n}", 4 + 20 * n) for n in range(2 + page_id % 3)
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        boilerplate = {
            "menu": MENU_HTML,
            "legal": LEGAL_TEXT,
            "other": generate_text(f"other {page_id}", 12),
        }
        page = LAYOUTS[layout].format(
            title=title, body=body, number=page_id, **boilerplate
        )
        yield (page_id, f"https://{layout}.example/{page_id}", page), "\n".join(
            [title, *paragraphs]
        )


def assert_extracted(spark, cases):
    pages = with_conflicting_columns(
        create_df(spark, [page for page, _ in cases], PAGES)
    )
    actual = extract_main_text(pages.repartition(3)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*page[:2], text) for page, text in cases), key=repr
    )


def extract_single_page(markup):
    return [block.text for block in select_main_blocks(Page(markup), {}, set(), 0.35)]


def test_learns_template_per_site(spark):
    assert_extracted(
        spark, [case for layout in LAYOUTS for case in site(layout, range(8))]
    )


def test_detects_boilerplate_from_two_pages_but_not_one(spark):
    cases = list(site("bare", [0, 3]))
    assert LEGAL_TEXT in extract_single_page(cases[0][0][2])
    assert_extracted(spark, cases)


def test_preserves_rarely_shared_text_and_boilerplate_only_pages(spark):
    quote = generate_text("quote", 20)
    cases = list(site("bare", range(40)))
    for i in (0, 1):
        (page_id, url, page), text = cases[i]
        page_with_quote = page.replace(
            "<div>Tell", f"<blockquote>{quote}</blockquote><div>Tell"
        )
        cases[i] = (page_id, url, page_with_quote), f"{text}\n{quote}"
    boilerplate = "Thank you for reading."
    boilerplate_case = (
        99,
        "https://flat.example/",
        f"<p>{boilerplate}<div><a href=x>Home</a></div>",
    ), boilerplate
    assert_extracted(spark, [*cases, *site("flat", range(8)), boilerplate_case])


def test_handles_skewed_site_with_many_duplicates_without_broadcast_joins(
    spark, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_extracted(
        spark, [*site("flat", [*range(10), *[5] * 1500]), *site("declared", [1, 1])]
    )


@pytest.mark.parametrize(("name", "count"), [("bare", 8), ("bare", 30), ("flat", 8)])
def test_removes_boilerplate_from_rare_template_on_large_host(
    spark, set_conf, name, count
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cases = [*site(name, range(count)), *site("declared", range(100, 1100))]
    assert_extracted(
        spark,
        [
            ((n, f"https://large.example/{n}", page), text)
            for (n, _, page), text in cases
        ],
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x6587;&nbsp;\n c<p>un<b>bro</b>ken<br>next",
            ["a&b <i> é文 c", "unbroken", "next"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!--c--><p title="a>b">ok',
            ["ok"],
        ),
        (
            '<p>1 < 2<span hidden>no</span><span class="ad"><span>no</span>no</span>!',
            ["1 < 2!"],
        ),
        (
            '<article><h1><a href="/">Title</a></h1>Lead<ul><li>one<li>two</ul>End</article>Rest',
            ["Title", "Lead", "one", "two", "End"],
        ),
        (
            '<div class="has-sidebar"><h1>Title</h1><p>Some text</div><footer>f</footer>',
            ["Title", "Some text"],
        ),
        (
            '<nav><a href="/">Home</a></nav><div class="ad">Buy</div><article></article>',
            [],
        ),
        ("<P>a<svg/>b &#" + "9" * 5000 + ";</P><a href='", ["ab \ufffd"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: ascii(value)[:20],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert extract_single_page(markup) == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&# a",
                "<p>",
                "</p>",
                "<td>",
                "<li>",
                "<h1>",
                "<![",
                "<!--",
                "<a href>",
                "<svg>",
                "<article>",
                "</div>",
                "<div>",
            ]
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(
        text == text.strip() != "" for text in extract_single_page("".join(fragments))
    )


def test_extracts_articles_from_sample_pages(spark, sample_source):
    expected = []
    for page in pq.read_table(f"{sample_source}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, sample_source)) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 50_000)
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((3, None, "<p>same"), "same"),
        ((3, None, "<p>same"), "same"),
        ((None, "no url", "plain text"), "plain text"),
        ((4, "", f"<p>{long_text}"), long_text),
    ]
    assert_extracted(spark, cases)
    assert_extracted(spark, [])
