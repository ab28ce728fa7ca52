"""Tests that extraction returns the full article text without boilerplate. All pages and hosts are synthetic."""

import collections
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    PAGE_COLUMNS,
    assert_extra_columns_preserved,
    create_df,
    prose,
)
from tests.support.compare import assert_same_rows, collect_rows
from tightknit.llm.extraction import find_consensus_paths, extract_main_text
from tightknit.llm.kernels.containers import ScoredPage

LONG_ARTICLE = prose(60, "article")
FRAGMENTS = "<p> </p> <div </div> <li> <td> <tr> <h1> </h2> <a> </a> </b> <b> <!-- class=a1 =' > & x".split()


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>one\n\t two</p><p> </p><p>th<b>r</b>ee<br>four", "one two\nthree\nfour"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2 &am",
            "<b> &amp; é😀 © 1 < 2 &am",
        ),
        (
            "<title>t</title><STYLE>p{}</STYLE><script>a='</p><p>x'</script ><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<header>h</header><nav>n</nav><main><p>m</main><aside>s</aside><form>f</form><footer>f",
            "m",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<span class=ad>x</span> b<div id=comments><p>c</div><p>d",
            "T\na b\nd",
        ),
        (
            '<div class="cookieNotice">c</div><div hidden>h</div><p style="display: none">i<p class="header2">j<p>k',
            "k",
        ),
        (
            f'<div class="x"><h1>T</h1><div class="y"><p>{LONG_ARTICLE}</div></div><div class="z">other</div>',
            f"T\n{LONG_ARTICLE}",
        ),
        (
            f'<form><div class="layout sidebar-left"><h1>T</h1><p>{LONG_ARTICLE}<div class="sidebar">s</div>',
            f"T\n{LONG_ARTICLE}",
        ),
        (
            '<article class="category-social"><ul><li>a<li><a href=/>b</a></ul><table><tr><td>c<td>d</table>',
            "a\nb\nc\nd",
        ),
        (
            f"<div><section><p>{LONG_ARTICLE}</section><section><p>{LONG_ARTICLE}</section></div>",
            f"{LONG_ARTICLE}\n{LONG_ARTICLE}",
        ),
        (
            f"<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><p>{LONG_ARTICLE}",
            LONG_ARTICLE,
        ),
        (
            "<title>T - S</title><h1>S</h1><div id=x><h2>T</h2><p>short story</div>"
            + "<div id=y><p>me too</div>" * 9,
            "T\nshort story",
        ),
        ("<b><article><p>a</b><p>b</i></article>stray", "a\nb"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("a&#" + "9" * 5000 + "; <p", "a\N{REPLACEMENT CHARACTER}"),
        ("<nav><a href=/>only links</a></nav><!-- open", ""),
        (
            "<div class=ad>Buy now</div><article><h1></h1></article><form>Sign in</form>",
            "",
        ),
        (
            '<div>Our motto</div><div class="content-sidebar-wrap"><article><h2>T</h2><p>a short story',
            "T\na short story",
        ),
        (
            f'<div class="page-sidebar-x"><div class=t><p>{LONG_ARTICLE}</div></div><div id=comments><p>{LONG_ARTICLE} {LONG_ARTICLE}',
            LONG_ARTICLE,
        ),
        (
            "<form id=form1><h2>T</h2><p>story</p><div class=ad>x</div><input></form><footer>longer than the story",
            "T\nstory",
        ),
        (
            f"<form id=form1><div class=nav>n</div><div><p>{LONG_ARTICLE}</div></form>",
            LONG_ARTICLE,
        ),
        (
            f'<h1>Site</h1><article class="post comments-open"><p>{LONG_ARTICLE}</article>',
            LONG_ARTICLE,
        ),
        (
            f'<article class="post sponsored"><h1>T</h1><p>a story</article><div class=comments><p>{LONG_ARTICLE}',
            "T\na story",
        ),
        (
            '<article><section id="social-impact">a</section><section id="related-work">b</section>'
            '<h2 id="market-share">c</h2><section id="discussion">d</section>'
            '<p class="share-price">e<div class="social-share">x</div>',
            "a\nb\nc\nd\ne",
        ),
        (
            '<article><p>a<pre><code>b <span class="hljs-comment"># c</span> <i class=comment>d</i></code></pre>',
            "a\nb # c d",
        ),
        (
            "<article><p>a<p>By <a>Ann Example</a>, <a>Bo Sample</a> and <a>Cy Test</a>.",
            "a\nBy Ann Example, Bo Sample and Cy Test.",
        ),
        (
            f"<article><p>{LONG_ARTICLE}<p>More: <a>first link</a> | <a>second link</a> | <a>third link</a>",
            LONG_ARTICLE,
        ),
        (
            f"<article><p>{LONG_ARTICLE}<div class=werbung>x</div><div class=kommentare>y</div><div class=fb-comments>z",
            LONG_ARTICLE,
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert ScoredPage(html).text() == text


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks_and_valid_path(fragments):
    page = ScoredPage(" ".join(fragments))
    assert all(block == block.strip() != "" for block in page.text().splitlines())
    if (path := page.best_path()) is not None:
        assert page.text(["no such path", path]) == page.text()


def make_blog_page(page_id, n_words, n_comment_words):
    """Return ``(html, expected_text)`` for a blog page with opaque class names, one of which includes the page ID."""
    html = f"""<div class="w p-{page_id}"><div class="k1"><a href="/">Home</a></div>
        <div class="k2"><h2>Title {page_id}</h2><p>{prose(n_words, page_id)}</p></div>
        <div class="k3"><p>{prose(n_comment_words, -page_id)}</p></div></div>"""
    return html, f"Title {page_id}\n{prose(n_words, page_id)}"


@pytest.mark.concurrent
def test_host_consensus_overrides_incorrect_page_level_path(either):
    pages = [make_blog_page(n, 200, 10) for n in range(8)]
    pages += [make_blog_page(8, 5, 300), ("<p>another template", "another template")]
    assert ScoredPage(pages[8][0]).text() != pages[8][1]
    pages_df = create_df(
        either,
        [(n, f"https://BLOG.test/{n}", html) for n, (html, _) in enumerate(pages)],
        PAGE_COLUMNS,
    )
    assert collect_rows(find_consensus_paths(pages_df).df) == [
        ("blog.test", 10, ["div.p-.w div.k2"], [])
    ]
    result_df = extract_main_text(pages_df).select("page_id", "text", "n_chars")
    assert_same_rows(
        result_df, [(n, text, len(text)) for n, (_, text) in enumerate(pages)]
    )


def test_falls_back_when_consensus_container_is_empty():
    assert (
        ScoredPage(
            f"<div class=a> <br> </div><div class=b><p>{LONG_ARTICLE}</div>"
        ).text(["div.a"])
        == LONG_ARTICLE
    )


def make_shop_page(page_id, article_id):
    """Return ``(html, expected_text)`` for a shop page with opaque class names.

    Two elements are boilerplate that repeats across articles; a third repeats only its heading.
    """
    lead = prose(8, f"lead{article_id}")
    steps = prose(6, f"steps{article_id}")
    body = prose(80, article_id)
    html = f"""<article><h1>Title {article_id}</h1><p class="q1">{lead}</p><div class="x{page_id}z">Offer {page_id % 2} ends soon</div>
        <div class="q2 b"><p>{body}</p><p class="zz">Reprinted by permission</p></div>
        <div class="yy"><h2>Steps</h2><ul><li>{steps}</ul></div></article>"""
    return html, f"Title {article_id}\n{lead}\n{body}\nSteps\n{steps}"


@pytest.mark.concurrent
def test_host_boilerplate_is_learned_from_distinct_articles_only(either):
    rows = [(n, f"https://shop.test/{n}", *make_shop_page(n, n)) for n in range(8)]
    rows += [
        (n, "https://shop.test/again", *make_shop_page(0, 0)) for n in range(8, 60)
    ]
    mirrored_html = make_shop_page(1, 1)[0]
    rows += [
        (n, f"https://mirror.test/{n}", mirrored_html, ScoredPage(mirrored_html).text())
        for n in range(60, 70)
    ]
    assert "Offer" in rows[-1][3]
    pages_df = create_df(either, rows, PAGE_COLUMNS)
    boilerplate_df = find_consensus_paths(pages_df).df.select("host", "furniture")
    assert_same_rows(
        boilerplate_df,
        [("shop.test", ["article div.xz", "div p.zz"]), ("mirror.test", [])],
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [(row[0], row[3]) for row in rows],
    )


@pytest.mark.concurrent
def test_consensus_matches_brute_force_for_multi_template_hosts(either):
    rng = random.Random(0)
    html_by_host = collections.defaultdict(list)
    for n in range(400):
        host = int(rng.paretovariate(0.7)) % 30
        templates = [
            make_blog_page(n, rng.choice([5, 90, 90]), 40)[0],
            make_shop_page(n, n % 50)[0],
            f"<main><p>{n}",
            "<nav>x",
        ]
        html_by_host[f"h{host}.test"] += rng.choices(
            templates, [1 + host % 3, 1 + host % 5, 1, 1]
        )

    expected_consensus, expected_texts = [], []
    for host, htmls in html_by_host.items():
        pages = list(map(ScoredPage, htmls))
        votes = collections.Counter(
            path for page in pages if (path := page.best_path()) is not None
        )
        min_support, occurrences_by_selector = max(
            2, 0.2 * votes.total()
        ), collections.defaultdict(list)
        for article, elements in map(ScoredPage.boxes, pages):
            for selector, content in elements.items():
                occurrences_by_selector[selector].append((article, content))
        boilerplate = []
        for selector, occurrences in sorted(occurrences_by_selector.items()):
            n_repeats = sum(
                n
                for n in collections.Counter(
                    content for _, content in set(occurrences)
                ).values()
                if n > 1
            )
            if len(occurrences) >= min_support and n_repeats >= max(
                3, 0.8 * len(set(occurrences))
            ):
                boilerplate.append(selector)
        paths = sorted(
            (path for path in votes if votes[path] >= min_support),
            key=lambda path: (-votes[path], path),
        )
        expected_consensus.append((host, len(pages), paths, boilerplate))
        expected_texts += [
            (html, page.text(paths, boilerplate)) for html, page in zip(htmls, pages)
        ]

    pages = create_df(
        either,
        [
            (0, f"http://{host}/", html)
            for host, htmls in html_by_host.items()
            for html in htmls
        ],
        PAGE_COLUMNS,
    )
    assert {len(row[2]) for row in expected_consensus} >= {0, 1, 2} and {
        len(row[3]) for row in expected_consensus
    } >= {0, 2}
    assert_same_rows(find_consensus_paths(pages).df, expected_consensus)
    assert_same_rows(extract_main_text(pages).select("html", "text"), expected_texts)


@pytest.mark.concurrent
def test_edge_case_rows(either):
    long_text = prose(50_000, 0)
    rows = [
        (1, None, "<p>😀 a", "😀 a"),
        (2, "http://a.test", None, ""),
        (3, "no scheme", "", ""),
        (
            None,
            "http://a.test",
            "<p>" + long_text.replace(" ", "<p>"),
            long_text.replace(" ", "\n"),
        ),
        *[
            (5, "http://tie.test", f"<div class={name}>{name}</div>", name)
            for name in "xxyy"
        ],
    ]
    result_df = extract_main_text(create_df(either, rows, PAGE_COLUMNS))
    assert_same_rows(
        result_df.select("page_id", "text", "n_chars"),
        [(row[0], row[3], len(row[3])) for row in rows],
    )
    assert_extra_columns_preserved(result_df)
    assert extract_main_text(create_df(either, [], PAGE_COLUMNS)).collect() == []
