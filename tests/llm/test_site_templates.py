"""Test main text extraction from HTML pages. All pages and URLs are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylens.llm.html_blocks import read_page
from staylens.llm.site_templates import extract_main_text
from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    PAGES_SCHEMA,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a &amp;lt; &#233;&#x1F600;\n b<p>c<b>d</b>e<br>f",
            ["a &lt; é\U0001f600 b", "cde f"],
        ),
        (
            '<title>t</title><style>p{}</style><script>s="</p>"</script><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="top-ad">x</div><div id=comments><p>y</div><div class=shadow>a',
            ["a"],
        ),
        ('<body class="sidebar"><div class="has-sidebar"><p hidden>x<p>a</div>', ["a"]),
        (
            "<p>x</p><article><header><h1>a</h1></header><p><b>b<br><p>c</article>y",
            list("abc"),
        ),
        ('<nav>x<article class="tag-social">a<div class=ad>y</div></article>', ["a"]),
        ("<p>a</p><div class=comments><article>x</article></div>", ["a"]),
        ("<form><p>x</p><main>a</main></form>", ["a"]),
        ('<ul><li><a href="/">Home</a><li>b <a href=/x>c</a> d</ul>', ["b c d"]),
        (
            '<P title="a>b">1 < 2</div></P><table><tr><td>a<td>b<tr><td>c',
            ["1 < 2", *"abc"],
        ),
        ("<b><p>a</b>b</p><svg/><p>c<a href='", ["ab", "c"]),
        ("<p>a<script>never closed", ["a"]),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"], id="deep"),
        pytest.param("a" + "<a " * 100_000, ["a"], id="unclosed-tags"),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="long-reference"),
    ],
)
def test_read_page_extracts_text_blocks(markup, blocks):
    assert list(filter(None, read_page(markup)[0])) == blocks


@given(st.lists(st.sampled_from([*"<>/pab='\"&#x!- ", "li", "nav", "main", "article"])))
def test_read_page_handles_arbitrary_markup(fragments):
    blocks, subtrees = read_page("".join(fragments))
    assert all(0 <= first <= last < len(blocks) for _, first, last in subtrees)


def test_unmarked_boilerplate_is_removed_only_when_frequent_on_host(table, many_tasks):
    def make_page(i, host):
        quote = "<p>A quote.</p>" if i % 5 == 0 else ""
        body = f"<div><p>Story {i} is <b>new</b></p>{quote}<p>Tell a friend.</p></div>"
        return (
            i,
            f"https://{host}/{i}",
            f'<div id="x{i}"><h2>Welcome</h2>Since 1999</div>{body}',
        )

    rows = [make_page(i, ["big.test", "BIG.test"][i % 2]) for i in range(40)] + [
        make_page(41, "small.test")
    ]
    texts = collect_column(
        extract_main_text(table(rows, PAGES_SCHEMA)).orderBy("page_id"), "text"
    )
    assert texts[:40] == [
        f"Story {i} is new" + "\n\nA quote." * (i % 5 == 0) for i in range(40)
    ]
    assert texts[40] == "Welcome\n\nSince 1999\n\nStory 41 is new\n\nTell a friend."


def test_template_threshold_is_stricter_for_small_hosts(table):
    expected_counts = {
        (4, 4): 0,
        (4, 6): 4,
        (6, 8): 6,
        (7, 8): 0,
        (59, 100): 59,
        (60, 100): 0,
    }
    rows = [
        (
            i,
            f"http://{n_shared}-of-{n_pages}.test/",
            f"<p>Story {i}</p>" + "<p>Shared</p>" * (i < n_shared),
        )
        for n_shared, n_pages in expected_counts
        for i in range(n_pages)
    ]
    retained_df = extract_main_text(table(rows, PAGES_SCHEMA)).filter(
        "text LIKE '%Shared'"
    )
    assert Counter(collect_column(retained_df, "url")) == Counter(
        {
            f"http://{n_shared}-of-{n_pages}.test/": count
            for (n_shared, n_pages), count in expected_counts.items()
        }
    )


def test_edge_case_pages(table):
    long_text = " ".join(prose(0, 400_000).split())
    rows = [
        (None, None, None),
        (1, "http://a.test/", ""),
        (2, "http://a.test/", long_text),
    ]
    rows += [(3, "http://b.test/", "<p>Often \U0001f600</p>")] * 9
    rows += [(10 + i, "no host", f"<p>Shared</p><p>{i}</p>") for i in range(9)]
    pages = with_conflicting_columns(table(rows, PAGES_SCHEMA)).selectExpr(
        "*", "0 AS text"
    )
    texts = extract_main_text(pages)
    assert texts.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text", "n_chars"]
    assert Counter(collect_rows(texts.select("page_id", "text", "n_chars"))) == {
        (None, "", 0): 1,
        (1, "", 0): 1,
        (2, long_text, len(long_text)): 1,
        (3, "Often \U0001f600", 7): 9,
        **{(10 + i, f"Shared\n\n{i}", 9): 1 for i in range(9)},
    }


def test_empty_input_returns_no_texts(table):
    assert extract_main_text(table([], PAGES_SCHEMA)).count() == 0
