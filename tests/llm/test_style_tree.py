"""Tests for main text extraction: malformed HTML, entropy-based template removal and crawl data."""

import html
import math
import re

import pytest

from pledgebook.llm import queries, style_tree
from pledgebook.llm.dom import Page, Role
from tests.llm.corpus import make_prose, table_rows, add_conflicting_columns
from tests.support import collect_by_key, make_df, collect_sorted_tuples


def pages(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("1 < 2 &amp;amp; &#x41;&nbsp;&eacute; &lt;p&gt;", ["1 < 2 &amp; A é <p>"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">c<style>d',
            ["c"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>f",
            list("abcdef"),
        ),
        (
            "<nav>a</nav><p hidden>b<p>c<button><i>d</i></button> e<form><p>f</form>",
            ["c e"],
        ),
        (
            '<div class="top-ad">a</div><div class="load">b</div><div id=comments><p>c',
            ["b"],
        ),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<footer>d</article>e",
            ["b", "c"],
        ),
        (
            "<form><div class='sidebar-layout'><h1>top</h1><aside>b</aside></div></form>",
            ["top"],
        ),
        ("<main><article><h1>a</h1></article><article>reply</article></main>", ["a"]),
        (
            "<p><a href=a>a</a> or <a href=b>b</a><p><a href=c>c</a><a href=d>d",
            ["a or b"],
        ),
        ("<p>a</p><aside><article>teaser</article></aside>", ["a"]),
        (
            "<div>" * 5_000 + "deep" + "</div>" * 5_000 + "</div></p>end<a href='",
            ["deep", "end"],
        ),
        (
            "<div>" * 70
            + "<nav>a</nav><article>b<div class=comments>c</div></article>d",
            ["b"],
        ),
        ("<ul><li class=ad>a" + "<div>" * 70 + "b<li>c", ["c"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_extracts_non_boilerplate_blocks_from_markup(markup, blocks):
    page = Page(markup)
    roles = page.roles()
    assert [
        text for element, text in page.blocks if roles[element] != Role.FURNITURE
    ] == blocks


def test_leaf_importance_is_one_minus_text_entropy(spark):
    markup = "<h1>always</h1><h2>half {}</h2><h3>own {}</h3>"
    rows = [
        (n, "//site.example", markup.format("ab"[n % 2], "abcdefgh"[n]))
        for n in range(8)
    ]
    tree_df = style_tree.build_style_tree(style_tree.parse_pages(pages(spark, rows)))
    leaf_importances = [
        value
        for value, in collect_sorted_tuples(tree_df.filter("styles = 0"), "importance")
    ]
    assert leaf_importances == pytest.approx([0, 1 - math.log(4) / math.log(8), 1])


def test_removes_template_by_entropy_and_preserves_edge_case_pages(
    spark, without_broadcasts
):
    def make_article(seed):
        return [
            make_prose(5, seed),
            make_prose(40, -seed),
            "Said in many articles.",
            make_prose(30, [seed]),
        ]

    def make_page(seed):
        title, *paragraphs = make_article(seed)
        return (
            f"<div><div><a>Home</a> <a>News</a></div><div>Visitor number {seed} today</div></div>"
            f"<div><div><h2>{title}</h2><p>{'<p>'.join(paragraphs)}</p>"
            "<div>Tell a friend</div></div>"
            f"<div>{make_prose(200, 'terms')}<ul><li>Offer {'AB'[seed % 2]}</ul></div></div>"
        )

    site_rows = [
        (n, f"https://user@Site.example:{n}/{n}", make_page(max(n, 10)))
        for n in range(1, 31)
    ]
    duplicate_rows = [
        (n, "http://alike.example/", "<p>Parked</p><nav>menu</nav>")
        for n in (40, 41, 41)
    ]
    long_text = make_prose(80_000, "long")
    edge_cases = [
        (None, None, "<p>no id"),
        (50, "", None),
        (51, "?", ""),
        (52, "b.example", f"<p>{long_text}"),
    ]
    extracted_df = style_tree.extract_main_text(
        pages(spark, site_rows + duplicate_rows + edge_cases)
    )
    actual = collect_sorted_tuples(extracted_df, "page_id", "text", "n_chars")

    expected = [
        (None, "no id"),
        *((n, "\n".join(make_article(max(n, 10)))) for n in range(1, 31)),
    ]
    expected += [
        (40, "Parked"),
        (41, "Parked"),
        (41, "Parked"),
        (50, ""),
        (51, ""),
        (52, long_text),
    ]
    assert actual == [(key, text, len(text)) for key, text in expected]
    removal_stats_df = extracted_df.selectExpr(
        "page_id", "template_chars > 0", "furniture_chars"
    )
    assert collect_sorted_tuples(removal_stats_df.filter("page_id IN (1, 40)")) == [
        (1, True, 0),
        (40, False, len("menu")),
    ]


def test_removes_deeply_nested_templates_and_boilerplate(spark):
    nested_divs = "<div>" * 300
    texts = {n: make_prose(40, n) for n in range(1, 9)}
    rows = [
        (n, "//a.example", f"{nested_divs}<div>Tell a friend</div><p>{texts[n]}")
        for n in texts
    ]
    rows.append(
        (
            0,
            "//b.example",
            f"{nested_divs}<nav>menu</nav><article>story</article><footer>end",
        )
    )
    pages_df = pages(spark, rows)
    assert collect_by_key(
        style_tree.extract_main_text(pages_df), "page_id", "text"
    ) == texts | {0: "story"}
    nodes_df = style_tree.parse_pages(pages_df).selectExpr("inline(nodes)")
    assert collect_sorted_tuples(nodes_df.selectExpr("max(size(path))")) == [
        (2 * style_tree.PATH_END_LENGTH,)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(style_tree.extract_main_text(pages(spark, []))) == []


def test_extracts_exact_article_text_from_crawl(spark, sample):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|</h1>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in table_rows(sample, "pages")
    }
    assert (
        collect_by_key(queries.page_texts(spark, str(sample)), "page_id", "text")
        == expected
    )
