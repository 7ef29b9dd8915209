"""Tests for main-text extraction on synthetic sites, with and without markup hints."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tidecast.llm import html_extraction
from tidecast.llm.dom import parse_page
from tidecast.llm.html_extraction import extract_main_text, root_path, site_style_trees
from tidecast.llm.page_pruning import TreeNode, composite_importance, main_text

PAGES_SCHEMA = "url string, html string"


def random_text(rng, n_words):
    return " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n_words))


def alone(html):
    return main_text(parse_page(html), {}, 0.3)


def make_site_without_markup_hints(rng, host, n_pages):
    """Yield ``(url, html, expected text)`` rows with boilerplate detectable only by repetition."""
    slogan = random_text(rng, 6)
    disclaimer = random_text(rng, 90)
    for page_no in range(n_pages):
        title, *body = random_text(rng, 4), *(
            random_text(rng, 30) for _ in range(rng.randrange(1, 4))
        )
        comments = "".join(
            f"<div><p>{random_text(rng, 12)}</p></div>" for _ in range(rng.randrange(3))
        )
        html = (
            f"<body><div><div>{slogan}</div></div><div><div><h1>{title}</h1>"
            f"<div class=x>Read {page_no} times. Tell a friend!</div><p>{'<p>'.join(body)}"
            f"<div class=y><p>{disclaimer}</p></div></div><div>{comments}</div></div>"
        )
        yield f"https://{host}/{page_no}", html, "\n".join([title, *body])


@pytest.mark.parametrize("max_broadcast", [html_extraction.MAX_BROADCAST_BYTES, 0])
def test_entropy_detects_boilerplate_without_markup_hints(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(11)
    cases = [
        *make_site_without_markup_hints(rng, "a.example", 40),
        *make_site_without_markup_hints(rng, "B.example:80", 6),
    ]
    assert all(alone(html) != text for _, html, text in cases)
    long_text = random_text(rng, 200_000)
    cases += [
        (
            "http://copies.example/",
            "<nav>Home</nav><article><p>Same</p></article>",
            "Same",
        )
    ] * 30
    cases += [
        (None, None, ""),
        (None, "", ""),
        ("", "plain", "plain"),
        ("x", f"<p>{long_text}", long_text),
    ]
    pages = spark.createDataFrame(cases, f"{PAGES_SCHEMA}, expected string")
    actual = extract_main_text(with_conflicting_columns(pages)).collect()
    assert len(actual) == len(cases) and [r.text for r in actual] == [
        r.expected for r in actual
    ]
    assert_columns_preserved(actual)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        # "news" is on all four pages (entropy 1); the other words are on two each (entropy 1/2).
        (("news up", "up news", "news down", "down news"), 0.25),
        # Duplicates count once: "news" is on both pages, the other words on one each (entropy 0).
        (("news up", "news up", "news down", "news down"), 0.5),
    ],
)
def test_importance_is_one_minus_word_entropy(spark, texts, expected):
    markup = [f"<p>{text}</p>" for text in texts]
    pages = spark.createDataFrame([("//h/", html) for html in markup], PAGES_SCHEMA)
    style_tree = {
        path: TreeNode(*node) for path, *node in site_style_trees(pages).collect()
    }
    page = parse_page(markup[0], pages.select(root_path(pages.url)).first()[0])
    (body, paragraph), importance = page.elements, composite_importance(
        page, style_tree
    )
    assert importance == pytest.approx({paragraph: expected, body: 0.9 * expected})


def count_extraction_errors(spark, cases):
    actual = extract_main_text(
        spark.createDataFrame(cases, f"{PAGES_SCHEMA}, expected string")
    ).collect()
    assert len(actual) == len(cases)
    return sum(row.text != row.expected for row in actual)


@pytest.mark.parametrize("varying", ["advert", "title", "paragraph"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_near_duplicates_of_long_page_cause_no_text_loss(spark, tag, varying):
    rng = random.Random(12)

    def make_page(title, *body):
        html = (
            f"<div class=ad>{random_text(rng, 5)}</div><{tag}><h1>{title}</h1><p>{'<p>'.join(body)}"
            f"<div class=x>Tell a friend!</div></{tag}>"
        )
        return "//h/", html, "\n".join([title, *body])

    cases = [
        make_page(random_text(rng, 4), random_text(rng, 30), random_text(rng, 8))
        for _ in range(40)
    ]
    title, body = random_text(rng, 4), [random_text(rng, 500) for _ in range(10)]
    for _ in range(150):
        title = random_text(rng, 4) if varying == "title" else title
        cases.append(
            make_page(title, *body, *[random_text(rng, 20)] * (varying == "paragraph"))
        )
    assert count_extraction_errors(spark, cases) == 0


LAYOUTS = {
    "wrapper": "<div class='page has-sidebar'><div>{story}</div><div class=sidebar>{other}</div>",
    "misnamed wrapper": "<div id=content-sidebar-wrap><div>{story}</div><aside>{other}</aside>",
    "form": "<form><nav>Home</nav><div>{story}</div><div class=user-comments>{other}</div></form>",
    "tagged": "<main><article class='post tag-social'>{story}</article></main>",
    "section": "<article>{opening}<section id=related-work>{closing}</section></article>",
    "related": "<article>{story}<div class=related-posts>{other}</div></article>",
    "teaser": "<div>{story}</div><article>{other}</article>",
    "comment beside": "<article>{story}</article><article>{other}{other}{other}</article>",
    "comment inside": "<article>{story}<section><article>{other}</article></section></article>",
    "comment after": "<div>{story}<article>{other}</article></div>",
    "inline advert": "<article>{opening} <span class=ad>Buy {number}</span>{closing}</article>",
    "stray paragraph": "<p>Page {number} of many</p><article>{story}</article>",
}


def test_importance_overrides_misleading_markup_hints(spark):
    rng, cases = random.Random(17), []
    for host, (name, layout) in enumerate(LAYOUTS.items()):
        for page_no in range(30):
            title, first, second, other = (random_text(rng, n) for n in (4, 30, 30, 25))
            opening = f"<h1>{title}</h1><p>{first}"
            closing = f"<p>{second}</p>"
            parts = {"opening": opening, "closing": closing, "story": opening + closing}
            html = layout.format(**parts, other=f"<p>{other}</p>", number=page_no)
            cases.append((f"//h{host}/", html, f"{title}\n{first}\n{second}", name))
    pages = spark.createDataFrame(
        cases, f"{PAGES_SCHEMA}, expected string, layout string"
    )
    assert not {
        r.layout for r in extract_main_text(pages).collect() if r.text != r.expected
    }


def test_detects_rare_template_among_many_other_pages(spark):
    rng = random.Random(18)
    other_texts = [random_text(rng, 20) for _ in range(2_000)]
    cases = [("//h/", f"<article><p>{text}</article>", text) for text in other_texts]
    assert (
        count_extraction_errors(
            spark, [*cases, *make_site_without_markup_hints(rng, "h", 40)]
        )
        == 0
    )


@pytest.mark.parametrize(
    ("tag", "heads"), [("article", ["Year", "Price", "Score"]), ("div", [])]
)
def test_preserves_numeric_content_regardless_of_site_size(spark, tag, heads):
    def make_page(seed):
        rng = random.Random(seed)
        title = random_text(rng, 4)
        body = random_text(rng, 30)
        rows = [
            [str(year), f"{rng.random() * 99:.2f} EUR", str(rng.randrange(3))]
            for year in range(2015, 2023)
        ]
        list_items = [str(rng.randrange(10_000)) for _ in range(3)]
        table = "".join(f"<th>{header}" for header in heads)
        table += "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows)
        html = (
            f"<{tag}><h1>{title}</h1><p>{body}<table><tr>{table}</table>"
            f"<ul><li>{'<li>'.join(list_items)}</ul></{tag}>"
        )
        return html, "\n".join(
            [title, body, *heads, *map("\n".join, rows), *list_items]
        )

    cases = [
        (f"//of{size}.example/", *make_page(n))
        for size in (5, 500)
        for n in range(size)
    ]
    assert count_extraction_errors(spark, cases) == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&copy; <p><i>d<br>e<br><p>",
            "a bc &lt; é ©\nd\ne",
        ),
        (
            "<title>T</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c --><p>a",
            "a",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a</article>",
            "T\na",
        ),
        (
            "<article><p>a</p><aside>b</aside><form>c</form><div id=comments><p>d</div></article>",
            "a",
        ),
        (
            "<div class=has-sidebar><main><p>a</p></main><div class=sidebar>b</div></div>",
            "a",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/>Shop</a></ul><p>a<ul><li>b<li>c</ul>",
            "a\nb\nc",
        ),
        ("<p>a<table><tr><td>b<td>c<tr><td>d</table></div></span>", "a\nb\nc\nd"),
        ("<nav>a</nav><div class='cookie-notice'>b</div><p hidden>c</p><footer>d", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>first</article><article><p>equal</article>", "first"),
        ("<p>a <span class=ad><span>b</span> c</span> d <i hidden>e<p>f", "a d\nf"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<div hidden><main><h1>a</h1><p>b c d e f g</main></div>", ""),
    ],
    ids=range(13),
)
def test_extracts_text_without_site_style_tree(html, text):
    assert alone(html) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;!-[] a", "<p>", "</div>", "<svg>", "<![", "<li>", "<main>"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert "\n\n" not in alone("".join(fragments))


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
