"""Test that extraction keeps the full article and removes boilerplate. The pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from docmirror.llm.html_text import extract_main_text, html_to_main_text
from docmirror.llm.queries import page_texts
from tests.llm.corpora import run_corpus_sql
from tests.support.tables import assert_same_rows, rows_of

PROSE = " ".join(
    ["It was the end of a long day, and the rain had come to the hills."] * 3
)
KEYWORDS = " ".join(["cheap shoes boots sandals slippers discount outlet"] * 4)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/shop">Shop</a></ul>'

PAGES = {
    "short blocks between text inherit from it": (
        f"{LINKS}<div>{PROSE}</div><div>Yes.</div><div>{PROSE}</div>{LINKS}",
        f"{PROSE} Yes. {PROSE}",
    ),
    "short blocks between links inherit from them": (
        f"{LINKS}<p>Sign in</p>{LINKS}<p>{PROSE}</p>",
        PROSE,
    ),
    "a long block without stop words goes": (
        f"<p>{PROSE}</p><div>{KEYWORDS}</div>",
        PROSE,
    ),
    "a long block of links goes": (
        f'<p>{PROSE}</p><p><a href="/">{PROSE}</a></p>',
        PROSE,
    ),
    "the edges of an unmarked article stay": (
        f"<body><div>Hello, guest</div><div><h1>Rain</h1><p>{PROSE}<p>The end.</div><div>Imprint",
        f"Rain {PROSE} The end.",
    ),
    "a brief unmarked article stays": (
        f"<body>{LINKS}<div><h1>Note</h1><p>Back soon.</p></div><div>&copy; Shop</div>",
        "Note Back soon.",
    ),
    "named parts go however they read": (
        f"""<header>{PROSE}</header><div class="cookieNotice">{PROSE}</div><p>{PROSE}</p>
            <aside>{PROSE}</aside><form><p>{PROSE}</p></form><footer>{PROSE}</footer>
            <section id="comments"><article><p>{PROSE}</p></article></section>""",
        PROSE,
    ),
    "a marked article keeps any language and loses its furniture": (
        f"""<div>{PROSE}</div><article><header><h1>Sale</h1><p>By us</p></header><p>{KEYWORDS}
            <div class="ad-slot">Buy</div><p>文字</p><div class="ad">Now</div>{LINKS}</article>""",
        f"Sale {KEYWORDS} 文字",
    ),
    "unnamed prose outside the container of the headline goes": (
        f"<div><p>{PROSE}</div><div><h1>Rain</h1><p>{PROSE}<p>{PROSE}</div><div><p>{PROSE}</div>",
        f"Rain {PROSE} {PROSE}",
    ),
    "of several articles the one with the headline stays": (
        f"<main><article><h1>Rain</h1><p>Wet.</article><article><p>{PROSE}</article></main>",
        "Rain Wet.",
    ),
    "comments that only a heading marks go": (
        f"<article><h1>Rain</h1><p>{PROSE}<h2>2 Comments</h2><h3>Sam</h3><p>{PROSE}</article>",
        f"Rain {PROSE}",
    ),
    "comments that outweigh an unmarked article go": (
        f"<div><h1>Rain</h1><p>Wet.</div><div><h3>Kommentare (9)</h3>{f'<p>{PROSE}' * 9}</div>",
        "Rain Wet.",
    ),
    "a section of the article about comments stays": (
        f"<article><h1>C</h1><h2>Comments</h2><p>{PROSE}<h2>Loops</h2><p>{PROSE}</article>",
        f"C Comments {PROSE} Loops {PROSE}",
    ),
    "topics and generated names mark no furniture": (
        f"""<article class="post tag-social"><h1>Rain</h1><p id="3ad5">Wet.<p class="css-1ad">Cold.
            </article><ol class="commentlist"><li>{PROSE}</ol><div id="sidebar2">{PROSE}</div>""",
        "Rain Wet. Cold.",
    ),
    "an advert inside a paragraph goes": (
        '<main><p>Wet <span class="ad">Buy</span> and <span class="comment">cold</span>.</main>',
        "Wet and cold.",
    ),
    "a teaser is not the article": (
        f"<p>{PROSE}</p>{LINKS}<article>Next</article>",
        PROSE,
    ),
    "a frame around the whole page is no furniture": (
        f'<form><div class="has-sidebar"><h1>Rain</h1><p>{PROSE}</p></div></form>',
        f"Rain {PROSE}",
    ),
    "scripts, styles, comments and hidden parts are silent": (
        """<title>T</title><article><script>x = "</p>"</script><style>p {}</style><!-- c -->
           <p>a<span hidden>b</span></p><p style="display: none">c<p>d<button>e</button>""",
        "a d",
    ),
    "references are decoded once and white space is folded": (
        "<main><p> a&amp;lt;b &#x1F600;&eacute;\n\t<b>c</b><i>d</i><br>e&nbsp;f </p></main>",
        "a&lt;b 😀é cd e f",
    ),
    "broken markup is read as far as it goes": (
        f"</div><article><![odd <p>x]><p>1 < 2 &#{'9' * 5000};</b></span><p>on",
        "x]> 1 < 2 � on",
    ),
    "deep nesting does no harm": ("<div>" * 20_000 + PROSE, PROSE),
    "only boilerplate gives nothing": (f"{LINKS}<footer>Bye</footer>", ""),
}
TAGS = "p div article h1 li script nav body".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        '<a href="/">',
        "<div hidden>",
        "<p class>",
        "<!",
        "<!--",
        "&#",
        "<",
        ">",
        "word ",
        PROSE,
    ),
]


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    page, expected = PAGES[case]
    assert html_to_main_text(page) == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    page=strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=20).map("".join)
)
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = html_to_main_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>😀</p>"),
        (2, "<p>😀</p>"),
        (3, f"<p>{PROSE}" * 5000),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    pages = pages.selectExpr(
        "*", "string(NULL) AS url", "7 AS text", "'x' AS n_chars", "8 AS row"
    )
    actual = extract_main_text(pages)["page_id", "text", "n_chars", "row"].collect()
    expected_texts = ["", "", "😀", "😀", " ".join([PROSE] * 5000)]
    assert actual == [
        (page_id, text, len(text), 8)
        for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    expected = run_corpus_sql("FROM pages", sample_dir)
    untagged_matches = 0
    for row in expected:
        page = row.pop("html")
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        row["text"] = " ".join(html.unescape(article).split())
        row["n_chars"] = len(row["text"])
        untagged_page = re.sub(
            '(?<=[</])(article|nav|footer|div class="ad")>', "div>", page
        )
        untagged_matches += html_to_main_text(untagged_page) == row["text"]
    assert_same_rows(rows_of(page_texts(spark, sample_dir)), expected)
    assert untagged_matches > 0.95 * len(expected)
