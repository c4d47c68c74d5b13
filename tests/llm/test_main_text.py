"""Test main text extraction on synthetic HTML pages with different layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backshop.llm.html_tokens import tokenize
from backshop.llm.jobs import page_texts
from backshop.llm.main_text import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    learn_token_weights,
)
from backshop.llm.tables import read_table
from tests.llm.corpus import column, prose
from tests.support import assert_same_rows, frame, collect_rows

FIRST = prose(40, 1)
SECOND = prose(30, 2)
NOISE = prose(60, 3)
LINKS_HTML = "<ul>" + '<li><a href="/a?b>c">Some link</a></li>' * 6 + "</ul>"
BODY_HTML = (
    f"<h1>Tea &amp; caf&eacute;</h1>\n<p>{FIRST}</p><div class='ad-slot'>Buy now</div>"
)
BODY_HTML += f"<p>un<b>broken</b>\n  {SECOND}<p>End."
EXPECTED_ARTICLE = f"Tea & café\n{FIRST}\nunbroken {SECOND}\nEnd."
LAYOUTS = [
    f"<title>x</title><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article><aside>{NOISE}</aside><footer>{NOISE}",
    f"<div class=has-nav><main>{BODY_HTML}<section id=comments><article><p>{NOISE}</article></section></main><p>{NOISE}",
    f"<div>{LINKS_HTML}</div><div><script>a='</div><p>{NOISE}'</script><!-- <p>{NOISE} -->{BODY_HTML}</div><div>{LINKS_HTML}</div>",
    f"<DIV class=cookieNotice>{NOISE}</DIV><div>{BODY_HTML}<form><p>{NOISE}</form></div><div class='comment'><p>{NOISE}",
    f"<header>{NOISE}</header><article><header>{BODY_HTML.replace('</h1>', '</h1></header>')}<p hidden>{NOISE}</article>",
    f"<form><div class=content-sidebar-wrap><article>{BODY_HTML}</article><div class=sidebar>{NOISE}</div></div></form>",
    f"<form action=/post><div>{LINKS_HTML}</div><div>{BODY_HTML}</div></form>",
    f"<div class=content-sidebar-wrap><div>{BODY_HTML}</div><div class=sidebar>{NOISE}</div></div>",
]
# Articles whose markup resembles boilerplate, and a page where <article> wraps a teaser instead of the main content.
BOILERPLATE_FALSE_POSITIVES = {
    "<article><p>a b<section id=related-work><p>c d</section><h2 id=social-history>e</h2><p>f": "a b\nc d\ne\nf",
    "<article><p>a <span class=hljs-comment>b</span> <a title='a hidden gem' href=/>c</a> d</article>": "a b c d",
    f"<div>{f'<p>{FIRST}</p>' * 30}</div><article><p>{SECOND}</p></article>": "\n".join(
        [FIRST] * 30
    ),
}


def pages(spark, rows):
    return frame(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id int, html string, truth string",
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for start in range(len(scores) + 1)
        for end in range(len(scores) + 1)
    ]
    assert sum(scores[find_best_region(scores)]) == max(sums)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#x9p",
                *"<p> </p> <nav> </a> <!-- <script>".split(),
                "9" * 5_000,
            ]
        )
    )
)
def test_tokenizer_handles_arbitrary_markup(fragments):
    assert all(
        token.words == len(token.text.split()) for token in tokenize("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<b>", "</i>", "<!--", "<script>", "<p><b>x", "<a class=a"],
)
def test_tokenizes_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    tokenize(piece * (200_000 // len(piece)))
    tokenize(f"<p class='{'a-' * 100_000}'>")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("label", [None, "truth"])
def test_extracts_article_from_every_layout(spark, label):
    df = pages(spark, [(page, EXPECTED_ARTICLE) for page in LAYOUTS])
    assert column(
        extract_main_text(df, learn_token_weights(df, label=label)), "text"
    ) == [EXPECTED_ARTICLE] * len(LAYOUTS)


def test_handles_line_breaks_unescaped_brackets_and_empty_pages(spark):
    cases = {
        "a<br>b<br> <br>c d e": "a b\nc d e",
        "1 < 2 &lt;b&gt;": "1 < 2 <b>",
        "<nav>x</nav>": "",
        "<p> ": "",
    }
    df = pages(spark, [(page, None) for page in cases])
    assert column(extract_main_text(df, TokenWeights({})), "text") == list(
        cases.values()
    )


def test_learns_site_specific_article_boundaries_from_labels(spark):
    rows = [
        (f"<p>{prose(60, i)}</p><hr><center>{prose(20, -i)}</center>", prose(60, i))
        for i in range(1, 200)
    ]
    df = pages(
        spark,
        [
            (page.replace("<center>", "<center>sold "), ground_truth)
            for page, ground_truth in rows
        ],
    )
    expected = [ground_truth for _, ground_truth in rows]
    assert column(extract_main_text(df, TokenWeights({})), "text") != expected
    weights = learn_token_weights(df.where("doc_id % 2 = 0"), label="truth")
    assert column(extract_main_text(df, weights), "text") == expected


def test_extracts_sample_articles_and_learned_weights_generalize_to_other_layouts(
    spark, data_dir
):
    def get_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    df = read_table(spark, data_dir / "sf0.01", "pages")
    expected = [
        (page_id, url, get_article(page), len(get_article(page)))
        for page_id, url, page in collect_rows(df)
    ]
    assert_same_rows(collect_rows(page_texts(spark, data_dir / "sf0.01")), expected)
    weights = learn_token_weights(df)
    cases = dict.fromkeys(LAYOUTS, EXPECTED_ARTICLE) | BOILERPLATE_FALSE_POSITIVES
    extracted_df = extract_main_text(pages(spark, cases.items()), weights)
    assert column(extracted_df, "text") == list(cases.values())

    def strip_semantic_markup(page):
        return re.sub(
            ' class="[^"]*"',
            "",
            re.sub(r"(?<=[</])(?:article|nav|footer)>", "div>", page),
        )

    plain_df = pages(
        spark,
        [
            (strip_semantic_markup(page), get_article(page))
            for _, _, page in collect_rows(df)
        ],
    )
    learned_df, default_df = (
        extract_main_text(plain_df, w).where("text = truth")
        for w in (weights, TokenWeights({}))
    )
    assert learned_df.count() >= 0.98 * len(
        expected
    ) and default_df.count() < 0.5 * len(expected)


def test_labels_override_class_name_heuristic(spark):
    articles = [(prose(30, i), prose(20, -i), prose(9, 500 + i)) for i in range(1, 30)]
    df = pages(
        spark,
        [
            ("<p>{}<div class=notice>{}</div><p>{}".format(*parts), "\n".join(parts))
            for parts in articles
        ],
    )
    assert extract_main_text(df, TokenWeights({})).where("text = truth").isEmpty()
    assert (
        extract_main_text(df, learn_token_weights(df, label="truth"))
        .where("text != truth")
        .isEmpty()
    )
