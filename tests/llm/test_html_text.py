import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.html_text import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    SHORT,
    extract_text,
    extract_main_text,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import read_stored_rows, create_df_with_colliding_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic page content.
ARTICLE_TEXT = (
    "The river rose in the night and by the morning it was at the door of the mill. "
    * 3
    + "It fell again."
)
MENU_HTML = "<div><a href='/a'>Home</a> <a href='/b'>News</a></div>"
SPAM_KEYWORDS = "cheap flights hotels insurance loans casino bonus crypto pills watches handbags sneakers tickets"


def test_extracts_exact_article_text(spark, data_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_sorted_rows(jobs.page_texts(spark, data_dir)), expected)


def test_recall_and_precision_without_semantic_markup(data_dir):
    extracted_chars = expected_chars = matched_chars = 0
    for (page,) in read_stored_rows(data_dir, "pages", "html"):
        plain_page = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page
        )
        lines, expected_lines = (
            set(extract_main_text(variant).split("\n"))
            for variant in (plain_page, page)
        )
        extracted_chars = extracted_chars + sum(map(len, lines))
        expected_chars = expected_chars + sum(map(len, expected_lines))
        matched_chars += sum(map(len, lines & expected_lines))
    assert (
        matched_chars / expected_chars > 0.9 and matched_chars / extracted_chars > 0.97
    )


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    blocks = [
        MENU_HTML,
        "Log in",
        "<h2>Flood</h2>",
        ARTICLE_TEXT,
        "Nobody was hurt.",
        ARTICLE_TEXT,
        "Share this",
        SPAM_KEYWORDS,
        "© 2020",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_text(page).split("\n") == [
        "Flood",
        ARTICLE_TEXT,
        "Nobody was hurt.",
        ARTICLE_TEXT,
    ]


@pytest.mark.parametrize(
    "container", ["article", "main", "div class='post-body has-sidebar'"]
)
def test_removes_boilerplate_that_resembles_prose(container):
    page = f"""
        <body class="with-ads"><header><p>{ARTICLE_TEXT}</p></header><div id="cookie-notice">{ARTICLE_TEXT}</div>
        <{container}><h1><a href="/">Flood</a></h1><p>One &amp; <b>t</b>wo&nbsp;\n three<br>four
        <div class="ad">{ARTICLE_TEXT}</div><script>if (a < b) write("<p>no</p>")</script><!-- <p>no</p> -->
        <ul><li>{SPAM_KEYWORDS}<li>5 &lt; 6</ul>{MENU_HTML}<form><p>{ARTICLE_TEXT}</p></form><p hidden>no</p><p>{ARTICLE_TEXT}
        <section id="comments"><article><p>{ARTICLE_TEXT}</p></article></section></{container.split()[0]}>
        <aside>{ARTICLE_TEXT}</aside><footer>{ARTICLE_TEXT}"""
    assert extract_main_text(page).split("\n") == [
        "Flood",
        "One & two three four",
        SPAM_KEYWORDS,
        "5 < 6",
        ARTICLE_TEXT,
    ]


SECOND_ARTICLE_TEXT = ARTICLE_TEXT.replace("river", "sea")
TEASER_TEXT = "Next week we will be in the hills, and you can read all of it in the paper on Sunday."
RUSSIAN_TEXT = (
    "Ночью река поднялась, и к утру вода стояла у самой двери мельницы. " * 4
    + "Потом она ушла."
)
FINNISH_TEXT = (
    "Joki nousi yöllä, ja aamulla vesi oli jo myllyn ovella asti. " * 4
    + "Sitten se laski."
)
LINKED_SENTENCE_HTML = (
    "<a href='/r'>The report of the water board lists every house that was hit</a>."
)

LAYOUTS = {
    "wrapper named for its sidebar": (
        f"<div class='content-sidebar-wrap'><article><p>{ARTICLE_TEXT}</article><div class='sidebar'>{SECOND_ARTICLE_TEXT}</div></div>",
        [ARTICLE_TEXT],
    ),
    "article with a state": (
        f"<article class='post comments-open'><h1>Flood</h1><p>{ARTICLE_TEXT}",
        ["Flood", ARTICLE_TEXT],
    ),
    "page in a form": (
        f"<form>{MENU_HTML}<div><p>{ARTICLE_TEXT}<p>It is over.</div><footer>{SECOND_ARTICLE_TEXT}",
        [ARTICLE_TEXT, "It is over."],
    ),
    "article in a form": (
        f"<form>{MENU_HTML}<article><p>Short.</article><p>© 2020</form>",
        ["Short."],
    ),
    "article in a widget": (
        f"<div class='main'><div class='widget'><div class='post'><p>{ARTICLE_TEXT}",
        [ARTICLE_TEXT],
    ),
    "main in an unclosed menu": (
        f"<nav>{MENU_HTML}<main><p>{ARTICLE_TEXT}</main>",
        [ARTICLE_TEXT],
    ),
    "teaser beside the story": (
        f"<main><p>{ARTICLE_TEXT}</main><article><h2>Hills</h2><p>{TEASER_TEXT}</article>",
        [ARTICLE_TEXT],
    ),
    "teaser within the story": (
        f"<main><p>{ARTICLE_TEXT}<article><h2>Hills</h2><p>{TEASER_TEXT}</article></main>",
        [ARTICLE_TEXT],
    ),
    "teaser beside a bare story": (
        f"<div><p>{ARTICLE_TEXT}<p>{SECOND_ARTICLE_TEXT}</div><article>{TEASER_TEXT}</article>",
        [ARTICLE_TEXT, SECOND_ARTICLE_TEXT],
    ),
    "story within the main part": (
        f"<main><p>Archive</p><article><p>{ARTICLE_TEXT}</article><p>{TEASER_TEXT}</main>",
        [ARTICLE_TEXT],
    ),
    "list of posts": (
        "<main>" + f"<article><p>{ARTICLE_TEXT}</article>" * 3,
        [ARTICLE_TEXT] * 3,
    ),
    "story in two containers": (
        f"<div class='post-body'>{ARTICLE_TEXT}</div><div class='ad'>{TEASER_TEXT}</div><div class='post-body'>The end.</div>",
        [ARTICLE_TEXT, "The end."],
    ),
    "section named like furniture": (
        f"<article><p>{ARTICLE_TEXT}<section id='related-work'><h2>Related work</h2><p>None.</section>"
        f"<section class='related-posts'><h2>More</h2><p>{TEASER_TEXT}</section><div class='share-this'>Tell a friend",
        [ARTICLE_TEXT, "Related work", "None."],
    ),
    "words named like furniture": (
        "<article><p>It was <span class='share-price'>12 euros</span> at noon.<p><span class='ad'>Buy <b>now</b>",
        ["It was 12 euros at noon."],
    ),
    "sentence that is a link": (
        f"<article><p>{ARTICLE_TEXT}<p>{LINKED_SENTENCE_HTML}<p>{SECOND_ARTICLE_TEXT}{MENU_HTML}",
        [ARTICLE_TEXT, re.sub("<.*?>", "", LINKED_SENTENCE_HTML), SECOND_ARTICLE_TEXT],
    ),
    "another script": (
        f"{MENU_HTML}<div>{RUSSIAN_TEXT}</div><div>{SPAM_KEYWORDS}</div>",
        [RUSSIAN_TEXT],
    ),
    "another language": (
        f"{MENU_HTML}<div>{FINNISH_TEXT}</div><div>{SPAM_KEYWORDS}</div>",
        [FINNISH_TEXT],
    ),
    "list of comments": (
        f"<article><p>{ARTICLE_TEXT}<ol class='commentlist'><li>{SECOND_ARTICLE_TEXT}</ol></article>",
        [ARTICLE_TEXT],
    ),
    "commentary": (
        f"<article><p>{ARTICLE_TEXT}<div class='commentary'>{SECOND_ARTICLE_TEXT}</div></article>",
        [ARTICLE_TEXT, SECOND_ARTICLE_TEXT],
    ),
    "comments that outweigh the story": (
        f"<article>Hi.</article><div id='comments'><article>{ARTICLE_TEXT * 99}",
        ["Hi."],
    ),
    "comments by another name": (
        f"<div>{ARTICLE_TEXT}</div><div class='reader-comments'><article>{SECOND_ARTICLE_TEXT * 9}",
        [ARTICLE_TEXT],
    ),
    "sidebar that outweighs the story": (
        f"<article><h1>Flood</h1></article><div class='sidebar'><div class='content'>{ARTICLE_TEXT * 99}",
        ["Flood"],
    ),
    "empty article": (
        f"<article></article><div>{ARTICLE_TEXT}</div><div id='comments'><article>{SECOND_ARTICLE_TEXT}",
        [ARTICLE_TEXT],
    ),
    "nothing but furniture": (
        f"{MENU_HTML}<div class='cookie-notice'>{ARTICLE_TEXT}</div><footer>{SECOND_ARTICLE_TEXT}</footer>",
        [],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(layout):
    page, expected_lines = LAYOUTS[layout]
    assert extract_main_text(page).splitlines() == expected_lines


@given(
    st.lists(
        st.sampled_from(
            [
                (GOOD, ARTICLE_TEXT),
                (NEARLY_GOOD, TEASER_TEXT),
                (SHORT, "Hi"),
                (BAD, MENU_HTML),
                (BAD, SPAM_KEYWORDS),
            ]
        )
    )
)
def test_two_pass_classification_matches_reference(blocks):
    def find_nearest_labels(index: int, candidate_labels: tuple[str, ...]) -> list[str]:
        sides = reversed(blocks[:index]), blocks[index + 1 :]
        return [
            next((label for label, _ in side if label in candidate_labels), BAD)
            for side in sides
        ]

    expected = []
    for index, (label, text) in enumerate(blocks):
        has_good_neighbour = GOOD in find_nearest_labels(index, (GOOD, BAD))
        is_within_text = BAD not in find_nearest_labels(index, (GOOD, BAD, NEARLY_GOOD))
        if (
            label == GOOD
            or has_good_neighbour
            and (label == NEARLY_GOOD or label == SHORT and is_within_text)
        ):
            expected.append(text)
    assert (
        extract_main_text("".join(f"<p>{text}</p>" for _, text in blocks)).splitlines()
        == expected
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *'<>&#;/![]-"= x9',
                "<p>",
                "</p>",
                "<a href>",
                "<article>",
                "<![",
                "&#x",
                "<br>",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


def test_handles_edge_cases_and_empty_input(spark):
    long_page = "<article>" + "<div><b>word</b> " * 50_000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<p>{ARTICLE_TEXT}"),
        (3, "u", long_page),
    ]
    rows.append((4, "u", "<article>𝄞 &#" + "9" * 5000 + ";"))
    expected_texts = ["", "", "", ARTICLE_TEXT, "\n".join(["word"] * 50_000), "𝄞 �"]
    extracted_df = extract_text(
        create_df_with_colliding_columns(spark, rows, PAGES_SCHEMA).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert_same_rows(
        collect_sorted_rows(extracted_df, "page_id", "text", "n_chars"), expected
    )
    assert (
        extract_text(create_df_with_colliding_columns(spark, [], PAGES_SCHEMA)).count()
        == 0
    )
