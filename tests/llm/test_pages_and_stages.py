"""Pages with reader comments, odd elements and two layouts; documents with clashing columns. All are made up."""

import pytest

from roadpulse.llm import html_text, passages

ARTICLE = "<p>" + "Words of the article go on. " * 20 + "</p>"
READERS = "<p>" + "A reader says much more here. " * 90 + "</p>"
PAGES = "page_id bigint, url string, html string, host string, paths int"


@pytest.mark.parametrize("page", [
    f"<body><div><article>{ARTICLE}</article><div class='comments-area'>{READERS}</div></div></body>",
    f"<body><article>{ARTICLE}<section id=comments>{READERS}</section></article></body>",
    f"<body><div><div class=body>{ARTICLE}</div><div><p>A reader has a column beside it.</p></div></div></body>"])
def test_only_the_article_is_read(page):
    text = html_text.text_within(html_text.blocks_of(page), [])
    assert text.startswith("Words of the article") and "reader" not in text


def test_settings_of_comments_are_no_comments():
    page = f"<body><div class='post no-comments comments-open'>{ARTICLE}</div></body>"
    assert html_text.text_within(html_text.blocks_of(page), []).startswith("Words")


def test_custom_elements_end_nothing(spark):
    page = f"<body><article>{ARTICLE}<button-row></button-row><p>The end.</p></article></body>"
    other = page.replace("<article>", "<main class=story>").replace("</article>", "</main>")
    rows = [(n, "https://a.example/x", page if n < 7 else other, "x", 1) for n in range(9)]
    found = html_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len({r.text for r in found}) == 1 and found[0].text.endswith("go on.\nThe end.")


def test_cut_passages_beside_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5, 6), (2, None, 5, 6), (3, "a b", 5, 6)],
                                 "doc_id bigint, text string, _id int, id int")
    spans = spark.createDataFrame([(1, 1, 3), (3, 0, 2)], "doc_id bigint, start bigint, end bigint")
    found = passages.remove_passages(docs, spans)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "a d", 5, 6), (2, None, 5, 6)]
