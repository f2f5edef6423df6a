"""Tags as browsers read them, in time that grows with the page alone; rare languages in the sample."""

from __future__ import annotations

import time

import pytest

from amicus.llm.html_text import leaf_blocks
from amicus.llm.language import fit_language_model


def text_of(page):
    return " ".join(b.text for b in leaf_blocks(page))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p class=a'>It is here.</p><p>It's there.</p><p>And 'so' on.</p>", "It is here. It's there. And 'so' on."),
        ('<p title="a"">One.</p><p>Two "x".</p>', 'One. Two "x".'),
        ('<p title="a > b" id=\'c > d\'>One.</p>', "One."),
        ('<p title = "a > b">One.</p>', "One."),
        ('<p title="open>One.</p><p>Two.</p>', "One. Two."),
        ("<p it's>One.</p> isn't <b>", "One. isn't"),
        ("One <!-- two > three", "One"),
        ("One > two <!-- three", "One > two"),
        ("<p>One <![CDATA[two & <three>]]> four", "One two & <three> four"),
        ("<p>One <![CDATA[two", "One two"),
        ("1 < 2 <a <a", "1 < 2 <a <a"),
    ],
)
def test_tags_end_where_browsers_end_them(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("part", ["<div><p>x ", "<a ", "<a>", "<table>y", "</b>x<i>", "<div></b>", "<!--", "<p title=\"'>", "<li>z"])
def test_pages_without_end_tags_take_no_longer_than_their_length(part):
    start = time.process_time()
    leaf_blocks(part * 100_000)
    assert time.process_time() - start < 30


def test_a_rare_language_is_learned(spark):
    """Made-up labelled texts; one in 500 is in the third language."""
    words = {"aa": "la casa de el perro y una noche", "bb": "the house of a dog and one night", "cc": "dům psa které noci jsem byl když"}
    rows = [(i, words[lang] + f" {i}", lang) for i in range(6000) for lang in ["cc" if i % 500 == 7 else "aa" if i % 2 else "bb"]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(table, max_rows=300)
    assert model.languages == ["aa", "bb", "cc"]
    best, accepted = model.judge(["jsem byl které noci", "the dog of one night"])
    assert best.argmax(axis=1).tolist() == [2, 1] and accepted.all()
    assert fit_language_model(table.withColumn("lang", table.lang.substr(9, 1)).where("lang <> ''")).languages == []
