"""Suggested links, compared with a search for every title in every text."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.operators.mentions import link_suggestions
from quarry.plans import wiki
from quarry.sources.tables import wiki_lines

OPEN, CLOSE = "&lttitle&gt", "&lt/title&gt"
BETWEEN = set(" \t\n\r\f!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def meant(target, page, titles):
    name = target.split("|")[0].split("#")[0].strip(" ")
    for guess in (target, name, name[:1].upper() + name[1:]):
        if guess in titles:
            return guess
    return page if target.startswith("#") else None


def by_hand(texts):
    pages = []
    for text in texts:
        end = text.find(CLOSE, len(OPEN))
        if text.startswith(OPEN) and end > len(OPEN):
            pages.append((text[len(OPEN) : end], text, end + len(CLOSE)))
    titles = {p[0] for p in pages}
    sizes = sorted({len(t) for t in titles}, reverse=True)
    linked, counts = set(), {}
    for page, text, start in pages:
        pieces = []
        for link in re.finditer(r"(?s)\[\[(.+?)\]\]", text):
            linked.add((page, meant(link[1], page, titles)))
            pieces.append(text[start : link.start()])
            start = max(start, link.end())
        for piece in [*pieces, text[start:]]:
            at = 0
            while at < len(piece):
                fits = (
                    piece[at : at + n]
                    for n in sizes
                    if at + n <= len(piece)
                    and piece[at : at + n] in titles
                    and (at == 0 or piece[at - 1] in BETWEEN)
                    and (at + n == len(piece) or piece[at + n] in BETWEEN)
                )
                found = next(fits, None)
                if found:
                    counts[page, found] = counts.get((page, found), 0) + 1
                at += len(found or " ")
    return sorted((a, b, n) for (a, b), n in counts.items() if a != b and (a, b) not in linked)


def page(title, text):
    return f"{OPEN}{title}{CLOSE}{text}"


def test_made_up_pages(spark):
    texts = [
        page("New York", "York New York City, New  York. xNew York (New York) New York"),
        page("New York City", "York [[new York|here]] New York"),
        page("York", "New York City\nCity York's York-York Yorké [[#top]] a!!!b !!! !!!! New [[x]] York"),
        page("York", "[[City]] City"),
        page("City", "!!!, ? New York City City York City of York, ab. ab.c"),
        page("!!!", "!!!"), page("?", ""), page("York City", "York"), page("City of York,", "ab. "), page("ab.", "é"),
        page("a [[b", "York City]] York]] City"), page("é", "é York New York City é"),
        "York City", "", page("", "York"),
    ]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, text string")
    assert sorted(map(tuple, link_suggestions(lines).collect())) == by_hand(texts)
    assert link_suggestions(lines.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wiki_tables(spark, scale):
    texts = [r.text for r in wiki_lines(spark, data_dir(scale)).collect()]
    expected = by_hand(texts)
    assert expected and sorted(map(tuple, wiki.wiki_link_suggestions(spark, data_dir(scale)).collect())) == expected
