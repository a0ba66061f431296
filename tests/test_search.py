"""Indexes and related documents."""

import pytest

from conftest import assert_same, data_dir
from quarry.plans import text, wiki
from test_plans import plan_text


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_related_documents(spark, scale):
    assert_same(text.related_documents(spark, data_dir(scale)), text.RELATED_DOCUMENTS_SQL, data_dir(scale))


def test_related_documents_are_limited_before_they_meet(spark):
    assert plan_text(text.related_documents(spark, data_dir("odd"))).count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_index(spark, scale):
    assert_same(wiki.wiki_search_index(spark, data_dir(scale)), wiki.WIKI_SEARCH_INDEX_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_for_titles(spark, scale):
    assert_same(text.page_document_search(spark, data_dir(scale)), text.PAGE_DOCUMENT_SEARCH_SQL, data_dir(scale))
