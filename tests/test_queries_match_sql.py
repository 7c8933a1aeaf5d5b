"""Check that every query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.support import assert_same_table, run_sql
from threadlens.analyses import tags
from threadlens.errors import EmptyVocabularyError
from threadlens.plans.catalog import named_queries, sql_statements

QUERIES = named_queries()
STATEMENTS = sql_statements()
CASES = [
    case
    for case in product(["data_dir", "odd_dir", "empty_dir"], STATEMENTS)
    if case != ("empty_dir", "comment_vocabulary")
]


def check(spark, folder: str, name: str) -> None:
    assert_same_table(QUERIES[name](spark, folder), run_sql(folder, STATEMENTS[name]))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a completed comparison future for each selected case.

    Cases run concurrently because a single small query leaves cores idle.
    """
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["corpus"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (corpus, name): pool.submit(
                check, spark, request.getfixturevalue(corpus), name
            )
            for corpus, name in cases
        }


@pytest.mark.parametrize(("corpus", "name"), CASES)
def test_query_matches_reference_sql(comparisons, corpus, name):
    comparisons[corpus, name].result()


def test_splitting_tag_lists_into_blocks_preserves_pairs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tags, "TAGS_PER_BLOCK", 2)
    check(spark, odd_dir, "tag_pairs")


def test_empty_vocabulary_raises(spark, empty_dir):
    with pytest.raises(EmptyVocabularyError, match="vocabulary is empty"):
        QUERIES["comment_vocabulary"](spark, empty_dir)
