import base64
import random
import string

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    add_toxic_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.tables import SCHEMAS, read

CLEAN = range(300)
TOXIC = range(300, 360)
FOREIGN = range(360, 364)
COPIES = range(364, 368)


def write_corpus(spark, output_dir, docs, labels):
    for table_name, rows in (("documents", docs), ("labels", labels)):
        create_df(spark, SCHEMAS[table_name], rows).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus of clean documents followed by those each filter should drop."""
    rng = random.Random(1)
    languages = [["north", "south"][n % 2] for n in range(COPIES.stop)]
    texts = [generate_prose(rng, 150, languages[n]) for n in CLEAN]
    texts += [
        add_toxic_words(rng, generate_prose(rng, 150, languages[n])) for n in TOXIC
    ]
    texts += [None, "", "12 34 ?!", "漢字 かな"]
    texts += [texts[0], texts[1] + " ka", texts[0].upper(), "ka " + texts[3]]
    languages[FOREIGN.start : FOREIGN.stop] = [None] * 4
    docs = [
        (n, text, languages[n], None, len(text or "")) for n, text in enumerate(texts)
    ]
    labels = [(n, None, int(n in TOXIC)) for n in range(TOXIC.stop) if n % 4]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), docs, labels)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.mark.parametrize(("stage", "dropped"), [(0, TOXIC), (1, FOREIGN), (2, COPIES)])
def test_each_filter_drops_expected_rows_and_preserves_columns(
    spark, planted, stage, dropped
):
    edge_case_rows = [
        (1_000 + n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    edge_case_rows += [edge_case_rows[3], (None,) * 5]
    docs = read(spark, planted, "documents").union(
        create_df(spark, SCHEMAS["documents"], edge_case_rows)
    )
    docs = with_conflicting_columns(docs, "row score lang_pred component_id")
    filtered_df = corpus_pipeline.STAGES[stage][1](spark, docs, planted)
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.filter("doc_id < 1000").collect()
    assert sorted(row.doc_id for row in rows) == [
        n for n in range(COPIES.stop) if n not in dropped
    ]
    assert {row[5:] for row in rows} == {("mine",) * 4}


def test_drops_gibberish_and_unknown_language_but_keeps_short_texts(spark, data_dir):
    rng, docs = random.Random(2), read(spark, data_dir, "documents")
    # Gibberish and a Polish sentence, all synthetic.
    texts_to_drop = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=400)),
        base64.b64encode(rng.randbytes(300)).decode(),
        rng.randbytes(1_000).hex(" "),
        "Wszyscy mieszkańcy przyszli wczoraj pod główny budynek, żeby zobaczyć występ młodzieży.",
    ]
    short_texts = [
        " ".join(row.text.split()[:3]) for row in docs.orderBy("doc_id").take(50)
    ]
    extra_rows = [
        (-1 - n, text, None, None, None)
        for n, text in enumerate([*texts_to_drop, *short_texts])
    ]
    docs = docs.union(create_df(spark, SCHEMAS["documents"], extra_rows))
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs, data_dir)
    assert ids(docs) - ids(filtered_df) == set(range(-len(texts_to_drop), 0))


def test_only_clean_documents_are_packed(spark, planted):
    assert ids(corpus_pipeline.run(spark, planted)) == set(CLEAN)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
