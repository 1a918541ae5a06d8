"""Odd rows through every text operator and every stage of the corpus pipeline."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from fundlake.llm import bpe_tree, html, neighbours, packing, pii, quality, simhash, token_files, urls

#: Names that the operators use for their own columns.
CLASHES = [
    "row", "fp", "key", "quality", "host_verdict", "_host", "hosts", "first", "root", "component_id", "n_words", "kept", "ids",
    "start", "part", "base", "spans", "path", "rule", "verdict", "blocks", "marked", "leaf", "rank", "score", "query_id", "_quality", "_row",
]
GOOD = " ".join(f"plain{i} words{i}" for i in range(60))
OTHER = " ".join(f"quite{i} another{i} text{i}" for i in range(60))
LONG = " ".join(f"w{i}" for i in range(150_000)) + " " + "x" * 300_000


def with_clashes(df):
    return df.select("*", *[F.lit(i).alias(c) for i, c in enumerate(CLASHES) if c not in df.columns])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(5, GOOD, "en", "a.org", 3), (5, GOOD, "en", "a.org", 3), (4, GOOD, None, None, None), (None, OTHER, "en", "a.org", 1),
            (6, LONG, "en", "b.org", 9), (7, None, "en", "b.org", 0), (8, "", None, "b.org", 0), (9, " \n\t", "en", None, 3)]
    return with_clashes(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_the_columns(spark, docs, name, stage):
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    rows = kept.collect()
    assert {r[CLASHES[4]] for r in rows} == {4}
    ids = sorted((r.doc_id or 0) for r in rows)
    assert ids == {
        "quality rules": [0, 4, 5, 5, 6],
        "near-duplicates": [0, 4, 6, 7],
        "personal data": [0, 4, 5, 5, 6, 7, 8, 9],
    }[name]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_pipeline_over_a_folder(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full"))
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("total")).collect()
    assert {r.doc_id for r in whole} == {None, 4, 6} and all(r.n == r.total for r in whole)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("operator", [
    quality.quality_report, simhash.near_duplicates, pii.span_report, token_files.token_file_digest, bpe_tree.round_trip_digest,
])
def test_document_operators_return_a_row_for_each_row(docs, operator):
    got = operator(docs).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 4, 5, 5, 6, 7, 8, 9]
    assert operator(docs.limit(0)).count() == 0


def test_packing_of_odd_rows(docs):
    ends = packing.pack(docs).where("start + length = doc_tokens").collect()
    assert sorted(r.doc_id or 0 for r in ends) == [0, 4, 5, 5, 6, 7, 8, 9]


def test_page_operators_return_a_row_for_each_row(spark):
    rows = [(1, "http://a.org/x", f"<article><p>{LONG}</article>"), (1, "http://a.org/x", "<p>loose"), (None, None, None),
            (2, "http://a.org/" + "y" * 100_000, ""), (3, "", "<<<>>>&#xFFFFFFFF;&nope;</p></article>")]
    pages = with_clashes(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for operator in (html.extract, urls.judge_urls):
        assert sorted(r.page_id or 0 for r in operator(pages).collect()) == [0, 1, 1, 2, 3]
        assert operator(pages.limit(0)).count() == 0
    assert html.extract(pages).agg(F.max("n_chars")).first()[0] == len(LONG)


def test_search_with_clashing_columns(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(5, [5.0, 1.0]), (None, [1.0, 1.0]), (7, None), (8, []), (9, [0.0, 0.0])]
    vectors = with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(vectors, vectors.where("vec_id = 1"), k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 5, 6.0), (1, 2, 4, 5.0)]
