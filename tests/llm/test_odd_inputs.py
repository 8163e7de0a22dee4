"""Extra columns with clashing names, missing ids, very many sources and very long hosts. All rows are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillpoint.llm import mixing, quality, url_filter

PROSE = "plain words in a row make up this text number {} of the lot"


@pytest.mark.parametrize("with_text", [False, True])
def test_quality_rules_keep_columns_named_like_their_own(spark, with_text):
    rows = [(i, PROSE.format(i), "en", "a", i, "x", "y", True) for i in range(20)] + [(None, None, None, None, 1, "x", "y", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fence int, fence_lang string, `of_group` string, kept boolean")
    got = quality.keep_good(docs, with_text).collect()
    assert sorted((r.doc_id, r.fence, r.fence_lang, r.of_group, r.kept) for r in got if r.doc_id is not None) == [(i, i, "x", "y", True) for i in range(20)]
    assert [r.kept for r in got if r.doc_id is None] == [False]


def test_mixture_keeps_columns_named_like_its_own(spark):
    rows = [(i, "word " * 5, "a", "s", i, 0.5, 7) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string, block int, start double, mix_pass int")
    got = mixing.mix_sources(docs)
    assert got.columns == [*docs.columns, "mix_weight", "mix_position"]
    assert sorted((r.doc_id, r._source, r.block, r.start, r.mix_pass) for r in got.collect()) == [(i, "s", i, 0.5, 0) for i in range(30)]


def test_mixture_spreads_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, f"text {i}", None) for i in range(200)], "doc_id long, text string, source string")
    places = mixing.mix_sources(docs)
    assert places.count() == 200 and places.select("mix_position").distinct().count() > 190


def test_mixture_of_very_many_sources_has_the_exact_weights(spark):
    sizes = {f"site{i}": 1 + i % 7 for i in range(500)} | {"big": 4000}
    docs = spark.createDataFrame([(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())], "doc_id long, text string, source string")
    tokens = list(sizes.values())
    want = dict(zip(sizes, mixing.tempered_weights(tokens, mixing.find_exponent(tokens))))
    got = mixing.mix_sources(docs).groupBy("source").agg(F.first("mix_weight").alias("weight")).collect()
    assert {r.source: r.weight for r in got} == pytest.approx(want, rel=1e-6)


def test_near_duplicate_stage_keeps_every_column(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, "x"), (2, "a b c d e f", 6, "y")], "doc_id long, text string, _row int, document string")
    assert [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [(1, "a b c d e f", 5, "x")]


def test_hosts_of_very_many_parts_are_judged_by_their_ending(spark):
    urls = ["http://" + "a." * 30_000 + "bad.com/", "http://" + "a." * 30_000 + "notbad.com/", "http://" + "a" * 5000 + "/", "http://xbad.com", "http://bad.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, [("allow", "org", "/")], spark.createDataFrame([("bad.com",)], "host string")).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "block"}
