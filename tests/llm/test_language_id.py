"""Language identification: accuracy on held-out documents and odd texts."""

from pyspark.sql import functions as F

from tagstream.llm.language_id import identify, learn
from tagstream.llm.queries import document_languages


def test_held_out_accuracy(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_languages_are_learned_beside_large_ones(spark):
    rows = [(i, f"the river runs past hill number {i}", "en") for i in range(3000)]
    rows += [(5000 + i, "ο ποταμός περνά δίπλα από τον λόφο", "el") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = learn(docs, rows=30)
    assert sorted(languages) == ["el", "en"]
    found = identify(docs.where("lang = 'el'"), languages).collect()
    assert all(r.lang_pred == "el" and r.score > 0.9 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the quick brown fox", "en", 1), (2, "der schnelle braune Fuchs", "de", 1), (3, None, "en", 1),
         (None, "123 !? \U0001f600", "xx", None), (4, "", None, 1), (5, "The fox " * 50_000, None, 1),
         (6, "日本語 текст", None, 1)], "doc_id long, text string, lang string, score int")
    languages = learn(docs)
    assert sorted(languages) == ["de", "en"]
    got = {r.document.doc_id: (r.lang_pred, r.score) for r in identify(docs, languages).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[5][0] == "en"
    assert got[3] == got[4] == got[None] == ("und", 0.0)
    assert identify(docs, languages).select("document.*").columns == docs.columns
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert learn(docs.limit(0)) == {} and identify(docs.limit(0), languages).collect() == []
