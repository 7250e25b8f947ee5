"""Language identification: held-out accuracy on the documents table, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from courierlens.llm import language
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.build_language_identification(spark, data_dir("sf0.01")).join(documents.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows(documents):
    profiles = {"aa": language.ranked(b"one two three", 400).view("int64").tolist(), "bb": language.ranked("été après".encode(), 400).view("int64").tolist()}
    rows = language.identify(documents([(1, None), (2, ""), (3, "12 !"), (4, "two two"), (4, "Après"), (5, "one " * 100_000)]), profiles).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "aa", "bb", "aa"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify(documents([(1, "one")]), {}).first().lang_pred == "und"


def test_learning_ignores_unlabelled_rows(spark):
    rows = spark.createDataFrame([("aab", "x"), (None, "x"), ("zzz", None)], "text string, lang string")
    assert list(language.learn(rows)) == ["x"]
    assert language.learn(rows.where("false")) == {}
