"""Quality and toxicity: held-out accuracy, restored spellings, shrinkage and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from courierlens.llm import site_quality, toxicity
from courierlens.llm.language import ngrams
from tests.conftest import data_dir


@pytest.mark.parametrize(("build", "label"), [(site_quality.build_document_quality, "quality"), (toxicity.build_toxicity, "toxic")])
def test_held_out_accuracy(spark, build, label):
    root = data_dir("sf0.1")
    rows = build(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").select("score", "predicted", label).collect()
    right = sum(r.predicted == r[label] for r in rows) / len(rows)
    usual = max(sum(r[label] for r in rows), sum(1 - r[label] for r in rows)) / len(rows)
    assert right > usual and right > 0.95


def model(text, times=50):
    """Decoder that knows the words of a made-up corpus."""
    codes, n = ngrams(text * times)
    return toxicity.Restorer(dict(zip(codes.tolist(), n.tolist(), strict=True)))


def test_restored_spellings():
    restorer = model(b"stupid people write stupid words and silly letters ")
    words = lambda text: {w for key in toxicity.Keys().of(text) for w in toxicity.plain_words(key, restorer)}
    for text in ("stupid!!", "$tup1d", "s.t.u.p.i.d", "stuuuupid", "s t u p i d", "5tup!d,"):
        assert "stupid" in words(text.encode()), text
    for text in ("$ t u p i d", "s  t\nu p\ti d", "s t u p ! d", "s t u p i d !", "sstupid", "$tupid"):
        assert "stupid" in words(text.encode()), text
    assert "and" in words(b"so a n d so") and "letters" in words(b"letters")
    assert words(b"people write 825 2024") == {"people", "write"}
    assert words(None) == words(b"") == set()


def all_paths(token, restorer):
    """Every reading of a token with its cost, one lattice path after the other."""
    paths = [("", 0.0)]
    for at, c in enumerate(token):
        options = [(c, 0.0)] if c.isalpha() else [(x, toxicity.SWAP) for x in toxicity.LOOKALIKES.get(c, "")]
        if c in toxicity.SEPARATORS or not options:
            options.append(("", toxicity.DROP))
        if at and c == token[at - 1]:
            options.append(("", toxicity.REPEAT))
        paths = [(text + letter, cost + price) for text, cost in paths for letter, price in options]
    for text, cost in paths:
        points = [0, 0, *map(ord, text), 0]
        yield text, cost + sum(restorer.cost(*points[i : i + 3]) for i in range(len(text) + bool(text)))


def test_decoder_finds_the_cheapest_of_all_paths():
    restorer, rng = model(b"stupid idiots sell little glass bottles "), random.Random(4)
    for _ in range(300):
        token = "".join(rng.choice("stile1!|0$..-5lls%") for _ in range(rng.randint(1, 7)))
        costs = dict(sorted(all_paths(token, restorer), key=lambda p: -p[1]))
        assert costs[restorer.restore(token)] == pytest.approx(min(costs.values())), token


def test_tokens_are_decoded_with_the_counts_of_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "DECODED", 2)  # several groups
    codes, n = ngrams("жаба stupid glass ".encode() * 50)
    counts = spark.createDataFrame(list(zip(codes.tolist(), n.tolist(), strict=True)), "gram bigint, n bigint")
    keys = ["ж.а.б.а", "$tup1d", "glass", "g1ass", " idiot", "st-upid"]
    found = {r.key: r.words for r in toxicity.decoded(spark.createDataFrame([(k,) for k in keys], "key string"), counts).collect()}
    restorer = toxicity.Restorer(dict(zip(codes.tolist(), n.tolist(), strict=True)))
    assert found == {k: toxicity.plain_words(k, restorer) for k in keys}
    assert found["ж.а.б.а"] == ["жаба"] and "stupid" in found["$tup1d"]


def test_conflicting_labels_and_rare_telling_words(spark, documents):
    # Made-up documents: a rude word that three labelled documents hold, one of them labelled twice.
    rows = [(i, f"usual words here{' you zog' if i < 3 else ''}") for i in range(60)] + [(90, "z o g"), (91, "usual words")]
    labels = [(i, int(i < 3)) for i in range(60)] + [(0, 0)]
    found = {r.doc_id: r.score for r in toxicity.score(documents(rows), spark.createDataFrame(labels, "doc_id int, toxic int")).collect()}
    assert found[0] == found[1] > found[91] and found[90] > found[91] == found[5]


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (2, 0, 0), (3, None, None), (None, 1, 1), (4, 7, 7)], "doc_id bigint, quality int, toxic int")
    rows = documents([(1, "some words"), (2, "WORDS!! $$"), (3, None), (4, ""), (4, "a" * 300_000), (None, "x")])
    sites = rows.withColumn("host", F.when(F.col("doc_id") > 1, "h")).withColumn("path", F.lit(None).cast("string"))
    for found in (site_quality.classify(sites, labels), site_quality.classify(sites, labels.where("false")), toxicity.score(rows, labels), toxicity.score(rows, labels.where("false"))):
        found = found.collect()
        assert len(found) == 6 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert site_quality.classify(sites.where("false"), labels).collect() == toxicity.score(rows.where("false"), labels).collect() == []


def test_sites_shift_the_prior(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(800):
        host = "good" if i % 2 else "bad"
        rows.append((i, "plain words of equal kind", host, "p"))
        labels.append((i, int(rng.random() < (0.9 if host == "good" else 0.2))))
    rows += [(900, "plain words of equal kind", "new", "p")]
    found = {r.doc_id: r.score for r in site_quality.classify(spark.createDataFrame(rows, "doc_id int, text string, host string, path string"), spark.createDataFrame(labels, "doc_id int, quality int")).collect()}
    assert found[0] < 0.3 < found[900] < 0.8 < found[1]


def test_a_document_does_not_count_for_its_own_prior(spark):
    # Made-up documents, each alone on its host: all have the same look, so only the labels of others may tell them apart.
    rows = [(i, "plain words of equal kind", f"h{i}", "p") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id int, quality int")
    found = site_quality.classify(spark.createDataFrame(rows, "doc_id int, text string, host string, path string"), labels).collect()
    assert max(r.score for r in found) - min(r.score for r in found) < 1e-9
