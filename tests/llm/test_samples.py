"""What models learn from: rare labels, long texts and rows without telling keys."""

import numpy as np
from pyspark.sql import functions as F

from furrow.llm import language, samples, toxicity


def test_samples_are_bounded_and_hold_every_label(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.when(F.col("id") == 77, "rare").otherwise("common").alias("label"))
    got = samples.sample_by_label(rows, "label", 300, "key").groupBy("label").count().collect()
    assert {r.label: r["count"] for r in got} == {"rare": 1, "common": 300}
    same = spark.range(5000).select(F.lit(None).cast("long").alias("key"), F.lit("one").alias("label"))
    assert samples.sample_by_label(same, "label", 300, "key").count() == 300


def test_a_language_of_one_document_is_learned(spark):
    # Made-up words in two scripts.
    draw = np.random.default_rng(17)
    make = lambda letters: " ".join("".join(draw.choice(list(letters), 5)) for _ in range(40))
    rows = [(i, make("aeioulnrst"), "one") for i in range(5000)] + [(9000, make("абвгдежзик"), "two")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    new = spark.createDataFrame([(1, make("абвгдежзик"), 0.5), (2, make("aeioulnrst"), 0.5)], "doc_id long, text string, SCORE double")
    got = language.identify_languages(new, language.fit_languages(documents)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "two", 2: "one"}


def test_long_labelled_texts_count(spark):
    # An invented word stands for an insult; every text is far longer than a few thousand characters.
    draw = np.random.default_rng(18)
    common = ["".join(draw.choice(list("aeioulnrst"), 5)) for _ in range(60)]
    rows = []
    for i in range(160):
        words = list(draw.choice(common, 1500))
        if i % 2:
            at = draw.integers(1490)
            words[at : at + 3] = ["zogwik"] * 3
        rows.append((i, " ".join(words), i % 2, 0.5))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.fit_toxicity(table.where("doc_id < 120").drop("toxic"), table.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(table.where("doc_id >= 120"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) >= 0.9
