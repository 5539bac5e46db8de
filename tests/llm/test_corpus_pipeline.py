"""The stages that choose which documents are kept, each by itself and one after the other."""

import numpy as np

import corpus_pipeline

ITEM = "Anna has 5 apples and gives 2 kg of pears to the old baker near the river every single morning"
SCHEMA = "doc_id long, text string, lang string, score double, lang_pred string, _row long, n_chars long"


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "The wind blows", None), (2, None, None), (3, "12 !", None), (None, "über 3 Häuser", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.identify_language(spark, documents, "").collect()} == {rows[0], rows[3]}


def made_up_text(draw, words=80):
    return " ".join("".join(draw.choice(list("aeioulnrstmk"), 5)) for _ in range(words))


def test_all_stages_on_planted_documents(spark, tmp_path):
    # All texts, the credential among them, are made up.
    draw = np.random.default_rng(16)
    texts = {i: made_up_text(draw) for i in range(40)}
    texts |= {100: texts[3], 101: texts[3] + " more", 102: f"{made_up_text(draw)} {ITEM}. {made_up_text(draw)}", 103: None, 104: "12 !"}
    texts[105] = f"{made_up_text(draw)} password: hunter2hunter2 {made_up_text(draw)}"
    rows = [(i, t, "xx" if i % 2 else None, 0.5, "kept", i, 1) for i, t in texts.items()]
    rows += [(None, made_up_text(draw), None, None, None, None, None), (7, texts[7], "xx", 1.0, None, 1, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = documents.collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([*range(40), 105, None], key=str)
    assert all(r.lang == "xx" and r.score == (None if r.doc_id is None else r.score) for r in kept)
    assert all(r._row == r.doc_id for r in kept if r.doc_id not in (7, None))
    assert "hunter2" not in next(r.text for r in kept if r.doc_id == 105)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_known_languages_stay(spark):
    rows = [(i, "the wind and the rain", "en") for i in range(30)] + [(50, "the wind and the rain", "de"), (51, "the rain", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, documents, "").collect()}
    assert got[50] == "de" and got[51] == "en"
