"""The chain of stages from raw documents to training sequences."""

import pytest

import corpus_pipeline


def test_every_decision_takes_effect(spark):
    long = "The quick brown fox jumps over the lazy dog near the old stone bridge every single morning"
    # The token is made up for the test.
    texts = {3: long, 5: long, 7: long + " again", 8: None, 9: "12 34", 10: 'Set token = "0123456789abcdef" first', 11: "Short text"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.dtypes == docs.dtypes
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [3, 10, 11]
    assert found[10].text == 'Set <assign>" first' and found[10].n_chars == 19
    assert found[3].text == long and found[11].text == "Short text"
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert sorted(r.doc_id for r in packed) == [3, 10, 11] and len({r.sequence_id for r in packed}) == 1


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_without_known_labels_stay(spark, lang):
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(["One text", "日本", None, "", "12 34"])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1]


def test_rows_that_repeat_an_id_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5)] * 3 + [(2, "d e f", "en", "s", 5), (None, "g h", "en", "s", 3)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2]


def test_extra_columns_stay_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "one text of some words", "en", "s", 22, "a", "b", 3, "c")],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score string, lang_pred string, kept_id int, spans string")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
    assert kept.collect() == docs.collect()
    assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() == 1


def test_empty_documents_give_no_sequences(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
