"""The stages together, each on a small corpus with one thing to decide."""

import sentencepiece

import corpus_pipeline
from tagstream.llm.queries import piece_model


def _through(spark, docs, stages):
    for _, stage in corpus_pipeline.STAGES[:stages]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert stage is corpus_pipeline.pieces or docs.columns == columns
    return docs.collect()


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_decisions_of_each_stage(spark):
    long = " ".join(f"the{i} river runs past hill{i} and field" for i in range(40))
    rows = [(1, long, "en", "a", 0), (2, long + " today", "en", "a", 0), (3, "1234 !!", None, "a", 0),
            (4, None, "en", "b", 0), (5, "the password = hunter2hunter2 of the river", "en", "b", 0),
            (6, "ein Fluss und ein Berg am Morgen", "de", None, 0), (7, "", None, None, None)]
    docs = _docs(spark, rows)
    assert {r.doc_id for r in _through(spark, docs, 1)} == {1, 2, 5, 6}
    assert {r.doc_id for r in _through(spark, docs, 2)} == {1, 5, 6}
    third = {r.doc_id: r.text for r in _through(spark, docs, 3)}
    assert third[5] == "the [SECRET] of the river" and third[1] == long  # the password is made up
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for r in _through(spark, docs, 5):
        assert r.pieces == library.encode(third[r.doc_id]) and r.n_pieces == len(r.pieces)


def test_no_documents(spark):
    assert _through(spark, _docs(spark, []), 5) == []
