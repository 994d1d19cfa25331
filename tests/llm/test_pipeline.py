"""The pipeline from raw documents to packed sequences, on texts made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PIECES = {"doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"}


def _store(spark, folder, texts, labels):
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"site {i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_good_documents_reach_the_sequences_once_per_group(spark, prose, tmp_out):
    rng = np.random.default_rng(3)
    good = [prose(rng, 90) for _ in range(60)]
    junk = ["".join(rng.choice(list("#$%&*0123456789|<>"), 400)) for _ in range(40)]
    odd = [good[0], good[0], None, "", " " * 3000, "\r\n\r\n", "word " * 30_000]
    _store(spark, tmp_out, good + junk + odd, [(i, int(i < 60), 0) for i in range(100)])
    pieces = corpus_pipeline.run(spark, tmp_out).toPandas()
    assert PIECES <= set(pieces.columns)
    found = set(pieces.doc_id)
    assert not found & set(range(60, 100)) and len(found & {0, 100, 101}) <= 1 and len(found & set(range(60))) > 30
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_no_documents_give_no_sequences(spark, tmp_out, labels):
    _store(spark, tmp_out, [], labels)
    pieces = corpus_pipeline.run(spark, tmp_out)
    assert PIECES <= set(pieces.columns) and pieces.count() == 0
