"""The quality model: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

from segmentry.llm.quality import held_out, score, train


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(str(data_root / "sf0.1/documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    model = train(documents, labels)
    rows = score(documents, model).join(labels, "doc_id").where(held_out()).select("score", "quality").collect()
    bad, good = [r.score >= 0.3 for r in rows if r.quality == 0], [r.score >= 0.3 for r in rows if r.quality == 1]
    print(len(rows), sum(bad) / len(bad), sum(good) / len(good))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_odd_rows(spark):
    rows = [(1, None, 7.0), (1, "", 7.0), (None, "word", 7.0), (2, "good text. " * 9, 7.0), (2, "bad$$$ " * 70_000, 7.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double")
    for labels in ([], [(1, 1), (1, None), (None, 0)], [(2, 0), (2, 0), (1, 1), (3, 1)]):
        model = train(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
        got = score(frame, model).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert score(frame.limit(0), model).count() == 0
