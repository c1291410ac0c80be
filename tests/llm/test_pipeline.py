"""The stages of the corpus pipeline on the small tables."""

from __future__ import annotations

import corpus_pipeline
from segmentry.session import new_run_dir


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    sf_dir, folder = str(data_root / "sf0.01"), new_run_dir(spark, "stages")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        sizes.append(docs.count())
    print(sizes)
    assert sizes[1] > 0.8 * sizes[0] and sizes[2] == sizes[1] and 0.85 * sizes[2] < sizes[3] < sizes[2] and 0.9 * sizes[3] < sizes[4] < sizes[3]


def test_odd_rows_pass_through(spark):
    rows = [(None, None, None), (1, "", None), (1, "", None), (None, "a few words", 11), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert corpus_pipeline.new_lines(spark, docs, "").count() == 5
    assert sorted(map(str, corpus_pipeline.one_of_each(spark, docs, "").collect())) == [
        "Row(doc_id=1, text='', n_chars=None)", "Row(doc_id=None, text='a few words', n_chars=11)"]
