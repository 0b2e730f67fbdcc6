"""Quality scores of documents, learned from their labels."""

import os

from farebox.llm import quality
from farebox.llm.tables import read_table


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    labels = [r for r in read_table(spark, folder, "labels").collect() if r.quality is not None and found[r.doc_id].held_out]
    assert len(found) == read_table(spark, folder, "documents").count() and len(labels) > 30
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert sum(found[r.doc_id].predicted == r.quality for r in labels) >= 0.85 * len(labels)


def test_good_documents_keep_columns_of_any_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents").selectExpr("doc_id", "text", "lang `a.b`", "source `source url`", "n_chars score", "1 `back``tick`", "2 label")
    odd = spark.createDataFrame([(None, None, None, None, None, 1, 2), (-1, "", "x", "y", 0, 1, 2)], docs.schema)
    kept = quality.keep_good_documents(spark, docs.union(odd), folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    good = {r.doc_id for r in quality.document_quality(spark, folder).where("predicted = 1").collect()}
    assert {r.doc_id for r in rows} - {None, -1} == good and ((None in {r.doc_id for r in rows}) == (-1 in {r.doc_id for r in rows}))
    assert quality.keep_good_documents(spark, docs.limit(0), folder).collect() == []
    again = quality.score_quality(docs, quality.quality_weights(docs, read_table(spark, folder, "labels")))
    assert again.columns.count("score") == 1 and again.select("score").first()[0] <= 1
