"""The last stage of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_encoding_stage_keeps_further_segmentations(spark, tmp_path):
    docs = spark.createDataFrame([(1, "other plans for other people")], "doc_id long, text string")
    row = corpus_pipeline.encode(spark, docs, str(tmp_path)).first()
    assert len(row["others"]) > 1
    assert all(one["score"] <= row["score"] for one in row["others"])
