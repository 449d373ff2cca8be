"""The corpus pipeline on made-up documents: stage order, and what each stage decides."""

from __future__ import annotations

import random

import corpus_pipeline
from deckmart.llm.staging import staged

NAMES = ["toxicity", "exact dedup", "n-gram Jaccard join", "source mixing", "SentencePiece encoding"]


def test_stages_act_on_what_the_last_one_kept(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(4, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(400)]
    toxic = set(range(0, 400, 5))
    for k in toxic:
        texts[k] += " you nitwit"  # a mild stand-in for an insult
    texts += [texts[1], texts[2].replace(" ", "  "), texts[3] + " end", None, ""]
    rows = [(k, t, "en", f"s{k % 2}", 0) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(400)], "doc_id long, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == NAMES
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, str(tmp_path)), "test-stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == NAMES[-1] or docs.columns == columns
    assert not kept["toxicity"] & toxic and len(kept["toxicity"]) == 325
    # the longer text of two equal ones stays; of near copies, the first
    assert kept["toxicity"] - kept["exact dedup"] == {2, 400, 404}
    assert kept["exact dedup"] - kept["n-gram Jaccard join"] == {402}
    assert kept["source mixing"] <= kept["n-gram Jaccard join"] and kept[NAMES[-1]] == kept["source mixing"]
