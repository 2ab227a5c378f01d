"""The stages in order, on a small corpus with planted documents for each to act on."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"  # with enough labels to learn from
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = dict(spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").collect())
    toxic = {key for key, label in labels.items() if label}
    clean = docs.where(docs["doc_id"].isin([key for key, label in labels.items() if label == 0]))
    text = clean.orderBy(clean["n_chars"].desc()).first()["text"]
    # Made up: two copies, a near copy, and a text with an address that belongs to nobody.
    copies, near, private = {900_001, 900_002}, 900_003, 900_004
    planted = [(900_001, text + " one"), (900_002, f" {text}  one\n"), (near, text + " other"),
               (private, "Write to somebody@mail.example about the house by the river.")]
    kept = docs.unionByName(spark.createDataFrame(planted, "doc_id long, text string"),
                            allowMissingColumns=True)
    there = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, kept, tables_dir), name)
        assert after.columns == docs.columns, name
        there[name] = {r["doc_id"] for r in after.select("doc_id").collect()}
        assert 0.8 * kept.count() <= len(there[name])
        kept = after
    assert len(toxic & there["toxicity"]) <= 0.2 * len(toxic) and copies <= there["toxicity"]
    assert len(copies & there["exact_dedup"]) == 1 and near in there["exact_dedup"]
    assert not {*copies, near} & there["simhash"]  # the original has the smallest id
    masked = kept.where(f"doc_id = {private}").first()["text"]
    assert "somebody" not in masked and masked.endswith("about the house by the river.")
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, tables_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
