import os

import corpus_pipeline
from barsmith.llm import decontamination, simhash, toxicity


def test_each_stage_takes_effect(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    docs = docs.union(docs.where("doc_id < 20"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).where(~toxicity.held_out())
    steps = dict(corpus_pipeline.STAGES)
    rows = lambda df: sorted(map(str, df.collect()))

    clean = steps["toxicity"](spark, docs, root).cache()
    told = toxicity.score(docs, toxicity.train(docs, labels))
    assert clean.schema == docs.schema and 0 < clean.count() == told.where("predicted = 0").count() < docs.count()

    single = steps["near_duplicates"](spark, clean, root).cache()
    groups = simhash.near_duplicates(clean)
    assert single.columns == docs.columns and single.count() == groups.select("component_id").distinct().count() < clean.count()
    assert set(rows(single)) <= set(rows(clean))

    fresh = steps["decontamination"](spark, single, root).cache()
    bad = decontamination.contamination(single, spark.read.parquet(os.path.join(root, "benchmark.parquet"))).where("contaminated")
    assert fresh.columns == docs.columns and fresh.count() == single.count() - bad.count()
    assert fresh.join(bad, "doc_id").count() == 0

    mixed = steps["mixing"](spark, fresh, root).cache()
    copies = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert mixed.columns == docs.columns and max(copies) <= 3 and set(rows(mixed)) <= set(rows(fresh))

    ids = steps["token_ids"](spark, mixed, root)
    assert ids.count() == mixed.count()


def test_all_stages_run_on_dirty_tables(spark, odd_root):
    assert corpus_pipeline.run(spark, odd_root).count() > 0


def test_stages_take_empty_tables(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.count() == 0, name
