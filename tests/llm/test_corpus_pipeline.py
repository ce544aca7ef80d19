import os

import corpus_pipeline


def test_each_stage_keeps_documents_and_drops_its_own(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    text = docs.where("length(text) > 3000").first().text
    added = spark.createDataFrame([(10**6, text), (10**6 + 1, text + "  "), (10**6 + 2, text + " more"), (10**6 + 3, item), (10**6 + 4, None)], "doc_id long, text string")
    docs = docs.unionByName(added, allowMissingColumns=True).withColumn("goes", docs.lang)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        gone = {r.doc_id for r in docs.collect()} - ids
        assert gone >= {"exact dedup": {10**6}, "near dedup": {10**6, 10**6 + 1, 10**6 + 2}, "benchmark decontamination": {10**6 + 3}}[name]
        assert len(gone) < 0.35 * docs.count()


def test_rows_without_an_id_of_their_own_are_judged(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    text = " ".join(f"word{k}" for k in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "another text"), (2, item), (None, item), (None, text)], "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: sorted((r.doc_id or 0, r.text) for r in stages[name](spark, docs, folder).collect())
    assert left("exact dedup") == left("near dedup") == sorted([(1, text), (2, "another text"), (2, item)])
    assert left("benchmark decontamination") == [(0, text), (1, text), (1, text), (2, "another text")]


def test_stages_without_documents(spark, data_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, key int")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert kept.columns == docs.columns and kept.count() == 0


def test_whole_run(spark, data_dir):
    rows = corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).collect()
    assert len({r.doc_id for r in rows}) > 500 and max(r.offset + r.length for r in rows) <= 4096
