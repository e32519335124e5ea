"""All stages over odd documents made up for the test, and over no documents."""

import tempfile

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = [(i, " ".join(f"w{i}x{j}" for j in range(40)), "en", f"s{i % 3}", 0) for i in range(20)]
    question = " ".join(f"q{j}" for j in range(20))
    odd = [(100, None, None, None, None), (101, "", "en", "s0", 0), (102, clean[3][1], "en", None, 0), (103, question, "en", "s1", 0)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert {r.doc_id for r in kept.collect()} == {*range(20), 100}
    mixed = {r.doc_id: r.copies for r in corpus_pipeline.run(spark, folder).collect()}
    assert mixed.keys() <= set(range(20)) and len(mixed) > 12 and max(mixed.values()) <= 2
