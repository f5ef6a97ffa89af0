from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")  # of some documents only
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns
    clean = docs.join(labels.where("toxic = 0"), "doc_id", "left_semi")
    assert kept.join(clean, "doc_id", "left_semi").count() >= 0.95 * clean.count()
    single = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    assert single.columns == docs.columns
    # no text is left twice, but for texts without a word
    assert single.where(r"text rlike '\\w'").groupBy("text").count().where("count > 1").isEmpty()
    cut = corpus_pipeline.cut_repeated_passages(spark, single, sf001)
    assert cut.columns == docs.columns
    assert cut.count() == single.count()


def test_whole_pipeline_decodes_to_its_texts(spark, sf001):
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.columns == ["doc_id", "lang", "source", "token_ids", "decodes"]
    counts = encoded.agg(F.count("*").alias("rows"), F.sum(F.col("decodes").cast("int")).alias("right")).first()
    assert counts.rows == counts.right > 0


def test_a_task_encodes_or_decodes_but_not_both(spark, sf001):
    # made-up rows: a null text, and a column that encoding adds too
    rows = [(1, "Some words, some words.", "en", "web", 7), (2, None, "en", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int")
    encoded = corpus_pipeline.encode_texts(spark, docs, sf001)
    # each Python step of a task has a worker and a vocabulary of its own
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    got = {r.doc_id: r for r in encoded.collect()}
    assert got[1].decodes and got[2].decodes
    assert len(got[1].token_ids) > 3 and got[2].token_ids == []


def test_odd_rows_and_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    # made-up rows: null and repeated ids, null and empty texts
    odd = [(None, "one text without an id", "en", None, 22), (7001, None, "en", "web", 0), (7002, "", "en", "web", 0)]
    odd += [(7003, "two rows that have the same id", "en", "web", 30)] * 2
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    extra = ["length", "score", "predicted", "features", "copies", "copy", "document", "size", "ids", "row"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in extra}).checkpoint()
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    assert kept.where("doc_id is null or doc_id > 7000").count() == 5
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    assert mixed.columns == docs.columns and mixed.join(docs, docs.columns[5:], "left_anti").where("doc_id is not null").isEmpty()
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts[7001] == counts[7002] == 1 and counts.get(7003, 0) <= 4
    single = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    cut = corpus_pipeline.cut_repeated_passages(spark, single, sf001)
    assert cut.columns == docs.columns
    assert cut.where("doc_id is null or doc_id > 7000").count() == 5
