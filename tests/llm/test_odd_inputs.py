"""Corpus operators on rows that lack ids, labels or an end."""

from pyspark.sql import functions as F

from cabcast.llm import decontaminate, quality, secret_scan

FINDINGS = "doc_id int, path string, start long, finding string, before string, after string, secret int"


def test_leaked_texts_go_by_row(spark):
    # Made-up test item and texts.
    item = "which of these seven rivers flows north through the old capital"
    rows = [(None, f"so {item} then"), (1, f"so {item} then"), (1, "a clean text that shares its id with a leaked one"), (None, "clean"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("key", F.lit("x"))
    kept = decontaminate.without_benchmark_copies(docs, spark.createDataFrame([(7, item)], "item_id int, text string"))
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {rows[2][1], "clean", None}


def test_a_very_long_text_without_repeats_has_none(spark):
    numbers = lambda n: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda x: x.cast("string")), " ")
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.lit("en").alias("lang"), F.explode(F.array(numbers(3_000_000), F.concat(numbers(100), F.lit(" 1 2 3 4")))).alias("text"))
    assert sorted(r.n_repeat_words for r in quality.quality_report(docs).collect()) == [0, 8]


def test_a_long_assigned_value_is_reported_whole(spark):
    # Made-up value, not a real credential.
    docs = spark.createDataFrame([(1, "password = '" + "aB3$" * 300 + "' end", "a"), (2, "token=" * 50_000, "a")], "doc_id int, text string, source string")
    sizes = {r.doc_id: r.size for r in secret_scan.findings(docs).groupBy("doc_id").agg(F.max(F.length("finding")).alias("size")).collect()}
    assert sizes == {1: 1200, 2: 6 * 50_000}


def test_a_forest_without_both_labels(spark):
    # Made-up findings.
    row = (1, "a", 0, "0123456789abcdef", "token =", "", 1)
    docs = spark.createDataFrame([(1, "token = 0123456789abcdef", "a")], "doc_id int, text string, source string")
    for labelled, found in (([], 0), ([(*row[:-1], 0)], 0), ([row], 1)):
        forest = secret_scan.train_forest(spark.createDataFrame(labelled, FINDINGS))
        assert secret_scan.find_secrets(docs, forest).count() == found
        assert secret_scan.find_secrets(docs.limit(0), forest).isEmpty()
