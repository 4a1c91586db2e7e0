from pyspark.sql import functions as F

from civitally.operators.rarest import rarest_members


def _pieces(spark):
    texts = spark.createDataFrame([("abcd",), ("abcx",), ("",)], "f string")
    cut = F.expr("transform(sequence(1, length(f)), i -> substring(f, i, 1))")
    return rarest_members(texts.withColumn("cut", F.when(F.col("f") != "", cut)), "cut", "2")


def test_members_are_not_made_again_to_look_for_empty_sets(spark):
    df = _pieces(spark)
    assert {tuple(r) for r in df.collect()} == {("abcd", "d"), ("abcd", "a"), ("abcx", "x"), ("abcx", "a")}
    assert "size(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_few_rows_are_spread_over_all_tasks(spark):
    assert _pieces(spark).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
