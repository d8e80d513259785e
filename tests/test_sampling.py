"""Sampling and splits: reproducible whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import sampling
from tidewater.operators.ranking import global_rank


def _rows(spark, n=2000):
    data = [(i // 2 if i % 7 == 0 else i, i % 3, f"t{i % 11}") for i in range(n)]
    return spark.createDataFrame(data, "tweet_id long, polarity int, tweet string")


def _set(df):
    return sorted(map(tuple, df.collect()))


def test_split_random_disjoint_complete_and_partition_free(spark):
    df = _rows(spark)
    a = sampling.split_random(df, 0.3, 7)
    b = sampling.split_random(df.repartition(5), 0.3, 7)
    assert _set(a) == _set(b)
    assert a.count() == df.count()
    test = a.where("is_test").count()
    assert abs(test - 600) < 4 * (0.21 * 2000) ** 0.5


def test_sample_about_bounds(spark):
    df = _rows(spark)
    s = sampling.sample_about(df, 500, 3)
    assert abs(s.count() - 500) < 4 * 500 ** 0.5
    assert _set(s) == _set(sampling.sample_about(df.repartition(3), 500, 3))
    assert sampling.sample_about(df, 0, 3).count() == 2000
    assert sampling.sample_about(df, 5000, 3).count() == 2000


def test_sample_exact_prefix_law(spark):
    df = _rows(spark)
    ties = [F.col("polarity").asc_nulls_first(), F.col("tweet").asc_nulls_first()]
    small = sampling.sample_exact(df, 100, "tweet_id", "0", ties)
    big = sampling.sample_exact(df.repartition(4), 300, "tweet_id", "0", ties)
    assert small.count() == 100 and big.count() == 300
    assert sorted(r["rank"] for r in small.collect()) == list(range(1, 101))
    assert set(map(tuple, small.collect())) <= set(map(tuple, big.collect()))


def test_split_exact_keeps_ids_apart(spark):
    df = _rows(spark)
    ties = [F.col("polarity").asc_nulls_first(), F.col("tweet").asc_nulls_first()]
    split = sampling.split_exact(df, 0.5, "tweet_id", "0", ties)
    assert split.where("is_test").count() == 1000
    test_ids = {r[0] for r in split.where("is_test").select("tweet_id").collect()}
    train_ids = {r[0] for r in split.where("not is_test").select("tweet_id").collect()}
    assert not test_ids & train_ids


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(6)
    ranked = global_rank(df, [F.col("k").asc()]).collect()
    assert sorted((r["rank"], r["k"]) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_global_rank_splits_a_large_tied_group(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") < 1000, F.lit(0)).otherwise(F.col("id"))
                                     .alias("k")).repartition(3)
    ranked = global_rank(df, [F.col("k").asc()], num_partitions=6)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 3001))
    sizes = [r["n"] for r in ranked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) < 1000


def test_split_exact_is_the_start_of_the_ranking(spark):
    # The last id holds many rows, so most cuts near it fall between its rows.
    df = _rows(spark, 300).union(spark.createDataFrame([(999, i % 3, f"t{i}") for i in range(100)],
                                                       "tweet_id long, polarity int, tweet string"))
    ties = [F.col("polarity").asc_nulls_first(), F.col("tweet").asc_nulls_first()]
    ranked = sorted(sampling.sample_exact(df, None, "tweet_id", "5", ties).collect(), key=lambda r: r["rank"])
    for fraction in (0.0, 0.1, 0.33, 0.5, 0.8, 1.0):
        n = round(fraction * 400)
        ids = {r["tweet_id"] for r in ranked[:n]}
        expected = [(*r[:3], i < n) for i, r in enumerate(ranked) if i < n or r["tweet_id"] not in ids]
        assert _set(sampling.split_exact(df.repartition(3), fraction, "tweet_id", "5", ties)) == sorted(expected)


def test_equal_rows_are_drawn_one_by_one(spark):
    df = spark.createDataFrame([(1, None, "same")] * 4000, "tweet_id long, polarity int, tweet string")
    split = sampling.split_random(df, 0.3, 1)
    assert split.count() == 4000
    assert 0 < abs(split.where("is_test").count() - 1200) < 4 * (0.21 * 4000) ** 0.5
    assert abs(sampling.sample_about(df.repartition(7), 500, 1).count() - 500) < 4 * 500 ** 0.5


def test_a_small_sample_shuffles_few_rows_and_draws_the_same(spark):
    rows = spark.range(20_000).selectExpr("id % 15000 AS id", "IF(id % 7 = 0, NULL, repeat('x', 50)) AS text")
    rows = rows.unionByName(spark.range(3000).selectExpr("-1L AS id", "'often' AS text"))
    left = sampling._may_be_drawn(rows, "sample", 3, 0.01)
    drawn = sampling._drawn(rows, "sample", 3, 0.01).where("_drawn").drop("_drawn")
    again = sampling._drawn(left, "sample", 3, 0.01).where("_drawn").drop("_drawn")
    assert sorted(map(str, drawn.collect())) == sorted(map(str, again.collect()))
    assert left.where("id >= 0").count() < 2000 and left.where("id < 0").count() == 3000
