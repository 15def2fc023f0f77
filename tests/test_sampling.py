"""Keyed splits and samples: disjoint, complete, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from dropcast.operators.sampling import assign_split, keyed_sample, train_test_split


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").union(spark.range(0, 100).withColumnRenamed("id", "k"))
    a = {r["k"]: r["split"] for r in assign_split(df.repartition(7), "k").collect()}
    b = {r["k"]: r["split"] for r in assign_split(df.coalesce(1), "k").collect()}
    assert a == b
    train, test = train_test_split(df, "k")
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == df.count()
    assert train.join(test, "k").count() == 0
    assert 0.75 < n_train / (n_train + n_test) < 0.85


def test_repeated_keys_share_a_side(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "k")
    doubled = df.union(df)
    sides = assign_split(doubled, "k").groupBy("k").agg(F.countDistinct("split").alias("s"))
    assert sides.filter("s > 1").count() == 0


def test_sample_independent_of_split(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    sample = keyed_sample(df, "k", 0.3)
    train, _ = train_test_split(df, "k", 0.8)
    share_in_train = sample.join(train, "k").count() / sample.count()
    assert 0.75 < share_in_train < 0.85
    assert 0.27 < sample.count() / 20000 < 0.33


def test_unkeyed_fallbacks_are_disjoint_and_complete(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k").persist()
    train, test = train_test_split(df, None)
    assert train.count() + test.count() == 3000
    assert train.join(test, "k").count() == 0
    assert 500 < keyed_sample(df, None, 0.3).count() < 1300
    df.unpersist()
