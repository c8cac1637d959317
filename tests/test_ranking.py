"""Distributed ranking and tiling agree with Spark's single-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercata.operators.ranking import equal_tiles_desc, numbered_rows, rank_desc, tile_of


@pytest.fixture(scope="module")
def tied(spark):
    rng = random.Random(7)
    # One value held by a third of the rows, many small ties, and some nulls.
    rows = [(f"k{i:05d}", 50 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(0, 40))) for i in range(3000)]
    return spark.createDataFrame(rows, "key string, v int").repartition(5)


def test_rank_matches_builtin(tied):
    ours = rank_desc(tied, "v", "r").select("key", "r")
    want = tied.select("key", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(ours.collect()) == sorted(want.collect())


def test_dense_rank_matches_builtin(tied):
    ours = rank_desc(tied, "v", "r", dense=True).select("key", "r")
    want = tied.select("key", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(ours.collect()) == sorted(want.collect())


def test_positions_match_row_number(tied):
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    ours, n = numbered_rows(tied, order, "p")
    want = tied.select("key", F.row_number().over(Window.orderBy(*order)).alias("p"))
    assert n == 3000
    assert sorted(ours.select("key", "p").collect()) == sorted(want.collect())


def test_tiles_match_ntile(tied):
    for k in (1, 3, 7):
        ours = equal_tiles_desc(tied, "v", "key", k, "t").select("key", "t")
        want = tied.select(
            "key", F.ntile(k).over(Window.orderBy(F.col("v").desc_nulls_last(), F.col("key"))).alias("t")
        )
        assert sorted(ours.collect()) == sorted(want.collect())


def test_tile_formula_small_counts(spark):
    for n in range(1, 25):
        for k in (2, 3, 4, 5):
            df = spark.range(1, n + 1).select(F.col("id").alias("pos"))
            got = [r[0] for r in df.select(tile_of(F.col("pos"), F.lit(n), k)).orderBy("pos").collect()]
            want = [r[0] for r in df.select(F.ntile(k).over(Window.orderBy("pos"))).collect()]
            assert got == want, (n, k)


def test_several_ranks_in_one_pass(tied):
    from mercata.operators.ranking import ranks_desc

    df = tied.withColumn("w", (F.col("v") * 7) % 11).withColumn("d", (F.col("v") / 4).cast("decimal(10,2)"))
    ours = ranks_desc(df, [("v", "rv"), ("w", "rw"), ("d", "rd")]).select("key", "rv", "rw", "rd")
    want = df.select(
        "key",
        *[F.rank().over(Window.orderBy(F.col(c).desc_nulls_last())).alias(n) for c, n in (("v", "rv"), ("w", "rw"), ("d", "rd"))],
    )
    assert sorted(ours.collect()) == sorted(want.collect())


def test_lag_in_sequence_matches_window(spark):
    from mercata.operators.ranking import lag_in_sequence

    rng = random.Random(3)
    # One person holds half of the rows, so the sequence crosses chunk boundaries.
    rows = [("hot" if i % 2 else f"p{i % 37}", rng.randint(0, 500), f"o{i:05d}", rng.randint(0, 99)) for i in range(4000)]
    df = spark.createDataFrame(rows, "person string, ts int, oid string, v int")
    ours = lag_in_sequence(df, ["person"], ["ts", "oid"], "v", "prev").select("oid", "prev")
    want = df.select("oid", F.lag("v").over(Window.partitionBy("person").orderBy("ts", "oid")).alias("prev"))
    assert sorted(ours.collect()) == sorted(want.collect())


def test_running_total_starts_anew_with_each_key(spark):
    from mercata.operators.ranking import running_total

    rng = random.Random(4)
    # One key holds half of the rows and fills whole chunks; some rows have none.
    rows = [("hot" if i % 2 else rng.choice([None, f"p{i % 37}"]), f"o{i:05d}", rng.randint(0, 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "person string, oid string, v int")
    ours, total = running_total(df, [F.col("person"), F.col("oid")], F.col("v"), "sum", keys=["person"])
    want = df.select("oid", F.sum("v").over(Window.partitionBy("person").orderBy("oid")).alias("sum"))
    assert sorted(ours.select("oid", "sum").collect()) == sorted(want.collect())
    assert total == sum(r[2] for r in rows)
