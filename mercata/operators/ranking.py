"""Global ranking and equal-count tiling that do not funnel rows into one task.

A window without PARTITION BY runs in a single task. That is fine for months,
weekdays or categories, whose number is bounded, but not for persons or sellers,
whose number grows with the data. The functions here order rows across the whole
cluster instead:

1. Range-partition the rows on a total ordering. Each range partition (a
   "chunk") is sorted on its own, and the chunk number is stored with the row.
2. Checkpoint the chunks, so every later read sees the same chunk contents (a
   re-run of the range sampling could otherwise move the boundaries).
3. Total a weight per chunk. That is one number per chunk; prefix sums of these
   totals, computed on the driver, are the chunk offsets.
4. A row's global position (or running weight) is its chunk's offset plus its
   position (running weight) within the chunk.

Ranks with ties are derived from the distinct values only: each value's rank is
one plus the number of rows with a greater value, a running sum over the
distinct values that is joined back to the rows on the value. A value shared by
a third of all rows is one row of the value table, and adaptive execution splits
its partition of the join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import ensure_checkpoint_dir

POSITION = "__position"
_CHUNK = "__chunk"


def _chunk_count(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _chunks(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partitioned, chunk-sorted, checkpointed copy of df with its chunk number."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_chunk_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn(_CHUNK, F.spark_partition_id())
    )
    return ranged.checkpoint(eager=True)


def _offsets(chunks: DataFrame, weight: Column) -> tuple[Column, int]:
    """Literal array lookup of each chunk's offset, and the grand total."""
    totals = {r[0]: (r[1] or 0) for r in chunks.groupBy(_CHUNK).agg(F.sum(weight)).collect()}
    offsets, running = [], 0
    for c in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += int(totals.get(c, 0))
    if not offsets:
        return F.lit(0).cast("bigint"), 0
    arr = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return F.element_at(arr, F.col(_CHUNK) + 1), running


def numbered_rows(df: DataFrame, order: Sequence[Column], name: str = POSITION) -> tuple[DataFrame, int]:
    """Add `name`, the 1-based position of each row in `order`, and return the row count.

    End `order` with a unique key for positions to be reproducible.
    """
    chunks = _chunks(df, order)
    offset, total = _offsets(chunks, F.lit(1))
    local = F.row_number().over(Window.partitionBy(_CHUNK).orderBy(*order))
    return chunks.withColumn(name, offset + local).drop(_CHUNK), total


def running_total(
    df: DataFrame, order: Sequence[Column], weight: Column, name: str, keys: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Add `name`, the sum of the whole numbers `weight` from the first row in `order` to this one, and return the grand total.

    With `keys`, which `order` has to begin with, rising, the sum starts anew with each of their values.
    """
    chunks = _chunks(df, order)
    offset, total = _offsets(chunks, weight)
    local = F.sum(weight).over(Window.partitionBy(_CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if keys:
        return _continued(chunks, weight, keys).withColumn(name, F.coalesce("__before", F.lit(0)) + local).drop(_CHUNK, "__before"), total
    return chunks.withColumn(name, offset + local).drop(_CHUNK), total


def _continued(chunks: DataFrame, weight: Column, keys: Sequence[str]) -> DataFrame:
    """Add `__before`, what the rows of the same key weigh in earlier chunks; null if there are none.

    Only the first key of a chunk can go on from an earlier one, so the table of
    these weights grows with the number of chunks, not of keys, and is broadcast.
    """
    key = F.struct(*keys)
    firsts = chunks.groupBy(_CHUNK).agg(F.min(key).alias("__key")).select("__key").distinct()
    shares = chunks.join(F.broadcast(firsts), key.eqNullSafe(F.col("__key")), "left_semi")
    shares = shares.groupBy(F.col(_CHUNK).alias("__c"), key.alias("__key")).agg(F.sum(weight).alias("__w"))
    earlier = Window.partitionBy("__key").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select("__c", "__key", F.sum("__w").over(earlier).alias("__before")).where("__before IS NOT NULL")
    joined = chunks.join(F.broadcast(before), (F.col(_CHUNK) == F.col("__c")) & key.eqNullSafe(F.col("__key")), "left")
    return joined.drop("__c", "__key")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = POSITION) -> DataFrame:
    return numbered_rows(df, order, name)[0]


def rank_desc(df: DataFrame, value: str, name: str, dense: bool = False) -> DataFrame:
    """Rank rows by `value` descending: ties share a rank and nulls rank last, tied.

    dense=False leaves gaps after ties (SQL RANK); dense=True does not (DENSE_RANK).
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__w"))
    order = [F.col(value).desc_nulls_last()]
    chunks = _chunks(counts, order)
    weight = F.lit(1) if dense else F.col("__w")
    offset, _ = _offsets(chunks, weight)
    before = F.coalesce(
        F.sum(weight).over(Window.partitionBy(_CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranks = chunks.select(F.col(value).alias("__v"), (offset + before + 1).cast("bigint").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["__v"]), "left").drop("__v")


def ranks_desc(df: DataFrame, specs: Sequence[tuple[str, str]]) -> DataFrame:
    """Several SQL RANKs (descending, ties share, gaps, nulls last) in one pass.

    `specs` lists (value column, rank column) pairs. The distinct values of all
    metrics go through one range partitioning and one checkpoint, ordered by
    metric and then value; offsets are kept per metric and chunk. Values must be
    integers or decimals with at most six decimal places.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.checkpoint(eager=True)
    counts = None
    for i, (value, _) in enumerate(specs):
        c = base.groupBy(F.col(value).cast("decimal(38,6)").alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
        c = c.withColumn("__m", F.lit(i))
        counts = c if counts is None else counts.unionByName(c)
    order = [F.col("__m").asc(), F.col("__v").desc_nulls_last()]
    chunks = _chunks(counts, order)
    totals = {(r[0], r[1]): int(r[2]) for r in chunks.groupBy(_CHUNK, "__m").agg(F.sum("__w")).collect()}
    n_chunks = max((c for c, _ in totals), default=-1) + 1
    offsets = []
    for i in range(len(specs)):
        running = 0
        for c in range(n_chunks):
            offsets.append(running)
            running += totals.get((c, i), 0)
    offset = (
        F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__m") * n_chunks + F.col(_CHUNK) + 1)
        if offsets
        else F.lit(0).cast("bigint")
    )
    before = F.coalesce(
        F.sum("__w").over(Window.partitionBy(_CHUNK, "__m").orderBy(order[1]).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranked = chunks.select("__m", "__v", (offset + before + 1).cast("bigint").alias("__r")).checkpoint(eager=True)
    out = base
    for i, (value, name) in enumerate(specs):
        r = ranked.where(F.col("__m") == i).select(F.col("__v").alias(f"__v{i}"), F.col("__r").alias(name))
        out = out.join(r, F.col(value).cast("decimal(38,6)").eqNullSafe(F.col(f"__v{i}")), "left").drop(f"__v{i}")
    return out


def tile_of(position: Column, n: Column, k: int) -> Column:
    """Equal-count tile (1..k) of 1-based `position` among `n` rows.

    Tile sizes differ by at most one and earlier tiles take the remainder,
    exactly as SQL NTILE.
    """
    q = F.floor(n / k)
    r = n - q * k
    z = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    later = r + F.floor((position - z - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= z, first).otherwise(later).cast("int")


def equal_tiles_desc(df: DataFrame, value: str, key: str, k: int, name: str) -> DataFrame:
    """Assign `k` equal-count tiles by `value` descending, tie-broken by `key`."""
    numbered, total = numbered_rows(df, [F.col(value).desc_nulls_last(), F.col(key).asc()], POSITION)
    return numbered.withColumn(name, tile_of(F.col(POSITION), F.lit(total), k)).drop(POSITION)


def lag_in_sequence(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, ahead: bool = False
) -> DataFrame:
    """`value` of the previous row of the same key in `order` (SQL LAG over PARTITION BY keys), or of the next one with `ahead`.

    Rows are range-partitioned on (keys, order), so one key holding a third of
    all rows is spread over many chunks instead of one window task. Within a
    chunk the lag is a window over (chunk, keys); the first row of a key in a
    chunk takes the last row of the previous non-empty chunk when that row has
    the same key. That boundary table has one row per chunk and is broadcast.
    `order` must make the order total within each key.
    """
    fields = [F.col(c) for c in (*keys, *order)]
    sort = [f.desc() for f in fields] if ahead else fields
    chunks = _chunks(df, sort)
    within = Window.partitionBy(_CHUNK, *keys).orderBy(*sort[len(keys) :])
    local = chunks.withColumn(name, F.lag(value).over(within)).withColumn("__first", F.row_number().over(within) == 1)
    last_of_chunk = chunks.groupBy(_CHUNK).agg(
        (F.min_by if ahead else F.max_by)(
            F.struct(*[F.col(k) for k in keys], F.col(value).alias("__val")), F.struct(*fields)
        ).alias("__last")
    )
    prev = last_of_chunk.select(
        F.col(_CHUNK).alias("__c"),
        F.lag("__last").over(Window.orderBy(_CHUNK)).alias("__prev"),
    )
    joined = local.join(F.broadcast(prev), local[_CHUNK] == prev["__c"], "left")
    same_key = None
    for k in keys:
        cond = F.col(f"__prev.{k}").eqNullSafe(F.col(k))
        same_key = cond if same_key is None else same_key & cond
    patched = F.when(F.col("__first") & F.col("__prev").isNotNull() & same_key, F.col("__prev.__val")).otherwise(F.col(name))
    return joined.withColumn(name, patched).drop(_CHUNK, "__c", "__prev", "__first")
