"""Reproducible sampling and train/test splits.

Spark's ``sample`` and ``randomSplit`` depend on how rows are partitioned, so
the same seed can pick different rows after a repartition. Here every
decision is a function of the row and the seed only:

* Bernoulli choices compare a 64-bit hash of (salt, seed, row, copy) with the
  fraction. Equal rows are told apart by a copy number, so each is drawn on
  its own.
* Exact samples rank rows by the MD5 of ``seed:key``. Rows are first counted
  per 16-bit hash prefix (65,536 counts reach the driver), whole buckets
  below the cut are taken, and only the kept buckets are sorted and numbered,
  so a large ``n`` never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import global_rank

_UNIT = float(1 << 53)
#: Groups of hashes, each with the number of copies its rows may have.
COPY_BOUNDS = 4096


def uniform(salt: str, seed: str | int, cols: list[str | Column]) -> Column:
    """A value in [0, 1) from the hash of (salt, seed, row values)."""
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def _drawn(df: DataFrame, salt: str, seed: str | int, fraction: float) -> DataFrame:
    """``df`` with ``_drawn``: true for each row with probability ``fraction``, equal rows independently.

    Equal rows are counted first, combined inside each task, and only then
    multiplied again, so a row with very many copies is one row of the shuffle.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    copies = counts.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return (copies.withColumn("_drawn", uniform(salt, seed, [*df.columns, "_copy"]) < F.lit(float(fraction)))
            .select(*df.columns, "_drawn"))


def _may_be_drawn(df: DataFrame, salt: str, seed: str | int, fraction: float) -> DataFrame:
    """``df`` without the rows of which ``_drawn`` would draw no copy.

    Only hashes are shuffled to learn how many copies rows have, so a small
    sample of a wide table doesn't move the table. Copies stay or go together.
    """
    def drawn(copy: Column) -> Column:
        return uniform(salt, seed, [*df.columns, copy]) < F.lit(float(fraction))

    row, bound = F.xxhash64(*df.columns), F.pmod("_hash", F.lit(COPY_BOUNDS)).alias("_bound")
    most = (df.select(row.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_copies"))
            .groupBy(bound).agg(F.max("_copies").alias("_most")))
    # With so many copies one is likely drawn, and trying them all would take longer than keeping the row.
    many = F.col("_most") > F.lit(1 / fraction)
    others = F.exists(F.sequence(F.lit(2), "_most"), drawn)
    return (df.withColumn("_bound", F.pmod(row, F.lit(COPY_BOUNDS))).join(F.broadcast(most), "_bound")
            .where(drawn(F.lit(1).cast("long")) | ((F.col("_most") > 1) & (many | others))).select(*df.columns))


def sample_about(df: DataFrame, n: int, seed: str | int = 0) -> DataFrame:
    """About ``n`` rows, each kept with probability ``min(1, n / rows)``;
    ``n = 0`` keeps every row."""
    if n <= 0:
        return df
    rows = df.count()
    fraction = min(1.0, n / rows) if rows else 1.0
    if fraction >= 1.0:
        return df
    return _drawn(_may_be_drawn(df, "sample", seed, fraction), "sample", seed, fraction).where("_drawn").drop("_drawn")


def split_random(df: DataFrame, test_fraction: float = 0.3, seed: str | int = 0,
                 flag: str = "is_test") -> DataFrame:
    """Every row once, with ``is_test`` true with probability ``test_fraction``."""
    return _drawn(df.drop(flag), "split", seed, test_fraction).withColumnRenamed("_drawn", flag)


def hash_rank_key(seed: str, key: str) -> Column:
    """Lower-case hex MD5 of ``seed + ':' + key`` (the key in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_exact(df: DataFrame, n: int | None, key: str, seed: str = "0",
                 tie_breakers: list[Column] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``min(n, rows)`` rows by ``md5(seed:key)`` with a 1-based rank.

    ``n=None`` ranks every row. Ties between rows sharing a key are broken by
    ``tie_breakers`` (ascending, NULL first).
    """
    keyed = df.withColumn("_h", hash_rank_key(seed, key)).withColumn(
        "_b", F.conv(F.substring("_h", 1, 4), 16, 10).cast("int"))
    if n is not None:
        counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
        cut, running = None, 0
        for bucket, count in counts:
            running += count
            if running >= n:
                cut = bucket
                break
        if cut is not None:
            keyed = keyed.where(F.col("_b") <= F.lit(cut))
    order = [F.col("_h").asc()] + list(tie_breakers or [])
    ranked = global_rank(keyed, order, rank_col)
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(n))
    return ranked.drop("_h", "_b")


def _cut_hash(hashed: DataFrame, n: int) -> tuple[str, int]:
    """The hash at which the first ``n`` rows end, and how many of its rows are among them.

    Rows are counted by the next four digits of their hash, twice, and then by
    the whole hash within the one bucket that holds the cut.
    """
    prefix, before = "", 0
    for digits in (4, 8, 32):
        bucket = hashed.where(F.col("_h").startswith(prefix)).groupBy(F.substring("_h", 1, digits).alias("b"))
        for row in sorted(bucket.count().collect(), key=lambda r: r["b"]):
            if before + row["count"] >= n:
                prefix = row["b"]
                break
            before += row["count"]
    return prefix, n - before


def split_exact(df: DataFrame, test_fraction: float, key: str, seed: str = "0",
                tie_breakers: list[Column] | None = None, flag: str = "is_test") -> DataFrame:
    """A test part of fixed size: the first ``round(test_fraction * rows)`` rows
    (halves to even) in the order of ``sample_exact``.

    Training is every row whose key is in no test row; a row that isn't chosen
    but shares a test row's key is in neither part. Rows with one key share a
    hash, so only the rows at the cut's own hash are ranked; all others are
    placed by comparing hashes, without a sort or a join. Keys are never null.
    """
    hashed = df.withColumn("_h", hash_rank_key(seed, key))
    n = round(test_fraction * df.count())
    if n <= 0:
        return df.withColumn(flag, F.lit(False))
    cut, taken = _cut_hash(hashed.select("_h"), n)
    apart = hashed.where(F.col("_h") != cut).withColumn(flag, F.col("_h") < cut)
    at_cut = global_rank(hashed.where(F.col("_h") == cut), list(tie_breakers or [F.lit(0)]), "_rank")
    chosen = at_cut.where(F.col("_rank") <= taken).withColumn(flag, F.lit(True))
    return apart.unionByName(chosen.drop("_rank")).drop("_h")
