"""Mixing sources to target weights, with DataFrame operations alone.

Every document gets a pseudo-random key. Within its source, documents are
sorted by key: the leading bits of the key deal them into ranges, a table of
one sum per range gives the words that come before each range, and a running
sum orders the documents inside it. A source then gives its documents in that
order until its word budget is used up, beginning anew if the budget is larger
than the source. The document on which the budget ends is cut at that word, so
the mix meets every budget exactly.

Only ids, sizes and keys are shuffled, and ranges spread a source that holds
most of the rows over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import row_key, stored
from tidewater.operators.ranking import global_rank
from tidewater.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: The zero-width place behind a word.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
RANGE_BITS = 12


def word_count(text: str) -> Column:
    """Words in a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _water_level(sources: DataFrame, max_epochs: int) -> float:
    """Words per unit of weight at which the targets add up to all words.

    Sources that would have to give more than ``max_epochs`` times their size
    are set to that; the others share the rest by weight, until none is above.
    One row with sums comes back per pass, whatever the number of sources.
    """
    level, full = 0.0, -1
    while True:
        above = F.col("source_size") * max_epochs < F.col("weight") * F.lit(level)
        row = sources.agg(F.sum("source_size"), F.count_if(above),
                          F.sum(F.when(above, F.col("source_size") * max_epochs).otherwise(0)),
                          F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        total, count, fixed, weight = (value or 0 for value in row)
        if count == full or not weight:
            return level
        level, full = (total - fixed) / weight, count


def mix_to_weights(docs: DataFrame, weights: DataFrame, text: str = "text",
                   source: str = "source", key: str = "doc_id", *, max_epochs: int = 3,
                   seed: int = 7) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    ``weights`` has one row per source: ``source`` and ``weight`` (over 0).
    Together the targets are as many words as ``docs`` has, shared by weight; no
    source gives more than ``max_epochs`` times its size.

    Returns ``row`` (the row's key), ``key``, ``size`` (words), ``source_size``,
    ``target`` (the source's) and ``taken`` (words, repeats counted). Null
    sources are one source. Null, empty and wordless texts have size 0 and
    nothing is taken of them. Repeated rows are documents of their own. The
    order depends on ``seed`` and the rows alone, so reruns agree.
    """
    rows = stored(docs.select(row_key(key, source, text).alias("row"), F.col(key),
                              row_key(source).alias("_source"), word_count(text).alias("size"))
                  .withColumn("_order", F.xxhash64(F.lit(seed), "row"))
                  .withColumn("_range", F.shiftrightunsigned("_order", 64 - RANGE_BITS)), "mix-rows")
    sources = stored(rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
                     .join(weights.select(row_key(source).alias("_source"), "weight"), "_source"),
                     "mix-sources")
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)),
                     F.col("weight") * F.lit(_water_level(sources, max_epochs)))
    targets = sources.select("_source", "source_size", target.alias("target"))

    earlier = (Window.partitionBy("_source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = stored(rows.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"))
                    .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
                    .join(targets, "_source").drop("_sum"), "mix-ranges")
    inside = (Window.partitionBy("_source", "_range").orderBy("_order", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_offset") - F.col("_before")
    return (rows.join(ranges, ["_source", "_range"])
            .withColumn("_before", F.sum("size").over(inside) - F.col("size"))
            .select("row", key, "size", "source_size", "target",
                    (F.col("size") * epochs + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: DataFrame, text: str = "text",
                    source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, in no order.

    The last copy of a document holds the words its source's budget still
    allows. Repeated rows share one document's copies.
    """
    taken = (mix_to_weights(docs, weights, text, source, key, **options)
             .groupBy("row").agg(F.sum("taken").alias("_taken"), F.first("size").alias("_size"))
             .where(F.col("_taken") > 0))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))
    left = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    whole = F.col("doc").getField(text)
    cut = F.array_join(F.slice(F.split(whole, WORD_END), F.lit(1), left), "")
    # The caller's columns travel in a struct, so none of their names can clash.
    return (docs.select(F.struct(*docs.columns).alias("doc"), row_key(key, source, text).alias("row"))
            .dropDuplicates(["row"]).join(taken, "row").withColumn("_copy", F.explode(copies))
            .select(*(F.when(left < F.col("_size"), cut).otherwise(whole).alias(c) if c == text
                      else F.col("doc").getField(c).alias(c) for c in docs.columns)))


def cycled_weights(docs: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2 .. ``cycle``, and again from 1, over the sources by code point, null last."""
    names = docs.select(source).distinct()
    ranked = global_rank(names, [F.col(source).asc_nulls_last()], "_rank")
    return ranked.select(source, (F.pmod(F.col("_rank") - 1, F.lit(cycle)) + 1).alias("weight"))


def mix_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when its sources are mixed 1 : 2 : 3."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_to_weights(docs, cycled_weights(docs)).drop("row")
