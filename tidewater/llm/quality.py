"""Quality rules with cross-document line frequency.

Every line is normalised (ASCII lower case, white space collapsed) and hashed.
A line that stands in many distinct documents of one host is boilerplate: it
is taken out of every document of that host. A document that loses most of its
words this way is depleted and rejected, as are documents that are too short
or repeat themselves.

Near copies count as one document between them, or each line of a text with
many copies would pass for boilerplate and all its copies would be rejected.
How many copies a text has shows in a sample of its word windows: most of them
stand in each copy, whatever words were changed.

Texts are read once and stay where they are: only hashes of lines and of the
sampled windows are shuffled. Counts are combined inside each task first, so a host or a
line with a third of all rows is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import row_key, stored
from tidewater.llm.words import (LOWER_CASE, find_words, mixed, per_text,
                                 range_sums, span_hashes, text_groups, windows)
from tidewater.sources.tables import table_path

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5
#: Word windows of a text that are looked for in other texts.
SAMPLED = 32
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its hash occur again in the same text; has it occurred before."""
    keys = hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before


def _sampled(owner: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The SAMPLED smallest distinct hashes of each text, and where each text's begin.

    Near copies choose nearly the same ones.
    """
    # Long texts are thinned out first, to about four times as many as are needed.
    share = np.minimum(1.0, 4 * SAMPLED / np.maximum(np.bincount(owner, minlength=count), 1))
    low = np.flatnonzero((hashes >> np.uint64(11)) * 2.0**-53 <= share[owner])
    owner, hashes = owner[low], hashes[low]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    chosen = np.arange(len(owner)) - np.searchsorted(owner, owner) < SAMPLED
    return hashes[chosen].view(np.int64), np.searchsorted(owner[chosen], np.arange(count + 1))


def _line_table(texts, words) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: start, end, first word, word after the last."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    return starts[full], ends[full], first[full], last[full]


def _normalised(texts, words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each line's words in ASCII lower case."""
    folded = span_hashes(LOWER_CASE[texts.data], words.starts, words.ends)
    return mixed(range_sums(folded, first, last)).view(np.int64)


def _measure_group(texts) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """METRICS per text, then hashes of lines, their word counts and sampled windows.

    Each of the last three comes with the places where the texts' values begin.
    """
    count = len(texts.offsets) - 1
    words = find_words(texts)
    owner = np.repeat(np.arange(count), np.diff(words.bounds))
    hashes = span_hashes(texts.data, words.starts, words.ends)

    grams, whole = windows(words, hashes, REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    found, _ = _repeated(owner[at], grams[at])
    cover = np.zeros(len(hashes) + REPEAT_WINDOW, np.int64)
    np.add.at(cover, at[found], 1)
    np.add.at(cover, at[found] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:len(hashes)] > 0

    letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[texts.data], dtype=np.int64)])
    starts, ends, first, last = _line_table(texts, words)
    _, duplicate = _repeated(owner[first], span_hashes(texts.data, starts, ends))
    metrics = [
        np.diff(words.bounds),
        per_text(words, letters[words.ends] - letters[words.starts]),
        symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]],
        np.bincount(owner[first], duplicate, count),
        per_text(words, repeated),
    ]
    bounds = np.searchsorted(owner[first], np.arange(count + 1))
    return metrics, [(_normalised(texts, words, first, last), bounds), (last - first, bounds),
                     _sampled(owner[at], grams[at], count)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, the text, by its metrics, lines and sampled windows."""
    for batch in batches:
        for texts in text_groups(batch.column(batch.num_columns - 1)):
            metrics, lists = _measure_group(texts)
            count = len(texts.offsets) - 1
            columns = [c.slice(texts.first, count) for c in batch.columns[:-1]]
            columns += [pa.array(m.astype(np.int64)) for m in metrics]
            columns += [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(x.astype(np.int64)))
                        for x, bounds in lists]
            yield pa.RecordBatch.from_arrays(
                columns, [*batch.schema.names[:-1], *METRICS, "_lines", "_sizes", "_windows"])


def _with_weights(texts: DataFrame, min_own_share: float) -> DataFrame:
    """Adds ``_weight``: one over the number of near copies that a text has, itself included.

    That is the largest number of its host's texts that hold, window by window,
    more than 1 - ``min_own_share`` of its sampled windows. The weights of a
    group of near copies come to about one.
    """
    held = texts.select("_id", "_host", F.size("_windows").alias("_all"),
                        F.explode("_windows").alias("_window"))
    shared = stored(held.groupBy("_host", "_window").agg(F.count("*").alias("_with"))
                    .where("_with > 1"), "quality-windows")
    rank = F.floor((1 - min_own_share) * F.col("_all")).cast("int")
    copies = (held.join(shared, ["_host", "_window"]).groupBy("_id", "_all")
              .agg(F.sort_array(F.collect_list("_with"), asc=False).alias("_with"))
              .select("_id", F.get("_with", rank).alias("_near")))
    return (texts.join(copies, "_id", "left")
            .select("_host", "_lines", (1 / F.coalesce("_near", F.lit(1))).alias("_weight")))


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source",
                  key: str = "doc_id", *, min_words: int = 10, max_repeat_percent: int = 20,
                  max_line_share: float = 0.02, min_line_docs: int = 3,
                  min_left_share: float = 0.3) -> DataFrame:
    """Verdict on every row of ``docs``.

    Returns ``key``, METRICS (words, code points in words, characters of
    ``#*$%&|<>``, lines equal to an earlier one, words in 5-word windows that
    occur twice), ``n_line_words`` (words in frequent lines), ``frequent_lines``
    (their hashes), ``base_failed``, ``kept`` and ``row`` (the row's key).

    A line is frequent if it stands in at least ``min_line_docs`` distinct texts
    of its host and in more than ``max_line_share`` of them; copies count once
    between them, exact ones and those with less than ``min_left_share`` of
    their own. A document is kept if it passes the base rules (``min_words`` words,
    at most ``max_repeat_percent`` of them in repeated windows) and its other
    lines hold ``min_words`` words and ``min_left_share`` of all its words.

    A null or empty text has no words and fails. Null hosts are one host.
    Repeated rows are judged alike, each with a row of its own. Other columns
    of ``docs`` are not looked at.
    """
    picked = docs.select(F.col(key).alias("_key"), row_key(key, host, text).alias("row"),
                         row_key(host).alias("_host"), F.xxhash64(text).alias("_copy"),
                         F.col(text).alias("_text"))
    kept_columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in picked.schema[:-1])
    measured = stored(
        picked.mapInArrow(_measure, f"{kept_columns}, {', '.join(f'{m} long' for m in METRICS)}, "
                                    "_lines array<long>, _sizes array<long>, _windows array<long>")
        .withColumn("_id", F.monotonically_increasing_id()), "quality-lines")

    copies = measured.groupBy("_host", "_copy").agg(F.min("_id").alias("_id"))
    distinct = stored(measured.join(copies.select("_id"), "_id", "left_semi")
                      .select("_id", "_host", F.array_distinct("_lines").alias("_lines"), "_windows"),
                      "quality-texts")
    weighed = stored(_with_weights(distinct, min_left_share), "quality-weights")
    texts = weighed.groupBy("_host").agg(F.sum("_weight").alias("_texts"))
    # Rounded, so that the order of the sum doesn't matter.
    found = (weighed.select("_host", "_weight", F.explode("_lines").alias("_line"))
             .groupBy("_host", "_line").agg(F.round(F.sum("_weight"), 3).alias("_found"))
             .where(F.col("_found") >= min_line_docs))
    frequent = stored(found.join(texts, "_host")
                      .where(F.col("_found") > max_line_share * F.col("_texts"))
                      .select("_host", "_line"), "quality-frequent")
    removed = (measured
               .select("_id", "_host", F.explode(F.arrays_zip("_lines", "_sizes")).alias("_at"))
               .select("_id", "_host", F.col("_at._lines").alias("_line"), "_at._sizes")
               .join(frequent, ["_host", "_line"])
               .groupBy("_id").agg(F.sum("_sizes").alias("n_line_words"),
                                   F.collect_set("_line").alias("frequent_lines")))
    left = F.col("n_words") - F.col("n_line_words")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured.join(removed, "_id", "left")
            .withColumn("n_line_words", F.coalesce("n_line_words", F.lit(0)))
            .select(F.col("_key").alias(key), *METRICS, "n_line_words", "frequent_lines",
                    failed.alias("base_failed"),
                    (~failed & (left >= min_words)
                     & (left >= min_left_share * F.col("n_words"))).alias("kept"), "row"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the lines whose hashes are in the last column out of the column before it."""
    for batch in batches:
        *others, text, dropped = batch.columns
        values = text.to_pylist()
        for i in np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False)):
            texts = next(text_groups(text.slice(int(i), 1), 1))
            words = find_words(texts)
            starts, ends, first, last = _line_table(texts, words)
            gone = np.isin(_normalised(texts, words, first, last), dropped[int(i)].values)
            keep = np.ones(len(texts.data), bool)
            for start, end in zip(starts[gone], ends[gone], strict=True):
                keep[start:end + 1] = False
            values[i] = texts.data[keep].tobytes().decode()
        yield pa.RecordBatch.from_arrays([*others, pa.array(values, text.type)],
                                         batch.schema.names[:-1])


def drop_rejected(docs: DataFrame, text: str = "text", host: str = "source",
                  key: str = "doc_id", **rules) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, without their frequent lines."""
    verdicts = (quality_rules(docs, text, host, key, **rules).where("kept")
                .groupBy("row").agg(F.first("frequent_lines").alias("_dropped")))
    # The caller's columns travel in a struct, so none of their names can clash.
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("doc"),
                       F.col(text).alias("text"), row_key(key, host, text).alias("row"))
    kept = rows.join(verdicts, "row").select("doc", "text", "_dropped")
    return kept.mapInArrow(_without_lines, kept.drop("_dropped").schema).select(
        *(F.col("text" if c == text else f"doc.`{c}`").alias(c) for c in docs.columns))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    rules = quality_rules(spark.read.parquet(table_path(tables_dir, "documents")))
    return rules.select("doc_id", *METRICS, "base_failed", "kept", "n_line_words")
