"""Keyed-table changes: small worked cases and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import keyed
from tidewater.operators.relational import lookup_join, regex_match, where_greater

# Made-up contact addresses for the test.
ADDRESSES = [(1, "Sun st 1"), (2, "Vale 2"), (3, "Oak 3"), (4, "Sea 4"), (5, None)]


def _table(spark):
    return spark.createDataFrame(ADDRESSES, "_id long, address string")


def _ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_greater_and_regex(spark):
    t = _table(spark)
    assert _ids(where_greater(t, "address", "S")) == [1, 2, 4]
    assert _ids(t.where(regex_match("address", "^S"))) == [1, 4]


def test_delete_one_and_many(spark):
    t = _table(spark)
    pred = F.col("address").rlike("^S")
    assert _ids(keyed.delete_one(t, pred)) == [2, 3, 4, 5]
    assert _ids(keyed.delete_many(t, pred)) == [2, 3, 5]
    assert _ids(keyed.delete_many(t, None)) == []
    assert _ids(keyed.delete_one(t, F.col("address").rlike("^Z"))) == [1, 2, 3, 4, 5]


def test_update_one_and_many(spark):
    t = _table(spark).withColumn("phone", F.lit(None).cast("string"))
    pred = F.col("address").rlike("^S")
    one = {r["_id"]: r for r in keyed.update_one(t, pred, {"phone": "x"}).collect()}
    assert [i for i, r in one.items() if r["modified"]] == [1] and one[1]["phone"] == "x"
    assert one[4]["phone"] is None
    many = keyed.update_many(t, pred, {"phone": "x"})
    assert _ids(many.where("modified")) == [1, 4]
    again = keyed.update_many(many.drop("modified"), pred, {"phone": "x"})
    assert again.where("modified").count() == 0
    counts = keyed.update_counts(many, again, pred).first()
    assert (counts["matched"], counts["modified"]) == (2, 0)


def test_matches_are_counted_before_the_tested_column_changes(spark):
    t = _table(spark)
    pred = F.col("address").rlike("^S")
    moved = keyed.update_many(t, pred, {"address": "Canyon 123"})
    counts = keyed.update_counts(t, moved, pred).first()
    assert (counts["matched"], counts["modified"]) == (2, 2)


def test_writers_that_start_at_batch_zero_keep_each_others_rows(spark, tmp_path):
    from tidewater.streaming import store
    root = str(tmp_path / "store")
    store.write_batch(spark.createDataFrame([(1, "a")], "_id long, v string"), root, 0, "first")
    store.write_batch(spark.createDataFrame([(2, "b")], "_id long, v string"), root, 0, "second")
    assert _ids(store.read_latest(spark, root)) == [1, 2]


def test_upsert_latest_wins_and_is_idempotent(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "_id long, v string")
    batch = spark.createDataFrame([(2, 1, "c"), (2, 2, "d"), (3, 3, "e"), (3, 3, "e")],
                                  "_id long, seq long, v string")
    result = keyed.upsert(table, batch, "_id", "seq")
    assert sorted(map(tuple, result.table.collect())) == [(1, "a"), (2, "d"), (3, "e")]
    twice = keyed.upsert(result.table, batch, "_id", "seq").table
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, result.table.collect()))
    counts = keyed.upsert_counts(table, result.winners, "_id").first()
    assert (counts["inserted"], counts["replaced"]) == (1, 1)


def test_insert_with_ids_rejects_existing_and_repeated(spark):
    table = spark.createDataFrame([(1, "a")], "_id long, v string")
    batch = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (3, "w")], "_id long, v string")
    result = keyed.insert_with_ids(table, batch)
    assert sorted(map(tuple, result.table.collect())) == [(1, "a"), (2, "y")]
    reasons = sorted((r["_id"], r["reason"]) for r in result.rejected.collect())
    assert reasons == [(1, "existing id"), (3, "repeated in batch"), (3, "repeated in batch")]
    assert result.rejected.count() + 1 == batch.count()


def test_lookup_join_deals_a_frequent_key_over_parts(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(None, i) for i in range(500)]
                                 + [(k, 0) for k in range(2, 1500)], "k long, v long")
    lookup = rows.where("k != 7").groupBy("k").agg(F.count("*").alias("n"))
    joined = lookup_join(rows, lookup, "k", "n")
    plain = rows.join(lookup, "k", "left")
    assert joined.columns == ["k", "v", "n"]
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    assert lookup_join(rows.limit(0), lookup.limit(0), "k", "n").count() == 0


def test_generated_ids_are_unique_and_stable(spark, tmp_path):
    table = spark.createDataFrame([(5, "a"), (9, "b")], "_id long, v string")
    rows = spark.createDataFrame([("n",)] * 50, "v string").repartition(4)
    keyed.write_version(keyed.insert_generated(table, rows), str(tmp_path / "t"))
    stored = keyed.read_current(spark, str(tmp_path / "t"))
    ids = [r["_id"] for r in stored.collect()]
    assert len(ids) == 52 and len(set(ids)) == 52
    assert min(i for i in ids if i not in (5, 9)) > 9
    assert sorted(ids) == sorted(r["_id"] for r in keyed.read_current(spark, str(tmp_path / "t")).collect())


def test_versions_never_overwrite(spark, tmp_path):
    root = str(tmp_path / "v")
    keyed.write_version(spark.createDataFrame([(1,)], "_id long"), root)
    keyed.write_version(spark.createDataFrame([(2,)], "_id long"), root)
    assert _ids(keyed.read_current(spark, root)) == [2]
    assert spark.read.parquet(root).select("version").distinct().count() == 2


def test_store_batches_replay_and_compaction(spark, tmp_path):
    from tidewater.operators.keyed import read_current
    from tidewater.streaming import store
    root = str(tmp_path / "store")
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "_id string, v string")
    second = spark.createDataFrame([("2", "c"), ("3", "d")], "_id string, v string")
    store.write_batch(first, root, 0)
    store.write_batch(second, root, 1)
    store.write_batch(second, root, 1)
    assert store.next_batch_id(spark, root) == 2
    latest = sorted(map(tuple, store.read_latest(spark, root).collect()))
    assert latest == [("1", "a"), ("2", "c"), ("3", "d")]
    store.compact(spark, root, str(tmp_path / "snapshot"))
    assert sorted(map(tuple, read_current(spark, str(tmp_path / "snapshot")).collect())) == latest


def test_first_contacts_sorted_both_directions(spark, sf0001):
    from tidewater.plans import contacts
    rows = [(r["_id"], r["name"]) for r in
            spark.read.parquet(f"{sf0001}/contacts.parquet").select("_id", "name").collect()]

    def key_bytes(name):
        return name.encode("utf-8")

    asc = sorted(rows, key=lambda r: (r[1] is not None, key_bytes(r[1]) if r[1] else b"", r[0]))
    nulls = [r for r in rows if r[1] is None]
    named = sorted((r for r in rows if r[1] is not None), key=lambda r: r[0])
    named = sorted(named, key=lambda r: key_bytes(r[1]), reverse=True)
    desc = named + sorted(nulls, key=lambda r: r[0])
    for descending, expected in ((False, asc), (True, desc)):
        got = contacts.first_contacts_sorted(spark, sf0001, n=10, descending=descending).collect()
        assert [(r["rank"], r["_id"]) for r in got] == [(i + 1, r[0]) for i, r in enumerate(expected[:10])]


def test_delete_many_without_predicate_empties_the_table(spark, sf0001):
    from tidewater.plans import contacts
    assert contacts.delete_many_contacts(spark, sf0001, pattern=None).count() == 0
