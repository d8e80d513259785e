"""Jobs over the contact collection: find, sort, insert, upsert, update, delete.

Each job reads the stored tables from ``tables_dir``, applies one keyed-table
change, and (where the change makes a new table) writes the result as a new
version in a fresh folder under the cluster's shared folder, then returns the
version read back, so generated values are fixed once written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import keyed
from tidewater.operators.ranking import first_n
from tidewater.operators.relational import exclude, regex_match, where_equal, where_greater
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

CONTACT_COLUMNS = ["_id", "name", "address", "phone", "created_at"]
ADDRESS_PATTERN = "^S"
NEW_PHONE = "+0 000 0000"


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contacts").select(*CONTACT_COLUMNS)


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_updates")


def find_contacts_greater(spark: SparkSession, tables_dir: str, value: str = "S") -> DataFrame:
    """Contacts whose address sorts strictly after ``value`` (binary order)."""
    return where_greater(_contacts(spark, tables_dir), "address", value).select(
        "_id", "name", "address")


def find_contacts_regex(spark: SparkSession, tables_dir: str,
                        pattern: str = ADDRESS_PATTERN) -> DataFrame:
    """Contacts whose address contains a match of ``pattern``."""
    contacts = _contacts(spark, tables_dir)
    return contacts.where(regex_match("address", pattern)).select("_id", "name", "address")


def find_contacts_without_address(spark: SparkSession, tables_dir: str,
                                  left_out: tuple[str, ...] = ("address",)) -> DataFrame:
    """Every contact with all of its fields but ``left_out``, later fields included."""
    return exclude(read_table(spark, tables_dir, "contacts"), list(left_out))


def find_contacts_by_name(spark: SparkSession, tables_dir: str,
                          name: str | None = None) -> DataFrame:
    """``_id, address`` of contacts with exactly this name.

    Without a name, the name of the lowest-id named contact is used, so the
    job always has something to find.
    """
    contacts = _contacts(spark, tables_dir)
    if name is None:
        row = (contacts.where(F.col("name").isNotNull())
               .orderBy("_id").select("name").first())
        name = row["name"] if row else ""
    return where_equal(contacts, "name", name).select("_id", "address")


def first_contacts_sorted(spark: SparkSession, tables_dir: str, n: int = 10,
                          descending: bool = False) -> DataFrame:
    """The first ``n`` contacts by name (NULL first ascending, last
    descending), ties by ``_id`` ascending, with a rank."""
    name = F.col("name").desc_nulls_last() if descending else F.col("name").asc_nulls_first()
    top = first_n(_contacts(spark, tables_dir), n, [name, F.col("_id").asc()])
    return top.select(F.col("rank").cast("int"), "_id", "name", "address")


def insert_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts the change rows as new documents with generated ids.

    Writes the new table version and a report of the generated ids next to
    it, then returns the version read back.
    """
    contacts = _contacts(spark, tables_dir)
    rows = _updates(spark, tables_dir).select("name", "address", "phone")
    top = contacts.agg(F.max("_id")).first()[0] or 0
    result = keyed.insert_generated(contacts, rows).select(*CONTACT_COLUMNS)
    root = run_dir(spark, "insert-contacts")
    keyed.write_version(result, f"{root}/contacts")
    stored = keyed.read_current(spark, f"{root}/contacts")
    stored.where(F.col("_id") > top).select("_id").write.parquet(f"{root}/generated_ids")
    return stored


def insert_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts change rows that carry their own ids; rejects existing or
    repeated ids into a quarantine folder with the reason."""
    contacts = _contacts(spark, tables_dir)
    batch = _updates(spark, tables_dir).select("_id", "name", "address", "phone")
    result = keyed.insert_with_ids(contacts, batch)
    root = run_dir(spark, "insert-with-ids")
    result.rejected.write.parquet(f"{root}/rejected")
    keyed.write_version(result.table.select(*CONTACT_COLUMNS), f"{root}/contacts")
    return keyed.read_current(spark, f"{root}/contacts")


def upsert_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the change batch by ``_id``: the largest ``seq`` wins whole."""
    contacts = _contacts(spark, tables_dir)
    batch = _updates(spark, tables_dir)
    result = keyed.upsert(contacts, batch, "_id", "seq",
                          keep=["_id", "name", "address", "phone", "changed_at"])
    root = run_dir(spark, "upsert-contacts")
    keyed.upsert_counts(contacts, result.winners, "_id").write.json(f"{root}/counts")
    keyed.write_version(result.table.select(*CONTACT_COLUMNS, "changed_at"), f"{root}/contacts")
    return keyed.read_current(spark, f"{root}/contacts")


def update_one_contact(spark: SparkSession, tables_dir: str,
                       pattern: str = ADDRESS_PATTERN, phone: str = NEW_PHONE) -> DataFrame:
    """Sets the phone of the lowest-id contact whose address matches."""
    contacts = _contacts(spark, tables_dir)
    return keyed.update_one(contacts, F.col("address").rlike(pattern), {"phone": phone}).select(
        *CONTACT_COLUMNS, "modified")


def update_many_contacts(spark: SparkSession, tables_dir: str,
                         pattern: str = ADDRESS_PATTERN, phone: str = NEW_PHONE) -> DataFrame:
    """Sets the phone of every contact whose address matches; the matched and
    modified counts are written next to the new version."""
    contacts = _contacts(spark, tables_dir)
    predicate = F.col("address").rlike(pattern)
    updated = keyed.update_many(contacts, predicate, {"phone": phone}).select(
        *CONTACT_COLUMNS, "modified")
    root = run_dir(spark, "update-many")
    keyed.write_version(updated, f"{root}/contacts")
    stored = keyed.read_current(spark, f"{root}/contacts")
    keyed.update_counts(contacts, stored, predicate).write.json(f"{root}/counts")
    return stored


def delete_one_contact(spark: SparkSession, tables_dir: str,
                       pattern: str = ADDRESS_PATTERN) -> DataFrame:
    """Every contact except the lowest-id one whose address matches."""
    contacts = _contacts(spark, tables_dir)
    return keyed.delete_one(contacts, F.col("address").rlike(pattern))


def delete_many_contacts(spark: SparkSession, tables_dir: str,
                         pattern: str | None = ADDRESS_PATTERN) -> DataFrame:
    """Deletes matching contacts (all of them for ``pattern=None``); the
    deleted count is written next to the new version."""
    contacts = _contacts(spark, tables_dir)
    predicate = None if pattern is None else F.col("address").rlike(pattern)
    kept = keyed.delete_many(contacts, predicate)
    root = run_dir(spark, "delete-many")
    keyed.write_version(kept, f"{root}/contacts")
    stored = keyed.read_current(spark, f"{root}/contacts")
    before = contacts.count()
    spark.createDataFrame([(before - stored.count(),)], "deleted long").write.json(
        f"{root}/counts")
    return stored
