"""Physical plans: cleansing and scoring stay in the JVM, filters and
column selections reach the Parquet scan, hot keys are combined map-side."""

from __future__ import annotations
from tidewater.plans import batch_jobs, bayes_jobs, contacts, sentiment, text_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_and_scoring_have_no_python(spark, sf0001):
    for df in (text_features.cleanse_posts(spark, sf0001), sentiment.classify_posts(spark, sf0001),
               bayes_jobs.naive_bayes_vocabulary_scores(spark, sf0001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(contacts.find_contacts_greater(spark, sf0001))
    assert "PushedFilters: [IsNotNull(address), GreaterThan(address,S)]" in plan
    assert "ReadSchema: struct<_id:bigint,name:string,address:string>" in plan


def test_grouped_counts_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(batch_jobs.word_count_job(spark, sf0001))
    assert "partial_count" in plan
    from tidewater.operators import keyed
    from tidewater.sources.tables import read_table
    result = keyed.upsert(read_table(spark, sf0001, "contacts"),
                          read_table(spark, sf0001, "contact_updates"), "_id", "seq")
    assert "partial_max_by" in _plan(result.table)
