"""Hourly sentiment: late, repeated and changed posts count once, in their own hour."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.sources.posts import parse_post_json, written_at

# Made-up posts for the test: minute of arrival, id, date and text.
POSTS = [
    (1, "1", "Tue Sep 01 00:10:00 +0000 2026", "good happy"), (2, "2", "Tue Sep 01 00:20:00 +0000 2026", "bad sad"),
    (3, "3", "Tue Sep 01 01:30:00 +0200 2026", "good good happy"), (4, "", "Tue Sep 01 00:20:00 +0000 2026", "good"),
    (5, "4", "yesterday", "unknown"), (6, "5", "Tue Sep 01 05:00:00 +0000 2026", ""),
    # Later copies: post 1 turns negative, post 2 moves to another hour, the copy of post 3 is an old one.
    (7, "1", "Tue Sep 01 00:10:00 +0000 2026", "bad sad"), (8, "2", "Tue Sep 01 04:00:00 +0000 2026", "bad sad"),
    (0, "3", "Tue Sep 01 09:00:00 +0000 2026", "bad"),
    # Received together: the line that sorts last wins.
    (9, "6", "Tue Sep 01 06:00:00 +0000 2026", "good happy"), (9, "6", "Tue Sep 01 06:00:00 +0000 2026", "bad sad"),
]
EXPECTED = [(None, 1, 0, 1, 0), (0, 1, 1, 0, 0), (4, 1, 1, 0, 0), (5, 1, 0, 1, 0), (6, 1, 0, 0, 1), (23, 1, 0, 0, 1)]


def _hours(df):
    return sorted(((r.hour.hour if r.hour else None, *r[1:]) for r in df.collect()), key=lambda r: (r[0] is not None, r))


def test_dates_of_another_form_are_no_time(spark):
    dates = ["Tue Sep 01 00:00:03 +0000 2026", "Xyz Sep 01 02:00:03 +0200 2026", "Tue Sep 31 00:00:03 +0000 2026",
             "Tue Sep 1 00:00:03 +0000 2026", "Sep 01 00:00:03 +0000 2026", "", None]
    rows = spark.createDataFrame([(d,) for d in dates], "date string").select(written_at("date").cast("long").alias("t"))
    assert [r.t for r in rows.collect()] == [1788220803, 1788220803, None, None, None, None, None]


def test_text_behind_a_payload_makes_it_no_post(spark):
    post = '{"id": 5, "text": "hello", "user": {"screen_name": "a"}}'
    payloads = [post, f" {post} ", f"{post}] x", f"{post}}} x", f"{post} x", f"{post}, {post}", f"{post}}}]", post[:-1], "{}", "[]"]
    rows = spark.createDataFrame([(None, p) for p in payloads], "received_at timestamp, payload string")
    parsed = parse_post_json(rows)
    assert parsed.posts.count() == 2 and parsed.skipped.count() == len(payloads) - 2
