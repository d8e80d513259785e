"""Line, JSON and CSV readers on small worked cases."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import functions as F

from tidewater.operators.aggregates import min_temperature, word_count
from tidewater.operators.ranking import first_n
from tidewater.sources.posts import (filter_posts, parse_post_json, parse_wire_lines,
                                     read_posts_csv, to_wire_line, write_posts_csv)
from tidewater.sources.ratings import parse_movie_names, parse_rating_lines
from tidewater.sources.weather import parse_weather_lines
from tidewater.sources.zipped import read_zipped_csv

T0 = dt.datetime(2026, 9, 1)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_word_count_keeps_case_and_punctuation(spark):
    got = dict(map(tuple, word_count(_lines(spark, ["the cat  The cat. the", "", "  "])).collect()))
    assert got == {"the": 2, "cat": 1, "The": 1, "cat.": 1}


def test_min_temperature(spark):
    lines = ["ST1,18000101,TMIN,-148,,,E,", "ST1,18000102,TMIN,-75", "ST1,18000103,TMAX,-200",
             "ST2,18000101,PRCP,0", "ST3,18000101,TMIN,-9999", "ST4", "ST5,1800,TMIN,abc"]
    readings, invalid = parse_weather_lines(_lines(spark, lines))
    got = dict(map(tuple, min_temperature(readings).collect()))
    assert list(got) == ["ST1"] and round(got["ST1"], 2) == 5.36
    assert invalid.count() == 3


def test_rating_lines(spark):
    lines = ["7\t42\t3\t0", "7 43  4 ", "8\t42", "", "9\t1\tNA", "9\t1\tfive", "9\t1\t3.5",
             "9\t1\t-1", "x\t1\t2", "99999999999\t1\t2", "+5\t2\t1\textra"]
    ratings, invalid = parse_rating_lines(_lines(spark, lines))
    assert sorted(map(tuple, ratings.collect())) == [
        (5, 2, 1.0), (7, 42, 3.0), (7, 43, 4.0), (9, 1, -1.0), (9, 1, 3.5)]
    assert invalid.count() == 6


def test_lowest_rated_ties_by_id(spark):
    means = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 1.0)], "movie_id int, avg_rating double")
    top = first_n(means, 2, [F.col("avg_rating").asc(), F.col("movie_id").asc()])
    assert [(r["rank"], r["movie_id"]) for r in top.collect()] == [(1, 3), (2, 1)]


def test_movie_names_conflicts(spark):
    lines = ["1|Café (1990)|x", "2|Night Train|y", "2|Night Train", "3|A|", "3|B|", "", "z|Bad"]
    titles, conflicts = parse_movie_names(_lines(spark, lines))
    assert dict(map(tuple, titles.collect())) == {1: "Caf (1990)", 2: "Night Train", 3: None}
    assert sorted(map(tuple, conflicts.collect())) == [(3, "A"), (3, "B")]


def test_wire_lines_short_and_tabs(spark):
    df = spark.createDataFrame([(T0, "2\td"), (T0, ""), (T0, "1\td\tq\tu\tt\twith\ttabs"),
                                (T0, "\t\t\t\t")], "received_at timestamp, line string")
    rows = [tuple(r)[1:] for r in parse_wire_lines(df).collect()]
    assert rows == [("2", "d", None, None, None), ("1", "d", "q", "u", "t\twith\ttabs"),
                    ("", "", "", "", "")]


# Made-up feed payloads for the test: a valid post, a keep-alive line, a cut-off
# object, a delete notice and a post with an id above 2^53.
PAYLOADS = [
    '{"id": 1, "text": "hi &amp; <b>bye</b>", "lang": "en", "user": {"screen_name": "ann"}}',
    "",
    '{bad',
    '{"delete": {"status": {"id": 5}}}',
    '{"id": 9007199254740993, "full_text": "Heatwave\\nnow", "text": "short", "lang": "en",'
    ' "coordinates": {"type": "Point", "coordinates": [-1.5, 2.0]},'
    ' "entities": {"hashtags": [{"text": "a"}, {"text": "b"}]}}',
]


def test_parse_post_json(spark):
    df = spark.createDataFrame([(T0, p) for p in PAYLOADS], "received_at timestamp, payload string")
    feed = parse_post_json(df)
    posts = {r["tweet_id"]: r for r in feed.posts.collect()}
    assert set(posts) == {1, 9007199254740993}
    big = posts[9007199254740993]
    assert (big["text"], big["created_at"], big["screen_name"]) == ("Heatwave\nnow", "", "")
    assert big["hashtags"] == ["a", "b"] and (big["lon"], big["lat"]) == (-1.5, 2.0)
    assert posts[1]["hashtags"] == [] and posts[1]["lon"] is None
    kinds = sorted(r["kind"] for r in feed.skipped.collect())
    assert kinds == ["broken", "empty", "notice"]
    chosen = filter_posts(feed.posts, track=["heatwave"], lang="en", box=(-2, 0, 0, 3))
    assert [r["tweet_id"] for r in chosen.collect()] == [9007199254740993]
    lines = to_wire_line(feed.posts, "q").collect()
    parsed = parse_wire_lines(spark.createDataFrame(lines))
    back = {r["tweet_id"]: r for r in parsed.collect()}
    assert back["1"]["tweet"] == "hi & bye" and back["9007199254740993"]["tweet"] == "Heatwave now"


# Made-up archive rows for the test, with NULL, empty, quoted and multi-line fields.
CSV_ROWS = [(0, 1, None, "q", "", 'said "hi"\nnext\r\nline  '), (4, 2, "d", None, " u ", "日本 é\ttab")]


def test_posts_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(CSV_ROWS, "polarity int, tweet_id long, created_at string, "
                                         "query string, screen_name string, tweet string")
    write_posts_csv(df, str(tmp_path / "csv"))
    back = sorted(map(tuple, read_posts_csv(spark, str(tmp_path / "csv")).collect()))
    assert back == [(0, 1, None, "q", "", 'said "hi"\nnext\r\nline  '),
                    (4, 2, "d", None, " u ", "?? é\ttab")]


def test_zipped_csv_scan(spark, tmp_path):
    good = b'0,1,,q,"","a ""b"""\n4,2,d,e,f,g\n'
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("x/one.csv", good)
        zf.writestr("notes.txt", b"ignored")
        zf.writestr("two.csv", b'4,3,d,e,f,"h"\nbad,row\n')
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as zf:
        zf.writestr("readme.md", b"nothing")
    (tmp_path / "c.zip").write_bytes(b"not a zip")
    scan = read_zipped_csv(spark, str(tmp_path / "*.zip"))
    assert sorted(map(tuple, scan.records.collect())) == [
        (0, 1, None, "q", "", 'a "b"'), (4, 2, "d", "e", "f", "g"), (4, 3, "d", "e", "f", "h")]
    assert [r[0].endswith("c.zip") for r in scan.bad_archives.collect()] == [True]
    assert scan.malformed.count() == 1


def test_zip_members_are_read_in_bounded_batches(tmp_path):
    import pyarrow as pa

    from tidewater.sources import zipped
    rows = 3 * zipped.BATCH_RECORDS + 7
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("one.csv", "".join(f'0,{i},d,q,u,"text\n{i}"\n' for i in range(rows)))
        zf.writestr("two.csv", "4,1,d,q,u,last\n")
    content = (tmp_path / "a.zip").read_bytes()
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as zf:
        zf.writestr("two.csv", "4,1,d,q,u,last\n")
    # A letter is changed for the test, so the checksum is wrong.
    damaged = (tmp_path / "b.zip").read_bytes().replace(b"last", b"lost", 1)
    archives = pa.RecordBatch.from_pydict({"path": ["a", "b"], "content": [content, damaged]},
                                          schema=pa.schema([("path", pa.string()), ("content", pa.binary())]))
    found = list(zipped._explode_archives("*.csv", "ISO-8859-1")(iter([archives])))
    assert max(b.num_rows for b in found) <= zipped.BATCH_RECORDS
    records = [r for b in found for r in b.to_pylist()]
    assert [int(r["f1"]) for r in records if r["member"] == "one.csv"] == list(range(rows))
    assert [(r["archive"], r["ok"], r["f5"]) for r in records if r["member"] == "two.csv"] == [
        ("a", True, "last"), ("b", False, None)]


def test_split_fields_and_casts(spark):
    from tidewater.functions.numeric import cast_columns, percent
    from tidewater.functions.text import split_fields
    df = spark.createDataFrame([("a|b|c|d",), ("x",)], "s string")
    rows = df.select(*split_fields("s", "|", ["f1", "f2", "f3"], 3)).collect()
    assert [tuple(r) for r in rows] == [("a", "b", "c|d"), ("x", None, None)]
    typed = cast_columns(spark.createDataFrame([("5", "x")], "a string, b string"),
                         {"a": "int", "b": "int"}).first()
    assert (typed["a"], typed["b"]) == (5, None)
    assert spark.range(1).select(percent(F.lit(0.5642570281124498))).first()[0] == "56.43%"


def test_label_table_and_stamped_export(spark, tmp_path):
    from tidewater.sources.files import read_label_table, write_csv
    df = spark.createDataFrame([(0.0, "4"), (1.0, "0")], "label_id double, label_predicted string")
    write_csv(df, str(tmp_path / "labels"))
    assert sorted(map(tuple, read_label_table(spark, str(tmp_path / "labels")).collect())) == [
        (0.0, "4"), (1.0, "0")]
    target = write_csv(df, str(tmp_path / "export"), stamped=True)
    assert len(target.rsplit("_", 2)[-2]) == 8 and len(target.rsplit("_", 1)[-1]) == 6


def test_filter_posts_limit_takes_newest_ids_once(spark):
    rows = [(dt.datetime(2026, 9, 1, h), i, "", "", "ferry now", "en", [], None, None)
            for h, i in [(3, 10), (1, 10), (2, 30), (4, 20), (5, 5)]]
    posts = spark.createDataFrame(rows, "received_at timestamp, tweet_id long, created_at string, "
                                        "screen_name string, text string, lang string, "
                                        "hashtags array<string>, lon double, lat double")
    got = filter_posts(posts, track=["FERRY"], limit=2).collect()
    assert sorted((r["tweet_id"], r["received_at"].hour) for r in got) == [(20, 4), (30, 2)]
    again = filter_posts(posts, limit=3).collect()
    assert sorted((r["tweet_id"], r["received_at"].hour) for r in again) == [(10, 1), (20, 4), (30, 2)]


def test_jobs_run_on_plain_text_files(spark, sf0001, tmp_path):
    from tidewater.plans import batch_jobs
    from tidewater.sources.tables import read_lines
    book = spark.read.parquet(f"{sf0001}/book_lines.parquet").select("line")
    book.write.text(str(tmp_path / "book"))
    from_text = word_count(read_lines(spark, str(tmp_path / "book")), "value")
    assert sorted(map(tuple, from_text.collect())) == sorted(
        map(tuple, batch_jobs.word_count_job(spark, sf0001).collect()))
    ratings = spark.read.parquet(f"{sf0001}/rating_lines.parquet").select("line")
    ratings.write.text(str(tmp_path / "ratings"))
    parsed, _ = parse_rating_lines(read_lines(spark, str(tmp_path / "ratings")), "value")
    assert parsed.count() == batch_jobs.ratings_of(spark, sf0001).count()


def test_json_payloads_with_trailing_text_are_no_posts(spark):
    # Made-up payloads for the test.
    from tidewater.sources.posts import parse_post_json
    whole = '{"id": 1, "text": "hello"}'
    rows = [(None, whole), (None, whole + " garbage"), (None, whole + whole), (None, "")]
    parsed = parse_post_json(spark.createDataFrame(rows, "received_at timestamp, payload string"))
    assert parsed.posts.count() == 1 and parsed.skipped.count() == 3
