"""Readers and writers for posts: relayed tab-separated lines, raw JSON feed
payloads, and the archive's quoted Latin-1 CSV.

All parsing is built-in (``split``, ``from_json``, the CSV data source), so
it runs in the JVM and works the same on a batch table and on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import contains_any_word, decode_entities, strip_tags

WIRE_FIELDS = ["tweet_id", "date", "query", "user", "tweet"]

POST_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.VariantType()),
    T.StructField("full_text", T.VariantType()),
    T.StructField("lang", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType())])))])),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("coordinates", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("limit", T.StringType()),
    T.StructField("delete", T.StringType()),
])

POST_COLUMNS = ["received_at", "tweet_id", "created_at", "screen_name", "text", "lang",
                "hashtags", "lon", "lat"]

# Field order of the posts archive CSV, and the schema it is read back with.
ARCHIVE_FIELDS = ["polarity", "tweet_id", "created_at", "query", "screen_name", "tweet"]
ARCHIVE_SCHEMA = "label int, tweet_id bigint, date string, query string, user string, tweet string"
ARCHIVE_ENCODING = "ISO-8859-1"


def parse_wire_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated post lines -> ``tweet_id, date, query, user, tweet``.

    At most five fields; the fifth keeps any further tabs. Missing fields are
    NULL, empty ones ''. Empty lines give no row. Other columns are kept.
    """
    fields = F.split(F.col(line_col), "\t", 5)
    others = [c for c in lines.columns if c != line_col]
    return (lines.where(F.col(line_col) != "")
            .select(*others, *[F.get(fields, i).alias(n) for i, n in enumerate(WIRE_FIELDS)]))


def written_at(date: Column | str) -> Column:
    """When a post was written, from a date like ``Tue Sep 01 00:00:03 +0000 2026``.

    The offset counts and the weekday is ignored; any other text gives NULL.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.regexp_extract(date, r"^[A-Za-z]{3} ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$", 1)
    return F.try_to_timestamp(time, F.lit("MMM dd HH:mm:ss Z yyyy"))


@dataclass
class ParsedFeed:
    posts: DataFrame        # POST_COLUMNS
    skipped: DataFrame      # received_at, payload, kind ('empty' | 'broken' | 'notice')


def parse_post_json(payloads: DataFrame, payload_col: str = "payload") -> ParsedFeed:
    """Raw JSON payloads -> flat posts, plus the skipped lines by kind.

    A valid post is one JSON object with an integer ``id`` (read as a 64-bit
    integer, never through a double) and a ``text`` or ``full_text`` string.
    ``text`` prefers ``full_text``; missing ``created_at`` or screen name
    gives ''; hashtags default to []; lon/lat come from the point, if any.
    """
    # The parser ignores what follows a closed bracket. Text behind the object can
    # close an array around it or an object around it, but not both.
    items = F.from_json(F.concat(F.lit("["), payload_col, F.lit("]")), T.ArrayType(POST_JSON_SCHEMA))
    inside = F.from_json(F.concat(F.lit('{"post":'), payload_col, F.lit("}")), "post struct<id: string>")
    parsed = payloads.withColumn("_j", F.when((F.size(items) == 1) & inside["post"].isNotNull(), F.get(items, 0)))
    text = F.coalesce(*[F.when(F.schema_of_variant(name) == "STRING", F.col(name).cast("string"))
                        for name in ("_j.full_text", "_j.text")])
    valid = F.col("_j").isNotNull() & F.col("_j.id").isNotNull() & text.isNotNull()
    point = F.col("_j.coordinates.coordinates")
    posts = parsed.where(valid).select(
        "received_at",
        F.col("_j.id").alias("tweet_id"),
        F.coalesce(F.col("_j.created_at"), F.lit("")).alias("created_at"),
        F.coalesce(F.col("_j.user.screen_name"), F.lit("")).alias("screen_name"),
        text.alias("text"),
        F.col("_j.lang").alias("lang"),
        F.coalesce(F.transform(F.col("_j.entities.hashtags"), lambda h: h["text"]),
                   F.array().cast("array<string>")).alias("hashtags"),
        F.get(point, 0).alias("lon"),
        F.get(point, 1).alias("lat"))
    notice = F.col("_j").isNotNull() & (F.col("_j.limit").isNotNull() | F.col("_j.delete").isNotNull())
    kind = (F.when(F.trim(F.col(payload_col)) == "", "empty")
            .when(notice, "notice").otherwise("broken"))
    skipped = parsed.where(~valid).select("received_at", F.col(payload_col).alias("payload"),
                                          kind.alias("kind"))
    return ParsedFeed(posts, skipped)


def skipped_counts(skipped: DataFrame) -> DataFrame:
    """Skipped payloads per kind."""
    return skipped.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


def in_box(box: tuple[float, float, float, float]) -> Column:
    """Point inside (lon_min, lat_min, lon_max, lat_max), edges included; a
    post without a point is outside."""
    lon_min, lat_min, lon_max, lat_max = box
    return F.coalesce(F.col("lon").between(lon_min, lon_max)
                      & F.col("lat").between(lat_min, lat_max), F.lit(False))


def filter_posts(posts: DataFrame, track: list[str] | None = None, lang: str | None = None,
                 box: tuple[float, float, float, float] | None = None,
                 limit: int | None = None) -> DataFrame:
    """Posts passing every given condition: a track keyword as a whole token
    (case ignored), the exact language, the point in the box.

    With ``limit``, the ``limit`` passing posts with the largest id, one row
    per id (its earliest received copy); without it every passing row.
    """
    cond = F.lit(True)
    if track:
        cond = cond & F.coalesce(contains_any_word("text", track), F.lit(False))
    if lang is not None:
        cond = cond & F.coalesce(F.col("lang") == lang, F.lit(False))
    if box is not None:
        cond = cond & in_box(box)
    passing = posts.where(cond)
    if limit is None:
        return passing
    others = [c for c in passing.columns if c != "tweet_id"]
    first_copy = passing.groupBy("tweet_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_p"))
    newest = first_copy.orderBy(F.col("tweet_id").desc()).limit(limit)
    return newest.select("tweet_id", "_p.*").select(*passing.columns)


def _flat(c: Column) -> Column:
    """Newlines, carriage returns and tabs become spaces."""
    return F.translate(c, "\n\r\t", "   ")


def to_wire_line(posts: DataFrame, query: str) -> DataFrame:
    """``received_at, line``: id, date, query, user and HTML-free text joined by tabs."""
    untagged = posts.withColumn("_text", strip_tags(F.col("text")))
    plain = untagged.withColumn("_text", decode_entities(F.col("_text")))
    fields = [F.col("tweet_id").cast("string"), F.col("created_at"), F.lit(query),
              F.col("screen_name"), F.col("_text")]
    return plain.select("received_at",
                        F.concat_ws("\t", *[_flat(F.coalesce(f, F.lit(""))) for f in fields])
                        .alias("line"))


def relay_query_text(track: list[str], lang: str, box: tuple[float, float, float, float]) -> str:
    """The relay's filter settings as text, as carried in the query field."""
    locations = ",".join(f"{v:g}" for v in box)
    return f"[{{'track': {track!r}}}, {{'language': {lang!r}}}, {{'locations': {locations!r}}}]"


def relay_filter(track: list[str], lang: str, box: tuple[float, float, float, float]) -> Column:
    """Language equal AND (a track word as a whole token OR the point in the box)."""
    word = F.coalesce(contains_any_word("text", track), F.lit(False))
    return F.coalesce(F.col("lang") == lang, F.lit(False)) & (word | in_box(box))


def write_posts_csv(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes posts as the archive's headerless CSV.

    Field order polarity, tweet_id, created_at, query, screen_name, tweet;
    ISO-8859-1 with unmappable characters as '?'. A NULL field is empty and
    unquoted, an empty string is ``""``; fields holding quotes, commas,
    newlines or edge blanks are quoted with inner quotes doubled. (The CSV
    writer cannot quote every field and still leave NULL fields bare, so
    plain fields go unquoted; they read back the same.)
    """
    (posts.select(*[F.col(c).cast("string") for c in ARCHIVE_FIELDS])
     .write.mode(mode)
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("encoding", ARCHIVE_ENCODING)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .csv(path))


# Marks unquoted empty fields while reading, so that they come back NULL and a
# quoted empty field ("") comes back as the empty string.
_UNQUOTED_EMPTY = "\u0000<null>\u0000"


def _archive_reader(spark: SparkSession):
    return (spark.read.option("encoding", ARCHIVE_ENCODING).option("multiLine", True)
            .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "")
            .option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the archive CSV with the declared schema, dropping malformed
    records (wrong field count, or a label or id that is not an integer)."""
    return _archive_reader(spark).schema(ARCHIVE_SCHEMA).option("mode", "DROPMALFORMED").csv(path)


def malformed_count(spark: SparkSession, path: str) -> int:
    """How many records ``read_posts_csv`` drops."""
    schema = ARCHIVE_SCHEMA + ", _corrupt_record string"
    rows = (_archive_reader(spark).schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))
    counts = rows.agg(F.count_if(F.col("_corrupt_record").isNotNull()).alias("bad"),
                      F.count("tweet_id").alias("typed"))
    return counts.first()["bad"]
