"""Jobs over the raw rating log lines: comma pieces and the event time at the start of a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.functions.strings import split_pieces
from quarry.workspace import read_table, scratch_dir

LINES = "rating_lines"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log lines."""
    return read_table(spark, data_dir, LINES)


def rating_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated piece of each line, empty pieces kept."""
    src = lines(spark, data_dir).select("line_id", "value")
    out = src.select("line_id", F.posexplode(split_pieces(F.col("value"), ",")).alias("position", "piece"))
    return out.select("line_id", F.col("position").cast("int"), "piece")


RATING_LINE_FIELDS_SQL = """
SELECT line_id, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position, unnest(p) AS piece
FROM (SELECT line_id, string_split(value, ',') AS p FROM rating_lines)
"""


def rating_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local event time before the first comma, and its day and time-of-day text."""
    src = lines(spark, data_dir).select("line_id", "value")
    ts = dates.parse_local_datetime(F.substring_index(F.col("value"), ",", 1))
    out = src.select("line_id", ts.alias("event_time"))
    return out.select("line_id", "event_time", dates.day_text(F.col("event_time")).alias("day_text"),
                      dates.time_text(F.col("event_time")).alias("time_text"))


RATING_TIME_PARSE_SQL = """
WITH t AS (SELECT line_id, CASE WHEN regexp_full_match(split_part(value, ',', 1), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
                               THEN TRY_CAST(split_part(value, ',', 1) AS TIMESTAMP) END AS event_time
           FROM rating_lines)
SELECT line_id, event_time, strftime(event_time, '%d/%m/%Y') AS day_text, strftime(event_time, '%H:%M:%S') AS time_text
FROM t
"""


#: White space of any kind, no-break spaces included: a run of it, and its characters.
_SPACE = r"(?U)\s+"
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def parse_ratings(log: DataFrame) -> DataFrame:
    """``log`` with the fields of each line (``value``) as ``rated_at``, ``user_id``, ``title`` and ``rating``, all null if any is bad.

    A line has a real local time, a numeric user id, a title with ``+`` for
    spaces, and a rating.  Titles are compared in lower case with single spaces.
    """
    time, user, title, rating = (F.get("__fields", F.lit(i)) for i in range(4))
    spaces = F.lit(_SPACES)
    rated_at = dates.parse_local_datetime(F.ltrim(time, spaces))
    title = F.trim(F.replace(title, F.lit("+"), F.lit(" ")), spaces)
    rating = F.rtrim(rating, spaces)
    good = (
        (F.size("__fields") == 4) & rated_at.isNotNull() & user.rlike(r"\A[0-9]+\z") & (title != "")
        & rating.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
    )
    found = {"rated_at": rated_at, "user_id": user, "title": F.lower(F.regexp_replace(title, _SPACE, " ")), "rating": rating.cast("double")}
    # In steps, so that a line is split and judged once and not once for every use of its fields.
    judged = log.withColumn("__fields", split_pieces(F.col("value"), ",")).withColumn("__good", good)
    return judged.select(*log.columns, *(F.when(F.col("__good"), x).alias(n) for n, x in found.items()))


def rating_title_summary(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Ratings, raters and average rating of each film title; unreadable lines go to a side table.

    Ratings are added up by title and user first, so a popular title or a busy user is one row in each task.
    """
    parsed = parse_ratings(lines(spark, data_dir).select("line_id", "file_name", "value"))
    target = rejects_dir or scratch_dir(spark, "rating-rejects") + "/lines"
    parsed.where("user_id is null").select("line_id", "file_name", "value").write.parquet(target)
    # Unreadable lines make one group without ratings; left out before the grouping, every line would be parsed twice.
    users = parsed.groupBy("title", "user_id").agg(F.count("title").alias("n"), F.sum("rating").alias("total")).where("n > 0")
    n = F.sum("n")
    return users.groupBy("title").agg(n.alias("n_ratings"), F.count("*").alias("n_users"), (F.sum("total") / n).alias("average_rating"))


RATING_TITLE_SUMMARY_SQL = """
WITH f AS (SELECT string_split(regexp_replace(value, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), ',') AS f FROM rating_lines),
p AS (SELECT f[1] AS rated_at, f[2] AS user_id, f[4] AS rating,
             lower(trim(regexp_replace(replace(f[3], '+', ' '), '[\\s\\pZ]+', ' ', 'g'))) AS title FROM f WHERE len(f) = 4)
SELECT title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(CAST(rating AS DOUBLE)) AS average_rating
FROM p WHERE regexp_full_match(rated_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') AND TRY_CAST(rated_at AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(user_id, '[0-9]+') AND regexp_full_match(rating, '[0-9]+(\\.[0-9]+)?') AND title <> ''
GROUP BY title
"""
