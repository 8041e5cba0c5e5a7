"""Jobs over access-log lines treated as opaque text: exact counts, de-duplication
into sorted text, a single sorted file, and a distinct-count sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import tokens
from linework.operators import aggregate, approx
from linework.plans.common import SQL_TOKENS, line_table, read_text
from linework.session import scratch_path
from linework.sources import (
    load_lines,
    read_numbered_text,
    write_single_sorted_file,
    write_sorted_lines,
)
from linework.sources.lines import table_path

ACCESS = "access_lines"


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, ACCESS)


def with_trailing_tab(line: str = "line"):
    """A line as a key with an empty value: the line followed by a tab."""
    return F.concat(F.col(line), F.lit("\t"))


def write_dedup(spark: SparkSession, source: str, output: str, fmt: str = "auto") -> None:
    """Write each distinct line of ``source`` once, followed by a tab, in ascending byte
    order, replacing any earlier output."""
    distinct = aggregate.distinct_lines(load_lines(spark, source, fmt))
    write_sorted_lines(
        distinct, output, with_trailing_tab(), ["line"], mode="overwrite", inputs=[source]
    )


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, n)``: occurrences of each exact access line, replays included."""
    return aggregate.count_by_key(_access(spark, tables_dir), "line")


COUNT_BY_KEY_SQL = (
    "SELECT line, count(*)::BIGINT AS n FROM access_lines WHERE line IS NOT NULL GROUP BY line"
)


def dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line)``: runs :func:`write_dedup` on the access table and reads it back."""
    output = scratch_path(spark, "dedup")
    write_dedup(spark, table_path(tables_dir, ACCESS), output, fmt="table")
    value = F.col("value")
    return read_text(spark, output).select(
        F.left(value, F.length(value) - 1).alias("line")
    )


DEDUP_SQL = "SELECT DISTINCT line FROM access_lines WHERE line IS NOT NULL"


def visits_of(lines: DataFrame) -> DataFrame:
    """``(address, day)`` of every line that starts with a real date and an address."""
    fields = lines.select(tokens("line").alias("f")).where("size(f) >= 2")
    date = F.col("f")[0]
    written = date.rlike("^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    visits = fields.select(F.col("f")[1].alias("address"), F.when(written, date).try_cast("date").alias("day"))
    return visits.where("day IS NOT NULL")


def visitors_by_day(lines: DataFrame) -> DataFrame:
    """``(day, visitors, new_visitors)``: distinct addresses of each day, and how many of
    them have no line of an earlier day.

    A line starts with a date and an address. Its own date counts, so late and repeated
    lines change nothing; lines without a real date or an address are left out. Only the
    set of days of each address is kept, at most one entry per calendar day.
    """
    days = visits_of(lines).groupBy("address").agg(F.collect_set("day").alias("days"))
    seen = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return seen.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("day") == F.col("first")).alias("new_visitors")
    )


def daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`visitors_by_day` of the access table."""
    return visitors_by_day(_access(spark, tables_dir))


_VISITS = f"""
WITH fields AS (SELECT {SQL_TOKENS} AS f FROM access_lines WHERE len({SQL_TOKENS}) >= 2),
visits AS (
    SELECT DISTINCT TRY_CAST(f[1] AS DATE) AS day, f[2] AS address FROM fields
    WHERE regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND f[1] NOT LIKE '0000%'
)"""

DAILY_VISITORS_SQL = f"""{_VISITS},
seen AS (SELECT day, min(day) OVER (PARTITION BY address) AS first FROM visits WHERE day IS NOT NULL)
SELECT day, count(*)::BIGINT AS visitors, (count(*) FILTER (day = first))::BIGINT AS new_visitors
FROM seen GROUP BY day
"""


def streaks(visits: DataFrame) -> DataFrame:
    """``(address, first_day, last_day, days)``: every unbroken run of days of each address.

    Within a run, a day and its number among the address's days grow together, so their
    difference names the run. An address has at most one row for each calendar day.
    """
    number = F.row_number().over(Window.partitionBy("address").orderBy("day"))
    runs = visits.distinct().withColumn("run", F.date_sub("day", number))
    return runs.groupBy("address", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")
    ).drop("run")


def visit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`streaks` of the access table."""
    return streaks(visits_of(_access(spark, tables_dir)))


VISIT_STREAKS_SQL = f"""{_VISITS},
starts AS (
    SELECT address, day, coalesce(day - lag(day) OVER w, 2) > 1 AS starts FROM visits WHERE day IS NOT NULL
    WINDOW w AS (PARTITION BY address ORDER BY day)
),
runs AS (SELECT address, day, sum(starts::INT) OVER (PARTITION BY address ORDER BY day) AS run FROM starts)
SELECT address, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days FROM runs GROUP BY address, run
"""


def retention(visits: DataFrame) -> DataFrame:
    """``(first_week, weeks_later, visitors)``: how many of the addresses that were new in a week
    came in each week from then on. Weeks begin on Monday and are named by it."""
    week = F.date_trunc("week", "day").cast("date")
    weeks = visits.select("address", week.alias("week")).groupBy("address").agg(F.collect_set("week").alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = F.call_function("div", F.datediff("week", "first_week"), F.lit(7))
    return seen.groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`retention` of the access table's visitors."""
    return retention(visits_of(_access(spark, tables_dir)))


VISITOR_RETENTION_SQL = f"""{_VISITS},
weeks AS (SELECT DISTINCT address, date_trunc('week', day)::DATE AS week FROM visits WHERE day IS NOT NULL),
seen AS (SELECT week, min(week) OVER (PARTITION BY address) AS first_week FROM weeks)
SELECT first_week, ((week - first_week) // 7)::BIGINT AS weeks_later, count(*)::BIGINT AS visitors
FROM seen GROUP BY ALL
"""


def approx_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(approx_distinct)``: estimated number of distinct access lines."""
    return approx.approx_distinct(_access(spark, tables_dir), "line")


def sorted_text_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pos, text)``: distinct access lines written as exactly one sorted text file,
    each followed by a tab, and read back with positions."""
    output = scratch_path(spark, "sorted-text-file")
    distinct = aggregate.distinct_lines(_access(spark, tables_dir))
    write_single_sorted_file(distinct, output, with_trailing_tab(), ["line"])
    return read_numbered_text(spark, output)


SORTED_TEXT_FILE_SQL = (
    "SELECT row_number() OVER (ORDER BY line)::BIGINT AS pos, line || chr(9) AS text "
    "FROM (SELECT DISTINCT line FROM access_lines WHERE line IS NOT NULL)"
)
