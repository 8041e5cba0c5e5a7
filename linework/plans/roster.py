"""Jobs over a versioned student cell table: current state, complete students, bad
ages, and the average age stored as a cell of a result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators import aggregate, roster
from linework.plans.common import now_millis, sql_strict_int, write_quarantine
from linework.session import scratch_path
from linework.sources import read_cell_table, replace_table, snapshot, to_cells
from linework.sources import scan_cells as current_family
from linework.sources.lines import table_path

ROSTER = "roster_cells"

# Row key, family and qualifier of the stored average.
AVERAGE_ROW = "student_avgage"
AVERAGE_FAMILY = "avg_age"
AVERAGE_QUALIFIER = "age"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cell_table(spark, table_path(tables_dir, ROSTER))


def average_age(cells: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(label, average)``: truncated mean age of complete students; no row if none."""
    complete = roster.select_complete_rows(cells, on_error=on_error)
    return aggregate.global_average(complete, "value", label=AVERAGE_ROW)


def write_table_average(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    on_error: str = "drop",
) -> None:
    """Replace cell table ``table`` with the average-age cell of ``source`` (none when no
    student qualifies), and write students whose current age is bad to ``quarantine``."""
    cells = read_cell_table(spark, source)
    write_quarantine(roster.bad_ages(cells), quarantine, [source])
    averages = average_age(cells, on_error)
    result = to_cells(
        averages, "label", AVERAGE_FAMILY, {AVERAGE_QUALIFIER: "average"}, now_millis()
    )
    replace_table(result, table, inputs=[source, quarantine])


def scan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, family, qualifier, ts, value)``: current cells of family ``info``."""
    return current_family(_cells(spark, tables_dir), "info")


_CURRENT = (
    "SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value "
    "FROM roster_cells WHERE value IS NOT NULL {where} GROUP BY row_key, family, qualifier"
)

SCAN_CELLS_SQL = _CURRENT.format(where="AND family = 'info'")


def cell_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, family, qualifier, ts, value)``: current cells of every family."""
    return snapshot(_cells(spark, tables_dir))


CELL_SNAPSHOT_SQL = _CURRENT.format(where="")


def select_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, value)``: students with a name and a strict-int current ``Age``."""
    return roster.select_complete_rows(_cells(spark, tables_dir))


_AGE = sql_strict_int("value")

SELECT_COMPLETE_ROWS_SQL = (
    f"WITH cur AS ({SCAN_CELLS_SQL}) "
    f"SELECT row_key, {_AGE} AS value FROM cur WHERE qualifier = 'Age' "
    f"AND {_AGE} IS NOT NULL AND row_key IN "
    f"(SELECT row_key FROM cur WHERE lower(qualifier) = 'name')"
)


def validate_roster_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, ts, value)``: students whose current ``info:Age`` is not an int."""
    return roster.bad_ages(_cells(spark, tables_dir))


VALIDATE_ROSTER_AGES_SQL = (
    f"WITH cur AS ({SCAN_CELLS_SQL}) "
    f"SELECT row_key, ts, value FROM cur WHERE qualifier = 'Age' AND {_AGE} IS NULL"
)


def table_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, family, qualifier, value)``: runs :func:`write_table_average` into a
    fresh cell table and reads its current cells back."""
    table = scratch_path(spark, "table-average")
    quarantine = scratch_path(spark, "table-average-quarantine")
    write_table_average(spark, table_path(tables_dir, ROSTER), table, quarantine)
    return snapshot(read_cell_table(spark, table)).select(
        "row_key", "family", "qualifier", F.col("value")
    )


TABLE_AVERAGE_SQL = (
    f"SELECT 'student_avgage' AS row_key, 'avg_age' AS family, 'age' AS qualifier, "
    f"(sum(value) // count(*))::VARCHAR AS value FROM ({SELECT_COMPLETE_ROWS_SQL}) "
    f"HAVING count(*) > 0"
)


# The fields of a student's record and their qualifiers; a name may be written in any case.
RECORD = {"name": "name", "age": "Age", "grade": "Grade", "email": "Email"}


def record_periods(cells: DataFrame) -> DataFrame:
    """``(row_key, valid_from, valid_to, name, age, grade, email)``: the periods in which a record stayed the same.

    ``cells`` are versions in any order. At any moment a field holds its newest value so far, or
    NULL before its first. ``valid_to`` is NULL for the last period. Names with the same version are settled by the lowest qualifier.
    """
    field = F.coalesce(*[
        F.when((F.lower("qualifier") if name == "name" else F.col("qualifier")) == qualifier, name)
        for name, qualifier in RECORD.items()
    ])
    live = cells.where("family = 'info' AND value IS NOT NULL").withColumn("field", field).where("field IS NOT NULL")
    # One row for each moment at which something was written.
    writes = live.groupBy("row_key", "ts").agg(*[
        F.min(F.when(F.col("field") == name, F.struct("qualifier", "value")))["value"].alias(name) for name in RECORD
    ])
    student = Window.partitionBy("row_key").orderBy("ts")
    so_far = writes.select("row_key", "ts", *[F.last(name, ignorenulls=True).over(student).alias(name) for name in RECORD])
    record = F.struct(*RECORD)
    changed = ~F.coalesce(F.lag(record).over(student).eqNullSafe(record), F.lit(False))
    periods = so_far.withColumn("changed", changed).where("changed")
    return periods.select("row_key", F.col("ts").alias("valid_from"), F.lead("ts").over(student).alias("valid_to"), *RECORD)


def roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`record_periods` of the student table."""
    return record_periods(_cells(spark, tables_dir))


ROSTER_HISTORY_SQL = """
WITH live AS (SELECT DISTINCT row_key, ts, qualifier, value FROM roster_cells WHERE family = 'info' AND value IS NOT NULL),
writes AS (
    SELECT row_key, ts,
           arg_min(value, qualifier) FILTER (lower(qualifier) = 'name') AS name,
           max(value) FILTER (qualifier = 'Age') AS age,
           max(value) FILTER (qualifier = 'Grade') AS grade,
           max(value) FILTER (qualifier = 'Email') AS email
    FROM live WHERE lower(qualifier) = 'name' OR qualifier IN ('Age', 'Grade', 'Email') GROUP BY row_key, ts
),
so_far AS (
    SELECT row_key, ts, last_value(name IGNORE NULLS) OVER w AS name, last_value(age IGNORE NULLS) OVER w AS age,
           last_value(grade IGNORE NULLS) OVER w AS grade, last_value(email IGNORE NULLS) OVER w AS email
    FROM writes WINDOW w AS (PARTITION BY row_key ORDER BY ts)
),
marked AS (
    SELECT *, lag(ts) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name OR lag(age) OVER w IS DISTINCT FROM age
              OR lag(grade) OVER w IS DISTINCT FROM grade OR lag(email) OVER w IS DISTINCT FROM email AS changed
    FROM so_far WINDOW w AS (PARTITION BY row_key ORDER BY ts)
)
SELECT row_key, ts AS valid_from, lead(ts) OVER (PARTITION BY row_key ORDER BY ts) AS valid_to, name, age, grade, email
FROM marked WHERE changed
"""
