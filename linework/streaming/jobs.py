"""Incremental versions of the jobs, as Structured Streaming queries.

Every job reads line records (or cell writes) as a stream of appended Parquet files,
keeps its running state in the state store of its checkpoint, and after each
micro-batch writes what changed. Stopping a job and starting it again with the same
checkpoint resumes where it stopped; each input row counts once.

Outputs that are updated in place are kept as versioned tables: each micro-batch writes
the rows it changed into its own ``batch_id=<n>`` partition (a replayed batch overwrites
its own partition), and readers take the newest version of each key. Append-only
outputs use the file sink, whose commit log makes each file visible exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linework.functions import file_name, identifiers, strict_int
from linework.operators import parse
from linework.operators import text as textops
from linework.operators.aggregate import exact_sum
from linework.operators.roster import AGE, INFO, is_name_qualifier
from linework.plans.code import COUNT_FAMILY, COUNT_QUALIFIER
from linework.plans.roster import AVERAGE_FAMILY, AVERAGE_QUALIFIER, AVERAGE_ROW
from linework.session import checkpoint_root, is_folder, path_exists, scratch_path
from linework.sources import read_cell_table, replace_table, snapshot, to_cells
from linework.sources.cells import put_cells
from linework.sources.lines import LINE_TABLE_SCHEMA, table_path

CELL_STREAM_SCHEMA = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, not in executor memory, and
    checkpoint it as change logs, so a commit uploads the changes of a micro-batch
    rather than a snapshot of the whole state.

    Applies to queries started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_stream(
    spark: SparkSession,
    location: str,
    schema: str = LINE_TABLE_SCHEMA,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the rows of the Parquet files appended to directory ``location``.

    ``pattern`` restricts the files read (a glob on the file name); ``files_per_batch``
    bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def _require_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """An output keeps the results of the run that its checkpoint records; starting
    over it with a fresh checkpoint would mix two runs or lose rows.

    A start that ended before its first checkpoint left an output without rows, and can be
    repeated.
    """
    if path_exists(spark, checkpoint) or not path_exists(spark, output):
        return
    if path_exists(spark, f"{output}/_spark_metadata") or not spark.read.parquet(output).isEmpty():
        raise ValueError(
            f"{output!r} holds the output of an earlier run but its checkpoint "
            f"{checkpoint!r} is missing; start with a new output location"
        )


def _start(writer, checkpoint: str, available_now: bool, interval: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _ensure_output(stream: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Create ``location`` as an empty Parquet table of the stream's schema unless it
    exists, so that readers work before the first micro-batch has committed."""
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema).write.mode("ignore")
    if partition_by:
        empty = empty.partitionBy(*partition_by)
    empty.parquet(location)


def _versioned_sink(output: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write_batch


def _newest_versions(
    spark: SparkSession, output: str, key: Sequence[str], snapshot: str | None, through: int | None = None
) -> DataFrame:
    """The newest version of each ``key``, with the ``batch_id`` that wrote it."""
    table = spark.read.parquet(output)
    if through is not None:
        table = table.where(F.col("batch_id") <= through)
    # A snapshot counts once its write has been committed; until then all batches are read.
    if snapshot is not None and path_exists(spark, f"{snapshot}/_SUCCESS"):
        held = spark.read.parquet(snapshot)
        last = held.agg(F.max("batch_id")).first()[0]
        if last is not None:
            table = table.where(F.col("batch_id") > last).unionByName(held)
    values = [c for c in table.columns if c not in (*key, "batch_id")]
    # A micro-batch writes a key at most once, so every value taken from the newest
    # batch of its key belongs to the same version.
    newest = [F.max_by(c, "batch_id").alias(c) for c in values]
    return table.groupBy(*key).agg(*newest, F.max("batch_id").alias("batch_id"))


def read_versioned(
    spark: SparkSession, output: str, key: Sequence[str], snapshot: str | None = None
) -> DataFrame:
    """The newest version of each ``key`` of a versioned table written by a stream.

    With a ``snapshot`` made by :func:`compact`, only the batches after it are read beside
    it. The result is the same with and without one.
    """
    return _newest_versions(spark, output, key, snapshot).drop("batch_id")


def compact(
    spark: SparkSession,
    output: str,
    snapshot: str,
    key: Sequence[str],
    earlier: str | None = None,
    through: int | None = None,
) -> None:
    """Write the newest version of each ``key`` of ``output`` to the new location ``snapshot``.

    No file of ``output`` changes, and batches that arrive later supersede the snapshot's
    rows. ``earlier``, the snapshot before this one, saves reading the batches it covers.
    While the stream runs, pass its last finished batch as ``through``: the batch being
    written is then left for the next snapshot. Fails if ``snapshot`` exists.
    """
    newest = _newest_versions(spark, output, key, earlier, through)
    newest.write.mode("error").parquet(snapshot)
    success = f"{snapshot}/_SUCCESS"
    if not path_exists(spark, success):
        raise RuntimeError(f"{success!r} is missing: readers need it to tell a finished snapshot")


# -- word counts -----------------------------------------------------------------------


def start_word_count(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``(word, n)`` current in the versioned table ``output``."""
    counts = textops.tokenize(lines, keep=()).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    _require_checkpoint(lines.sparkSession, output, checkpoint)
    _ensure_output(counts, f"{output}/batch_id=-1")
    writer = counts.writeStream.outputMode("update").foreachBatch(_versioned_sink(output))
    return _start(writer, checkpoint, available_now, interval)


def read_word_count(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``(word, n)``: the counts so far."""
    return read_versioned(spark, output, ["word"], snapshot)


# -- score averages --------------------------------------------------------------------


def start_score_average(
    lines: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Keep per-name running sums and counts in ``output`` and append malformed lines to
    ``quarantine`` as they arrive. Returns the two queries (totals, quarantine)."""
    pairs = parse.parse_scores(lines, keep=())
    totals = pairs.groupBy("name").agg(
        exact_sum("score").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    _require_checkpoint(lines.sparkSession, output, f"{checkpoint}/totals")
    _require_checkpoint(lines.sparkSession, quarantine, f"{checkpoint}/quarantine")
    _ensure_output(totals, f"{output}/batch_id=-1")
    writer = totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(output))
    main = _start(writer, f"{checkpoint}/totals", available_now, interval)
    malformed = parse.validate_score_lines(lines)
    _ensure_output(malformed, quarantine)
    bad = malformed.writeStream.format("parquet").outputMode("append")
    side = _start(
        bad.option("path", quarantine), f"{checkpoint}/quarantine", available_now, interval
    )
    return [main, side]


def read_score_average(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``(name, average)``: truncated mean of each name's scores so far."""
    totals = read_versioned(spark, output, ["name"], snapshot)
    return totals.select(
        "name", F.call_function("div", F.col("total"), F.col("n")).alias("average")
    )


# -- de-duplication ----------------------------------------------------------------------


def start_dedup(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct non-NULL line to ``output`` once, in the batch where it
    first arrives. Every line seen stays in the state, so a repeat arriving any time
    later is still dropped."""
    distinct = lines.where(F.col("line").isNotNull()).select("line").dropDuplicates(["line"])
    _require_checkpoint(lines.sparkSession, output, checkpoint)
    _ensure_output(distinct, output)
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now, interval)


def read_dedup(spark: SparkSession, output: str) -> DataFrame:
    """``(line)``: the lines appended so far."""
    return spark.read.schema("line STRING").parquet(output)


# -- inverted index ----------------------------------------------------------------------


def start_inverted_index(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the term frequencies ``(word, doc, tf)`` current in ``output``; lines of a
    document may arrive in any batch."""
    docs = lines.select(file_name("path").alias("doc"), "line")
    tf = textops.term_frequency(docs)
    _require_checkpoint(lines.sparkSession, output, checkpoint)
    _ensure_output(tf, f"{output}/batch_id=-1")
    writer = tf.writeStream.outputMode("update").foreachBatch(_versioned_sink(output))
    return _start(writer, checkpoint, available_now, interval)


def read_inverted_index(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``(word, postings)``: ``doc:tf;`` entries in ascending document order.

    Versions are reduced per word and document before any grouping by word alone, so a
    common word's older versions never gather in one task.
    """
    return textops.postings_text(read_versioned(spark, output, ["word", "doc"], snapshot))


# -- identifier counts as cells ------------------------------------------------------------


def start_identifier_count(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert running identifier counts into cell table ``table``.

    After each micro-batch, each changed count is written as a new version of its cell.
    Versions continue from the newest one already in the table when the query starts,
    so they keep increasing across restarts; a replayed batch rewrites the same counts.
    """
    spark = lines.sparkSession
    found = lines.select(F.explode(identifiers("line")).alias("identifier"))
    counts = found.groupBy("identifier").agg(F.count(F.lit(1)).alias("n"))
    _require_checkpoint(spark, table, checkpoint)
    _ensure_cell_table(spark, table)
    newest = read_cell_table(spark, table).agg(F.max("ts")).first()[0]
    base = 0 if newest is None else int(newest)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = base + batch_id + 1
        cells = to_cells(batch, "identifier", COUNT_FAMILY, {COUNT_QUALIFIER: "n"}, version)
        put_cells(cells, table)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, interval)


def _ensure_cell_table(spark: SparkSession, table: str) -> None:
    empty = spark.createDataFrame([], CELL_STREAM_SCHEMA)
    empty.select("row_key", "qualifier", "ts", "value", "family").write.mode(
        "ignore"
    ).partitionBy("family").parquet(table)


def read_identifier_count(spark: SparkSession, table: str) -> DataFrame:
    """``(row_key, family, qualifier, value)``: the newest count cell of each identifier."""
    return snapshot(read_cell_table(spark, table)).select(
        "row_key", "family", "qualifier", "value"
    )


# -- average age as a cell -------------------------------------------------------------------

_CONTRIBUTION_SCHEMA = "d_sum DECIMAL(38,0), d_count BIGINT"
# Running sums of ages are exact whatever the number of students.
_TOTAL_TYPE = "decimal(38,0)"
# Students share a state with others of their hash: each state costs a call of Python in a micro-batch.
# A checkpoint keeps the number that it began with, so it must not change.
_STUDENT_GROUPS = 4096
_STUDENT_STATE_SCHEMA = "students STRING"


def start_table_average(
    cells: DataFrame,
    table: str,
    totals: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the average-age cell of cell table ``table`` current as cell writes arrive.

    Whether each student has a name, and the newest ``Age`` version, live in the state store,
    in groups of students; a micro-batch emits only the change of each touched group's
    contribution. The running sums of those changes go to ``totals``: one row per
    batch, computed from the row of the batch before, so a batch reads one small file
    however long the stream has run. The result table is rewritten with the average
    cell, or emptied while no student qualifies.
    """
    relevant = cells.where(
        (F.col("family") == INFO)
        & F.col("value").isNotNull()
        & (is_name_qualifier("qualifier") | (F.col("qualifier") == AGE))
    ).select(
        F.pmod(F.xxhash64("row_key"), F.lit(_STUDENT_GROUPS)).alias("students"),
        "row_key",
        (F.col("qualifier") != AGE).alias("is_name"),
        "ts",
        "value",
        strict_int("value").alias("age"),
    )

    # Defined here so that it is shipped to the Python workers by value, with no need
    # for this package to be importable there.
    def student_changes(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Fold new cell versions into the state of a group of students and emit the change of
        its contribution (age and 1 for each student that qualifies) to the global sums."""
        # By row key: whether there is a name, and version, text and number of the newest age.
        students = {k: v for k, *v in json.loads(state.get[0])} if state.exists else {}
        d_sum = d_count = 0
        for pdf in batches:
            ages = pdf["age"].astype("Int64").astype(object).where(pdf["age"].notna(), None)
            for row_key, is_name, ts, text, age in zip(pdf["row_key"], pdf["is_name"], pdf["ts"], pdf["value"], ages):
                named, age_ts, age_text, old = students.get(row_key, (False, None, None, None))
                before = old if named else None
                if is_name:
                    named = True
                elif age_ts is None or (ts, text) > (age_ts, age_text):
                    age_ts, age_text, old = int(ts), text, None if age is None else int(age)
                students[row_key] = (named, age_ts, age_text, old)
                after = old if named else None
                d_sum += (after or 0) - (before or 0)
                d_count += (after is not None) - (before is not None)
        state.update((json.dumps([(k, *v) for k, v in students.items()]),))
        if d_sum or d_count:
            yield pd.DataFrame({"d_sum": [Decimal(d_sum)], "d_count": [d_count]})

    changes = relevant.groupBy("students").applyInPandasWithState(
        student_changes,
        _CONTRIBUTION_SCHEMA,
        _STUDENT_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.select(
            F.col("d_sum").cast(_TOTAL_TYPE).alias("total"),
            F.col("d_count").alias("n"),
            F.col("d_sum").cast(_TOTAL_TYPE).alias("d_sum"),
            F.col("d_count").alias("d_count"),
        )
        # Batch ids are consecutive and a batch commits only after this function
        # returns, so the running totals of the batch before are always written; a
        # replayed batch recomputes its own row from them.
        if batch_id > 0:
            before = spark.read.parquet(f"{totals}/batch_id={batch_id - 1}")
            delta = delta.unionByName(
                before.select(
                    "total",
                    "n",
                    F.lit(0).cast(_TOTAL_TYPE).alias("d_sum"),
                    F.lit(0).cast("bigint").alias("d_count"),
                )
            )
        running = delta.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "n", "d_sum", "d_count")]
        )
        running.write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")
        # Read the one-row totals back rather than evaluating the batch a second time.
        written = spark.read.parquet(f"{totals}/batch_id={batch_id}")
        change = written.select("d_sum", "d_count").first()
        if batch_id > 0 and change["d_sum"] == 0 and change["d_count"] == 0:
            return
        average = written.where(F.col("n") > 0).select(
            F.lit(AVERAGE_ROW).alias("label"),
            F.call_function("div", F.col("total"), F.col("n")).alias("average"),
        )
        result = to_cells(
            average, "label", AVERAGE_FAMILY, {AVERAGE_QUALIFIER: "average"}, batch_id
        )
        replace_table(result, table)

    _require_checkpoint(cells.sparkSession, totals, checkpoint)
    _ensure_cell_table(cells.sparkSession, table)
    writer = changes.writeStream.outputMode("append").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, interval)


def read_table_average(spark: SparkSession, table: str) -> DataFrame:
    """``(row_key, family, qualifier, value)``: the current average-age cell, if any."""
    return snapshot(read_cell_table(spark, table)).select(
        "row_key", "family", "qualifier", "value"
    )


# -- runs over a folder of tables ------------------------------------------------------------


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The table ``name`` as a stream, stored as one Parquet file or as a folder of them."""
    table = table_path(tables_dir, name)
    if is_folder(spark, table):
        return read_stream(spark, table, schema)
    return read_stream(spark, tables_dir, schema, pattern=f"{name}.parquet")


def _locations(spark: SparkSession, label: str) -> tuple[str, str]:
    checkpoint_root(spark)
    return scratch_path(spark, label), scratch_path(spark, f"{label}-checkpoint")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``corpus_lines`` through :func:`start_word_count` and returns the counts."""
    use_rocksdb_state(spark)
    output, checkpoint = _locations(spark, "word-count-stream")
    lines = _table_stream(spark, tables_dir, "corpus_lines", LINE_TABLE_SCHEMA)
    start_word_count(lines, output, checkpoint, available_now=True).awaitTermination()
    return read_word_count(spark, output)


def score_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``score_lines`` through :func:`start_score_average`."""
    use_rocksdb_state(spark)
    output, checkpoint = _locations(spark, "score-average-stream")
    quarantine = scratch_path(spark, "score-average-stream-quarantine")
    lines = _table_stream(spark, tables_dir, "score_lines", LINE_TABLE_SCHEMA)
    for q in start_score_average(lines, output, quarantine, checkpoint, available_now=True):
        q.awaitTermination()
    return read_score_average(spark, output)


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``access_lines`` through :func:`start_dedup`."""
    use_rocksdb_state(spark)
    output, checkpoint = _locations(spark, "dedup-stream")
    lines = _table_stream(spark, tables_dir, "access_lines", LINE_TABLE_SCHEMA)
    start_dedup(lines, output, checkpoint, available_now=True).awaitTermination()
    return read_dedup(spark, output)


def inverted_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``corpus_lines`` through :func:`start_inverted_index`."""
    use_rocksdb_state(spark)
    output, checkpoint = _locations(spark, "inverted-index-stream")
    lines = _table_stream(spark, tables_dir, "corpus_lines", LINE_TABLE_SCHEMA)
    start_inverted_index(lines, output, checkpoint, available_now=True).awaitTermination()
    return read_inverted_index(spark, output)


def identifier_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``code_lines`` through :func:`start_identifier_count`."""
    use_rocksdb_state(spark)
    table, checkpoint = _locations(spark, "identifier-count-stream")
    lines = _table_stream(spark, tables_dir, "code_lines", LINE_TABLE_SCHEMA)
    start_identifier_count(lines, table, checkpoint, available_now=True).awaitTermination()
    return read_identifier_count(spark, table)


def table_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``roster_cells`` through :func:`start_table_average`."""
    use_rocksdb_state(spark)
    table, checkpoint = _locations(spark, "table-average-stream")
    totals = scratch_path(spark, "table-average-stream-totals")
    cells = _table_stream(spark, tables_dir, "roster_cells", CELL_STREAM_SCHEMA)
    start_table_average(cells, table, totals, checkpoint, available_now=True).awaitTermination()
    return read_table_average(spark, table)
