"""Parsing landed sales-feed CSV files and loading them into the raw feed table.

A feed file is read by lines, so a large one splits over many tasks, and parsed by
position with built-in string functions:

* line 1 is the header and is skipped, as are empty lines;
* a final carriage return, white space around a field and one pair of double
  quotes around it are removed; an empty field is NULL;
* ten fields bind by position to the typed feed columns. A record with another
  field count, or a field that does not parse (a non-number, an amount beyond
  ``decimal(8,2)`` or with more than two decimals, an impossible time), is
  malformed, and a file with any malformed record is rejected whole.

The parsed lines are stored first. One small aggregate for each part of a file then tells
where its line numbers start and whether the file is accepted.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.columns import ts_literal
from turnstile.sources.schemas import FEED_FIELDS, FEED_TABLE_SCHEMA

FEED_COLUMNS = [n for n, _ in FEED_FIELDS]
_INT_RE = r"^[+-]?[0-9]+$"
_MONEY_RE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

ERROR_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def clean_field(raw: Column) -> Column:
    """Trim a field and drop one pair of surrounding double quotes (and the
    white space inside them)."""
    t = F.trim(raw)
    return F.when(t.startswith('"') & t.rlike(r'^".*"$'), F.trim(F.regexp_extract(t, r'^"(.*)"$', 1))).otherwise(t)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The value of one cleaned field; NULL if it is empty or does not parse into ``dtype``."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(text.rlike(_INT_RE), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(_MONEY_RE), text.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(_TS_RE), text.try_cast(T.TimestampNTZType()))
    return F.when(text != "", text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed feed fields for each line, and what is wrong with it.

    ``lines`` has ``line``; other columns pass through. ``empty`` marks lines without a
    record. ``reason`` is NULL for a sound record, else 'field count' or 'unparseable';
    the latter names the first column whose field does not fit its type, and that field's text.
    """
    # Fields are split, cleaned and typed in steps of their own, so that each is worked out once, however often it is used.
    split = (lines.withColumn("_text", F.regexp_replace("line", "\r$", "")).withColumn("_f", F.split("_text", ",", -1)))
    cleaned = split.select("*", *[clean_field(F.get("_f", F.lit(i))).alias(f"_{name}") for i, name in enumerate(FEED_COLUMNS)])
    typed = cleaned.select("*", *[_typed(F.col(f"_{name}"), dtype).alias(name) for name, dtype in FEED_FIELDS])
    misfit = F.coalesce(*[
        F.when((F.col(f"_{name}") != "") & F.col(name).isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col(f"_{name}").alias("value")))
        for name in FEED_COLUMNS])
    wrong_count = F.size("_f") != len(FEED_FIELDS)
    parsed = typed.select(
        *lines.columns, (F.col("_text") == "").alias("empty"), wrong_count.alias("_wrong"),
        F.when(~wrong_count, misfit).alias("_misfit"), *FEED_COLUMNS)
    reason = F.when(F.col("_wrong"), "field count").when(F.col("_misfit").isNotNull(), "unparseable")
    return parsed.select("*", reason.alias("reason"), "_misfit.column_name", "_misfit.value").drop("_wrong", "_misfit")


def settle_files(parsed: DataFrame) -> DataFrame:
    """Each part of each file with the number of its first line, and the verdict on the file.

    ``parsed`` has ``part``, where a part begins in its file, and ``at``, which counts up by one
    from line to line of a part. One row for each part, few against the lines.
    """
    bad = F.col("reason").isNotNull() & ~F.col("empty")
    # Of the first part, the first line is the header, neither a record nor malformed.
    header = F.when(F.col("part") == 0, F.min_by(F.struct((~F.col("empty")).cast("long").alias("filled"),
                                                          bad.cast("long").alias("bad")), "at"))
    parts = (parsed.groupBy("file_name", "arrived_at", "part")
             .agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("empty")).alias("filled"),
                  F.count_if(bad).alias("bad"), header.alias("header"))
             .withColumns({c: F.col(c) - F.coalesce(f"header.{c}", F.lit(0)) for c in ("filled", "bad")}))
    file = Window.partitionBy("file_name", "arrived_at")
    before = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("file_name", "arrived_at", "part", "first_at",
                        (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("first_line"),
                        F.sum("filled").over(file).alias("records"), (F.sum("bad").over(file) > 0).alias("rejected"))


def file_outcomes(settled: DataFrame, loaded_at: Column) -> DataFrame:
    """One row per file with its status ('loaded' or 'rejected') and counts."""
    rows = F.col("records").cast("long")
    return settled.where("first_line = 1").select(
        "file_name", "arrived_at", F.when(F.col("rejected"), "rejected").otherwise("loaded").alias("status"),
        F.when(F.col("rejected"), F.lit(0).cast("long")).otherwise(rows).alias("rows_loaded"),
        F.when(F.col("rejected"), rows).otherwise(F.lit(0).cast("long")).alias("rows_rejected"),
        loaded_at.alias("loaded_at"))


def records_of(parsed: DataFrame, settled: DataFrame, rejected: bool) -> DataFrame:
    """The records of all accepted or all rejected files, with their line numbers."""
    line_no = (F.col("first_line") + F.col("at") - F.col("first_at")).cast("int")
    return (parsed.where(~F.col("empty")).join(settled.where(F.col("rejected") == rejected), ["file_name", "arrived_at", "part"])
            .withColumn("line_no", line_no).where("line_no > 1"))


def _utc_wall_clock(ts: Column) -> Column:
    """An instant as a time-zone-free UTC timestamp, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           ts_literal("1970-01-01 00:00:00"))


def _name_below(path: Column, landing_root: str) -> Column:
    """The part of a file's path below the landing root, whatever scheme either is written with."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = re.sub(scheme, "", landing_root).rstrip("/")
    return F.substring(F.regexp_replace(path, scheme, ""), len(root) + 2, 1_000_000)


def landed_lines(text: DataFrame, landing_root: str) -> DataFrame:
    """(file_name, arrived_at, part, at, line) from a scan of text files by lines.

    The name is the path below the landing root; the arrival time is the
    file's modification time. Lines of a part of a file are numbered by ``at``, with gaps
    only between parts.
    """
    # The metadata column holds the path as a URL, in which a plus sign is a plus sign.
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return text.select(_name_below(path, landing_root).alias("file_name"),
                       _utc_wall_clock(F.col("_metadata.file_modification_time")).alias("arrived_at"),
                       F.col("_metadata.file_block_start").alias("part"),
                       F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def _landing_folder(reader, landing_root: str, prefix: str):
    """Load every file below the prefix, however deep it lies."""
    return reader.option("recursiveFileLookup", True).load(f"{landing_root.rstrip('/')}/{prefix}")


def _lines_of(reader):
    # Only a newline ends a line; a carriage return before it belongs to the line.
    return reader.format("text").option("lineSep", "\n")


def load_feed_batch(spark: SparkSession, landing_root: str, now: datetime, work_dir: str,
                    prefix: str = "sales-feed") -> DataFrame:
    """Load the landing folder as it stands: every file, typed, stamped ``loaded_at = now``.

    The parsed lines are stored below ``work_dir``.
    """
    lines = landed_lines(_landing_folder(_lines_of(spark.read), landing_root, prefix), landing_root)
    parsed = _stored_rows(parse_lines(lines), f"{work_dir}/lines-{uuid.uuid4().hex}")
    return _feed_rows(records_of(parsed, settle_files(parsed), rejected=False), ts_literal(now))


def _stored_rows(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _feed_rows(records: DataFrame, loaded_at: Column) -> DataFrame:
    return records.withColumn("loaded_at", loaded_at).select(*FEED_TABLE_SCHEMA.fieldNames())


class FeedIngest:
    """Checkpointed stream from a landing folder into the raw feed table.

    Spark's file source lists the folder, remembers every file path it has
    handed out in the checkpoint, and gives each new file to exactly one
    micro-batch, so a name loads once and a restart resumes where it stopped.
    The source forgets paths older than ``maxFileAge`` (a week by default),
    after which a re-delivered name would load again; ``remember_files_for``
    keeps them for years instead, at the cost of a larger file log. Each
    micro-batch takes at most ``max_files_per_batch`` files, so a backlog is
    worked off in bounded batches.
    Each micro-batch writes its accepted rows and its file outcomes into a
    partition named by the batch id; a replayed batch overwrites its own
    partition instead of appending twice.
    """

    def __init__(self, spark: SparkSession, landing_root: str, table_path: str,
                 history_path: str, checkpoint: str, prefix: str = "sales-feed",
                 loaded_at: datetime | str = "arrival",
                 remember_files_for: str = "3650d", max_files_per_batch: int = 1000):
        self.spark = spark
        self.landing_root = landing_root
        self.table_path = table_path
        self.history_path = history_path
        self.errors_path = f"{history_path.rstrip('/')}_errors"
        self.lines_path = f"{history_path.rstrip('/')}_lines"
        self.checkpoint = checkpoint
        self.prefix = prefix
        self.loaded_at = loaded_at
        self.remember_files_for = remember_files_for
        self.max_files_per_batch = max_files_per_batch

    def _loaded_at(self) -> Column:
        if self.loaded_at == "arrival":
            return F.col("arrived_at")
        if self.loaded_at == "now":
            return F.current_timestamp().cast("timestamp_ntz")
        return ts_literal(self.loaded_at)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = _stored_rows(parse_lines(landed_lines(batch, self.landing_root)), f"{self.lines_path}/{batch_id}")
        # Stored for the three writes below, of which each would read all lines again to settle the files.
        settled = _stored_rows(settle_files(parsed), f"{self.lines_path}_settled/{batch_id}")
        errors = records_of(parsed, settled, rejected=True).where("reason is not null")
        outcomes = file_outcomes(settled, self._loaded_at())
        accepted = _feed_rows(records_of(parsed, settled, rejected=False), self._loaded_at())
        for rows, path in ((accepted, self.table_path), (outcomes, self.history_path),
                           (errors.withColumn("record", F.col("line")).select(*ERROR_SCHEMA.fieldNames()), self.errors_path)):
            (rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))

    def run_available(self, timeout_s: float | None = None) -> None:
        """Process every file landed so far, then stop (``availableNow``)."""
        reader = (_lines_of(self.spark.readStream).schema(LINE_SCHEMA)
                  .option("maxFileAge", self.remember_files_for)
                  .option("maxFilesPerTrigger", self.max_files_per_batch))
        stream = _landing_folder(reader, self.landing_root, self.prefix).select("value", "_metadata")
        query = (stream.writeStream.foreachBatch(self._write_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
        self._record_skipped()

    def _stored(self, path: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
        """What the batches (or one of them) wrote below ``path``; empty before the first file."""
        full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)
        return (df if batch_id is None else df.where(F.col("_batch") == batch_id)).drop("_batch")

    def table(self) -> DataFrame:
        """The raw feed table."""
        return self._stored(self.table_path, FEED_TABLE_SCHEMA)

    def newest_batch(self) -> int:
        """Number of the last batch that took in files; -1 before the first."""
        try:
            newest = self.spark.read.parquet(self.history_path).agg(F.max("_batch")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            newest = None
        return -1 if newest is None else newest

    def sales_changed_after(self, batch: int) -> DataFrame:
        """The feed rows that count for each sale id that batches after ``batch`` brought.

        Of an id's rows in the whole feed, those loaded last count; equal ones count once.
        """
        feed = self.spark.read.schema(T.StructType([*FEED_TABLE_SCHEMA.fields, T.StructField("_batch", T.LongType())])
                                      ).parquet(self.table_path).where("sale_id is not null")
        ids = feed.where(F.col("_batch") > batch).select("sale_id").distinct()
        latest = F.max("loaded_at").over(Window.partitionBy("sale_id"))
        return (feed.join(ids, "sale_id", "left_semi").withColumn("_latest", latest)
                .where("loaded_at = _latest").select(*FEED_COLUMNS).distinct())

    def outcomes(self) -> DataFrame:
        """What was recorded for each arrival so far."""
        return self._stored(self.history_path, OUTCOME_SCHEMA)

    def load_errors(self) -> DataFrame:
        """Every malformed record of the rejected files, with what is wrong."""
        return self._stored(self.errors_path, ERROR_SCHEMA)

    def _record_skipped(self) -> None:
        """Add the arrivals of names that had landed before to the history.

        The stream never hands out a path twice, so these are found by listing the
        landing folder: a file that is newer than its last recorded arrival came
        again. Recording them after every run keeps each of several later arrivals.
        Spark passes over files without a byte, so these are never recorded.
        """
        listing = _landing_folder(self.spark.read.format("binaryFile"), self.landing_root, self.prefix).select(
            _name_below(F.col("path"), self.landing_root).alias("file_name"),
            _utc_wall_clock(F.col("modificationTime")).alias("arrived_at"))
        recorded = self.outcomes().groupBy("file_name").agg(F.max("arrived_at").alias("_recorded"))
        skipped = (listing.join(recorded, "file_name").where(F.col("arrived_at") > F.col("_recorded"))
                   .select("file_name", "arrived_at", F.lit("skipped").alias("status"),
                           F.lit(0).cast("long").alias("rows_loaded"),
                           F.lit(0).cast("long").alias("rows_rejected"),
                           F.lit(None).cast("timestamp_ntz").alias("loaded_at")))
        if not skipped.isEmpty():
            # Batches of the stream count from 0.
            (skipped.withColumn("_batch", F.lit(-1).cast("long")).write.mode("append")
             .partitionBy("_batch").parquet(self.history_path))

    def load_history(self) -> DataFrame:
        """One row per file arrival: loaded, rejected, or skipped because its name had landed before."""
        self._record_skipped()
        return self.outcomes()
