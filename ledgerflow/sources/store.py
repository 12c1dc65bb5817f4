"""Durable landing, staging, ledger and log tables of one ledger, on Parquet.

Every table is a set of folders that the store's record names (see :mod:`ledgerflow.sources.record`). A load writes its
ledger rows, log rows and per-batch outcome to new folders and publishes them together, so a load that stops half-way
leaves nothing that readers see. Replacing a table's content, emptying it or packing its files is a new record as well;
no file is rewritten or deleted.

The starting ledger and log are referenced, never copied. Normalisation of the starting ledger (upper-case narrations,
positive signed-amount debits) is idempotent and applied when it is read once any load has committed.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.operators.sizing import materialize_small, maybe_broadcast
from ledgerflow.operators.typing import normalize_rows
from ledgerflow.sources import fs
from ledgerflow.sources.record import Folders, Record

# One row per committed load: which batch it loaded, when, and how many rows it inserted.
LOADS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("load_dt", T.TimestampNTZType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("max_id", T.LongType()),
])
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])

SCHEMAS = {
    "landing": S.LANDING_SCHEMA,        # batches awaiting promotion
    "intake": S.INTAKE_SCHEMA,          # the rows of the last intake, with their folders
    "raw_txns": S.RAW_SCHEMA,
    "stg_txns": S.STAGED_SCHEMA,
    "ledger": S.LEDGER_SCHEMA,          # rows appended to the starting ledger
    "log": S.LOG_SCHEMA,
    "loads": LOADS_SCHEMA,
    "quarantine": T.StructType([*S.LANDING_SCHEMA.fields, T.StructField("reason", T.StringType())]),
    "rejected": BATCH_SCHEMA,           # batches found faulty before any load
    "replaced": BATCH_SCHEMA,           # batches whose rows in an external landing table no longer count
}

MONTH = "txn_month"  # ledger rows lie in folders by the first day of their transaction month
FILE_BYTES = 128 << 20


def month_of(folder: str) -> str | None:
    """The transaction month (its first day, ISO form) of a ledger folder; None for rows without a date."""
    found = re.search(rf"{MONTH}=(\d{{4}}-\d\d-\d\d)", folder)
    return found and found[1]


def _greatest() -> list:
    return [F.max("led_id"), F.max("log_id"), F.max("load_dt")]


class LedgerStore:
    """Tables of one ledger under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_ledger: DataFrame | None = None,
                 base_log: DataFrame | None = None, id_floor: int = 0,
                 external_landing: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_floor = id_floor
        self.record = Record(spark, f"{self.root}/record")
        self._start_marks = None
        # A landing table written by someone else (read, never rewritten): its finished
        # batches are left out by the record of loads.
        self.external_landing = external_landing
        self.base_ledger = base_ledger if base_ledger is not None else spark.createDataFrame([], S.LEDGER_SCHEMA)
        self.base_log = base_log if base_log is not None else spark.createDataFrame([], S.LOG_SCHEMA)

    # -- tables ------------------------------------------------------------
    def folders(self, table: str) -> list[str]:
        return self.record.folders().get(table, [])

    def read(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some of a table's folders."""
        schema = SCHEMAS[table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self._files(schema, folders).select(*schema.fieldNames())

    def _files(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        """All files in some folders and below."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*(f"{self.root}/{f}" for f in folders))

    def table(self, table: str) -> DataFrame:
        """A table's rows as of now."""
        return self.read(table, self.folders(table))

    def write(self, table: str, rows: DataFrame) -> list[str]:
        """Write rows for a table to a new folder, not yet part of it; columns are matched by name.

        A column the table lacks fails before anything is written; one that ``rows`` lack is NULL.
        """
        schema = SCHEMAS[table]
        extra = [c for c in rows.columns if c not in schema.fieldNames()]
        if extra:
            raise ValueError(f"columns not in the table: {extra}")
        value = lambda f: F.col(f.name) if f.name in rows.columns else F.lit(None)
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in schema)).write.parquet(f"{self.root}/{folder}")
        return [folder]

    def bulk_append(self, rows: DataFrame, table: str = "landing") -> None:
        """Append rows to a table by column name: readers see all of them or, if the append stops, none."""
        self.record.publish({table: self.write(table, rows)})

    def replace(self, table: str, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all that a table held, whoever wrote it, as one change."""
        held = self.folders(table)
        self.record.publish({table: self.write(table, rows)}, {table: held}, based_on={table: held})

    def truncate(self, table: str) -> None:
        """Empty a table."""
        self.record.publish({}, {table: self.folders(table)})

    def insert_select(self, rows: DataFrame, table: str, id_col: str | None = None) -> None:
        """INSERT INTO table (listed columns) SELECT ...: unlisted columns take their defaults.

        The default of ``id_col`` is a unique surrogate above those already in the table (Spark's monotonically
        increasing id, computed per task with no shuffle); other unlisted columns are NULL.
        """
        held = self.folders(table)
        if id_col and id_col not in rows.columns:
            taken = self.table(table).agg(F.max(id_col)).first()[0]
            rows = rows.withColumn(id_col, F.monotonically_increasing_id() + F.lit(0 if taken is None else taken + 1))
        self.record.publish({table: self.write(table, rows)}, based_on={table: held})

    def create_tables(self, prefix: str | None = None) -> list[str]:
        """Set up an empty store: raw, staging, ledger and log tables. A folder that holds a store is refused.

        With ``prefix``, the tables are also registered as temporary views of that prefix, as they stand.
        """
        names = ["raw_txns", "stg_txns", "ledger", "log"]
        if self.record.folders():
            raise ValueError(f"{self.root} already holds tables")
        self.record.publish({name: self.write(name, self.spark.createDataFrame([], SCHEMAS[name])) for name in names})
        for name in names if prefix else []:
            self.table(name).createOrReplaceTempView(prefix + name)
        return names

    # -- log and ledger ----------------------------------------------------
    def log(self) -> DataFrame:
        return self.base_log.select(*S.LOG_COLUMNS).unionByName(self.table("log"))

    def loads(self) -> DataFrame:
        """Committed loads: batch_id, load_dt and the rows each inserted."""
        return self.table("loads")

    def has_committed_loads(self) -> bool:
        return bool(self.folders("loads"))

    def _appended(self, day_range: tuple | None = None) -> DataFrame:
        """The appended ledger rows, with ``day_range`` only those of the months it touches."""
        folders = self.folders("ledger")
        if day_range is not None and day_range[0] is not None:
            first, last = (d.replace(day=1).isoformat() for d in day_range)
            folders = [f for f in folders if month_of(f) is None or first <= month_of(f) <= last]
        return self.read("ledger", folders)

    def _with_start(self, own: DataFrame) -> DataFrame:
        if self.folders("without_start"):
            return own
        base = self.base_ledger.select(*S.LEDGER_COLUMNS)
        if self.has_committed_loads():
            base = normalize_rows(base).select(*S.LEDGER_COLUMNS)
        return base.unionByName(own)

    def ledger(self, day_range: tuple | None = None) -> DataFrame:
        """The ledger as readers see it: starting rows (normalised after a load) and committed loads.

        With ``day_range`` only the months it touches are read of the appended rows; rows of other days in them are
        still filtered by the caller.
        """
        return self._with_start(self._appended(day_range))

    def counted_ledger(self, day_range: tuple | None = None) -> tuple[DataFrame, int]:
        """``ledger`` and how many rows it gives; the starting ones are counted once per store."""
        own = self._appended(day_range)
        rows = own.count() if self.folders("ledger") else 0
        return self._with_start(own), rows if self.folders("without_start") else rows + self._start()[-1]

    def is_normalised(self) -> bool:
        """Whether every row that ``ledger`` gives is known to be normalised.

        Loads write their rows so, and the starting ones are read so once a load has committed. Rows that replaced the
        ledger are taken as they came.
        """
        return self.has_committed_loads() and not self.folders("without_start")

    def _start(self) -> tuple:
        """Of the starting ledger and log: greatest ledger id, log id and load time, and the number of ledger rows.

        They are scanned once per store (id and time columns only).
        """
        if self._start_marks is None:
            none = F.lit(None).cast("long")
            led = self.base_ledger.select(F.col("id").alias("led_id"), "load_dt", none.alias("log_id"), F.lit(1).alias("ledger_row"))
            log = self.base_log.select(none.alias("led_id"), "load_dt", F.col("id").alias("log_id"), F.lit(None).cast("int").alias("ledger_row"))
            self._start_marks = tuple(led.unionByName(log).agg(*_greatest(), F.count("ledger_row")).first())
        return self._start_marks

    def high_water_marks(self) -> tuple[int, int, object]:
        """(greatest ledger id, greatest log id, greatest load time) over everything ever committed.

        Every load records its greatest id and its load time, so loads after the first read only that small table.
        """
        none = F.lit(None).cast("long")
        own = (None, None, None)
        if self.has_committed_loads():
            loads = self.loads().select(F.col("max_id").alias("led_id"), "load_dt", none.alias("log_id"))
            own = loads.unionByName(self.table("log").select(none.alias("led_id"), "load_dt", F.col("id").alias("log_id"))).agg(*_greatest()).first()
        led_id, log_id, when = (max((x for x in pair if x is not None), default=None) for pair in zip(self._start()[:3], own))
        return max(int(led_id or 0), self.id_floor), int(log_id or 0), when

    def append_load(self, ledger_rows: DataFrame, log_rows: DataFrame, loads: DataFrame, based_on: Folders | None = None) -> None:
        """Commit one load: its ledger rows, log rows and per-batch rows, together.

        ``based_on``: the folders of the tables that the load was worked out from; it fails if they have changed since.
        """
        added = {"ledger": self.write_ledger(ledger_rows), "log": self.write("log", log_rows.coalesce(1)),
                 "loads": self.write("loads", loads.coalesce(1))}
        self.record.publish(added, based_on=based_on)

    def write_ledger(self, rows: DataFrame) -> list[str]:
        """Write ledger rows to new folders, one for each transaction month, not yet part of the ledger.

        Rows are range-partitioned on (month, id) first, so each writing task covers a contiguous run of months (few
        files per month) and a month holding most rows is still split over several tasks.
        """
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.write_by_month(rows.withColumn(MONTH, F.trunc("transactiondate", "month")).repartitionByRange(n, MONTH, "id"), [MONTH])

    def write_by_month(self, rows: DataFrame, by: list[str]) -> list[str]:
        """Write ledger rows to new folders by the columns ``by``, first the month; not yet part of the ledger.

        Returns the months' folders. As nobody reads them yet, tasks put their files in place themselves when they end.
        """
        top = f"ledger/{uuid.uuid4().hex}"
        (rows.select(*S.LEDGER_COLUMNS, *by).write.partitionBy(*by)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{self.root}/{top}"))
        return [f"{top}/{e.name}" for e in fs.list_dir(self.spark, f"{self.root}/{top}") if not e.is_file]

    def _with_files(self, folders: list[str]) -> DataFrame:
        return self._files(S.LEDGER_SCHEMA, folders).select(*S.LEDGER_COLUMNS, F.col("_metadata.file_path").alias("data_file"), F.col("_metadata.file_size").alias("file_size"))

    def ledger_files(self) -> DataFrame:
        """The appended ledger rows, each with ``data_file``, the file that holds it."""
        return self._with_files(self.folders("ledger")).drop("file_size")

    def replace_ledger(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the whole ledger, the starting one included, as one change."""
        held = {"ledger": self.folders("ledger"), "loads": self.folders("loads")}
        start = self.folders("without_start")
        # any entry under "without_start" says that the starting ledger no longer counts
        self.record.publish({"ledger": self.write_ledger(rows), "without_start": [] if start else ["replaced"]}, {"ledger": held["ledger"]}, based_on=held)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Pack the files of every month of the appended ledger into as few as make ``file_bytes`` each; returns how many months changed.

        The packed files take the place of the old ones in one change. Loads committed meanwhile stay as they are; a
        stop before the change leaves the ledger as it was.
        """
        held = self.folders("ledger")
        months: dict[str | None, list[str]] = {}
        for folder in held:
            months.setdefault(month_of(folder), []).append(folder)
        if not held:
            return 0
        files = self._with_files(held).select(F.regexp_extract("data_file", rf"{MONTH}=(\d{{4}}-\d\d-\d\d)", 1).alias("month"), "data_file", "file_size")
        sizes = (files.distinct().groupBy("month").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
                 .withColumn("wanted", F.ceil(F.col("bytes") / file_bytes).cast("int")).where("files > wanted").collect())  # one row a month
        if not sizes:
            return 0
        old = [f for r in sizes for f in months[r["month"] or None]]
        wanted = self.spark.createDataFrame([(r["month"], r["wanted"]) for r in sizes], "month string, wanted int")
        month = F.trunc("transactiondate", "month")
        rows = (self.read("ledger", old).withColumn(MONTH, month)
                .join(F.broadcast(wanted), F.coalesce(F.date_format(MONTH, "yyyy-MM-dd"), F.lit("")) == F.col("month"))  # one row a month
                .withColumn("part", F.pmod(F.xxhash64("id"), F.col("wanted")).cast("int"))
                .repartition(MONTH, "part").sortWithinPartitions(MONTH, "part", "transactiondate", "id"))
        self.record.publish({"ledger": self.write_by_month(rows, [MONTH, "part"])}, {"ledger": old})
        return len(sizes)

    # -- landing -----------------------------------------------------------
    def landing(self) -> DataFrame:
        """Landing rows awaiting promotion: the store's own table plus any external one, less loaded batches.

        The committed loads are the only record of what was loaded, and a batch that failed stays until it is replaced.
        """
        rows = self.table("landing")
        if self.external_landing is not None:
            given = self.external_landing.select(*S.LANDING_SCHEMA.fieldNames())
            rows = rows.unionByName(self._without(given, "replaced"))
        return self._without(rows, "loads")

    def own_landing(self) -> DataFrame:
        """The part of ``landing`` that the store holds itself."""
        return self._without(self.table("landing"), "loads")

    def _without(self, rows: DataFrame, table: str) -> DataFrame:
        """Rows whose batch is not in a table of batches."""
        if not self.folders(table):
            return rows
        batches, n = materialize_small(self.table(table).select("batch_id").distinct())
        return rows.join(maybe_broadcast(batches, n), "batch_id", "left_anti").select(*rows.columns)

    def reject(self, batches: DataFrame) -> None:
        """Mark batches (one row per batch_id) as faulty: no load takes them until they are replaced."""
        self.bulk_append(batches.select("batch_id"), "rejected")

    def replace_batches(self, batches: DataFrame, rows: DataFrame, faulty: DataFrame | None = None) -> DataFrame | None:
        """Put ``rows`` in the place of all landing rows of ``batches`` (one row per batch_id), as one change.

        ``faulty`` rows, each with its ``reason``, go to quarantine in the same change; they are returned as stored.
        """
        held = {t: self.folders(t) for t in ("landing", "replaced", "rejected")}
        names = batches.select("batch_id")
        left = lambda table: self.table(table).join(names, "batch_id", "left_anti")
        added = {"landing": self.write("landing", left("landing").unionByName(rows.select(*S.LANDING_SCHEMA.fieldNames()))),
                 "replaced": self.write("replaced", self.table("replaced").union(names).distinct().coalesce(1)),
                 "rejected": self.write("rejected", left("rejected").coalesce(1)) if held["rejected"] else []}
        aside = self.write("quarantine", faulty) if faulty is not None else []
        self.record.publish(added | {"quarantine": aside}, held, based_on=held)
        return self.read("quarantine", aside) if aside else None

    def greatest_batch(self) -> int:
        """The greatest batch id that was landed or loaded here (0: none)."""
        known = [self.table("landing"), self.table("loads")] + ([self.external_landing] if self.external_landing is not None else [])
        rows = reduce(DataFrame.union, [t.select("batch_id") for t in known])
        return int(rows.agg(F.max("batch_id")).first()[0] or 0)

    def clear_landing(self) -> None:
        """Empty the landing table if no batch in it waits."""
        held = self.folders("landing")
        if held and self._without(self.read("landing", held), "loads").isEmpty():
            self.record.publish({}, {"landing": held})
