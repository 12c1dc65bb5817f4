"""Statement CSV files: discovery, layout routing, parsing and column binding.

Discovery finds the intake folders through the Hadoop FileSystem API; tasks then
list the files in them. Spark's own file sources skip names that start with '_', which
statement exports use, so file contents are read by the tasks: the file list
is spread over partitions and each task parses whole files with Python's CSV
reader (quoted fields may span lines, so a file is not split, just as with
Spark's ``multiLine`` CSV option). Everything after parsing, binding header
names, routing, tagging and stacking, is DataFrame work.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.functions.columns import clean_column_name, missing_to_null
from ledgerflow.operators.sizing import maybe_broadcast
from ledgerflow.session import checkpoint_dir, ship_library
from ledgerflow.sources import fs

INTAKE_PREFIX = "run_"
STATEMENT_SUFFIX = ".csv"

FILE_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_ms", T.LongType()),
])

# Names of the signed-amount layout's positional fields once spaces are removed and case folded.
SIGNED_FIELDS = ["transactiondate", "amount", "narration", "balance"]


def intake_folders(spark: SparkSession, inbox: str, prefix: str = INTAKE_PREFIX) -> list[str]:
    """Folders directly inside ``inbox`` whose name starts with ``prefix``, in name order."""
    return sorted(e.path for e in fs.list_dir(spark, inbox) if not e.is_file and e.name.startswith(prefix))


def is_statement_file(name: str, suffix: str = STATEMENT_SUFFIX) -> bool:
    """A '*.csv' name (case-sensitive) that is not hidden with a leading '.'."""
    return name.endswith(suffix) and not name.startswith(".")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for folders in batches:
        for folder, place in zip(folders["folder"], folders["place"]):
            found = [f for f in fs.files_in(place) if is_statement_file(f.base_name)]
            if found:
                yield pd.DataFrame({"folder": folder, "file_name": [f.base_name for f in found],
                                    "path": [f"{place}/{f.base_name}" for f in found], "size_bytes": [f.size for f in found],
                                    "modified_ms": [f.mtime_ns // 1_000_000 for f in found]})


def list_statement_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Statement files lying directly in each folder as of now (subfolders such as an archive are not read).

    Tasks list the folders, so the time depends on the files of a task, not on those of all folders.
    """
    if not folders:
        return spark.createDataFrame([], FILE_SCHEMA)
    ship_library(spark)
    checkpoint_dir(spark)
    given = [f.rstrip("/").rpartition("/") for f in folders]
    parents = {(parent, slash): fs.qualify(spark, parent or slash or ".").rstrip("/") for parent, slash, _ in given}
    names = spark.createDataFrame([(parent + slash + name, f"{parents[parent, slash]}/{name}") for parent, slash, name in given],
                                  "folder string, place string")
    n = min(len(folders), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return names.repartition(n).mapInPandas(_listed, FILE_SCHEMA).checkpoint(eager=True)


def route_by_file_name(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach each file's layout: the one whose name token occurs in the file name, else the fallback.

    The layout registry is configuration (a handful of rows): its tokens are
    read once and become one CASE expression; its attributes join back as a
    broadcast of the counted registry.
    """
    registry = layouts.select("layout_id", "name_token").collect()
    tokens = sorted([r for r in registry if r.name_token is not None], key=lambda r: r.layout_id)
    fallback = [r.layout_id for r in registry if r.name_token is None]
    choice = F.lit(fallback[0] if fallback else None).cast("long")
    for r in reversed(tokens):
        choice = F.when(F.col("file_name").contains(r.name_token), F.lit(r.layout_id)).otherwise(choice)
    attrs = layouts.select("layout_id", "source", "has_header", "amount_mode", "column_names")
    return files.withColumn("layout_id", choice.cast("long")).join(
        maybe_broadcast(attrs, len(registry)), "layout_id", "left")


CHUNK_RECORDS = 10_000  # records a task holds before it hands them on
LONGEST_FIELD = 2**31 - 1  # the longest text a column can hold


def _records(path: str, has_header: bool) -> Iterator[tuple[int, list[str]]]:
    """(record_no, fields) per CSV record, read as a stream; the header record, when present, is record 0."""
    csv.field_size_limit(LONGEST_FIELD)
    filesystem, inner = fs.arrow_filesystem(path)
    with filesystem.open_input_stream(inner) as stream:
        number = 0 if has_header else 1
        for fields in csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")):
            if fields:
                yield number, fields
                number += 1


def _parse_batches(batches: Iterator[pd.DataFrame], header_only: bool) -> Iterator[pd.DataFrame]:
    """Chunks of parsed records: memory depends neither on how many files a task reads nor on their length."""
    def chunk(files, rows):
        picks, numbers, records, headers = zip(*rows)
        out = files.iloc[list(picks)].reset_index(drop=True)
        out["record_no"] = pd.Series(numbers, dtype="int32")
        out["fields"] = pd.Series(records, dtype="object")
        out["header"] = pd.Series(headers, dtype="object")
        return out

    for files in batches:
        rows = []
        for i, (path, has_header) in enumerate(zip(files["path"], files["has_header"])):
            header = None
            for number, fields in _records(path, bool(has_header)):
                if number == 0:
                    header = fields
                if (number == 0) == header_only:
                    rows.append((i, number, fields, header))
                if header_only:
                    break
                if len(rows) >= CHUNK_RECORDS:
                    yield chunk(files, rows)
                    rows = []
        if rows:
            yield chunk(files, rows)


def read_records(routed: DataFrame, partitions: int | None = None, header_only: bool = False) -> DataFrame:
    """Every CSV record of every routed file, with the file's attributes carried along.

    Output: the file columns (all but ``column_names``), record_no (data from
    1; with ``header_only`` the header record alone, numbered 0), the record's
    fields as text, and ``header``, the file's header fields (NULL for files
    without one). Files are spread over ``partitions`` tasks (default: the
    shuffle partition count); each file is read and parsed once.
    """
    spark = routed.sparkSession
    ship_library(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (routed.drop("column_names")
             .withColumn("has_header", F.coalesce("has_header", F.lit(False))))
    schema = T.StructType(files.schema.fields + [T.StructField("record_no", T.IntegerType()),
                                                 T.StructField("fields", T.ArrayType(T.StringType())),
                                                 T.StructField("header", T.ArrayType(T.StringType()))])

    def parse(batches):
        return _parse_batches(batches, header_only)

    return files.repartition(n, "path").mapInPandas(parse, schema)


def _carried(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c not in ("record_no", "fields", "header")]


def header_fields(records: DataFrame) -> DataFrame:
    """One row per header field: position (1-based), raw_name, clean_name (spaces removed)."""
    header = records.where(F.col("record_no") == 0)
    carried = _carried(records)
    return header.select(*carried, F.posexplode("fields").alias("pos", "raw_name")).select(
        *carried, (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
        clean_column_name("raw_name").alias("clean_name"))


def bind_by_header(records: DataFrame, columns: list[str] = S.STATEMENT_COLUMNS) -> DataFrame:
    """Data records of header files with fields bound by header name (spaces removed, case folded)."""
    names = F.transform("header", lambda c: F.lower(clean_column_name(c)))
    data = records.where(F.col("record_no") > 0).withColumn("_names", names)

    def field(c):
        # First header position with this name (0 when the file lacks the column).
        pos = F.array_position("_names", F.lit(c)).cast("int")
        return missing_to_null(F.when(pos > 0, F.try_element_at("fields", pos)))

    return data.select(*_carried(records), "record_no", *[field(c).alias(c) for c in columns])


def bind_by_position(records: DataFrame, columns: list[str] = SIGNED_FIELDS) -> DataFrame:
    """Records of headerless files with fields named by position."""
    return records.select(*_carried(records), "record_no", *[
        missing_to_null(F.try_element_at("fields", F.lit(i + 1))).alias(c) for i, c in enumerate(columns)])


def layout_field_names(layouts: DataFrame, amount_mode: str = "signed") -> list[str]:
    """Column names of a layout, spaces removed and lower-cased (read from the registry)."""
    row = layouts.where(F.col("amount_mode") == amount_mode).select("column_names").collect()
    if not row:
        return SIGNED_FIELDS
    return [n.replace(" ", "").lower() for n in row[0].column_names]


# Type inference of a statement column, as a reader with type inference would decide it.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_column_types(records: DataFrame, group_col: str) -> DataFrame:
    """Per group (file) and column: 'bigint', 'double' or 'string' from the column's values.

    'bigint' needs every value present and integral; 'double' needs every
    present value numeric (or none present); anything else is 'string'.
    One aggregate with a partial step before the shuffle.
    """
    cols = [c for c in records.columns if c != group_col]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long_form = records.select(group_col, F.explode(pairs).alias("kv")).select(group_col, "kv.*")
    v = F.col("value")
    stats = long_form.groupBy(group_col, "column_name").agg(
        F.sum(v.isNull().cast("int")).alias("_nulls"),
        F.min(F.coalesce(v.rlike(INTEGER_TEXT), F.lit(True)).cast("int")).alias("_ints"),
        F.min(F.coalesce(v.rlike(FLOAT_TEXT), F.lit(True)).cast("int")).alias("_floats"))
    kind = (F.when((F.col("_nulls") == 0) & (F.col("_ints") == 1), F.lit("bigint"))
            .when(F.col("_floats") == 1, F.lit("double")).otherwise(F.lit("string")))
    return stats.select(group_col, "column_name", kind.alias("inferred_type"))
