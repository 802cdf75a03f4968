"""Discovering and reading delivered feed files.

Landing folders hold CSV (plain or gzip) and Parquet files next to markers, manifests,
aborted transfers and documents. Only ``.csv``, ``.csv.gz`` and ``.parquet`` (suffix
case ignored) are read; everything else is skipped with a warning.

CSV files are read with every column as text and bound **by header name**, not by
position, so files whose columns are reordered, added or missing still line up. A Spark
job finds each file's header first; files with equal headers are then read together. Quoted
values may hold line breaks, so a CSV file is never split between tasks.
"""

from __future__ import annotations

import csv
import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

# Supported data-file suffixes (compared lower-cased) and the format each one means.
SUFFIX_FORMATS = ((".csv.gz", "csv"), (".csv", "csv"), (".parquet", "parquet"))

ORDER_TYPE = T.StructType(
    [T.StructField("block", T.LongType()), T.StructField("pos", T.LongType())]
)


def file_format(path: Column | str) -> Column:
    """``csv``, ``parquet`` or null for a path, judged by its suffix ignoring case."""
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    expr = None
    for suffix, fmt in SUFFIX_FORMATS:
        cond = p.endswith(suffix)
        expr = F.when(cond, F.lit(fmt)) if expr is None else expr.when(cond, F.lit(fmt))
    return expr


def is_compressed(path: Column | str) -> Column:
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    return p.endswith(".csv.gz")


def list_files(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """List files under a path or glob as ``path, size_bytes, modified_at``.

    Uses the binary-file source without reading content, so listing is a Spark job
    that scales with the file count. A location with no match gives an empty frame.
    """
    schema = "path string, size_bytes bigint, modified_at timestamp"
    locations = [location] if isinstance(location, str) else list(location)
    if not locations:
        return spark.createDataFrame([], schema)
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(locations)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            log.warning("No files match %s; treating the feed as empty", location)
            return spark.createDataFrame([], schema)
        raise
    return files.select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def supported_paths(spark: SparkSession, location: str | list[str]) -> dict[str, list[str]]:
    """Paths per format under ``location``; unsupported files are logged and skipped.

    The listing is collected because it is the list of inputs Spark must be told to
    read; it holds one short row per file, not data.
    """
    listed = list_files(spark, location).select("path", file_format("path").alias("format"))
    groups: dict[str, list[str]] = {"csv": [], "parquet": []}
    for row in listed.collect():
        if row.format is None:
            log.warning("Not read, neither CSV nor Parquet: %s", row.path)
        else:
            groups[row.format].append(row.path)
    for paths in groups.values():
        paths.sort()
    return groups


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Paths of the CSV files under each distinct header line; files without a line are left out."""
    lines = spark.read.text(paths).filter(F.trim("value") != "").select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
    )
    first = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    # Spark reports paths as URIs and reads them as plain text.
    return {g.header: [unquote(p) for p in g.paths] for g in sorted(groups, key=lambda g: g.paths)}


def read_csv_by_header(spark: SparkSession, paths: list[str], null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV files as text, binding each value to its own file's header name.

    Returns one string column per distinct header name, plus ``__source_file`` and
    ``__row_order``. Of columns with one name the first counts; columns without a name are
    left out. Texts listed in ``null_values`` become null; by default only truly empty
    cells do, because a value such as ``NA`` can be a legitimate region. Values may hold
    line breaks, which read as ``\\n`` also where the file uses ``\\r\\n``; header names may not.
    """
    def named(position: int, name: str) -> Column:
        value = F.col(f"c{position}")
        return (F.when(~value.isin(*null_values), value) if null_values else value).alias(name)

    frames = []
    for header, files in files_by_header(spark, paths).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        rows = (
            spark.read.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))]))
            .csv(files)
        )
        order = F.struct(F.lit(0).alias("block"), F.monotonically_increasing_id().alias("pos")).cast(ORDER_TYPE)
        frames.append(rows.select(
            *[named(i, name) for i, name in enumerate(names) if name and names.index(name) == i],
            F.col("_metadata.file_path").alias("__source_file"),
            order.alias("__row_order"),
        ))
    if not frames:
        return spark.createDataFrame([], "__source_file string, __row_order struct<block:bigint,pos:bigint>")
    return union_by_name(frames)


def read_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet files, aligning by column name; conflicting types become text."""
    def tagged(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.col("_metadata.file_path").alias("__source_file"),
            F.struct(F.lit(0).alias("block"), F.col("_metadata.row_index").alias("pos"))
            .cast(ORDER_TYPE)
            .alias("__row_order"),
        )

    try:
        return tagged(spark.read.option("mergeSchema", "true").parquet(*paths))
    except Exception as exc:  # schema conflict across files
        log.warning("Parquet schemas conflict (%s); reading per file and casting to text", exc)
    frames = [tagged(spark.read.parquet(p)) for p in paths]
    return union_by_name(frames)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` that first casts columns with conflicting types to string."""
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, set[str]] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {n for n, t in types.items() if len(t) > 1}
    out = None
    for df in frames:
        if conflicting:
            df = df.select(
                *[F.col(c).cast("string").alias(c) if c in conflicting else F.col(c) for c in df.columns]
            )
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def read_files(spark: SparkSession, location: str | list[str] | None, **csv_options) -> DataFrame | None:
    """Read every supported file under ``location`` into one frame, or None if there are none.

    Rows carry ``__source_file`` (the file's URI) and ``__row_order`` (position in the file).
    """
    if not location:
        return None
    groups = supported_paths(spark, location)
    frames = []
    if groups["csv"]:
        frames.append(read_csv_by_header(spark, groups["csv"], **csv_options))
    if groups["parquet"]:
        frames.append(read_parquet_files(spark, groups["parquet"]))
    if not frames:
        return None
    return union_by_name(frames)
