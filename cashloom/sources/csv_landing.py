"""Reading a landing folder of CSV exports into the landed-table layout.

``read_landing(spark, root)`` reads every file under ``root`` (one folder per household, named by its
id) and returns two DataFrames shaped like the ``export_files`` and ``export_lines`` tables, so the
whole library runs on real exports.  Each file is read once: its records are written under the
checkpoint folder, and both tables come from there.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.session import new_work_dir
from cashloom.sources.csv_text import landed_csv
from cashloom.sources.tables import SCHEMAS


def _relative(path: Column, root_path: str) -> Column:
    """The part of a listed file URI below the root folder, URL-decoded."""
    start = F.instr(path, root_path) + F.lit(len(root_path))
    return _decode(F.substr(path, start))


def _decode(uri: Column) -> Column:
    """Percent-decoding that keeps a literal plus sign."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _root_path(root: str) -> str:
    """The path part of the root folder (no scheme or host), ending in a slash."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/") + "/"


def export_id(path: Column, modified: Column) -> Column:
    """A stable file key from path and modification time."""
    return F.xxhash64(path, modified)


def csv_files(files: DataFrame, root: str, landing_root: str = "/landing") -> DataFrame:
    """Rows of the ``binaryFile`` source below ``root`` as files with their text in ``content``.

    The first folder below ``root`` is the household.  Bytes that are not UTF-8 become replacement marks.
    """
    rel = _relative(F.col("path"), _root_path(root))
    modified = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        export_id(F.col("path"), modified).alias("export_id"),
        F.split(rel, "/").getItem(0).try_cast("bigint").alias("household_id"),
        F.concat(F.lit(landing_root.rstrip("/") + "/"), rel).alias("file_path"),
        F.element_at(F.split(rel, "/"), -1).alias("file_name"),
        modified.alias("modified_ts"),
        modified.alias("landed_ts"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("origin"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def read_landing(spark: SparkSession, root: str, landing_root: str = "/landing") -> tuple[DataFrame, DataFrame]:
    """(export_files, export_lines) for every file under ``root``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rows = landed_csv(csv_files(files, root, landing_root))
    path = new_work_dir(spark, "csv-landing")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    columns = {name: [c.split(" ")[0] for c in SCHEMAS[name].split(", ")] for name in ("export_files", "export_lines")}
    return (
        rows.where(F.col("line_no").isNull()).select(*columns["export_files"]),
        rows.where(F.col("line_no").isNotNull()).select(*columns["export_lines"]),
    )
