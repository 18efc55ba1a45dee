"""Discover quiz workbooks in a drop folder.

A file table has the columns ``source_file`` (a relative path), ``modified_at`` and ``size_bytes``. It also has
``file_bytes`` when the files are stored in Parquet, or ``drop_folder`` when it is built from a directory listing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from learngain.distributed import filesystem
from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import spread_out
from learngain.functions.file_names import (
    extract_base_name,
    is_export,
    extract_workbook_extension,
)
from learngain.settings import DEFAULTS, Settings
from learngain.sources import folder_tasks

# Pickle the task module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(folder_tasks)


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder as a file table, including empty and hidden files. No file is opened.

    Executors list the tree one level at a time, so the full listing is never collected on a single node.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"The folder {folder} does not exist.")
    root_uri = filesystem.to_pyarrow_uri(spark, folder)
    list_level = partial(folder_tasks.list_folders, root_uri=root_uri)
    entries_schema = from_arrow_schema(
        folder_tasks.ENTRIES_SCHEMA, prefer_timestamp_ntz=True
    )
    levels = []
    folders = spark.sql("SELECT '' AS source_file")
    while not folders.isEmpty():
        levels.append(materialise(folders.mapInArrow(list_level, entries_schema)))
        folders = spread_out(levels[-1].where("is_folder").select("source_file"))
    files = reduce(DataFrame.union, levels).where("NOT is_folder")
    return files.drop("is_folder").withColumn("drop_folder", F.lit(root_uri))


def discover_exports(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to quiz workbooks by file name and add their ``extension``. File contents are not read."""
    name = extract_base_name("source_file")
    return files.where(is_export(name, settings.file_token)).withColumn(
        "extension", extract_workbook_extension(name)
    )


def require_exports(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the result of :func:`discover_exports`, or raise ``FileNotFoundError`` if it is empty."""
    exports = discover_exports(files, settings)
    if exports.isEmpty():
        raise FileNotFoundError(
            f"Found no .xlsx or .xls file with '{settings.file_token}' in its name."
        )
    return exports
