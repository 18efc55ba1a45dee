"""Writers for outputs that are fully overwritten on each run.

Every output is a folder of part files, written in parallel. Each writer returns a lazy DataFrame that reads the
output back, so downstream steps and control totals see the same data as a consumer.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.schemas import CSV_DIALECT


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back."""
    table.write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(
    table: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Write RFC 4180 CSV with a header row. ``headers`` optionally maps column names to header names.

    Nulls are written as empty fields and empty strings as a pair of quotes. Whitespace is preserved.
    """
    dialect = {**CSV_DIALECT, "header": True, "lineSep": "\n"}
    renamed = table.withColumnsRenamed(dict(headers or {}))
    renamed.write.options(**dialect).csv(path, mode="overwrite")
    # Empty fields are read as null regardless of nullValue; with its default, quoted empty strings would be too.
    null_sentinel = uuid.uuid4().hex
    reader = table.sparkSession.read.schema(renamed.schema).options(**dialect)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel).toDF(
        *table.columns
    )


def write_question_list(catalog: DataFrame, path: str) -> DataFrame:
    """Write a materialised catalog's entries in order as UTF-8 text, each followed by a blank line.

    Questions may contain blank lines, so the text cannot be parsed back. Instead, a checksum of the written lines is
    compared with the catalog's. Evaluating the result fails if any line is missing, truncated or duplicated.
    """
    entry = F.concat("entry", F.lit("\n"))
    catalog.orderBy("ordinal").select(entry).write.mode("overwrite").text(
        path, lineSep="\n"
    )
    checksum = F.sum(F.xxhash64("value").cast("decimal(38,0)"))
    actual = catalog.sparkSession.read.text(path, lineSep="\n").select(checksum)
    expected = catalog.select(F.explode(F.split(entry, "\n")).alias("value")).select(
        checksum
    )
    check = F.assert_true(
        actual.scalar().eqNullSafe(expected.scalar()),
        f"The list in {path} was not stored whole.",
    )
    return catalog.filter(check.isNull())
