"""Fault injection helpers that simulate a job crash at a chosen Parquet write."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """Raised to simulate a job crash in a test."""


@contextmanager
def _inject_write_failure(folder_name, finish_write):
    original_write = DataFrameWriter.parquet

    def write_with_failure(writer, path, **options):
        is_target = f"/{folder_name}/" in path
        if finish_write or not is_target:
            original_write(writer, path, **options)
        if is_target:
            raise Stopped(path)

    with patch.object(DataFrameWriter, "parquet", write_with_failure):
        yield


def stop_before_writing(folder_name):
    return _inject_write_failure(folder_name, finish_write=False)


def stop_after_writing(folder_name):
    return _inject_write_failure(folder_name, finish_write=True)
