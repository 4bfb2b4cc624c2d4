"""Read text files as numbered lines, for feeds whose deduplication depends on line order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from starload.operators.joins import broadcast_if_small
from starload.schemas import LINE_ID
from starload.scratch import materialize

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return each line's ``ligne_id`` (1-based, across all files in name order), ``texte`` and ``file_path``."""
    return add_line_numbers(
        with_file_split(
            spark.read.text([paths] if isinstance(paths, str) else list(paths))
        )
    )


def with_file_split(text_files: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan as ``texte``, along with the file split it was read from."""
    return text_files.select(
        *(col(f"_metadata.{name}") for name in _FILE_SPLIT_COLUMNS),
        col("value").alias("texte"),
    )


def add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Number the lines of :func:`with_file_split` within each split, offset by the line count of preceding splits."""
    # File splits depend on the executors available at the time, so materialize the scan instead of recomputing it.
    lines = materialize(raw_lines.withColumn("counter", monotonically_increasing_id()))
    first_line_id = (
        F.sum("lines").over(Window.orderBy(*_FILE_SPLIT_COLUMNS)) - col("lines") + 1
    )
    offsets = (
        lines.groupBy(*_FILE_SPLIT_COLUMNS)
        .agg(count("*").alias("lines"), F.min("counter").alias("first_counter"))
        .select(
            *_FILE_SPLIT_COLUMNS, (first_line_id - col("first_counter")).alias("shift")
        )
    )
    with_offsets = lines.join(
        broadcast_if_small(offsets, row_limit=1_000_000), _FILE_SPLIT_COLUMNS
    )
    return with_offsets.select(
        (col("counter") + col("shift")).alias(LINE_ID), "texte", "file_path"
    )
