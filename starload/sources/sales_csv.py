"""Parse the sales CSV file, which has one sale per line.

Lines are split with regular expressions because Spark's CSV parser silently accepts stray quotes and extra
fields. A line such as ``...,9,99,site`` must be rejected, not loaded with a price of 9.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    substr,
    when,
)

from starload.functions.text import null_if_in
from starload.schemas import LINE_ID, SALE_FIELDS
from starload.scratch import materialize, staged
from starload.sources.text_files import read_lines

logger = logging.getLogger(__name__)

# Strings that spreadsheets and data tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_HEADER_CELL_PATTERN = rf'(?i)(^|,)["\s]*({"|".join(SALE_FIELDS)})["\s]*(,|$)'


@dataclass(frozen=True)
class SalesFile:
    """Numbered ``lines`` and their declared schema: string ``columns`` in file order, and extra ``date_formats``."""

    lines: DataFrame
    columns: Sequence[str] = SALE_FIELDS
    date_formats: Sequence[str] = ()
    header_may_be_quoted: bool = False

    @classmethod
    def by_header(cls, lines: DataFrame, date_formats: Sequence[str] = ()) -> SalesFile:
        """Infer the columns, by exact name, from the header of numbered lines that have a ``file_path`` column.

        A file's first line is a header if any cell names a sale field (case-insensitive). The first line overall also
        counts if it has no digits. Headers must match. Headerless files use the others' header, or the standard order.
        """
        text = col("texte")
        first_lines = (
            lines.filter(text != "")
            .groupBy("file_path")
            .agg(min_by(text, LINE_ID).alias("texte"))
        )
        with staged(first_lines) as first_lines:
            with_field_names = first_lines.filter(text.rlike(_HEADER_CELL_PATTERN))
            without_digits = (
                first_lines.orderBy("file_path").limit(1).filter(~text.rlike("[0-9]"))
            )
            header_rows = (
                with_field_names.union(without_digits)
                .groupBy(_remove_quotes(text))
                .agg(F.min(text))
                .take(2)
            )
        headers = list(csv.reader(header_line for _, header_line in header_rows))
        if len(headers) > 1:
            raise ValueError(
                f"Files with different headers must be loaded apart: {headers}"
            )
        return cls(
            lines.drop("file_path"),
            headers[0] if headers else SALE_FIELDS,
            date_formats,
            True,
        )

    @property
    def absent_fields(self) -> list[str]:
        return [name for name in SALE_FIELDS if name not in self.columns]

    def split(self) -> DataFrame:
        """Split each line into string sale fields and a ``malformed`` flag. All fields of a malformed line are null.

        Empty lines and repeated headers are skipped. Null markers and fields missing from a short line
        become null. Columns that are not sale fields are ignored.
        """
        text = col("texte")
        well_formed = text.rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(self.columns) - 1}}}\z"
        )
        quoted_cells = regexp_extract_all(
            concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")
        )
        cells = (
            when(col("malformed"), None)
            .when(text.contains('"'), quoted_cells)
            .otherwise(F.split(text, ","))
        )
        positions = {
            name: self.columns.index(name)
            for name in SALE_FIELDS
            if name in self.columns
        }
        null_markers = [lit(marker) for marker in NULL_MARKERS]
        is_header = (
            _remove_quotes(text) if self.header_may_be_quoted else text
        ) == ",".join(self.columns)
        return (
            self.lines.filter((text != "") & ~is_header)
            .withColumn("malformed", ~well_formed)
            .withColumn("cells", cells)
            .withColumns(
                {
                    name: _unquote(get("cells", index))
                    for name, index in positions.items()
                }
            )
            .withColumns(
                {name: null_if_in(col(name), null_markers) for name in positions}
            )
            .drop("cells")
        )


def read_sales_files(
    spark: SparkSession, paths: str | Sequence[str], date_formats: Sequence[str] = ()
) -> SalesFile:
    """Read CSV files, or folders of them, as a single file concatenated in file name order."""
    return SalesFile.by_header(read_lines(spark, paths), date_formats)


def scan_sales(sales_file: SalesFile) -> DataFrame:
    """Return the well-formed lines as ``ligne_id`` and string fields, and log the total and malformed line counts."""
    metrics = Observation()
    present_fields = [name for name in SALE_FIELDS if name in sales_file.columns]
    parsed = sales_file.split().observe(
        metrics, count("*").alias("read"), count_if("malformed").alias("malformed")
    )
    well_formed = materialize(
        parsed.filter(~col("malformed")).select(LINE_ID, *present_fields)
    )
    level = logging.WARNING if metrics.get["malformed"] else logging.INFO
    logger.log(
        level, "sales file: %(read)d lines read, %(malformed)d malformed", metrics.get
    )
    return well_formed


def _remove_quotes(text: Column) -> Column:
    return replace(text, lit('"'))


def _unquote(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
