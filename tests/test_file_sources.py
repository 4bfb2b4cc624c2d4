"""Tests for sales CSV ingestion and JSON staging. The malformed lines are synthetic."""

import gzip
import json
import logging
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from starload.schemas import SALE_FIELDS
from starload.sources.sales_csv import NULL_MARKERS, read_sales_files, scan_sales
from starload.sources.sales_exports import read_sales_exports
from starload.sources.staging import read_staged_records, stage_records
from starload.sources.text_files import read_lines
from tests.support.results import collect_single_row, collect_tuples, values
from tests.support.rows import make_df, sales_file
from tests.support.sessions import configured

HEADER = ",".join(SALE_FIELDS)


def cells(line):
    return [row[1:] for row in collect_tuples(scan_sales(sales_file(line)))]


class TestSplitting:
    def test_preserves_raw_field_values(self):
        assert cells("007, a ,B,é,1.0,-, ") == [
            ("007", " a ", "B", "é", "1.0", "-", " ")
        ]

    def test_parses_quoted_commas_and_escaped_quotes(self):
        assert cells('"1","a,b","say ""hi""","""",x,",",y') == [
            ("1", "a,b", 'say "hi"', '"', "x", ",", "y")
        ]

    def test_pads_short_lines_with_nulls(self):
        assert cells('1,"b"') == [("1", "b", None, None, None, None, None)]

    def test_parses_quoted_and_unquoted_null_markers(self):
        lines = [
            f"1,{field}" for marker in NULL_MARKERS for field in (marker, f'"{marker}"')
        ]
        parsed_df = scan_sales(sales_file(*lines, "1,na", "1, NA"))
        assert values(parsed_df, "date_vente") == [None] * len(lines) + [" NA", "na"]

    def test_long_fields_are_not_truncated(self):
        assert cells('1,"' + 'a""' * 50_000 + '"')[0][1] == 'a"' * 50_000

    def test_line_counts_include_malformed_lines_and_exclude_headers_and_empty_lines(
        self, caplog
    ):
        malformed = [
            "1,2,3,4,5,9,99,site",
            "1,2,3,4,5,6,7,",
            '1,"open',
            '1,a"b',
            '1,"a"b',
            '1, "a"',
        ]
        with caplog.at_level(logging.INFO, "starload"):
            parsed_df = scan_sales(sales_file(HEADER, "1", "", HEADER, "1", *malformed))
        assert values(parsed_df, "ligne_id") == [2, 5]
        assert "8 lines read, 6 malformed" in caplog.text


class TestReadingFiles:
    def test_preserves_line_order_across_splits_and_files(self, spark, tmp_path):
        lines = [f"{number},{'x' * (number % 17)}" for number in range(1, 1_201)]
        (tmp_path / "b 2.csv").write_bytes("\r\n".join(lines[100:1_100]).encode())
        (tmp_path / "c.csv.gz").write_bytes(
            gzip.compress("\n".join(lines[1_100:]).encode())
        )
        (tmp_path / "a.csv").write_text("\n".join(lines[:100]) + "\n")
        with configured(
            {
                "spark.sql.files.maxPartitionBytes": "2000",
                "spark.sql.files.openCostInBytes": "0",
            }
        ):
            lines_df = read_lines(spark, str(tmp_path)).drop("file_path")
            assert collect_tuples(lines_df) == list(enumerate(lines, start=1))
        assert collect_tuples(lines_df) == list(
            enumerate(lines, start=1)
        ), "the numbers must outlast a change of splits"

    def test_detects_header_after_byte_order_mark(self, spark, tmp_path):
        (tmp_path / "sales.csv").write_text(
            f"{HEADER}\n5,2026-03-01\n", encoding="utf-8-sig"
        )
        assert values(
            scan_sales(read_sales_files(spark, str(tmp_path / "sales.csv"))), "vente_id"
        ) == ["5"]

    def test_header_defines_column_order_and_extra_columns_are_ignored(
        self, spark, tmp_path
    ):
        (tmp_path / "a.csv").write_text(
            f"texte,{','.join(reversed(SALE_FIELDS))}\nnote,7,6,5,4,3,2,1\n"
        )
        assert collect_tuples(scan_sales(read_sales_files(spark, str(tmp_path)))) == [
            (2, *"1234567")
        ]

        (tmp_path / "b.csv").write_text(HEADER)
        with pytest.raises(ValueError, match="different headers"):
            read_sales_files(spark, str(tmp_path))

    @pytest.mark.parametrize(
        ("header", "fields"),
        [
            ("client_id,produit_id", {"produit_id": "b", "client_id": "a"}),
            ('"canal","vente_id"', {"vente_id": "b", "canal": "a"}),
            ("client_id,Canal", {"client_id": "a"}),
            ("customer,channel", {}),
        ],
        ids=["partial", "quoted", "misspelt", "foreign"],
    )
    def test_maps_columns_by_exact_name_and_skips_header_rows(
        self, spark, tmp_path, header, fields
    ):
        (tmp_path / "sales.csv").write_text(f"\n{header}\na,b\n{header}\n")
        assert collect_single_row(
            scan_sales(read_sales_files(spark, str(tmp_path)))
        ) == {"ligne_id": 3, **fields}

    def test_headerless_file_uses_header_from_other_files(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("canal,vente_id\n")
        (tmp_path / "b.csv").write_text("canal partenaire,5\n")
        assert collect_tuples(scan_sales(read_sales_files(spark, str(tmp_path)))) == [
            (2, "5", "canal partenaire")
        ]

    def test_exports_support_per_file_headers_and_multiline_fields(
        self, spark, tmp_path
    ):
        (tmp_path / "a.csv").write_text(
            'note,"canal",vente_id\n"one,\ntwo"," say ""hi""\nnow",1\n'
        )
        (tmp_path / "b.csv").write_text(f'{HEADER}\n2,,,,,,"NA"\n')
        records_df, files_df = read_sales_exports(
            spark, {datetime(2026, 3, 2): str(tmp_path)}
        )
        sorted_rows = collect_tuples(records_df, "ligne_id", "vente_id", "canal")
        assert [row[1:] for row in sorted_rows] == [
            ("1", ' say "hi"\nnow'),
            ("2", None),
        ]
        assert values(files_df, "absent_columns") == [[], list(SALE_FIELDS[1:-1])]


class TestStaging:
    def test_round_trip_preserves_schema_and_values(self, spark, tmp_path):
        texts = [None, "", " 01000 ", 'a "b"\\\r\n c', "é", "\x00🛒"]
        rows = [
            (2**63 - 1, Decimal("0.10"), datetime(2026, 3, 29, 2, 30, 0, 1), text)
            for text in texts
        ]
        source_df = make_df(
            "id bigint, price decimal(10,2), moment timestamp_ntz, text string", rows
        )
        stage_records(source_df, str(tmp_path))
        staged_df = read_staged_records(spark, str(tmp_path))
        assert (staged_df.dtypes, collect_tuples(staged_df)) == (
            source_df.dtypes,
            collect_tuples(source_df),
        )

    def test_rerun_overwrites_records_and_json_includes_null_fields(
        self, spark, tmp_path
    ):
        for key in (1, 2):
            stage_records(
                make_df("id bigint, note string", [(key, None)]), str(tmp_path)
            )
        (file_uri,) = read_staged_records(spark, str(tmp_path)).inputFiles()
        assert json.loads(Path(urlsplit(file_uri).path).read_text()) == {
            "id": 2,
            "note": None,
        }
        assert values(
            spark.read.json(str(tmp_path), recursiveFileLookup=True), "id"
        ) == [2]

    def test_failed_write_preserves_existing_records(self, spark, tmp_path):
        stage_records(spark.range(2), str(tmp_path / "out"))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            stage_records(
                spark.range(4).selectExpr("1 DIV (id - 3) AS id"), str(tmp_path / "out")
            )
        assert values(spark.read.json(str(tmp_path / "out")), "id") == [0, 1]

    def test_does_not_overwrite_directory_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").touch()
        with pytest.raises(FileExistsError):
            stage_records(spark.range(2), str(tmp_path))

    def test_reading_before_staging_fails(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_staged_records(spark, str(tmp_path))


def test_reads_export_columns_after_many_unnamed_columns(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(f"vente_id{',' * 70}canal\n1\n2{',' * 70}web\n")
    (tmp_path / "narrow.csv").write_text("canal,vente_id\nshop,3\n")
    records_df, files_df = read_sales_exports(
        spark, {datetime(2026, 3, 2): str(tmp_path)}
    )
    assert collect_tuples(records_df, "vente_id", "canal") == [
        ("1", None),
        ("2", "web"),
        ("3", "shop"),
    ]
    assert files_df.filter("array_contains(absent_columns, 'canal')").isEmpty()
