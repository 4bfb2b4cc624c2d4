"""Tests for commits, constraints and loads. Behavior common to all targets is tested on Parquet and a SQL database."""

from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, curdate

from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starload.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    Iteration,
    materialize,
    scope,
    get_scratch_dir,
    staged,
)
from starload.warehouse.compaction import compact_table
from starload.warehouse.folder import ConcurrentWriteError, VersionedFolder
from starload.warehouse.limits import validate_batches
from starload.warehouse.loading import load_batch, load_batches
from starload.warehouse.members import add_missing_members
from starload.warehouse.spec import AUDIT_COLUMNS
from starload.warehouse.table import ParquetTable
from tests.support.crashes import crash_at_commit
from tests.support.results import collect_findings, collect_tuples, values
from tests.support.rows import (
    STORED_AT,
    make_df,
    nightly_delivery_time,
    table,
    write_table,
)


def customers(*overrides):
    return table("dim_clients", *overrides).drop(*AUDIT_COLUMNS)


class TestLimits:
    def test_column_limits_are_inclusive(self):
        at_limit = (
            2**31 - 1,
            Decimal("-99999999.99"),
            Decimal("9999999999.99"),
            "🛒" * 50,
        )
        over_limit = (
            2**31,
            Decimal("-100000000.00"),
            Decimal("10000000000.00"),
            "x" * 50 + " ",
        )
        schema = "vente_id long, quantite long, prix_unitaire decimal(38,2), montant_total decimal(38,2), canal string"
        df = FACT_SALES.complete(
            make_df(schema, [(1, *at_limit), (2, *over_limit)]).withColumn(
                "date_vente", curdate()
            )
        )
        validation_results = validate_batches(
            df.withColumn("batch", col("vente_id")), FACT_SALES, "batch"
        )
        violation_counts = collect_tuples(
            validation_results,
            "refused",
            "quantite",
            "prix_unitaire",
            "montant_total",
            "canal",
            "client_id",
        )
        assert violation_counts == [(False, 0, 0, 0, 0, 0), (True, 1, 1, 1, 1, 0)]

    def test_report_lists_all_rejected_batches_without_truncation(
        self, spark, tmp_path
    ):
        input_rows = [
            (batch, 2 * batch + n, None if batch % 2 and n else "A")
            for batch in range(600)
            for n in range(2)
        ]
        target = ParquetTable(spark, str(tmp_path), DIM_CUSTOMERS)
        report = load_batches(
            target,
            make_df("batch int, client_id bigint, nom string", input_rows),
            "batch",
            nightly_delivery_time(1),
        )
        assert values(target.read(), "client_id") == [
            key for batch, key, _ in input_rows if batch % 2 == 0
        ]
        assert (report.refused_batches, report.rows_loaded) == (300, 600)
        assert collect_findings(report.refusals, "batch", "rows_checked", "nom") == [
            (batch, 2, 1) for batch in range(1, 600, 2)
        ]

    def test_missing_columns_get_default_values(self, spark, tmp_path):
        target = ParquetTable(spark, str(tmp_path), DIM_PRODUCTS)
        load_batch(
            target,
            make_df("produit_id int, nom string", [(1, "A")]),
            nightly_delivery_time(1),
        )
        assert collect_tuples(
            target.read(), "categorie", "quantite_total_stock", "valeur_stock"
        ) == [(None, 0, 0)]


class TestParquetTable:
    @pytest.fixture
    def target(self, spark, tmp_path):
        seed_path = tmp_path / "old tablé 100%"
        for part in range(3):
            write_table(
                seed_path / f"{part}.parquet",
                "dim_clients",
                [{"client_id": part * 2 + n} for n in range(2)],
            )
        customer_table = ParquetTable(
            spark,
            str(tmp_path / "a b" / "clients"),
            DIM_CUSTOMERS,
            starting_from=str(seed_path),
        )
        customer_table.create()
        return customer_table

    def test_upsert_keeps_existing_files_and_reads_return_latest_row_per_key(
        self, target
    ):
        files_before = set(target.read().inputFiles())
        load_batch(target, customers({"client_id": 8}), nightly_delivery_time(1))
        load_batch(
            target,
            customers({"client_id": 3}, {"client_id": 8}, {"client_id": 9}),
            nightly_delivery_time(2),
        )
        load_batch(target, customers({"client_id": 3}), nightly_delivery_time(3))
        assert files_before < set(target.read().inputFiles())
        assert values(target.read(), "client_id") == [0, 1, 2, 3, 4, 5, 8, 9]
        matched = target.matching(
            customers({"client_id": 3}, {"client_id": 7}, {"client_id": 8})
        )
        assert collect_tuples(matched, "client_id", *AUDIT_COLUMNS) == [
            (3, STORED_AT, nightly_delivery_time(3)),
            (8, nightly_delivery_time(1), nightly_delivery_time(2)),
        ]

    def test_compaction_preserves_rows_and_metadata_and_deletes_only_current_run_files(
        self, spark, target, tmp_path
    ):
        load_batch(
            target,
            customers({"client_id": 3}),
            nightly_delivery_time(1),
            marks={"run": "first"},
        )
        reopened = ParquetTable(spark, target.folder.path, DIM_CUSTOMERS)
        load_batch(
            reopened,
            customers({"client_id": 3}, {"client_id": 9}),
            nightly_delivery_time(2),
        )
        rows_before, (_, previous_run_path, _) = (
            collect_tuples(reopened.read()),
            reopened.folder.current().paths,
        )
        with crash_at_commit("clients"):
            compact_table(reopened)
        assert collect_tuples(reopened.read()) == rows_before

        compact_table(reopened)
        assert (collect_tuples(reopened.folder.read()), reopened.marks()) == (
            rows_before,
            {"run": "first"},
        )
        assert reopened.folder.unused_folders() == [previous_run_path]
        assert len(list((tmp_path / "old tablé 100%").iterdir())) == 3
        load_batch(reopened, customers({"client_id": 9}), nightly_delivery_time(3))
        assert collect_tuples(
            reopened.read().filter("client_id = 9"), *AUDIT_COLUMNS
        ) == [(nightly_delivery_time(2), nightly_delivery_time(3))]

    def test_loads_and_compaction_preserve_rows_with_null_or_duplicate_keys_or_null_load_time(
        self, spark, tmp_path
    ):
        existing_rows = [
            (1, STORED_AT),
            (2, None),
            (3, STORED_AT),
            (3, None),
            (None, STORED_AT),
            (None, STORED_AT),
        ]
        target = ParquetTable(spark, str(tmp_path), DIM_CUSTOMERS)
        target.folder.replace(
            table(
                "dim_clients",
                *(
                    {"client_id": key, "date_chargement": loaded_at}
                    for key, loaded_at in existing_rows
                ),
            )
        )
        load_batch(target, customers({}), nightly_delivery_time(1))
        for delivery_number in (2, 3, 4):
            load_batch(
                target,
                customers({}, {}, {}, {}),
                nightly_delivery_time(delivery_number),
            )
        first_loads = [
            (1, STORED_AT),
            (2, nightly_delivery_time(2)),
            (3, STORED_AT),
            (3, nightly_delivery_time(2)),
            (4, nightly_delivery_time(2)),
        ]
        expected = Counter(
            [(None, STORED_AT, STORED_AT)] * 2
            + [(*first_load, nightly_delivery_time(4)) for first_load in first_loads]
        )
        assert (
            Counter(collect_tuples(target.read(), "client_id", *AUDIT_COLUMNS))
            == expected
        )
        compact_table(target)
        assert (
            Counter(collect_tuples(target.folder.read(), "client_id", *AUDIT_COLUMNS))
            == expected
        )

    def test_crash_before_commit_leaves_table_unchanged(self, target):
        rows_before = collect_tuples(target.read())
        with crash_at_commit("clients"):
            load_batch(target, customers({"nom": "changed"}), nightly_delivery_time(1))
        assert collect_tuples(target.read()) == rows_before
        assert len(target.folder.unused_folders()) == 1

    def test_reader_snapshot_is_isolated_from_later_load(self, target):
        snapshot = target.read()
        load_batch(target, customers({}), nightly_delivery_time(1))
        assert set(values(snapshot, "date_modification")) == {STORED_AT}

    def test_add_missing_members_is_idempotent_and_preserves_existing_members(
        self, target
    ):
        sales = table(
            "fact_ventes", *({"client_id": key} for key in (1, 40, 40, -1, None))
        )
        dimension = add_missing_members(target, sales, nightly_delivery_time(1))
        added_members = collect_tuples(
            dimension.filter("origin != 'stored'"),
            "client_id",
            "nom",
            "origin",
            "date_chargement",
        )
        assert added_members == [
            (-1, "inconnu", "unknown", nightly_delivery_time(1)),
            (40, "inconnu", "inferred", nightly_delivery_time(1)),
        ]
        assert (
            values(
                add_missing_members(target, sales, nightly_delivery_time(2)), "origin"
            )
            == ["stored"] * 8
        )
        assert collect_tuples(target.read()) == collect_tuples(dimension.drop("origin"))


class TestFolders:
    def test_failed_write_leaves_data_unchanged(self, spark, tmp_path):
        folder = VersionedFolder(spark, str(tmp_path))
        folder.replace(spark.range(2))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            folder.replace(spark.range(4).selectExpr("1 DIV (id - 3) AS id"))
        assert values(folder.read(), "id") == [0, 1]

    def test_append_adds_rows_and_merges_commit_metadata(self, spark, tmp_path):
        folder = VersionedFolder(spark, str(tmp_path))
        folder.append(spark.range(1), {"a": "1", "b": "1"})
        folder.append(spark.range(2), {"b": "2"})
        assert (values(folder.read(), "id"), folder.marks()) == (
            [0, 0, 1],
            {"a": "1", "b": "2"},
        )

    def test_commit_from_stale_version_raises_concurrent_write_error(
        self, spark, tmp_path
    ):
        folder = VersionedFolder(spark, str(tmp_path))
        base_version = folder.current()
        folder.replace(spark.range(1))
        with pytest.raises(ConcurrentWriteError):
            folder.publish(base_version, "id bigint", [])
        assert folder.read().count() == 1

    def test_staged_data_uses_checkpoint_dir_and_is_deleted_on_exit(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        paths_before = set(checkpoint_dir.iterdir())
        with pytest.raises(KeyError), staged(spark.range(3)) as df:
            assert all(get_scratch_dir(spark) in path for path in df.inputFiles())
            raise KeyError("stop")
        assert set(checkpoint_dir.iterdir()) == paths_before

    def test_iteration_keeps_only_latest_checkpoint_and_scope_cleans_up_on_exit(
        self, spark
    ):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        paths_before = set(checkpoint_dir.iterdir())
        with scope():
            iteration, df = Iteration(), materialize(spark.range(1))
            for _ in range(3):
                df = iteration.advance(df.selectExpr("id + 1 AS id"))
            assert (
                values(df, "id"),
                len(set(checkpoint_dir.iterdir()) - paths_before),
            ) == ([3], 2)
        assert set(checkpoint_dir.iterdir()) == paths_before

    def test_scratch_dir_requires_checkpoint_dir_on_cluster(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_dir(cluster_session)

    def test_scratch_dir_falls_back_to_warehouse_dir_in_local_mode(self, monkeypatch):
        monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR, raising=False)
        spark_context = SimpleNamespace(
            master="local[2]", getCheckpointDir=lambda: None
        )
        local_session = SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "file:/home/tables"},
            sparkContext=spark_context,
        )
        assert get_scratch_dir(local_session) == "file:/home/tables/scratch"
