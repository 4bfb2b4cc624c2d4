"""The Spark session and SQL database used by the tests. Neither exposes an external port."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from pyspark.sql import SparkSession

from starload.session import session_builder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_local_session(scratch_dir: Path) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    spark = (
        session_builder("starload tests")
        .master("local[*,2]")
        .config(map=options)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config within a ``with`` block."""
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)
