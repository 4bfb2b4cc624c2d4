"""Persist the items a job skipped, such as rejected batches and failed listings, with no limit on their number."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starload.scratch import get_scratch_dir

FINDINGS_DIR_KEY = "spark.starload.findings.dir"


@dataclass(frozen=True)
class Findings:
    """The number of findings and the Parquet directory that contains them."""

    count: int = 0
    path: str | None = None


def write_findings(df: DataFrame, label: str) -> Findings:
    """Write ``df`` to a new directory under ``spark.starload.findings.dir``, defaulting to the scratch directory."""
    spark = df.sparkSession
    observation = Observation()
    base_dir = spark.conf.get(FINDINGS_DIR_KEY, None) or get_scratch_dir(spark)
    path = f"{base_dir}/{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return Findings(observation.get["rows"], path)
