"""Read and write JSON reports, one file per run."""

import json
import logging
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from tradegrain.errors import InputError
from tradegrain.sources import files

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, reports_dir: str, name: str, source: str, **sections: Any
) -> str:
    """Write a report to `<reports_dir>/<name>/<UTC time>.json` and return its path. Earlier reports are kept."""
    now = datetime.now(UTC)
    path = f"{reports_dir}/{name}/{now:%Y%m%dT%H%M%S.%fZ}.json"
    report = {"generated_at": now.isoformat(), "source": source, **sections}
    files.create_text_atomically(spark, path, json.dumps(report, indent=2) + "\n")
    log.info("wrote %s", path)
    return path


def read_latest_report(
    spark: SparkSession, reports_dir: str, name: str
) -> dict[str, Any]:
    """Read the latest report with the given name."""
    path = max(
        files.glob_paths(spark, f"{reports_dir}/{name}/*.json", last=1), default=None
    )
    if path is None:
        raise InputError(f"no {name} in {reports_dir}")
    return json.loads(files.read_text(spark, path))
