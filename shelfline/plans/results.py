"""What a job hands back, and how it reports on itself."""

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from shelfline import filesystem
from shelfline.operators.quality import table_row_counts

SUMMARY_FILE = "summary.json"

logger = logging.getLogger("shelfline")


class JobResult(NamedTuple):
    """A job's main table as it was stored, and the figures that it reports."""

    rows: DataFrame
    summary: Mapping[str, Any]


class ReconciliationError(RuntimeError):
    """Two row counts that must agree don't."""


def finish_job(rows: DataFrame, output: str | None, /, **summary: Any) -> JobResult:
    """Log a job's summary and, if the job has an output folder, store it there."""
    logger.info("finished: %s", summary)
    if output:
        filesystem.write_json(rows.sparkSession, f"{output}/{SUMMARY_FILE}", summary)
    return JobResult(rows, summary)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """The number of rows of each table, from a single action."""
    counts = dict(table_row_counts(tables).collect()) if tables else {}
    return {name: counts[name] for name in tables}


def reconcile_counts(**counts: int) -> None:
    """Fail unless all the counts are equal."""
    if len(set(counts.values())) > 1:
        raise ReconciliationError(f"row counts differ: {counts}")
