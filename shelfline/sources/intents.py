"""Write-ahead intent log for jobs that must overwrite a folder's tables in place.

A job logs its name before writing the first table and logs completion after the last. While an intent is pending, the
tables may be only partially updated, so reads are rejected.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfline import filesystem

_INTENT_LOG_DIR = "_intents"


@contextmanager
def changing(spark: SparkSession, folder: str, job: str) -> Iterator[None]:
    """Log an intent on entry and mark it complete on success. If the block raises, the intent stays pending."""
    _write_intent(spark, folder, job)
    yield
    _write_intent(spark, folder, None)


def get_unfinished_job(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the job with a pending intent on the folder, if any."""
    file_names = filesystem.list_names(spark, f"{folder}/{_INTENT_LOG_DIR}")
    return (
        filesystem.read_json(spark, f"{folder}/{_INTENT_LOG_DIR}/{file_names[-1]}")[
            "job"
        ]
        if file_names
        else None
    )


def require_no_unfinished_job(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if an unfinished job may have left the folder's tables inconsistent."""
    if job := get_unfinished_job(spark, folder):
        raise ValueError(
            f"{job} has not finished changing {folder}; if it was stopped, run it again"
        )


def _write_intent(spark: SparkSession, folder: str, job: str | None) -> None:
    log_dir = f"{folder}/{_INTENT_LOG_DIR}"
    filesystem.write_json_atomic(
        spark,
        log_dir,
        f"{len(filesystem.list_names(spark, log_dir)) + 1:010d}.json",
        {"job": job},
    )
