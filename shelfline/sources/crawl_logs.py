"""Append-only crawl logs: full records in arrival order, stored as a table and exported as JSON Lines for other tools."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from shelfline import filesystem, schemas
from shelfline.operators.records import flag_availability
from shelfline.operators.responses import CRAWL_ORDER
from shelfline.sources.inputs import load_log
from shelfline.sources.json_files import write_json_lines
from shelfline.sources.versions import VersionedTables

_ENTRY = schemas.struct(**schemas.get_field_types(schemas.SIGHTING), run=schemas.INT)


class CrawlLog:
    """A crawl log that jobs read from `<folder>/<name>.records`. Each run is exported as JSON Lines to `<folder>/<name>`.

    Any JSON Lines data that exists before the first run is imported into the table.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._spark = spark
        self._name = name
        self._lines = f"{folder}/{name}"
        self._tables = VersionedTables(
            spark, f"{self._lines}.records", {"records": _ENTRY}
        )
        if not self._tables.version and filesystem.exists(spark, self._lines):
            self._tables.commit(append={"records": load_log(spark, self._lines)})
        elif self._tables.version and not filesystem.exists(
            spark, f"{self._lines_of_last_run()}/_SUCCESS"
        ):
            self._write_lines(
                self._tables.read()["records"].filter(
                    col("run") == self._tables.version
                )
            )

    def read(self) -> DataFrame:
        """Return all logged records with the `SIGHTING` schema."""
        return self._tables.read()["records"].drop("run")

    def logged_so_far(self) -> DataFrame | None:
        """Return all logged records, or None for a new log so that callers can skip checking against it."""
        return self.read() if self._tables.version else None

    def append(self, records: DataFrame) -> int:
        """Append records in crawl order, with `seq` values above all existing ones. Return the number appended."""
        first_seq = (
            self.read().agg(zeroifnull(F.max("seq")) + 1).first()[0]
            if self._tables.version
            else 0
        )
        metadata_cols = {
            "seq": monotonically_increasing_id() + first_seq,
            "dataset": lit(self._name),
            "run": lit(self._tables.version + 1),
        }
        entries = (
            records.orderBy(*CRAWL_ORDER)
            .withColumns(metadata_cols)
            .select(*_ENTRY.names)
        )
        appended_df = self._tables.commit(append={"records": entries})["records"]
        observation = Observation()
        self._write_lines(appended_df.observe(observation, count("*").alias("records")))
        return observation.get["records"]

    def _lines_of_last_run(self) -> str:
        return f"{self._lines}/run-{self._tables.version:06d}"

    def _write_lines(self, entries: DataFrame) -> None:
        write_json_lines(
            flag_availability(entries.drop("run")), self._lines_of_last_run()
        )
