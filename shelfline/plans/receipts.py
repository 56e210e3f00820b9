"""Checkpoints for completed stages, which let a long-running job resume where it stopped."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from shelfline import filesystem
from shelfline.sources.inputs import TableInput, compute_fingerprint


class StageCheckpoints:
    """Stage checkpoints stored in `folder`. Once a stage has completed, reopening with different `inputs` fails."""

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Mapping[str, TableInput]
    ):
        self._spark, self._folder = spark, folder
        fingerprint_path = f"{folder}/_input.json"
        fingerprints = {
            name: compute_fingerprint(spark, table) for name, table in inputs.items()
        }
        if not filesystem.list_names(spark, folder):
            filesystem.write_json(spark, fingerprint_path, fingerprints)
        elif (
            not filesystem.exists(spark, fingerprint_path)
            or filesystem.read_json(spark, fingerprint_path) != fingerprints
        ):
            raise ValueError(
                f"the stages in {folder} were run on other input; use a new output folder"
            )

    def run_once(
        self, name: str, stage: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Run a stage and checkpoint its result, or return the saved result if a checkpoint already exists."""
        checkpoint_file = f"{name}.json"
        if filesystem.exists(self._spark, f"{self._folder}/{checkpoint_file}"):
            return filesystem.read_json(
                self._spark, f"{self._folder}/{checkpoint_file}"
            )
        metrics = stage()
        filesystem.write_json_atomic(
            self._spark, self._folder, checkpoint_file, metrics
        )
        return metrics
