"""Save and load a bounded-size model as a single file on any file system configured for the cluster.

The file is a NumPy archive with no pickled objects, so loading it cannot execute arbitrary code.
"""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from shelfline import filesystem


def write_model(
    spark: SparkSession, path: str, settings: Mapping[str, Any], **arrays: np.ndarray
) -> None:
    """Write the model to `path`, overwriting any existing file. `settings` must be JSON-serializable."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        settings=np.frombuffer(json.dumps(settings).encode(), np.uint8),
        **arrays
    )
    filesystem.write_bytes(spark, path, buffer.getvalue())


def read_model(
    spark: SparkSession, path: str
) -> tuple[dict[str, Any], dict[str, np.ndarray]]:
    """Return the settings and arrays saved by `write_model`."""
    arrays = dict(np.load(io.BytesIO(filesystem.read_bytes(spark, path))))
    return json.loads(arrays.pop("settings").tobytes()), arrays
