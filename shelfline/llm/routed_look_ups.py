"""Distributed lookups in hash tables that are too large to memory-map on every executor.

Each chunk of texts sends its distinct hashes to the tasks that own the matching shards, so a task maps only its own
shard files. The resulting rows are compressed and written to a side file named by a digest of the hashes. A second scan
produces the same chunks and reads those files, so no text is shuffled. The hashes are larger than the texts, so they
are shuffled in several rounds.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shelfline.llm import tasks
from shelfline.llm.arrays import is_run_start
from shelfline.llm.hash_arrays import ShardedHashTable, new_file, deduplicate_hashes
from shelfline.llm.side_files import has_places
from shelfline.llm.texts import Texts
from shelfline.scaling.executors import reach
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    fixed_splits,
    materialize,
)

# Takes a table id and an array of hashes, and returns the matching rows.
LookupFn = Callable[[int, np.ndarray], np.ndarray]

_REQUEST_SCHEMA = "name string, table long, file long, text binary"
_RESPONSE_SCHEMA = "name string, file long, found binary"
# Prime, so rounds stay balanced even if only every second or fourth split of a Parquet file holds a row group.
_NUM_ROUNDS = 7
_CODEC = "zstd"


@contextmanager
def scanned_alike(rows: DataFrame, staging: str) -> Iterator[DataFrame]:
    """Yield a DataFrame that produces the same chunks on every scan within the context.

    Input that is not read directly from Parquet is materialized first.
    """
    spark = rows.sparkSession
    with fixed_splits(spark, _NUM_ROUNDS), dropping_shuffle_files(spark):
        yield rows if has_places(rows) else materialize(rows, staging)


def split_into_rounds(rows: DataFrame) -> list[DataFrame]:
    """Split the partitions of a DataFrame from `scanned_alike` evenly into rounds."""
    num_rounds = max(min(rows.rdd.getNumPartitions(), _NUM_ROUNDS), 1)
    return [
        rows.filter(spark_partition_id() % num_rounds == round_index)
        for round_index in range(num_rounds)
    ]


@dataclass(frozen=True)
class LookupResponses:
    """Per-chunk lookup results from `tables`, stored in a `folder` that is accessible to all executors."""

    tables: Mapping[int, ShardedHashTable]
    folder: str

    def fetch(
        self,
        rows: DataFrame,
        get_hashes: Callable[[pa.Array], Mapping[int, np.ndarray]],
        chunk_limit: int,
    ) -> None:
        """Prefetch the rows that `get_hashes` requests for each chunk `tasks.map_texts` produces at `chunk_limit`."""

        def build_requests(chunk: pa.RecordBatch) -> tasks.Columns:
            requests = [
                request
                for table_hashes in get_hashes(chunk["text"]).items()
                for request in self._questions(*table_hashes)
            ]
            return dict(
                zip(("name", "table", "file", "text"), map(pa.array, zip(*requests)))
            )

        num_shards = sum(1 << table.file_bits for table in self.tables.values())
        requests = tasks.map_texts(
            rows, build_requests, _REQUEST_SCHEMA, chunk_limit
        ).repartition(num_shards, "table", "file")
        responses = tasks.map_texts(
            requests, self._answer, _RESPONSE_SCHEMA, chunk_limit
        ).repartition("name")
        responses.sortWithinPartitions("name", "file").mapInArrow(
            self._store, "name string"
        ).collect()

    def look_up(self, table_id: int, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, falling back to the table if this exact set of hashes was not prefetched."""
        unique_hashes, inverse_indices = deduplicate_hashes(hashes)
        fs, path = reach(f"{self.folder}/{_name(table_id, unique_hashes)}")
        try:
            with fs.open_input_stream(path, _CODEC) as stream:
                values = np.empty((len(unique_hashes), self.tables[table_id].width))
                if stream.readinto(values) != values.nbytes:
                    raise OSError(f"{path} is cut off")
        except FileNotFoundError:
            values = self.tables[table_id].look_up(unique_hashes)
        return values.take(inverse_indices, axis=0)

    def _questions(
        self, table_id: int, hashes: np.ndarray
    ) -> Iterator[tuple[str, int, int, bytes]]:
        """Yield one request per shard. Shards are range-partitioned, so responses in shard order are in hash order."""
        unique_hashes, _ = deduplicate_hashes(hashes)
        file_name = _name(table_id, unique_hashes)
        shard_ids = self.tables[table_id].files_of(unique_hashes)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shard_ids)), len(shard_ids)]
        ):
            yield file_name, table_id, shard_ids[start], unique_hashes[
                start:end
            ].tobytes()

    def _answer(self, requests: pa.RecordBatch) -> tasks.Columns:
        requests = requests.sort_by("table")
        payloads = []
        codec = pa.Codec(_CODEC)
        for table_id, table in sorted(self.tables.items()):
            packed_hashes = Texts.of(
                requests["text"].filter(requests["table"].to_numpy() == table_id)
            )
            hashes = packed_hashes.data.view(np.uint64)
            values, bounds = table.look_up(hashes), pairwise(
                packed_hashes.offsets // hashes.itemsize
            )
            payloads += [
                codec.compress(values[start:end], asbytes=True) for start, end in bounds
            ]
        return {
            "name": requests["name"],
            "file": requests["file"],
            "found": pa.array(payloads),
        }

    def _store(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (response for batch in batches for response in batch.to_pylist())
        for file_name, file_responses in groupby(responses, itemgetter("name")):
            with new_file(f"{self.folder}/{file_name}") as stream:
                # Identical chunks send identical requests and share one side file, so deduplicate their responses.
                for _, duplicates in groupby(file_responses, itemgetter("file")):
                    stream.write(next(duplicates)["found"])
        return iter(())


def _name(table_id: int, hashes: np.ndarray) -> str:
    return f"{table_id}-{hashlib.sha256(hashes).hexdigest()[:32]}"
