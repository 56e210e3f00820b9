"""Sums keyed by 64-bit hash, aggregated by Spark and stored as sorted arrays that workers memory-map.

A hash's top bits select its shard, the unit that a task aggregates at a time. The next 16 bits index a bucket directory
into the shard's sorted array, which stores the following 32 bits. Value rows are highly repetitive, so they are
dictionary-encoded and an entry takes 5 or 6 bytes. In a shard of a million entries, the false positive rate for absent
hashes is about one in 300 million.

A file contains a row of zeros, then consecutive shards, then a footer with the offsets of their arrays. A lookup is one
vectorized search per file, so its cost doesn't grow with the number of shards.
"""

import functools
import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from shelfline.llm import tasks
from shelfline.llm.arrays import factorize, is_run_start, sort_keys
from shelfline.llm.texts import Texts
from shelfline.scaling.executors import reach, ship_library

# Most sums equal their column's default (`usual`). The `differs` bitmap marks exceptions, and `sums` stores only those.
PARTIAL_SUMS = "shard long, buckets binary, remainders binary, usual binary, differs binary, sums binary"
SHARDS_PER_WRITER = 32
_BUCKETS = 1 << 16
# The file offsets of a shard's arrays, each in its own unit, and the byte width of its dictionary codes.
_LAYOUT = np.dtype(
    [
        (name, np.int64)
        for name in ("directory", "remainders", "codes", "code_bytes", "rows")
    ]
)


@dataclass(frozen=True)
class ShardedHashTable:
    """A table in `folder` with `width` values per hash, stored as 2 ** `shard_bits` shards in 2 ** `file_bits` files."""

    folder: str
    shard_bits: int
    file_bits: int
    width: int

    def partial_sums(self, hashes: np.ndarray, values: np.ndarray) -> tasks.Columns:
        """Sum the values by hash and serialize them as one `PARTIAL_SUMS` row per shard."""
        order = _argsort_by_hash_prefix(hashes)
        hashes, sums = _sum_runs(hashes[order], values.take(order, axis=0))
        shards, keys = self._split(hashes)
        offsets = _run_offsets(shards)
        sums = sums.astype(np.float32)
        default_row = _estimate_majority_row(sums)
        is_exception = sums != default_row
        exception_indices = np.flatnonzero(is_exception)

        def pack(array: np.ndarray, starts: np.ndarray = offsets) -> pa.Array:
            return Texts(
                array.reshape(-1).view(np.uint8), starts * array[:1].nbytes
            ).to_arrow()

        return {
            "shard": shards[offsets[:-1]],
            "buckets": pack((keys >> 32).astype(np.uint16)),
            "remainders": pack(keys.astype(np.uint32)),
            "usual": pack(
                default_row.repeat(len(offsets) - 1, axis=0), np.arange(len(offsets))
            ),
            "differs": pack(np.packbits(is_exception, axis=1)),
            "sums": pack(
                sums.take(exception_indices),
                np.searchsorted(exception_indices, offsets * self.width),
            ),
        }

    def write(
        self,
        parts: DataFrame,
        finalize: Callable[[np.ndarray], Iterable[int]],
        files: range | None = None,
    ) -> list[int]:
        """Merge the partial sums and write the table. Idempotent. The number of tasks scales with the table size.

        `finalize` receives each shard's rows, may modify them in place, and returns counts; their totals are returned.
        If a contiguous range of `files` is given, only those are written, and `parts` must contain only their hashes.
        """

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, shards in groupby(
                _group_batches_by_shard(batches),
                lambda shard: _get_shard_id(shard) >> self._inner_bits,
            ):
                yield pa.record_batch(
                    {"counts": [self._write_file(file, shards, finalize)]}
                )

        ship_library(parts.sparkSession)
        files = range(1 << self.file_bits) if files is None else files
        start_shard = files.start << self._inner_bits
        end_shard = files.stop << self._inner_bits
        all_shards = parts.sparkSession.range(start_shard, end_shard).toDF("shard")
        parts = parts.unionByName(all_shards, allowMissingColumns=True)
        file_id = shiftright("shard", self._inner_bits)
        num_writers = (end_shard - start_shard) // SHARDS_PER_WRITER
        is_large = num_writers > int(
            parts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        by_file = (
            parts.repartition(num_writers, file_id)
            if is_large
            else parts.repartition(file_id)
        )
        counts = (
            by_file.sortWithinPartitions("shard")
            .mapInArrow(write_files, "counts array<long>")
            .collect()
        )
        return np.sum([row.counts for row in counts], axis=0).tolist()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or zeros if the hash is absent."""
        order = _argsort_by_hash_prefix(hashes)
        shards, keys = self._split(hashes[order])
        results = np.empty((len(hashes), self.width))
        shards_per_file = 1 << self._inner_bits
        for start, end in pairwise(_run_offsets(shards >> self._inner_bits)):
            file = _open_mapped_file(
                self._path(shards[start] // shards_per_file),
                shards_per_file,
                self.width,
            )
            results[start:end] = file.look_up(
                shards[start:end] & (shards_per_file - 1), keys[start:end]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return results.take(inverse_order, axis=0)

    def files_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the file that each hash maps to."""
        return self._split(hashes)[0] >> self._inner_bits

    def stored_bytes(self) -> int:
        """Return the total size of the table's files in bytes."""
        filesystem, path = reach(self.folder)
        return sum(
            file.size
            for file in filesystem.get_file_info(fs.FileSelector(path))
            if file.extension == "bin"
        )

    @property
    def _inner_bits(self) -> int:
        return self.shard_bits - self.file_bits

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into a shard ID and a 48-bit key within that shard."""
        return (hashes >> (64 - self.shard_bits)).view(np.int64), (
            hashes << self.shard_bits >> 16
        ).view(np.int64)

    def _path(self, file: int) -> str:
        return f"{self.folder}/part-{file:05d}.bin"

    def _write_file(
        self,
        file: int,
        shards: Iterable[pa.RecordBatch],
        finalize: Callable[[np.ndarray], Iterable[int]],
    ) -> np.ndarray:
        layouts, counts = [], 0
        with new_file(self._path(file)) as stream:
            stream.write(np.zeros(self.width))
            for keys, sums in map(self._add_up, shards):
                counts += np.fromiter(finalize(sums), np.int64)
                layouts.append(_append_shard(stream, keys, sums))
            stream.write(np.array(layouts, _LAYOUT).tobytes())
        return counts

    def _add_up(self, parts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        def unpack(name: str, dtype: type) -> np.ndarray:
            return Texts.of(parts[name]).data.view(dtype)

        buckets = unpack("buckets", np.uint16).astype(np.int64)
        order, keys = sort_keys(buckets << 32 | unpack("remainders", np.uint32))
        entry_counts = tasks.byte_lengths(parts["buckets"].drop_null()) // 2
        sums = (
            unpack("usual", np.float32)
            .reshape(-1, self.width)
            .repeat(entry_counts, axis=0)
        )
        bitmap = unpack("differs", np.uint8).reshape(-1, (self.width + 7) // 8)
        sums.put(
            np.flatnonzero(np.unpackbits(bitmap, axis=1, count=self.width).view(bool)),
            unpack("sums", np.float32),
        )
        return _sum_runs(keys, sums.take(order, axis=0))


class _MappedFile:
    """Array views over a memory-mapped file, for vectorized search across all its shards."""

    def __init__(self, content: pa.Buffer, shards: int, width: int):
        self._numbers = np.frombuffer(content, np.uint32)
        self._number_at_byte = np.ndarray(
            len(content) - 3, np.uint32, content, strides=(1,)
        )
        self._rows = np.ndarray(
            (len(content) // (8 * width), width), np.float64, content
        )
        self._layouts = np.frombuffer(
            content, _LAYOUT, offset=len(content) - shards * _LAYOUT.itemsize
        )

    def look_up(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the value row for each key in its shard, using binary search within the key's bucket."""
        directory, remainders, codes, code_bytes, rows = (
            self._layouts[name][shards] for name in _LAYOUT.names
        )
        low, end = (
            remainders + self._numbers[directory + (keys >> 32) + side]
            for side in (0, 1)
        )
        targets = keys.astype(np.uint32)
        for bit in reversed(range(int((end - low).max()).bit_length())):
            probe = np.minimum(low + (1 << bit), end)
            low = np.where(self._numbers[probe - 1] < targets, probe, low)
        code = self._number_at_byte[codes + (low - remainders) * code_bytes] & (
            (1 << 8 * code_bytes) - 1
        )
        return self._rows.take(
            (rows + code) * ((low < end) & (self._numbers[low] == targets)), axis=0
        )


def deduplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated hashes in shard order and the inverse indices. Rare duplicates may remain."""
    order = _argsort_by_hash_prefix(hashes)
    sorted_hashes = hashes[order]
    inverse_indices = np.empty_like(order)
    run_start_mask = is_run_start(sorted_hashes)
    inverse_indices[order] = np.cumsum(run_start_mask) - 1
    return sorted_hashes[run_start_mask], inverse_indices


def _estimate_majority_row(sums: np.ndarray) -> np.ndarray:
    """Estimate each column's majority value as the median of the first rows. This only affects compression."""
    sample = np.sort(sums[:255], axis=0)
    return sample[len(sample) // 2 :][:1]


def _argsort_by_hash_prefix(hashes: np.ndarray) -> np.ndarray:
    """Argsort by the top 36 bits, which is fast, keeps shards contiguous and rarely separates equal hashes."""
    return sort_keys((hashes >> 28).view(np.int64))[0]


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def _sum_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_start_mask = is_run_start(keys)
    run_ids = np.cumsum(run_start_mask) - 1
    sums = np.empty((np.count_nonzero(run_start_mask), values.shape[1]))
    for column in range(values.shape[1]):
        sums[:, column] = np.bincount(run_ids, values[:, column])
    return keys[run_start_mask], sums


def _get_shard_id(parts: pa.RecordBatch) -> int:
    return parts["shard"][0].as_py()


def _group_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(_run_offsets(batch["shard"].to_numpy()))
    )
    return (pa.concat_batches(list(parts)) for _, parts in groupby(runs, _get_shard_id))


def _append_shard(
    stream: pa.NativeFile, keys: np.ndarray, sums: np.ndarray
) -> tuple[int, ...]:
    """Write a shard's arrays, each padded to a multiple of the row size, and return its `_LAYOUT`."""
    row_bytes = sums.itemsize * sums.shape[1]

    def append(array: np.ndarray, unit_bytes: int) -> int:
        start = stream.tell()
        stream.write(array)
        stream.write(bytes(-array.nbytes % row_bytes))
        return start // unit_bytes

    codes, rows = factorize(
        Texts(
            sums.reshape(-1).view(np.uint8), np.arange(len(sums) + 1) * row_bytes
        ).to_arrow()
    )
    codes = codes.astype(np.min_scalar_type(len(rows)))
    return (
        append(
            np.searchsorted(keys >> 32, np.arange(_BUCKETS + 1)).astype(np.uint32), 4
        ),
        append(keys.astype(np.uint32), 4),
        append(codes, 1),
        codes.itemsize,
        append(Texts.of(rows).data, row_bytes),
    )


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so failed or duplicate task attempts are safe."""
    filesystem, path = reach(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


@functools.lru_cache(maxsize=16384)
def _open_mapped_file(uri: str, shards: int, width: int) -> _MappedFile:
    """Memory-map a table file. Workers on the same host share its pages, and only pages in use take memory."""
    filesystem, path = reach(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = _download_to_local_cache(filesystem, path, uri)
    with pa.memory_map(path) as file:
        return _MappedFile(file.read_buffer(), shards, width)


def _download_to_local_cache(filesystem: fs.FileSystem, path: str, uri: str) -> str:
    """Cache a remote file in the executor's SparkFiles directory, since unmounted storage can't be memory-mapped."""
    local_path = SparkFiles.get(hashlib.sha256(uri.encode()).hexdigest())
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}.draft"
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path
