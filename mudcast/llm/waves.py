"""Broadcast an arbitrarily large index in size-bounded batches of shards."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame

from mudcast.llm.arrays import slice_by_size
from mudcast.llm.frames import ColumnDict
from mudcast.sources import files

SHARD_SCHEMA = "shard long, bytes long, packed binary"


def pack_shard(shard_id: int, arrays: tuple) -> ColumnDict:
    """Serialize and compress ``arrays`` into one ``SHARD_SCHEMA`` row."""
    serialized = pickle.dumps(tuple(arrays))
    packed = pickle.dumps(
        (pa.compress(serialized, "zstd", asbytes=True), len(serialized))
    )
    return {"shard": [shard_id], "bytes": [len(serialized)], "packed": [packed]}


class ShardBatch(NamedTuple):
    """A broadcast of the packed shards with ids ``first`` through ``last``, keyed by shard id."""

    first: int
    last: int
    shards: Broadcast

    def arrays(self, shard_id: int) -> tuple:
        """Decompress and deserialize the arrays of one shard."""
        return pickle.loads(
            pa.decompress(*pickle.loads(self.shards.value[shard_id]), "zstd")
        )

    def assembled(self, assemble: Callable[[list[tuple]], Any]) -> Any:
        """Apply ``assemble`` to the arrays of all shards. Each worker caches the result for the broadcast's lifetime."""
        if "assembled" not in (cache := self.shards.value):
            cache["assembled"] = assemble(list(map(self.arrays, cache)))
        return cache["assembled"]


def _read_packed_shards(uri: str) -> Iterator[tuple[int, bytes]]:
    """Read shards directly from a Parquet file, since collecting them would put several copies on the JVM heap."""
    filesystem, path = files.resolve_arrow_path(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        for batch in file.iter_batches(1, use_threads=False):
            yield batch["shard"][0].as_py(), batch["packed"][0].as_py()
    pa.default_memory_pool().release_unused()


def broadcast_shard_batches(shards: DataFrame, wave_bytes: int) -> Iterator[ShardBatch]:
    """Broadcast a materialized shard table in batches of at most ``wave_bytes`` (uncompressed) plus one shard.

    Each broadcast is destroyed when the next batch is requested, so materialize any results that depend on it first.
    """
    sc = shards.sparkSession.sparkContext
    manifest = (
        shards.select("shard", "bytes", "_metadata.file_path")
        .toArrow()
        .sort_by("shard")
    )
    for batch_slice in slice_by_size(manifest["bytes"].to_numpy(), wave_bytes):
        first, last = manifest["shard"].to_numpy()[batch_slice][[0, -1]].tolist()
        packed_shards = (
            pair
            for uri in manifest["file_path"][batch_slice].unique().to_pylist()
            for pair in _read_packed_shards(uri)
        )
        broadcast = sc.broadcast(
            {
                shard_id: packed
                for shard_id, packed in packed_shards
                if first <= shard_id <= last
            }
        )
        yield ShardBatch(first, last, broadcast)
        broadcast.destroy()
