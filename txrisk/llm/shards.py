"""Group by a 64-bit key when there is an entry for every word in the corpus.

As Spark rows, these entries would be several times the size of the text. They are therefore
shuffled in compressed packets, one per text chunk and shard of the key space. Entries are
``uint64`` matrices with one row per field, where the first field is the key.
"""

from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from txrisk.llm.arrays import find_equal_runs, mix64
from txrisk.llm.corpus import CHUNK_BYTES, iter_chunks, corpus_size

_PACKETS_SCHEMA = "shard long, packet binary"

_EntriesFn = Callable[[np.ndarray], np.ndarray]


def _identity(entries: np.ndarray) -> np.ndarray:
    return entries


class Exchange(NamedTuple):
    """Shuffles entries into ``shard_count`` shards.

    With more than ``fan_out`` shards, the shuffle runs in several rounds, each routing entries to a
    narrower range of shards. This keeps the packets large.
    """

    shard_count: int
    fan_out: int = 4096

    @classmethod
    def sized_for(cls, documents: DataFrame) -> "Exchange":
        """Create an exchange with about one shard per chunk.

        There are at least as many shards as shuffle partitions, to avoid idle tasks.
        """
        _, corpus_bytes = corpus_size(documents)
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(max(num_partitions, corpus_bytes // CHUNK_BYTES))

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each unsigned 64-bit key."""
        return mix64(keys) % self.shard_count

    def send(
        self,
        documents: DataFrame,
        build_entries: Callable[[pa.RecordBatch], np.ndarray],
        combine: _EntriesFn = _identity,
        addressed: bool = False,
    ) -> DataFrame:
        """Map each chunk of documents to entries and return them as packets keyed by shard.

        ``build_entries`` should emit each key once per chunk, and ``combine``, which runs between
        shuffle rounds, should leave one entry per key. No task then receives a key much more than
        ``fan_out`` times. If ``addressed`` is true, entries are routed by the shard id in their
        last field instead of by their key.
        """
        partitioner = itemgetter(-1) if addressed else self._by_key
        first_span, *later_spans = self._spans()

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                source_id = chunk["doc_id"][0].as_py()
                yield from _build_packets(
                    build_entries(chunk), partitioner, first_span, source_id
                ).to_batches()

        # Sort so that a retried task produces the same chunks.
        packets = documents.sortWithinPartitions("doc_id").mapInArrow(
            map_partition, _PACKETS_SCHEMA
        )
        for span in later_spans:
            packets = _shuffle_packets(packets, combine, partitioner, span)
        return packets

    def resend(self, packets: DataFrame, rekey: _EntriesFn) -> DataFrame:
        """Apply ``rekey`` to all entries of each shard and return packets sharded by the new key."""
        first_span, *later_spans = self._spans()
        packets = _shuffle_packets(packets, rekey, self._by_key, first_span)
        for span in later_spans:
            packets = _shuffle_packets(packets, _identity, self._by_key, span)
        return packets

    def _by_key(self, entries: np.ndarray) -> np.ndarray:
        return self.shard_of(entries[0])

    def _spans(self) -> list[int]:
        """Return the size of the shard range an entry may be in after each shuffle round."""
        spans = [1]
        while spans[0] * self.fan_out < self.shard_count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def as_entries(*fields: np.ndarray) -> np.ndarray:
    """Stack integer arrays of equal length into one matrix of entries."""
    return np.stack(fields, dtype=np.uint64, casting="unsafe")


def reduce_shards(
    packets: DataFrame, work: Callable[[np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to all entries of each shard and return the resulting rows."""

    def reduce_shard(shard: pa.Table) -> pa.Table:
        return work(_unpack_shard(shard))

    return packets.groupBy("shard").applyInArrow(reduce_shard, schema)


def _shuffle_packets(
    packets: DataFrame, transform: _EntriesFn, partitioner: _EntriesFn, span: int
) -> DataFrame:
    def repartition_shard(shard: pa.Table) -> pa.Table:
        return _build_packets(
            transform(_unpack_shard(shard)),
            partitioner,
            span,
            shard["shard"][0].as_py(),
        )

    return packets.groupBy("shard").applyInArrow(repartition_shard, _PACKETS_SCHEMA)


def _unpack_shard(shard: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    parts = [_unpack(packet.as_py(), decompressor) for packet in shard["packet"]]
    return np.concatenate(parts, axis=1)


def _build_packets(
    entries: np.ndarray, partitioner: _EntriesFn, span: int, source_id: int
) -> pa.Table:
    """Route each entry to a shard in the range of ``span`` shards that contains its final shard.

    The choice is salted by ``source_id``, so a key emitted by every source spreads over the range.
    """
    range_ids = partitioner(entries) // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    entries, range_ids = entries.take(order, axis=1), range_ids[order].astype(np.int64)
    starts, lengths = find_equal_runs(range_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        _pack(entries[:, start : start + n], compressor)
        for start, n in zip(starts, lengths)
    ]
    salt = mix64(np.array([source_id], np.int64).view(np.uint64)).item()
    shard_ids = range_ids[starts] * span + salt % span
    return pa.table({"shard": shard_ids, "packet": pa.array(packets, pa.binary())})


def _pack(entries: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize the entry count, the raw keys, then the other fields as compressed byte planes."""
    count = entries.shape[1]
    planes = entries[1:].view(np.uint8).reshape(-1, count, 8).transpose(0, 2, 1)
    fields = compressor.compress(planes.tobytes())
    return count.to_bytes(8, "little") + entries[0].tobytes() + fields


def _unpack(packet: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    count = int.from_bytes(packet[:8], "little")
    keys = np.frombuffer(packet, np.uint64, count, offset=8)
    planes = np.frombuffer(decompressor.decompress(packet[8 + keys.nbytes :]), np.uint8)
    fields = planes.reshape(-1, 8, count).transpose(0, 2, 1).copy().view(np.uint64)
    return np.vstack([keys, fields[:, :, 0]])
