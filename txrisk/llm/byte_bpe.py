"""Byte-level BPE encoding and decoding, run as SQL in an embedded DuckDB inside each Spark task.

A token's id is its rank. Two adjacent tokens can merge if their concatenated bytes are in the
vocabulary. The lowest-ranked pair merges first, with ties broken by the leftmost position.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import accumulate, chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from txrisk.llm.corpus import chunk_ranges, iter_chunks, whole_text
from txrisk.llm.segments import TOKEN_DTYPE, encode_by_segments, token_bytes
from txrisk.llm.words import text_bytes

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query scans the whole word on every merge, which is quadratic. Longer words use a heap.
MAX_SQL_WORD_LENGTH = 512

# Must stay below 2**20 so the query can pack a pair's rank and two offsets into one sort key.
_ROWS_PER_QUERY = 200_000

# Each row holds a token spanning bytes [start, stop) and the next token's id. Each iteration merges
# a word's best pair into the right token's row. A word with no mergeable pair is marked is_settled.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, is_settled) AS (
    SELECT word, start, start + 1, token, following, false FROM byte_tokens
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 40) + (start::BIGINT << 20) + stop) AS choice
            FROM state JOIN merges ON token = left_token AND following = right_token
            WHERE NOT is_settled
            GROUP BY word
        ), pairs AS (
            SELECT word,
                   (choice >> 40)::INTEGER AS merged,
                   ((choice >> 20) % (1 << 20))::INTEGER AS first,
                   (choice % (1 << 20))::INTEGER AS middle
            FROM best
        )
        SELECT word,
               CASE WHEN start = middle THEN first ELSE start END,
               stop,
               CASE WHEN start = middle THEN merged ELSE token END,
               CASE WHEN stop = first THEN merged ELSE following END,
               merged IS NULL
        FROM state LEFT JOIN pairs USING (word)
        WHERE NOT is_settled AND start IS DISTINCT FROM first
    )
)
SELECT start, token FROM state WHERE is_settled ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT row, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes, count(*) AS n_tokens
FROM id_rows JOIN vocabulary USING (token)
GROUP BY row
"""


class ByteBpe:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, which must cover all 256 bytes."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN
    ):
        with open(ranks_path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} lacks a token for some single byte")
        self._split_pattern = split_pattern
        self._tables = spark.sparkContext.broadcast(_tables(ranks))
        # Each worker deserialises a broadcast once, so its cache is reused across its tasks.
        self._ranks_and_memo = spark.sparkContext.broadcast((ranks, {}))

    def encode(self, documents: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``(doc_id, ids)`` per row, plus the ``decoded`` bytes if ``round_trip`` is set.

        Null text is treated as empty and yields no ids. There are no special tokens. Duplicate rows
        and rows with a null id are encoded normally, and other columns are ignored.
        """
        schema = StructType(
            [documents.schema["doc_id"], *StructType.fromDDL("ids array<int>")]
        )
        if round_trip:
            schema.add("decoded", "binary")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connect() as conn:
                for chunk in iter_chunks(batches):
                    ids = self._encode_texts(conn, chunk["text"])
                    decoded = [_decode(conn, ids)] if round_trip else []
                    yield pa.record_batch(
                        [chunk["doc_id"], ids, *decoded], names=schema.names
                    )

        return documents.select("doc_id", whole_text().alias("text")).mapInArrow(
            encode_batches, schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``(doc_id, ids)`` rows to ``(doc_id, decoded)``. The bytes may be invalid UTF-8.

        The result is null if ``ids`` is null or contains a null or unknown id.
        """
        schema = StructType([encoded.schema["doc_id"]]).add("decoded", "binary")

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connect() as conn:
                for batch in batches:
                    columns = [batch["doc_id"], _decode(conn, batch["ids"])]
                    yield pa.record_batch(columns, names=schema.names)

        return encoded.select("doc_id", col("ids").cast("array<long>")).mapInArrow(
            decode_batches, schema
        )

    def _connect(self) -> duckdb.DuckDBPyConnection:
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in self._tables.value.items():
            conn.from_arrow(table).create(name)
        return conn

    def _encode_texts(
        self, conn: duckdb.DuckDBPyConnection, texts: pa.Array
    ) -> pa.ListArray:
        ranks, cache = self._ranks_and_memo.value
        pretokenize = regex.compile(self._split_pattern).findall

        def encode_segments(segments: list[str]) -> list[bytes]:
            words = list(map(pretokenize, segments))
            ids = _encode_words(conn, ranks, [word.encode() for word in chain(*words)])
            offsets = list(accumulate(map(len, words), initial=0))
            return [
                b"".join(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
            ]

        ids, offsets = encode_by_segments(texts, encode_segments, cache)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))


def _tables(ranks: dict[bytes, int]) -> dict[str, pa.Table]:
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
    token_ids = np.fromiter(ranks.values(), np.int32)
    hex_tokens = list(map(bytes.hex, ranks))
    return {
        "merges": pa.table(
            {"left_token": left, "right_token": right, "merged": merged}
        ),
        "vocabulary": pa.table({"token": token_ids, "spelling": hex_tokens}),
    }


def _encode_words(
    conn: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], words: list[bytes]
) -> list[bytes]:
    """Return each word's ids as ``TOKEN_DTYPE`` bytes. In-vocabulary words map to a single id."""
    encoded, pending = {}, []
    for word in dict.fromkeys(words):
        if word in ranks:
            encoded[word] = ranks[word].to_bytes(TOKEN_DTYPE.itemsize, "little")
        elif len(word) > MAX_SQL_WORD_LENGTH:
            encoded[word] = np.array(
                _merge_long_word(ranks, word), TOKEN_DTYPE
            ).tobytes()
        else:
            pending.append(word)
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    for start, stop in chunk_ranges(
        np.fromiter(map(len, pending), np.int64), _ROWS_PER_QUERY
    ):
        batch = pending[start:stop]
        encoded.update(zip(batch, _merge_words(conn, byte_ranks, batch)))
    return [encoded[word] for word in words]


def _merge_words(
    conn: duckdb.DuckDBPyConnection, byte_ranks: np.ndarray, words: list[bytes]
) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words, pa.large_binary()))
    tokens = byte_ranks[data]
    next_tokens = np.roll(tokens, -1)
    next_tokens[offsets[1:] - 1] = -1
    columns = {
        "word": lengths_to_parent_indices(np.diff(offsets)).astype(np.int32),
        "start": np.arange(len(tokens), dtype=np.int32),
        "token": tokens,
        "following": next_tokens,
    }
    merged = (
        conn.register("byte_tokens", pa.table(columns)).sql(BPE_MERGE_SQL).fetchnumpy()
    )
    ids = token_bytes(merged["token"], np.searchsorted(merged["start"], offsets))
    return ids.to_numpy(zero_copy_only=False)


def _merge_long_word(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """Apply the same merges as ``BPE_MERGE_SQL`` using a min-heap keyed by rank and position."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {start + 1: start for start in range(len(word))}
    heap = []

    def push_candidate(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, middle, stop))

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def _decode(conn: duckdb.DuckDBPyConnection, ids: pa.ListArray) -> pa.Array:
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    decoded = np.full(len(ids), None, object)
    decoded[(lengths == 0) & ids.is_valid().to_numpy(zero_copy_only=False)] = b""
    for start, stop in chunk_ranges(lengths, _ROWS_PER_QUERY):
        columns = {
            "row": (start + lengths_to_parent_indices(lengths[start:stop])).astype(
                np.int32
            ),
            "place": np.arange(
                lengths_to_offsets(lengths[start:stop])[-1], dtype=np.int32
            ),
            "token": ids[start:stop].flatten(),
        }
        joined = (
            conn.register("id_rows", pa.table(columns))
            .sql(DECODE_TOKENS_SQL)
            .fetchall()
        )
        for row, content, n_tokens in joined:
            decoded[row] = content if n_tokens == lengths[row] else None
    return pa.array(decoded, pa.binary())
