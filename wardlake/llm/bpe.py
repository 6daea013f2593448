"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside Spark tasks.

Text is pre-tokenized into words with a regular expression. Each word not yet in the task's cache is expanded
to one row per byte. A recursive query joins these rows with the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pairs remain. Decoding joins token ids with the vocabulary and
concatenates their bytes with an ordered aggregate. There is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, count, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wardlake.llm.batches import (
    batch_slices,
    concatenated_ranges,
    lengths_to_offsets,
    pack_lists,
    iter_text_batches,
    unpack_lists,
)

# Pre-tokenization pattern used by byte-level vocabularies to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The recursive query rewrites all rows of a word on each merge, which is quadratic in the word's length.
# Longer words fall back to a heap-based implementation that applies merges in the same order.
MAX_QUERY_WORD_BYTES = 1024
_SLICE_BYTES = 2**20
_REMEMBERED_WORDS = 700_000

# Each row holds a token spanning bytes start..stop of its word, the next token, and the result of merging the two.
# A merge drops the pair's left row, extends its right row and updates the preceding row's next token.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, stop, token, next_stop, next_token, merged, false AS finished
    FROM word_bytes LEFT JOIN merges USING (token, next_token)
    UNION ALL (
        WITH choices AS (
            SELECT word, min((merged::BIGINT << 32) | (start::BIGINT << 16) | next_stop) AS choice
            FROM tokens WHERE NOT finished GROUP BY word
        ), pairs AS (
            SELECT word, (choice >> 32)::INTEGER AS pair_token,
                   ((choice >> 16) & 65535)::SMALLINT AS pair_start, (choice & 65535)::SMALLINT AS pair_stop
            FROM choices
        ), contracted AS (
            SELECT word,
                   IF(stop = pair_stop, pair_start, start) AS start,
                   stop,
                   IF(stop = pair_stop, pair_token, token) AS token,
                   IF(stop = pair_start, pair_stop, next_stop) AS next_stop,
                   IF(stop = pair_start, pair_token, next_token) AS next_token,
                   pair_token IS NULL AS finished
            FROM tokens JOIN pairs USING (word)
            WHERE start <> coalesce(pair_start, -1)
        )
        SELECT word, start, stop, token, next_stop, next_token, merged, finished
        FROM contracted LEFT JOIN merges USING (token, next_token)
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, start
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, IF(count(hex) = count(*), unhex(string_agg(hex, '' ORDER BY position)), NULL) AS bytes
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which double as token ids, and the table of mergeable token pairs."""

    ranks: dict[bytes, int]
    merges: pa.Table
    spellings: pa.Table
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from ``ranks``, which must contain all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        pairs = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        merges = pa.table(
            list(np.array(pairs, np.int32).reshape(-1, 3).T),
            names=["token", "next_token", "merged"],
        )
        decode_table = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            }
        )
        return cls(ranks, merges, decode_table, pattern)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, defaulting to `DEFAULT_RANKS_FILE` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Special tokens are treated as plain text, and invalid UTF-8 bytes as U+FFFD. Null or empty text yields
    an empty array. Rows are encoded independently: duplicates are preserved, empty input produces empty
    output, and other columns pass through unchanged, including nulls.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for batch in batches:
                yield from map(codec.encode, iter_text_batches(batch, _SLICE_BYTES))

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8("text")))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for batch in batches:
                lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
                yield from (
                    codec.decode(batch[row_slice])
                    for row_slice in batch_slices(lengths, _SLICE_BYTES // 2)
                )

    return rows.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker instead of two."""

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for batch in batches:
                for ids in map(codec.encode, iter_text_batches(batch, _SLICE_BYTES)):
                    yield pa.StructArray.from_arrays(
                        [ids, codec.decode(ids)], ["token_ids", "decoded"]
                    )

    result = round_trip_udf(make_valid_utf8("text"))
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


class _Codec:
    """Per-task encoder and decoder with an in-memory database and a token id cache for recent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_tokens = np.array(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.spellings).create("vocabulary")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def _forget_words(self) -> None:
        self._word_numbers: dict[str, int] = defaultdict(count().__next__)
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._word_ids) > _REMEMBERED_WORDS:
            self._forget_words()
        words = [self._split(text) for text in texts.to_pylist()]
        cache_indices = np.fromiter(
            map(self._word_numbers.__getitem__, chain.from_iterable(words)), np.int64
        )
        uncached_reversed = islice(
            reversed(self._word_numbers), len(self._word_numbers) - len(self._word_ids)
        )
        uncached_words = [word.encode() for word in uncached_reversed][::-1]
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )

        ids, ids_per_word = unpack_lists(self._word_ids.take(cache_indices))
        text_offsets = lengths_to_offsets(
            np.array([len(text_words) for text_words in words])
        )
        return pack_lists(ids, np.diff(lengths_to_offsets(ids_per_word)[text_offsets]))

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        is_long = np.array([len(word) > MAX_QUERY_WORD_BYTES for word in words], bool)
        short_ids = self._contract([words[index] for index in np.flatnonzero(~is_long)])
        long_ids = [
            _bpe_merge_with_heap(words[index], self._ranks)
            for index in np.flatnonzero(is_long)
        ]
        inverse_order = np.argsort(np.argsort(is_long, stable=True))
        return self._keep_whole(
            words,
            pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
                inverse_order
            ),
        )

    def _keep_whole(self, words: list[bytes], merged_ids: pa.ListArray) -> pa.ListArray:
        """Encode each word found in the vocabulary as a single token, even if no merge sequence produces it."""
        flagged_words = zip(
            words, (np.diff(merged_ids.offsets) > 1).tolist(), strict=True
        )
        overrides = [
            [self._ranks[word]] if is_split and word in self._ranks else None
            for word, is_split in flagged_words
        ]
        return (
            pc.coalesce(pa.array(overrides, merged_ids.type), merged_ids)
            if any(overrides)
            else merged_ids
        )

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.array([len(word) for word in words], np.int64)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        starts = concatenated_ranges(0, lengths).astype(np.int16)
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": starts,
            "stop": starts + 1,
            "token": tokens,
            "next_stop": starts + 2,
            "next_token": np.where(
                starts + 1 == np.repeat(lengths, lengths), -1, np.roll(tokens, -1)
            ),
        }
        self._database.register("word_bytes", pa.table(columns))
        result = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        return pack_lists(
            result["token"], np.bincount(result["word"], minlength=len(words))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        columns = {
            "text": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            "position": np.arange(lengths.sum(), dtype=np.int32),
            "token": pc.list_flatten(id_lists),
        }
        self._database.register("text_tokens", pa.table(columns))
        decoded = dict(self._database.execute(CONCATENATE_TOKENS_SQL).fetchall())
        return pa.array(
            [decoded.get(text_index, b"") for text_index in range(len(lengths))],
            pa.binary(),
        )


def _bpe_merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging its leftmost lowest-rank pair, in O(n log n) for n bytes."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if boundary in start_by_stop and boundary in stop_by_start:
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(1, len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if start_by_stop.get(boundary) == start and stop_by_start.get(boundary) == stop:
            del start_by_stop[boundary], stop_by_start[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
