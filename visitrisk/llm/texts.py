"""Executor-side text batches, stored as contiguous byte buffers for vectorised NumPy processing."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from visitrisk.operators.partitions import repartition_small_input
from visitrisk.session import ship_library

BATCH_BYTES = 2 * 2**20

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to Arrow batches of ``df``; it must return the columns of ``schema`` by name.

    The ``text`` column is passed as non-null UTF-8 bytes. A batch holds about ``BATCH_BYTES`` of
    whole texts, so task memory depends on the longest text rather than on the partition size.
    ``passthrough_cols`` are appended to the output, which requires one output row per input row.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batch_ids = (
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // BATCH_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)), len(batch)]
            ):
                result = pa.RecordBatch.from_pydict(
                    transform(batch[start:end]), arrow_schema
                )
                for name in passthrough_cols:
                    column = batch[name][start:end]
                    result = result.append_column(
                        name, column.view(pa.string()) if name == "text" else column
                    )
                yield result

    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    fields = [
        *StructType.fromDDL(schema),
        *df.select(*passthrough_cols).schema.toNullable(),
    ]
    return (
        repartition_small_input(df)
        .withColumn("text", text_bytes)
        .mapInArrow(process_partition, StructType(fields))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` per segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_bytes_list(strings: pa.BinaryArray) -> list[bytes]:
    """Convert to a list of bytes; much faster than ``to_pylist`` for many short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.BinaryArray) -> "Texts":
        """Create a view of an Arrow binary array, which must not contain nulls."""
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def cut(self, is_start: np.ndarray) -> "Texts":
        """Split into non-empty segments at the flagged bytes and at the start of each text."""
        is_boundary = np.append(is_start, True)
        is_boundary[self.offsets] = True
        return Texts(self.data, np.flatnonzero(is_boundary))

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes (0x09 to 0x0D and 0x20)."""
        return (self.data - np.uint8(0x09) <= 0x0D - 0x09) | (self.data == 0x20)

    def is_character_start(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    Attributes:
        spelling: the bytes of each word.
        starts: byte offset of each word in the original text buffer.
        offsets: index of each text's first word, followed by the total word count.
    """

    spelling: Texts
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        in_word = ~texts.is_space()
        run_offsets = texts.cut(np.diff(in_word, prepend=False)).offsets
        is_word = in_word[run_offsets[:-1]]
        starts = run_offsets[:-1][is_word]
        word_bytes = Texts(
            texts.data[in_word], lengths_to_offsets(np.diff(run_offsets)[is_word])
        )
        return cls(word_bytes, starts, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.spelling.distinct()
        return np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[indices]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes
        for step in range(1, width):
            hashes = np.where(
                self.remaining > step,
                chain(hashes, np.roll(self.hashes, -step)),
                hashes,
            )
        return hashes


def chain(seeds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine integer ``seeds`` with ``hashes`` element-wise into order-sensitive 64-bit hashes."""
    mixed = seeds.astype(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + hashes


def flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of duplicate keys, including the first."""
    indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(indices)[indices] > 1
