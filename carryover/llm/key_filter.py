"""A field of bits that tells tasks which keys need no work, in bounded memory.

It misses no key.  The fuller it is, the more others pass by chance, which costs time and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26  # 8 MB
_BUCKET_BYTES = 4096


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the column ``key``, 64-bit hashes."""
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1
    fields = keys.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for at, bits in fields.toLocalIterator():
        out[(at - 1) * _BUCKET_BYTES:at * _BUCKET_BYTES] = np.frombuffer(bits, np.uint8)
    return out


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the uint64 ``keys`` passes."""
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def split_rows(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be among ``keys``, rows whose key is not): so that a join with few of the rows
    shuffles only those.  ``keys`` has one column, ``key``; both hold 64-bit hashes without nulls."""
    bits = rows.sparkSession.sparkContext.broadcast(key_filter(keys))

    def chosen(wanted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(maybe_in(bits.value, batch.column(key).to_numpy().view("u8")) == wanted))
        return rows.mapInArrow(run, rows.schema)

    return chosen(True), chosen(False)
