"""Bloom filters over 64-bit hashes, built by Spark and held by every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Largest filter of keys; beyond it more keys pass that were never added.
MOST_KEY_BITS = 1 << 29
_BITS_PER_KEY = 16
_PROBES = 3
_PART_BITS = 1 << 20

BITS = pa.schema({"part": pa.int64(), "bits": pa.binary()})


class Bloom:
    """A Bloom filter over 64-bit hashes with a power-of-two number of bits."""

    def __init__(self, bits: int, data: bytes | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else np.frombuffer(data, np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for i in range(_PROBES):
            place = (hashes + np.uint64(i) * step) & self.mask
            yield place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found


class KeyFilter:
    """A filter in parts, each for the keys with one remainder."""

    def __init__(self, parts: dict[int, bytes], n_parts: int):
        self.parts, self.n_parts = parts, n_parts

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was added, and for few others."""
        found, part = np.zeros(len(keys), dtype=bool), keys % self.n_parts
        for i, data in self.parts.items():
            own = np.flatnonzero(part == i)
            if len(own):
                found[own] = Bloom(8 * len(data), data).holds(keys[own].view(np.uint64) >> np.uint64(8))
        return found


def _build(group: pa.Table) -> pa.Table:
    bloom = Bloom(_PART_BITS)
    bloom.add(np.asarray(group["key"]).view(np.uint64) >> np.uint64(8))
    return pa.table({"part": group["part"][:1], "bits": [bloom.data.tobytes()]}, schema=BITS)


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter of the column ``key`` (hashes as long, without nulls)."""
    n_parts = max(1, min(MOST_KEY_BITS, _BITS_PER_KEY * keys.count()) // _PART_BITS)
    built = keys.select("key", F.pmod("key", F.lit(n_parts)).alias("part")).groupBy("part") \
        .applyInArrow(_build, from_arrow_schema(BITS))
    return KeyFilter({r["part"]: bytes(r["bits"]) for r in built.collect()}, n_parts)


def listed_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for columns of hashes (long, without nulls): true for every one in
    the column ``key`` of ``keys``, and for few others."""
    listed = keys.sparkSession.sparkContext.broadcast(key_filter(keys))
    return F.pandas_udf(lambda hashes: pd.Series(listed.value.may_hold(hashes.to_numpy())), "boolean")
