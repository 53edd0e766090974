"""A blocked Bloom filter (Putze et al., 2007) with bounded size, no false negatives and few false positives."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, lit, pmod, xxhash64

# Each slot is 64 bits, so this caps the broadcast at 64 MB.
MAX_SLOTS = 1 << 23
BITS_PER_HASH = 6
IDS_PER_SLOT = 4


@dataclass(frozen=True)
class BloomFilter:
    slots: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, n_slots: int) -> "BloomFilter":
        """Build and broadcast a filter from a DataFrame with a single column of 64-bit hashes."""
        (column,), slots = hashes.columns, np.zeros(min(n_slots, MAX_SLOTS), np.int64)
        bits = arrow_udf(
            lambda values: pa.array(_bit_masks(values.to_numpy())), "bigint"
        )(column)
        masks = hashes.select(
            pmod(column, lit(len(slots))).alias("slot"), bits.alias("bits")
        )
        slot_masks = masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(slots))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            _bit_masks(hashes) & ~self.slots.value[hashes % len(self.slots.value)] == 0
        )


def bloom_filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` may be in ``ids``, without a shuffle. False positives rise as the filter saturates."""
    id_hash = xxhash64(col("doc_id").cast("bigint")).alias("hashed")
    bloom_filter = BloomFilter.of(ids.select(id_hash), ids.count() // IDS_PER_SLOT + 1)
    might_contain = arrow_udf(
        lambda hashes: pa.array(bloom_filter.passes(hashes.to_numpy())), "boolean"
    )
    # Mark the UDF nondeterministic so the optimiser does not push the predicate to the other side of a later join.
    return docs.filter(might_contain.asNondeterministic()(id_hash))


def semi_join_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. The ids can grow with the corpus, so only a Bloom filter is broadcast."""
    ids = ids.select("doc_id").distinct()
    return bloom_filter_by_ids(docs, ids).join(ids.hint("merge"), "doc_id", "left_semi")


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the bit mask each hash sets in its slot, using the hash's leading 6-bit groups as bit positions."""
    return reduce(
        np.bitwise_or,
        (1 << (hashes >> 58 - 6 * group & 63) for group in range(BITS_PER_HASH)),
    )
