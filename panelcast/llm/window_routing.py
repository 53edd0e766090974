"""Route each text to only those partitions of a large benchmark that it may overlap with.

A single pass checks every window of every text against a blocked Bloom filter (Putze et al., 2007) of the benchmark's
windows. The few candidates are joined to the benchmark's windows on their hash to find the partitions. Neither step
has false negatives, and a saturated filter only sends more windows into the join.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.llm.arrays import distinct_per_row, rolling_hashes
from panelcast.llm.bloom import MAX_SLOTS, BloomFilter
from panelcast.llm.partitioning import salted_join
from panelcast.llm.shards import ROW_BYTES
from panelcast.llm.storage import materialize
from panelcast.llm.text import ALPHANUMERIC_WORDS, TokenizedTexts, map_texts

SLOTS_PER_WINDOW = 4
BATCH_BYTES = 16 << 20
BATCH_KEY = ["part", "batch"]


class WindowRouter:
    """Routes texts to benchmark ``excerpts``, which have the columns ``part``, ``text`` and ``window_size`` (words)."""

    def __init__(
        self,
        excerpts: DataFrame,
        max_slots: int = MAX_SLOTS,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._excerpts = excerpts
        self._max_slots = max_slots
        self._batch_bytes = batch_bytes
        self._sizes = [
            size for (size,) in excerpts.select("window_size").distinct().collect()
        ]
        hashes = map_texts(
            "text", partial(_hash_longest_windows, max(self._sizes)), "array<bigint>"
        )
        windows = excerpts.select("part", explode_outer(hashes).alias("window"))
        self._windows = materialize(
            windows.groupBy("window").agg(collect_set("part").alias("parts")), "windows"
        )

    def sieve(self) -> Column:
        """Return a struct for ``text``: ``n_words`` and the distinct ``windows`` hashes that pass the Bloom filter."""
        n_slots = min(SLOTS_PER_WINDOW * self._windows.count(), self._max_slots)
        find_candidates = partial(
            _find_candidate_windows,
            BloomFilter.of(self._windows.select("window"), n_slots),
            self._sizes,
        )
        return map_texts(
            "text", find_candidates, "struct<n_words: bigint, windows: array<bigint>>"
        )

    def batches(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Assign candidate texts to batches, and return the batched rows and the number of batches.

        ``candidates`` has a unique ``key``, a ``text`` and the ``windows`` that passed the Bloom filter.

        A batch holds all excerpts of one partition, with a null key, and a bounded subset of the texts that share a
        window with them. A partition that overlaps with much of the corpus is therefore replicated across many batches.
        """
        size = (octet_length("text") + ROW_BYTES).alias("size")
        candidate_windows = candidates.select(
            "key", size, explode("windows").alias("window")
        )
        matches = salted_join(
            candidate_windows, self._windows, ["window"], "key", "inner"
        )
        routes = materialize(
            matches.select("key", "size", explode("parts").alias("part")).distinct(),
            "routes",
        )
        n_batches = ceil(F.sum("size") / self._batch_bytes).alias("n_batches")
        batch_counts = materialize(routes.groupBy("part").agg(n_batches), "demand")

        assigned = salted_join(routes, batch_counts, ["part"], "key").withColumn(
            "batch", pmod(xxhash64("key"), "n_batches")
        )
        texts = assigned.select(*BATCH_KEY, "key").join(
            candidates.select("key", "text").hint("merge"), "key"
        )
        batch_ids = explode(sequence(lit(0), col("n_batches") - 1))
        replicated = (
            self._excerpts.join(batch_counts, "part")
            .withColumn("batch", batch_ids)
            .drop("n_batches")
        )
        return (
            replicated.unionByName(texts, allowMissingColumns=True),
            batch_counts.agg(F.sum("n_batches")).first()[0] or 0,
        )


def _hash_longest_windows(window_words: int, texts: list[bytes]) -> list[np.ndarray]:
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    return [
        rolling_hashes(words.hashes[start:end], min(end - start, window_words)).view(
            np.int64
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _find_candidate_windows(
    known: BloomFilter, sizes: Sequence[int], texts: list[bytes]
) -> list[tuple]:
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    candidates = []
    for starts, unsigned_hashes in map(words.windows, sizes):
        hashes = unsigned_hashes.view(np.int64)
        is_candidate = known.passes(hashes)
        candidates.append((words.owners[starts[is_candidate]], hashes[is_candidate]))
    rows, hashes = map(np.concatenate, zip(*candidates))
    order = np.argsort(rows)
    rows, hashes = distinct_per_row(rows[order], hashes[order])
    return list(
        zip(
            words.counts.tolist(),
            np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts)))),
        )
    )
