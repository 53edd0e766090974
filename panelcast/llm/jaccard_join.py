"""Exact Jaccard self-join on word shingles, using size-banded tiles and a bitmap filter (Sandes et al., 2020).

1. Compute each shingle's document frequency and the first document that contains it, called its *leader*. Similar sets
   share one of their rarest shingles (prefix filtering; Chaudhuri et al., 2006), so the leaders of those shingles serve
   as blocking keys. Most documents have too many unique shingles to match anything and are pruned here.
2. Deduplicate identical sets. For each leader, group the sets into size bands and split oversized bands into tiles.
3. Filter each tile using only hashed bitmaps. Their Hamming distance gives an upper bound on the overlap of two sets.
4. Fetch the sets that still have a candidate match and verify them by intersecting their sorted arrays.

Tiles emit one row per member, never per pair. Shingles are compared by their 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelcast.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    concat_ranges,
    slice_by_size,
)
from panelcast.llm.bloom import bloom_filter_by_ids
from panelcast.llm.components import (
    TILE_LINKS_SCHEMA,
    TileLinkAccumulator,
    connected_components,
    copy_classes,
    with_components,
)
from panelcast.llm.partitioning import Columns, rows_to_columns, map_groups, salted_join
from panelcast.llm.shards import SHARD_BYTES, Census, Shard, Shards
from panelcast.llm.storage import materialize
from panelcast.llm.text import LOWER_CASE_WORDS, TokenizedTexts

# Approximate upper limit on the shingles per block, regardless of set size.
BLOCK_SHINGLES = 1_000_000
PIVOTS = 16
BAND_KEYS = ["leader", "band"]
TILE_KEYS = [*BAND_KEYS, "low_block", "high_block"]

_PROFILE_COLUMNS = [
    "doc_id",
    "n_shingles",
    "content",
    "leaders",
    "hosted",
    "bitmap",
    "shared",
]
_PROFILE_SCHEMA = """
    doc_id bigint, n_shingles bigint, content binary,
    leaders array<bigint>, hosted array<bigint>, bitmap binary, shared binary"""
_CANDIDATE_SCHEMA = """
    leader bigint, band int, low_block int, high_block int,
    content binary, node bigint, copies bigint, seat int, partners binary"""


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    def reached(self, size_sums: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its total size and symmetric difference size."""
        twice_intersection = size_sums - diff_sizes
        twice_union = size_sums + diff_sizes
        return (
            twice_intersection * self.threshold.denominator
            >= twice_union * self.threshold.numerator
        )

    def probing_prefix(self, size: int) -> int:
        """Return the probing prefix length: a set shares one of this many rarest shingles with any match."""
        return size - math.ceil(size * self.threshold) + 1

    def hosting_prefix(self, size: int) -> int:
        """Return the indexing prefix length: like ``probing_prefix``, but only for matches of equal or larger size."""
        return size - math.ceil(size * 2 * self.threshold / (1 + self.threshold)) + 1

    @property
    def band_ratio(self) -> float:
        """Size ratio between bands. It exceeds that of any matching pair, so matches are at most one band apart."""
        return 1.001 * max(float(1 / self.threshold), 1.1)


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text`` and ignores other columns. Text is split on ASCII whitespace and A-Z is lowercased.
    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its connected component) and
    ``n_links`` (number of directly linked rows). ``block_rows`` and ``shard_bytes`` only affect task size.

    A text shorter than ``shingle_words`` becomes a single shingle. A null or blank text has no shingles and no links.
    Long texts are not truncated. The threshold is inclusive. Duplicate rows are counted and returned separately. Rows
    with a null id are dropped, and empty input produces empty output.
    """
    join = _JaccardJoin(docs, shingle_words, threshold, block_rows, shard_bytes)
    return join.result(join.links(join.members.withColumn("is_open", lit(True))))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``jaccard_join`` result without ``n_links``, scaling linearly on large groups of near duplicates.

    Each oversized band is first compared against a few pivot members, which connects most of such a group. Then, in
    every band, only members outside the band's largest component are compared against the rest.
    """
    join = _JaccardJoin(docs, shingle_words, threshold, block_rows, shard_bytes)
    pivot_spacing = ceil(count("*") / min(PIVOTS, block_rows)).alias("spacing")
    band_sizes = join.members.groupBy(BAND_KEYS).agg(
        _n_blocks(lit(True), block_rows).alias("n_blocks"), pivot_spacing
    )
    large_bands = materialize(band_sizes.filter(col("n_blocks") > 1), "crowded-bands")
    if large_bands.isEmpty():
        return join.result(
            join.links(join.members.withColumn("is_open", lit(True)))
        ).drop("n_links")

    is_pivot = pmod(xxhash64("node"), "spacing") == 0
    large_band_members = salted_join(
        join.members, large_bands, BAND_KEYS, "content", "inner"
    )
    large_band_members = materialize(
        large_band_members.withColumn("is_open", is_pivot), "crowds"
    )
    large_band_sets = bloom_filter_by_ids(
        join.sets, large_band_members.select(col("node").alias("doc_id"))
    )
    pivot_links = materialize(
        join.links(large_band_members, large_band_sets), "first-links"
    )
    roots = connected_components(pivot_links.select("node", "root"))
    members = materialize(
        join.members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        "members",
    )
    component_sizes = (
        members.groupBy(*BAND_KEYS, "root").count().filter(col("count") > 1)
    )
    largest = component_sizes.groupBy(BAND_KEYS).agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    outside_largest = ~col("root").eqNullSafe(col("largest"))
    flagged = materialize(
        salted_join(members, largest, BAND_KEYS, "content").withColumn(
            "is_open", outside_largest
        ),
        "stragglers",
    )
    return join.result(pivot_links.union(join.links(flagged))).drop("n_links")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Rows that share an id are treated as one document and are kept or dropped together. The remaining rows are
    deduplicated on ``doc_id`` and ``text``.
    """
    canonical_ids = (
        near_duplicate_groups(docs, **settings)
        .filter(col("doc_id") == col("component_id"))
        .select("doc_id")
    )
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


class _JaccardJoin:
    """Join state: the distinct shingle sets that could have a match, and the size bands they are compared in.

    For each of its leaders, a set appears in ``members`` twice: in its own band and, as a probe only, in the one below.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        block_rows: int,
        shard_bytes: int,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word."
            )
        self._similarity = similarity = _Similarity(
            shingle_words, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._block_rows = block_rows
        shards = Shards.of(docs, shard_bytes)
        census = Census.sieve(shards, np.add, np.minimum)
        rarities = census.answer(
            census.take(shards, partial(_shingle_postings, similarity)),
            _rarity_and_leader,
        )
        self._profiles = materialize(
            shards.map(
                partial(_profiles, similarity, census), _PROFILE_SCHEMA, rarities
            ),
            "sets",
        )

        self._classes = copy_classes(self._profiles, "doc_id")
        self.sets = self._profiles.filter(isnotnull("bitmap"))
        if shards.heavy_ids is not None:
            # Duplicate rows can span several shards, each of which emits its own profile.
            self.sets = self.sets.dropDuplicates(["content", "doc_id"])
        signatures = self.sets.drop("shared").withColumnRenamed("doc_id", "node")
        size_band = floor(log(similarity.band_ratio, "n_shingles")).cast("int")
        self.members = (
            materialize(
                signatures.join(self._classes, ["content", "node"]), "signatures"
            )
            .withColumn("leader", explode("leaders"))
            .withColumn("band", explode(F.array(size_band, size_band - 1)))
            .withColumn(
                "is_host",
                (col("band") == size_band) & array_contains("hosted", col("leader")),
            )
            .drop("leaders", "hosted")
        )

    def links(self, members: DataFrame, sets: DataFrame | None = None) -> DataFrame:
        """Compute tile links for pairs with at least one ``is_open`` member. ``sets`` can narrow the shingle lookup."""
        tiles = _assign_tiles(members, self._block_rows)
        candidates = map_groups(
            tiles,
            TILE_KEYS,
            partial(_filter_by_bitmaps, self._similarity),
            _CANDIDATE_SCHEMA,
        )
        # Prevent a broadcast join: near-duplicate sets are far larger in memory than their stored size suggests.
        shingle_sets = (
            (self.sets if sets is None else sets)
            .drop("bitmap")
            .withColumnRenamed("doc_id", "node")
            .hint("merge")
        )
        candidate_sets = candidates.join(shingle_sets, ["content", "node"])
        return map_groups(
            candidate_sets,
            TILE_KEYS,
            partial(_verify, self._similarity),
            TILE_LINKS_SCHEMA,
        )

    def result(self, links: DataFrame) -> DataFrame:
        return with_components(
            self._profiles.select("doc_id", "n_shingles", "content"),
            "doc_id",
            self._classes,
            links,
        )


def _shingle_sets(shard: Shard, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel flat arrays of row indices and shingle hashes, sorted and deduplicated within each row."""
    words = TokenizedTexts(shard.texts, LOWER_CASE_WORDS)
    window_starts, shingles = words.windows(shingle_words)
    rows = words.owners[window_starts]
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    text_hashes = np.array(
        [
            xxh3_64_intdigest(words.joined(*words.bounds[row : row + 2]))
            for row in short_rows
        ],
        np.uint64,
    )
    positions = np.searchsorted(rows, short_rows)
    return distinct_per_row(
        np.insert(rows, positions, short_rows),
        np.insert(shingles, positions, text_hashes),
    )


def _shingle_postings(similarity: _Similarity, shard: Shard) -> tuple[np.ndarray, ...]:
    rows, shingles = _shingle_sets(shard, similarity.shingle_words)
    return (
        shingles,
        np.ones(len(rows), np.uint8),
        rows.astype(np.int64) + (shard.number << 24),
    )


def _rarity_and_leader(
    n_holders: np.ndarray, first_holder: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket document frequencies by log2, so a near-duplicate group's shingles sort together under one leader."""
    return np.log2(n_holders).astype(np.uint8), np.where(n_holders > 1, first_holder, 0)


def _profiles(
    similarity: _Similarity, census: Census, shard: Shard, rarities: pa.Table
) -> Columns:
    """Build a shingle profile for each row.

    Every row gets its set size, rows that could have a match get a digest, and the first row per digest gets the set.
    """
    rows, shingles = _shingle_sets(shard, similarity.shingle_words)
    freq_buckets, leaders = census.look_up(rarities, shingles, n_columns=2)
    is_shared = freq_buckets > 0
    bounds = np.searchsorted(rows, np.arange(shard.rows.num_rows + 1)).tolist()
    unshared_counts = np.bincount(
        rows[~is_shared], minlength=shard.rows.num_rows
    ).tolist()
    profiles, seen = [], set()
    for doc_id, start, end, n_unshared in zip(
        shard["doc_id"].tolist(), bounds, bounds[1:], unshared_counts
    ):
        size = end - start
        digest = None
        set_fields = (None,) * 4
        if size and n_unshared < similarity.probing_prefix(size):
            digest = xxh3_128_digest(shingles[start:end].tobytes())
        if digest and digest not in seen:
            seen.add(digest)
            shared = start + np.flatnonzero(is_shared[start:end])
            sorted_leaders = leaders[shared][
                np.lexsort((leaders[shared], freq_buckets[shared]))
            ].astype(np.int64)
            set_fields = (
                np.unique(
                    sorted_leaders[: similarity.probing_prefix(size) - n_unshared]
                ),
                np.unique(
                    sorted_leaders[
                        : max(similarity.hosting_prefix(size) - n_unshared, 0)
                    ]
                ),
                _build_bitmap(shingles[shared]),
                shingles[shared].tobytes(),
            )
        profiles.append((doc_id, size, digest, *set_fields))
    return rows_to_columns(profiles, _PROFILE_COLUMNS)


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap. Each shingle flips one bit, so Hamming distance is at most the symmetric difference size."""
    n_bits = max(64, 2 << len(shingles).bit_length())
    flips = np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(flips % 2 == 1).tobytes()


def _n_blocks(condition: Column, block_rows: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the band members matching ``condition``."""
    n_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
    return ceil(
        greatest(count_if(condition) / block_rows, n_shingles / BLOCK_SHINGLES)
    ).cast("int")


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each band into blocks, ``is_open`` members first, and pair each open block with every block."""
    is_open = col("is_open")
    n_open = col("n_open")
    n_settled = col("n_settled")
    bands = members.groupBy(BAND_KEYS).agg(
        _n_blocks(is_open, block_rows).alias("n_open"),
        _n_blocks(~is_open, block_rows).alias("n_settled"),
        ((count("*") > 1) & bool_or("is_host") & bool_or(is_open)).alias("has_pairs"),
    )
    content_hash = xxhash64("content")
    block = (
        when(is_open, pmod(content_hash, n_open))
        .otherwise(n_open + pmod(content_hash, n_settled))
        .cast("int")
    )
    n_paired_blocks = when(is_open, n_open + n_settled).otherwise(n_open)
    return (
        salted_join(members, bands.filter("has_pairs"), BAND_KEYS, "content", "inner")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            *TILE_KEYS,
            "block",
            "content",
            "node",
            "copies",
            "n_shingles",
            "is_host",
            "bitmap",
        )
    )


def _filter_by_bitmaps(similarity: _Similarity, tile: pa.Table) -> Columns:
    """Return the members that still have a candidate match after the size and bitmap filters.

    ``seat`` is the member's index in the sorted tile, and ``partners`` holds the indices of its candidates after it.
    """
    tile = tile.sort_by([("block", "ascending"), ("content", "ascending")])
    sizes, is_host, blocks = (
        tile[name].to_numpy() for name in ("n_shingles", "is_host", "block")
    )
    # XOR-folding a bitmap is equivalent to building it with fewer bits, so all can be reduced to a common width.
    raw_bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    width = min(map(len, raw_bitmaps))
    bitmaps = np.stack(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in raw_bitmaps]
    )

    high_start = np.searchsorted(blocks, tile["high_block"][0].as_py())
    partners = [b""] * len(sizes)
    is_candidate = np.zeros(len(sizes), bool)
    for i in np.flatnonzero(blocks[:-1] == tile["low_block"][0].as_py()):
        others = slice(max(i + 1, high_start), None)
        hamming_distances = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        min_diff_sizes = np.maximum(hamming_distances, np.abs(sizes[others] - sizes[i]))
        may_match = similarity.reached(sizes[others] + sizes[i], min_diff_sizes) & (
            is_host[others] | is_host[i]
        )
        if may_match.any():
            partners[i] = (
                (others.start + np.flatnonzero(may_match)).astype(np.int32).tobytes()
            )
            is_candidate[i] = True
            is_candidate[others] |= may_match
    indices = np.flatnonzero(is_candidate)
    candidates = tile.select([*TILE_KEYS, "content", "node", "copies"]).take(indices)
    return dict(
        zip(candidates.column_names, candidates.columns),
        seat=indices,
        partners=[partners[i] for i in indices],
    )


def _verify(similarity: _Similarity, tile: pa.Table) -> Columns:
    tile = tile.sort_by("seat")
    partners = [
        np.frombuffer(indices, np.int32) for indices in tile["partners"].to_pylist()
    ]
    left = np.repeat(np.arange(len(partners)), [len(indices) for indices in partners])
    right = np.searchsorted(tile["seat"].to_numpy(), np.concatenate(partners))
    is_new = ~_shares_smaller_leader(tile, left, right)
    left, right = left[is_new], right[is_new]

    sizes = tile["n_shingles"].to_numpy()
    shared = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shared"].to_pylist()
    ]
    deltas = _diff_from_majority(shared)
    delta_sizes = sizes + [
        len(delta) - len(shingles) for delta, shingles in zip(deltas, shared)
    ]
    diff_sizes = (
        delta_sizes[left]
        + delta_sizes[right]
        - 2 * _intersection_sizes(deltas, left, right)
    )
    is_match = similarity.reached(sizes[left] + sizes[right], diff_sizes)
    links = TileLinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    links.add(left[is_match], right[is_match])
    return links.columns()


def _shares_smaller_leader(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair is also compared under a smaller leader, whose tile counts the link instead."""
    leader = tile["leader"][0].as_py()
    n_members = tile.num_rows
    smaller_leaders = [
        row[row < leader]
        for name in ("hosted", "leaders")
        for row in tile[name].to_numpy()
    ]
    index_side = np.concatenate([left, right])
    probe_side = np.concatenate([right, left]) + n_members
    return (
        _intersection_sizes(smaller_leaders, index_side, probe_side)
        .reshape(2, -1)
        .any(axis=0)
    )


def _diff_from_majority(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference from the shingles found in a majority of the sets.

    These deltas have the same pairwise symmetric differences as the original sets but are much smaller.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    return [
        np.setxor1d(shingle_set, majority, assume_unique=True) for shingle_set in sets
    ]


def _intersection_sizes(
    arrays: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sorted arrays, binary-searching the right for the left's values."""
    sizes = np.array([len(array) for array in arrays])
    counts = np.zeros(len(left), np.int64)
    if not sizes[left].any():
        return counts
    distinct, ranks = np.unique(np.concatenate(arrays), return_inverse=True)
    # Encode (array index, value rank) as a composite key so that the concatenated arrays are globally sorted.
    sorted_keys = np.repeat(np.arange(len(arrays)), sizes) * len(distinct) + ranks
    starts = sizes_to_offsets(sizes)
    for batch in slice_by_size(sizes[left], BLOCK_SHINGLES):
        n_probes = sizes[left[batch]]
        pair_indices = np.repeat(np.arange(len(n_probes)), n_probes)
        probe_keys = (
            right[batch][pair_indices] * len(distinct)
            + ranks[concat_ranges(starts[left[batch]], n_probes)]
        )
        hits = (
            sorted_keys.take(np.searchsorted(sorted_keys, probe_keys), mode="clip")
            == probe_keys
        )
        counts[batch] = np.bincount(pair_indices[hits], minlength=len(n_probes))
    return counts
