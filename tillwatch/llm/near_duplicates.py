"""Near-duplicate detection by min-max hashing (Ji et al., 2013), with every match verified on full shingle sets.

Each permutation of a document's shingles yields two signature values, the minimum and the maximum, so it takes half as
many permutations as plain MinHash. Each value matches between two documents with probability equal to their Jaccard
similarity. Documents that match on an entire band of values share an LSH bucket.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are first deduplicated to a single representative.
2. Each bucket member is compared only with the member with the smallest id. This usually connects the whole bucket.
3. Members of buckets that still span multiple components go through an exact similarity join with prefix and
   positional filtering (Xiao et al., 2008). Documents that only share boilerplate are filtered out before pairing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    floor,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.arrays import distinct, mix64, lengths_to_offsets, window_hashes
from tillwatch.llm.components import connected_components, ordered_pair, with_components
from tillwatch.llm.frames import (
    join_ids,
    join_summary,
    map_texts,
    apply_preserving_columns,
)
from tillwatch.llm.texts import Texts
from tillwatch.storage import materialize, temporary_folder, write_table

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "set_key": pa.binary(), "buckets": pa.list_(pa.int64())}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"set_key": pa.binary(), "shingles": pa.list_(pa.int64())}
)

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing parameters: shingle length, Jaccard threshold and signature size.

    With 32 bands of two permutations (four values per band), the probability that a pair shares no bucket is about
    5e-6 at the threshold of 0.75, and about 5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    n_bands: int = 32
    permutations_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.permutations_per_band) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        lowercased = texts.ascii_lower()
        words = lowercased.words()
        return [
            distinct(
                window_hashes(
                    word_hashes, min(max(len(word_hashes), 1), self.shingle_words)
                )
            )
            for word_hashes in np.split(lowercased.hashes(words), words.offsets[1:-1])
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum hash for each set and permutation. Empty sets get zeros."""
        n_permutations = self.n_bands * self.permutations_per_band
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        values = mix64(np.concatenate(sets)).astype(np.uint32)
        starts = offsets[non_empty]
        signatures = np.zeros((len(sets), n_permutations, 2), np.uint32)
        seeds = mix64(np.arange(1, n_permutations + 1)).view(np.uint32).reshape(-1, 2)
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(seeds):
            # An affine map with an odd multiplier is a permutation of the 32-bit integers.
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each set and band: a hash of the band's index and values."""
        bands = (
            self.signatures(sets)
            .view(np.uint64)
            .reshape(len(sets), self.n_bands, self.permutations_per_band)
        )
        keys = mix64(np.arange(self.n_bands))
        for min_max in np.moveaxis(bands, 2, 0):
            keys = mix64(keys ^ min_max)
        return keys.view(np.int64)


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Group documents whose ASCII-lowercased word shingle sets meet the Jaccard threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether the two ids are equal) for each row. A text shorter than one shingle is treated as a single shingle.

    Null or empty texts have no shingles and match nothing. Rows with a null ``doc_id`` also match nothing; they get a
    null component and are kept. Rows that share an id are treated as one document with multiple texts, and each gets
    an output row. Texts are never truncated. Empty input produces empty output, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        table_ids = count()

        def save(df: DataFrame) -> DataFrame:
            return write_table(df, f"{temp_dir}/{next(table_ids)}")

        sketches = save(_compute_sketches(docs, hasher))
        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        canonical = eligible.groupBy("set_key").agg(
            F.min("doc_id").alias("low"), F.first("buckets").alias("buckets")
        )
        exact_pairs = join_summary(
            eligible.select("set_key", col("doc_id").alias("high")),
            canonical,
            "set_key",
        )
        exact_pairs = exact_pairs.filter(col("high") > col("low")).select("high", "low")

        members = save(
            _find_shared_buckets(canonical.withColumnRenamed("low", "doc_id"))
        )
        sets = save(
            _compute_shingle_sets(
                join_ids(docs, save(members.select("doc_id").distinct()), "left_semi"),
                hasher,
            )
        )
        leader_pairs = members.filter(col("doc_id") > col("leader")).select(
            *ordered_pair("doc_id", "leader")
        )
        components = connected_components(
            _confirmed(leader_pairs, sets, hasher.threshold).union(exact_pairs), save
        )

        unresolved_sets = save(
            sets.join(_find_cross_component_docs(members, components), "doc_id")
        )
        candidate_pairs = _generate_candidate_pairs(
            save(_build_prefix_index(unresolved_sets, hasher.threshold)), save
        )
        missed_pairs = save(
            _confirmed(candidate_pairs, unresolved_sets, hasher.threshold)
        )
        if not missed_pairs.isEmpty():
            components = connected_components(missed_pairs.union(components), save)

        is_canonical = col("doc_id").eqNullSafe(col("component_id"))
        result = with_components(
            sketches.select("doc_id", "n_shingles"), components
        ).withColumn("kept", is_canonical)
        return materialize(result, "components")


def remove_near_duplicates(
    docs: DataFrame, hasher: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one row per group found by ``find_near_duplicates``, preserving all columns.

    If several rows share a kept id, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    id_counts = (
        find_near_duplicates(docs, hasher)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicate-ids"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")

    def deduplicate(df: DataFrame) -> DataFrame:
        unique = join_ids(df, duplicate_ids.select("doc_id"), "left_anti")
        if repeated_ids.isEmpty():
            return unique
        first = min_by(struct(*df.columns), struct("text")).alias("row")
        return unique.unionByName(
            join_ids(df, repeated_ids, "left_semi")
            .groupBy("doc_id")
            .agg(first)
            .select("row.*")
        )

    return apply_preserving_columns(docs, deduplicate)


def _hash_shingle_sets(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _compute_sketches(docs: DataFrame, hasher: MinMaxHashing) -> DataFrame:
    def sketch_batch(texts: Texts) -> list:
        sets = hasher.shingle_sets(texts)
        return [
            [len(shingles) for shingles in sets],
            _hash_shingle_sets(sets),
            list(hasher.buckets(sets)),
        ]

    return map_texts(docs, sketch_batch, _SKETCH_SCHEMA)


def _compute_shingle_sets(docs: DataFrame, hasher: MinMaxHashing) -> DataFrame:
    def extract_shingles(texts: Texts) -> list:
        sets = hasher.shingle_sets(texts)
        return [
            _hash_shingle_sets(sets),
            [shingles.view(np.int64) for shingles in sets],
        ]

    return map_texts(docs, extract_shingles, _SHINGLE_SET_SCHEMA)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple documents, with each bucket's smallest id as ``leader``."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return join_summary(
        members, id_ranges.filter(col("last") > col("leader")).drop("last"), "bucket"
    )


def _find_cross_component_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with a document from another component.

    Each bucket's leader is excluded because it has already been compared with every member.
    """
    non_leaders = with_components(
        members.filter(col("doc_id") > col("leader")), components
    )
    mixed_buckets = (
        non_leaders.groupBy("bucket").agg(_has_multiple_components()).filter("mixed")
    )
    return (
        join_summary(non_leaders, mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "component_id")
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    high, low = (
        sets.select("doc_id", "shingles").toDF(side, f"{side}_set")
        for side in ("high", "low")
    )
    n_common = F.size(array_intersect("high_set", "low_set")).cast("long")
    total_size = F.size("high_set").cast("long") + F.size("low_set")
    meets_threshold = (
        n_common * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return (
        pairs.distinct()
        .join(high, "high")
        .join(low, "low")
        .filter(meets_threshold)
        .select("high", "low")
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of prefix shingles for finding similar sets across components.

    Only shingles that occur in multiple components can link two of them. With these sorted by ascending frequency,
    the overlap of two sets is at most the number remaining in either set at their first common shingle. This gives
    ``reach``, the maximum size of a set that can first match there. A set of mostly unique shingles has no entries.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_cols = ["doc_id", "set_key", "component_id", "size"]
    size = col("size")
    postings = sets.withColumn("size", F.size("shingles").cast("long"))
    postings = postings.select(*set_cols, explode("shingles").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), _has_multiple_components())
        .filter("mixed")
    )
    rarest_first = sort_array(collect_list(struct("n_holders", "shingle")))[
        "shingle"
    ].alias("shared")
    sorted_sets = (
        join_summary(postings, shared, "shingle").groupBy(*set_cols).agg(rarest_first)
    )
    ranked = sorted_sets.withColumn("n_shared", F.size("shared").cast("long"))
    ranked = ranked.select(
        *set_cols, "n_shared", posexplode("shared").alias("place", "shingle")
    )
    n_left = col("n_shared") - col("place")
    size_limit = (floor(n_left * (numerator + denominator) / numerator) - size).alias(
        "reach"
    )
    return ranked.filter(n_left * denominator >= size * numerator).select(
        "shingle", "doc_id", "component_id", size, size_limit
    )


def _generate_candidate_pairs(prefixes: DataFrame, save: Materializer) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and fit within each other's size limit (``reach``).

    Three lossless pruning rules avoid a full self-join on frequent shingles. A posting is dropped if even the smallest
    set exceeds its limit, or if its own size exceeds every limit. The smaller set of a pair must be within its own
    limit, which is rare. Members of the shingle's largest component are never joined with each other.
    """
    size, size_limit = col("size"), col("reach")
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    stats = prefixes.groupBy("shingle", "component_id").agg(
        F.count("*").alias("n_holders"), *bounds
    )
    summary = stats.groupBy("shingle").agg(
        F.max(struct("n_holders", "component_id"))["component_id"], *bounds
    )
    postings = join_summary(
        prefixes,
        summary.toDF("shingle", "largest", "least_size", "most_reach"),
        "shingle",
    )
    postings = postings.filter(
        (size_limit >= col("least_size")) & (size <= col("most_reach"))
    )
    postings = save(
        postings.select(
            *prefixes.columns,
            (col("component_id") == col("largest")).alias("in_largest"),
        )
    )

    join_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    smaller = postings.filter(size <= size_limit)
    larger = postings.withColumn("in_largest", explode(join_flags))
    return (
        smaller.alias("one")
        .join(larger.alias("other"), ["shingle", "in_largest"])
        .filter("one.component_id <> other.component_id")
        .filter("other.size BETWEEN one.size AND one.reach AND one.size <= other.reach")
        .select(*ordered_pair("one.doc_id", "other.doc_id"))
    )


def _has_multiple_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("mixed")
