"""Near-duplicate clustering using an inverted index over MinHash signatures.

Each distinct shingle set is indexed by its signature's (coordinate, value) pairs. Two sets that
collide on ``min_matches`` coordinates must share one of their shortest posting lists, their
*prefix*. Prefix filtering merges only those lists and checks the remaining coordinates only for
the resulting candidates. Sets already in the same connected component are also skipped, so a
cluster of duplicates is never expanded into all pairs.

Pages built from the same template often collide without being near duplicates. Before comparing
such sets, we count how many of each set's shingles also occur in another component. This is an
exact upper bound on overlap and prunes most candidates. Texts are fetched only for the remaining
pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import texts as tx
from orderlake.llm.tables import document_key, join_document_results
from orderlake.operators.graphs import connected_components
from orderlake.operators.joins import lookup, union_by_name, disable_broadcast
from orderlake.workspace import ScratchSpace

_OF_HOST, _SPARSE = 1, 2


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        coordinates: Signature length.
        miss_rate: Maximum false negative rate for a pair exactly at the threshold.
        block_size: Approximate number of documents compared in one group. Bounds memory usage
            without affecting the result.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_size: int = 128

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct lowercase word shingles as sorted 64-bit hashes."""
        words = tx.split_words(texts)
        pad = self.shingle_words - 1
        ids, vocabulary = words.numbered()
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        padded_hashes = np.zeros(len(ids) + pad * (len(texts) + 1), np.uint64)
        padded_hashes[np.arange(len(ids)) + pad * words.owners] = np.fromiter(
            hashes, np.uint64
        )[ids]
        shingles = np.zeros(len(padded_hashes) - pad, np.uint64)
        for offset in range(self.shingle_words):
            shingles = tx.mixed(
                shingles + padded_hashes[offset : offset + len(shingles)]
            )
        starts = words.bounds[:-1] + pad * np.arange(len(texts))
        sizes = np.maximum(words.counts - pad, words.counts > 0)
        sorted_rows = (
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        )
        return [row[tx.run_starts(row)] for row in sorted_rows]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per set, encoding each (coordinate, value) pair as an integer.

        The value is the full hash of the shingle that ranks first under the coordinate's
        permutation. The minimum itself has too few bits to avoid accidental collisions in a large
        corpus.
        """
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = (
            tx.mixed(coordinates + tx.GOLDEN_RATIO_64).astype(np.uint32)[:, None] | 1
        )
        values = np.zeros((len(sets), self.coordinates), np.uint64)
        for row, shingles in zip(values, sets):
            if len(shingles):
                low_bits = shingles.astype(np.uint32) | 1
                step = max(1, (1 << 18) // len(shingles))
                for i in range(0, self.coordinates, step):
                    row[i : i + step] = shingles[
                        (multipliers[i : i + step] * low_bits).argmin(1)
                    ]
        return (values + coordinates).view(np.int64)

    def reaches(self, overlap, size, other_size):
        """Check whether ``overlap`` meets the Jaccard threshold. Accepts Columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self.reaches(overlap, len(left), len(right))


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if their signatures have enough collisions and their exact Jaccard
    similarity meets the threshold. ``component_id`` is the minimum ID in the connected component,
    and ``kept`` flags every row with that ID, including duplicates. A null ID is chosen only if
    the component has no other ID. Texts without words have no shingles and are never linked.
    Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the minimum ID per component.

    The input schema is preserved. Texts without words are singletons, so all of them are kept.
    """
    retained = _assign_components(docs, minhash).where(
        F.col("kept") & F.col("component").isNotNull()
    )
    canonical = retained.groupBy("component").agg(
        F.min("doc_key").alias("doc_key"), F.count("*")
    )
    joined = join_document_results(docs, canonical.toDF("component", "doc_key", "ties"))
    is_blank = ~F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    unique_rows = joined.where((F.col("ties") == 1) | is_blank)
    deduplicated_ties = joined.where(F.col("ties") > 1).dropDuplicates(["component"])
    return unique_rows.select("doc.*").union(deduplicated_ties.select("doc.*"))


def _assign_components(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.keep(
            docs.select(
                document_key(), _compute_signature(minhash).alias("set")
            ).select("doc_key", "set.*")
        )
        sets = scratch.keep(
            signatures.where(F.col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(
                F.min("doc_key").alias("doc_key"),
                F.min("doc_key.doc_id").alias("least_id"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("signature").alias("signature"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(docs, sets, minhash, scratch)
        members = sets.join(components, "node", "left").select(
            "set_key", "least_id", F.coalesce("component", "node").alias("component")
        )
        component_ids = members.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        assignments = lookup(members, component_ids, "component")
        doc_id = F.col("doc_key.doc_id")
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            doc_id
        )
        return scratch.result(
            lookup(signatures, assignments, "set_key", "left").select(
                "doc_key",
                doc_id,
                "n_shingles",
                "component",
                component_id.alias("component_id"),
                doc_id.eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_components(
    docs: DataFrame, sets: DataFrame, minhash: MinHashConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``sets`` that is a near-duplicate candidate."""
    signatures = sets["node", "doc_key", "n_shingles", "signature"]
    candidates = scratch.keep(
        _candidate_prefixes(sets, minhash).join(signatures, "node")
    )
    candidate_keys = disable_broadcast(candidates["doc_key", "node"])
    texts = lookup(docs.select(document_key(), "text"), candidate_keys, "doc_key")
    texts = scratch.keep(texts.drop("doc_key").dropDuplicates(["node"]))
    prefixes = candidates["node", "prefix", "leader"]

    def merge_components(components: DataFrame, groups: DataFrame) -> DataFrame:
        members = lookup(
            groups, disable_broadcast(candidates.drop("doc_key", "leader")), "node"
        )
        edges = _verified_edges(
            lookup(_colliding(members, minhash), disable_broadcast(texts), "node"),
            minhash,
        )
        mapping = connected_components(edges).toDF("component", "merged")
        component = F.coalesce("merged", "component").alias("component")
        return scratch.keep(
            lookup(components, mapping, "component", "left").select("node", component)
        )

    singletons = prefixes.withColumn("component", F.col("node"))
    components = merge_components(
        singletons["node", "component"],
        _blocks_by_leader(singletons, minhash.block_size),
    )
    unresolved, count = scratch.keep_counted(
        _cross_component_candidates(prefixes.join(components, "node"))
    )
    if count:
        unresolved, count = scratch.keep_counted(
            _filter_by_overlap(unresolved, texts, minhash, scratch)
        )
    if count:
        components = merge_components(
            components, _cross_component_block_pairs(unresolved, minhash.block_size)
        )
    return components


def _compute_signature(minhash: MinHashConfig) -> Column:
    def hash_texts(texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts)
        pairs = minhash.signatures(sets).ravel()
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_key": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "signature": pa.FixedSizeListArray.from_arrays(pairs, minhash.coordinates),
        }

    return tx.make_text_udf(
        hash_texts, "n_shingles long, set_key binary, signature array<long>"
    )("text")


def _candidate_prefixes(sets: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the sets with enough collisions to be candidates, along with their ``prefix``.

    ``leader`` is the minimum node ID in any of the prefix's posting lists.
    """
    postings = sets.select("node", F.explode("signature").alias("pair"))
    list_stats = postings.groupBy("pair").agg(
        F.count("*").alias("length"), F.min("node").alias("first")
    )
    candidates = (
        lookup(
            postings, disable_broadcast(list_stats.where(F.col("length") > 1)), "pair"
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "pair", "first"))).alias(
                "lists"
            )
        )
        .where(F.size("lists") >= minhash.min_matches)
    )
    shortest = F.slice("lists", 1, F.size("lists") - minhash.min_matches + 1)
    return candidates.select(
        "node",
        shortest["pair"].alias("prefix"),
        F.array_min(shortest["first"]).alias("leader"),
    )


def _blocks_by_leader(sets: DataFrame, block_size: int) -> DataFrame:
    """Group sets using ``leader`` as the blocking key, which finds most edges in one pass.

    Buckets larger than one block are hash-partitioned twice with different salts, so their blocks
    overlap and connect. They are also partitioned by each set's shortest posting list, which
    co-locates duplicates of a page when a bucket covers an entire template.
    """

    def add_block_counts(buckets: DataFrame) -> DataFrame:
        n_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
        sizes = buckets.groupBy("leader").agg(n_blocks, F.count("*").alias("size"))
        return lookup(buckets, sizes.where(F.col("size") > 1), "leader")

    buckets = add_block_counts(
        sets.select("node", "component", "leader", F.col("prefix")[0].alias("rarest"))
    )
    oversized = buckets.where(F.col("blocks") > 1)
    salted = union_by_name(
        [
            buckets.withColumn("deal", F.lit(1)),
            oversized.withColumn("deal", F.lit(2)),
            add_block_counts(
                oversized.selectExpr(
                    "node", "component", "rarest AS leader", "3 AS deal"
                )
            ),
        ]
    )
    block = F.pmod(F.xxhash64("node", "deal"), F.col("blocks"))
    return salted.select(
        "node", "component", F.xxhash64("leader", "deal", block).alias("group")
    )


def _cross_component_candidates(sets: DataFrame) -> DataFrame:
    """Return the sets in prefix posting lists that span multiple components.

    ``host`` is the largest component in each list. Lists with the same host are combined.
    """
    sizes = sets.groupBy("component").agg(F.count("*").alias("size"))
    postings = lookup(sets, sizes, "component").withColumn("pair", F.explode("prefix"))
    hosts = (
        postings.groupBy("pair")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("host"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
    )
    return (
        lookup(postings, hosts, "pair").select("host", "node", "component").distinct()
    )


def _filter_by_overlap(
    candidates: DataFrame,
    texts: DataFrame,
    minhash: MinHashConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep the candidates that share enough shingles with other components to allow a match.

    A set is ``sparse`` if it shares too few shingles to match a set of its own size. The smaller
    set in a matching pair is never sparse, so two sparse sets need not be compared.
    """

    def compute_shingles(texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts)
        offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
        }

    shingles_col = tx.make_text_udf(compute_shingles, "shingles array<long>")(
        "text"
    ).shingles.alias("shingles")
    nodes = (
        candidates.select("node", "component")
        .distinct()
        .join(disable_broadcast(texts), "node")
    )
    sets = scratch.keep(nodes.select("node", "component", shingles_col))
    size, n_shared = F.col("size"), F.col("count")
    postings = sets.withColumn("size", F.size("shingles"))
    postings = postings.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_flags = postings.groupBy("shingle").agg(
        F.min("component") < F.max("component")
    )
    shared_shingles = disable_broadcast(
        shingle_flags.toDF("shingle", "mixed").where("mixed")
    )
    counts = (
        lookup(postings, shared_shingles, "shingle", "semi")
        .groupBy("node", "size")
        .count()
    )
    is_sparse = (~minhash.reaches(n_shared, size, size)).alias("sparse")
    eligible = counts.where(minhash.reaches(n_shared, size, n_shared)).select(
        "node", is_sparse
    )
    return candidates.join(disable_broadcast(eligible), "node")


def _cross_component_block_pairs(sets: DataFrame, block_size: int) -> DataFrame:
    """Assign sets to block pairs that cover all possible matches for each host.

    ``kind`` is a bitmask recording whether a set is in the host component and whether it is sparse.
    Two sets are paired unless they have a flag in common.
    """
    in_host = F.col("component") == F.col("host")
    flags = F.when(in_host, _OF_HOST).otherwise(0) + F.when(
        F.col("sparse"), _SPARSE
    ).otherwise(0)
    sets = sets.withColumn("kind", flags)
    counts = sets.groupBy("host", "kind").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    other_counts = counts.toDF("host", "other_kind", "other_blocks")
    left = F.struct("kind", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    right = F.struct(
        F.col("other_kind").alias("kind"), F.col("other_block").alias("block")
    )
    block_pair_key = F.xxhash64("host", F.least(left, right), F.greatest(left, right))
    return (
        lookup(lookup(sets, counts, ["host", "kind"]), other_counts, "host")
        .where(F.col("kind").bitwiseAND(F.col("other_kind")) == 0)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select("node", "component", block_pair_key.alias("group"))
    )


def _colliding(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the members of each group with enough collisions with a member of another component.

    ``partners`` lists the matching earlier members, in descending order of collision count.
    """
    min_matches = minhash.min_matches

    def find_collisions(group: pa.Table) -> pa.Table:
        nodes, components, sizes = (
            group[n].to_numpy() for n in ("node", "component", "n_shingles")
        )
        signatures = group["signature"].combine_chunks().flatten().to_numpy()
        signatures = signatures.reshape(len(group), -1)
        postings: dict[int, int] = defaultdict(int)
        partners = []
        has_partner = np.zeros(len(group), bool)
        for probe, prefix in enumerate(group["prefix"].to_numpy()):
            candidate_mask = 0
            for pair in prefix.tolist():
                candidate_mask |= postings[pair]
                postings[pair] |= 1 << probe
            matches = _set_bit_indices(candidate_mask)
            max_overlap = np.minimum(sizes[matches], sizes[probe])
            passes_size_filter = minhash.reaches(
                max_overlap, sizes[matches], sizes[probe]
            )
            matches = matches[
                passes_size_filter & (components[matches] != components[probe])
            ]
            collisions = (signatures[matches] == signatures[probe]).sum(axis=1)
            matches = matches[
                np.argsort(-collisions)[: np.count_nonzero(collisions >= min_matches)]
            ]
            partners.append(nodes[matches])
            has_partner[matches] = has_partner[probe] = len(matches) > 0
        partner_lists = pa.array(partners, pa.list_(pa.int64()))
        rows = group.select(["group", "node", "component"]).append_column(
            "partners", partner_lists
        )
        return rows.filter(has_partner)

    schema = "group long, node long, component long, partners array<long>"
    return members.groupBy("group").applyInArrow(find_collisions, schema)


def _verified_edges(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return component edges ``(a, b)`` that connect all pairs passing the exact Jaccard check."""

    def verify_pairs(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        initial_labels = group["component"].to_numpy()
        labels = initial_labels.copy()
        sets = minhash.shingle_sets(group["text"])
        nodes = group["node"].to_numpy()
        sizes = np.array(list(map(len, sets)))
        shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
        n_shared = tx.segment_sums(
            np.bincount(shingles)[shingles] > 1, np.append(0, sizes.cumsum())
        )
        for probe, partners in enumerate(group["partners"].to_numpy()):
            matches = np.searchsorted(nodes, partners)
            max_overlap = np.minimum(n_shared[matches], n_shared[probe])
            for other in matches[
                minhash.reaches(max_overlap, sizes[matches], sizes[probe])
            ].tolist():
                if labels[other] != labels[probe] and minhash.confirms(
                    sets[probe], sets[other]
                ):
                    low, high = sorted((labels[other], labels[probe]))
                    labels[labels == high] = low
        return pa.table({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )

    return members.groupBy("group").applyInArrow(verify_pairs, "a long, b long")


def _set_bit_indices(mask: int) -> np.ndarray:
    packed = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
