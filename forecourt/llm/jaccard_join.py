"""Exact Jaccard similarity self-join over word n-grams, using vertical partitioning.

N-grams are ordered globally, rarest first. Pivots split that ordering into fragments, and thereby
each document's set into segments. The overlap of two documents is computed per fragment and summed
per pair, so no task ever needs a full set (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics", ICDE 2017).

Lossless filters prune the candidate pairs. Documents with too many unique n-grams are excluded
after one pass over a prefix of their set. Identical sets are deduplicated before the join. Prefix
filtering requires similar sets to share an n-gram early in the global ordering (Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008), while boilerplate sorts late.

Words are split on ASCII whitespace, and n-grams are compared by 64-bit hash. A text with fewer than
`n` words is a single n-gram. A null or blank text never matches. Duplicate rows and rows with a
null id are processed like any other, and columns other than `doc_id` and `text` are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.batches import to_list_array, slice_batches
from forecourt.llm.frames import document_key, join_sparse, stored
from forecourt.llm.shingles import iter_shingle_sets
from forecourt.operators.components import connected_components
from forecourt.operators.skew import join_skewed

# An n-gram's rank is its log frequency, followed by this many bits of its hash.
_HASH_BITS = 57
# A new fragment starts whenever the frequency bucket or this many leading hash bits change.
_PIVOT_BITS = 2
# The initial prefix filter must match one in this many n-grams of the required overlap.
_PREFIX_MIN_OVERLAP = 6
# Number of 64-bit words in a set's bitmap.
_BITMAP_WORDS = 16
# Approximate block size when splitting a frequent n-gram's posting list.
_BLOCK_HOLDERS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: Jaccard similarity of at least `threshold` over `n`-word shingle sets."""

    n: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if not (self.n >= 1 and 0 < self.threshold <= 1):
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of n-grams a set of this size must share with any match."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def links(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether `overlap` meets the threshold for these sizes, in integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus partitioned into fragments for a similarity self-join.

    `members` has each row's `key`, `n_shingles`, and a `node` id shared by rows with identical sets
    (null if the row cannot match). `segments` has each node's shared n-grams by fragment.
    """

    members: DataFrame
    segments: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> "JaccardJoin":
        texts = documents.select(document_key().alias("key"), "text")
        sketches = stored(_build_sketches(texts, similarity))
        nodes = stored(
            _filter_candidate_sketches(sketches)
            .groupBy("digest")
            .agg(F.min("key").alias("key"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = join_skewed(
            sketches.select("key", "n_shingles", "digest"),
            nodes.drop("key"),
            ["digest"],
            "left",
        )
        node_texts = join_sparse(texts, nodes.drop("digest"), nodes.count())
        shingle_sets = stored(
            _build_shingle_sets(
                node_texts.select("node", "text").dropDuplicates(["node"]), similarity
            )
        )
        return cls(
            members.drop("digest"),
            stored(_build_segments(shingle_sets, similarity)),
            similarity,
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's min id)."""
        members = self._with_components()
        min_ids = members.filter("component IS NOT NULL").groupBy("component")
        min_ids = min_ids.agg(F.min("key.doc_id").alias("smallest"))
        return join_skewed(members, min_ids, ["component"], "left").selectExpr(
            "key.doc_id", "n_shingles", "coalesce(smallest, key.doc_id) AS component_id"
        )

    def membership(self) -> DataFrame:
        """Map each row's `doc_id` to the `representative` of all documents with the same set."""
        return join_skewed(
            self.members, self._representatives(), ["node"], "left"
        ).selectExpr(
            "key.doc_id", "coalesce(representative, key.doc_id) AS representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: `doc_a`, `doc_b` (larger id), `jaccard`."""
        prefixes = self._prefixes().withColumn("component", col("node"))
        edges = self._links(self._pairs_across_components(prefixes))
        for side in "ab":
            edges = join_skewed(
                edges, self._representatives().toDF(side, f"id_{side}"), [side]
            )
        return edges.selectExpr(
            "least(id_a, id_b) AS doc_a", "greatest(id_a, id_b) AS doc_b", "jaccard"
        )

    def surplus(self) -> DataFrame:
        """Return each `key` with duplicate rows to drop; `is_first` marks a component's min key."""
        members = self._with_components().filter("component IS NOT NULL")
        key_counts = members.groupBy("component", "key").agg(count("*").alias("n_rows"))
        first_keys = key_counts.groupBy("component").agg(F.min("key").alias("first"))
        return (
            join_skewed(key_counts, first_keys, ["component"])
            .filter("key != first OR n_rows > 1")
            .selectExpr("key", "key = first AS is_first")
        )

    def _representatives(self) -> DataFrame:
        members = self.members.filter("node IS NOT NULL")
        return members.groupBy("node").agg(F.min("key.doc_id").alias("representative"))

    def _with_components(self) -> DataFrame:
        """Add `component` to `members` without enumerating all pairs within large clusters.

        Nodes sharing a prefix n-gram are first compared with one hub, which connects a cluster of
        near-duplicates in linear work. After that, only cross-component pairs need to be checked.
        """
        prefixes = stored(self._prefixes())
        star_components = stored(
            connected_components(self._links(self._stars(prefixes)))
        )
        prefixes = stored(
            _relabel(prefixes.withColumn("component", col("node")), star_components)
        )
        cross_edges = self._links(self._pairs_across_components(prefixes))
        for side in "ab":
            cross_edges = _relabel(cross_edges, star_components, side)
        members = _relabel(
            self.members.withColumn("component", col("node")), star_components
        )
        return stored(_relabel(members, connected_components(cross_edges)))

    def _prefixes(self) -> DataFrame:
        """Return each `rank` in a node's prefix, with the n-gram count from it onwards (`left`)."""
        size, remaining = col("size"), col("left")
        in_prefix = self.similarity.links(remaining, size, remaining)
        return (
            self.segments.filter(in_prefix)
            .select("node", "size", "left", posexplode("ranks").alias("at", "rank"))
            .selectExpr("rank", "node", "size", "left - at AS left")
            .filter(in_prefix)
        )

    def _stars(self, prefixes: DataFrame) -> DataFrame:
        """Pair each prefix n-gram's nodes with the one with the lowest share of rarer n-grams."""
        hub_priority = struct(
            (col("left") / col("size")).alias("share"), "size", "left", "node"
        )
        hubs = prefixes.groupBy("rank").agg(F.max(hub_priority).alias("hub"))
        return (
            join_skewed(prefixes, hubs, ["rank"])
            .filter("node != hub.node")
            .filter(self._could_meet("hub.left", "hub.size"))
            .selectExpr("hub.node AS a", "node AS b")
        )

    def _pairs_across_components(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate pairs across components, where `a` is the smaller set.

        Each node is first checked against a summary of every other component containing its n-gram.
        If a match is still possible, it is joined to that component's postings block by block,
        which spreads a hot n-gram across many tasks.
        """
        index_prefixes = prefixes.filter(
            self.similarity.links(*map(col, ("left", "size", "size")))
        )
        index = index_prefixes.selectExpr(
            "rank",
            "component AS other",
            "node AS a",
            "size AS size_a",
            "left AS left_a",
        )
        summaries = index.groupBy("rank", "other").agg(
            F.max("left_a").alias("most_left"),
            F.min("size_a").alias("least_size"),
            ceil(count("*") / _BLOCK_HOLDERS).alias("n_blocks"),
        )
        probes = stored(
            join_skewed(prefixes, summaries, ["rank"])
            .filter("component != other AND least_size <= size")
            .filter(self._could_meet("most_left", "least_size"))
        )
        probe_keys = probes.select("rank", "other", "n_blocks").distinct()
        bitmaps = stored(self._bitmaps())
        postings = join_skewed(index, probe_keys, ["rank", "other"])
        postings = join_skewed(
            postings, bitmaps.toDF("a", "shared_a", "bitmap_a"), ["a"]
        )
        postings = postings.withColumn("block", pmod(xxhash64("a"), "n_blocks"))
        probes = join_skewed(probes, bitmaps, ["node"])
        probes = probes.withColumn("block", expr("explode(sequence(0L, n_blocks - 1))"))
        hamming_terms = (
            f"bit_count(bitmap[{n}] ^ bitmap_a[{n}])" for n in range(_BITMAP_WORDS)
        )
        max_overlap = expr(f"(shared + shared_a - {' - '.join(hamming_terms)}) DIV 2")
        return (
            join_skewed(probes, postings, ["rank", "other", "block"])
            .filter("size_a < size OR (size_a = size AND a < node)")
            .filter(self._could_meet("left_a", "size_a"))
            .filter(self.similarity.links(max_overlap, col("size"), col("size_a")))
            .selectExpr("a", "node AS b")
        )

    def _bitmaps(self) -> DataFrame:
        """Return each node's `shared` n-gram count and a `bitmap` where each n-gram flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems, 2020).
        """
        xor_exprs = (
            f"bit_xor(IF((rank >> 6) % {_BITMAP_WORDS} = {n}, 1L << int(rank & 63), 0))"
            for n in range(_BITMAP_WORDS)
        )
        postings = self.segments.select("node", explode("ranks").alias("rank"))
        return postings.groupBy("node").agg(
            count("*").alias("shared"), array(*map(expr, xor_exprs)).alias("bitmap")
        )

    def _could_meet(self, other_remaining: str, other_size: str) -> Column:
        return self.similarity.links(
            least("left", other_remaining), col("size"), col(other_size)
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Keep the candidate pairs whose overlap, summed over fragments, meets the threshold."""
        pairs = pairs.distinct()
        segments_a, segments_b = (
            self.segments.selectExpr(
                f"node AS {side}",
                f"size AS size_{side}",
                "fragment",
                f"ranks AS ranks_{side}",
            )
            for side in "ab"
        )
        partial_overlap = F.size(array_intersect("ranks_a", "ranks_b"))
        return (
            join_skewed(
                join_skewed(pairs, segments_b, ["b"]), segments_a, ["a", "fragment"]
            )
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self.similarity.links(*map(col, ("overlap", "size_a", "size_b"))))
            .selectExpr("a", "b", "overlap / (size_a + size_b - overlap) AS jaccard")
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping one row (the min key) per cluster with all its columns."""
    duplicates = stored(JaccardJoin.of(documents, similarity).surplus())
    n_duplicates, n_first_keys = duplicates.agg(
        count("*"), count_if("is_first")
    ).first()
    keyed_docs = documents.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = join_sparse(keyed_docs, duplicates, n_duplicates, "left_anti")
    if n_first_keys:
        first_key_rows = join_sparse(
            keyed_docs, duplicates.filter("is_first"), n_first_keys, "left_semi"
        )
        deduplicated = deduplicated.union(first_key_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set size, `digest` and prefix (`head`, its lowest n-gram hashes).

    In each of two similar sets, the j-th common n-gram is at most j positions past the number of
    n-grams that the set may leave unmatched. Their prefixes must therefore overlap, and a matching
    set has at most `max_private` prefix n-grams that appear in no other prefix.
    """

    def min_prefix_overlap(size: int) -> int:
        return -(-similarity.least_overlap(size) // _PREFIX_MIN_OVERLAP)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = []
            digests = []
            prefixes = []
            max_unique = []
            for shingles in iter_shingle_sets(batch["text"], similarity.n):
                min_match_size = similarity.least_overlap(len(shingles))
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                prefixes.append(
                    shingles[
                        : len(shingles)
                        - min_match_size
                        + min_prefix_overlap(len(shingles))
                    ]
                )
                max_unique.append(
                    len(prefixes[-1]) - min_prefix_overlap(min_match_size)
                )
            yield pa.record_batch(
                [batch["key"], sizes, digests, to_list_array(prefixes), max_unique],
                ["key", "n_shingles", "digest", "head", "max_private"],
            )

    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    schema = f"{key_ddl}, n_shingles bigint, digest binary, head array<bigint>, max_private bigint"
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _filter_candidate_sketches(sketches: DataFrame) -> DataFrame:
    by_shingle = sketches.select("row", explode("head").alias("shingle")).groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(F.min("row").alias("row"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("row")
        .agg(count("*").alias("n_private"))
    )
    with_counts = sketches.drop("head").join(unique_counts, "row", "left")
    return with_counts.filter(
        "n_shingles > 0 AND coalesce(n_private, 0) <= max_private"
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = to_list_array(
                list(iter_shingle_sets(batch["text"], similarity.n))
            )
            yield pa.record_batch([batch["node"], shingle_sets], ["node", "shingles"])

    return texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")


def _build_segments(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's sorted `ranks` per `fragment`, with the count from there onwards (`left`).

    An n-gram unique to one node cannot contribute to an overlap, so it only counts towards `size`.
    """
    postings = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "shingles"
    ).selectExpr("node", "size", "explode(shingles) AS shingle")
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    rank = f"shiftleft(floor(log2(count)), {_HASH_BITS}) | (shingle & {(1 << _HASH_BITS) - 1})"
    fragment = shiftright("rank", _HASH_BITS - _PIVOT_BITS).alias("fragment")
    node_window = Window.partitionBy("node")
    n_shared = F.sum(F.size("ranks"))
    return (
        join_skewed(postings, frequencies, ["shingle"])
        .selectExpr("node", "size", f"{rank} AS rank")
        .repartition("node")
        .groupBy("node", "size", fragment)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .withColumn("left", n_shared.over(node_window.orderBy(desc("fragment"))))
        .withColumn("shared", n_shared.over(node_window))
        .filter(similarity.links(*map(col, ("shared", "size", "shared"))))
        .drop("shared")
    )


def _relabel(
    df: DataFrame, components: DataFrame, column: str = "component"
) -> DataFrame:
    """Replace the node id in `column` with its component id from `components`, if it has one."""
    joined = join_skewed(df, components.toDF(column, "merged_into"), [column], "left")
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
