"""Benchmark decontamination using SimHash over item-sized sliding windows.

1. Compute the 64-bit SimHash of the distinct words in each window of an item's length.
2. Index the item fingerprints by block (Norouzi, Punjani and Fleet, "Fast search in Hamming space
   with multi-index hashing", CVPR 2012). Fingerprints within the Hamming radius differ in at most
   `radius // n_blocks` bits of some block, so the lookup has no false negatives.
3. Verify each candidate with the exact weighted Jaccard similarity of the two shingle sets.
   Shingles are weighted by character length, so sequences of short common words contribute little.

Items come in dozens of sizes, and a corpus has a window of each size at every word. Spans with too
few benchmark shingles to pass step 3 are therefore pruned before fingerprinting. The pruning is
lossless: the result is the same as fingerprinting every window.

Words are lowercased runs of letters and digits. A null or empty text is never contaminated, and a
text shorter than an item is a single window. An item with fewer words than a shingle never matches.
Duplicate rows and rows with a null id are processed like any other; extra columns are ignored.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.expressions import bind, total, words
from forecourt.llm.frames import broadcast_if_small, document_key, join_sparse, stored


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: Hamming distance at most `radius` and similarity at least `threshold`."""

    threshold: float = 0.5
    shingle_words: int = 3
    radius: int = 19
    n_blocks: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 3 <= self.n_blocks <= 64):
            raise ValueError("need a threshold in (0, 1] and 3 to 64 blocks")

    @property
    def blocks(self) -> list[range]:
        """The bit range of each fingerprint block."""
        boundaries = [64 * block // self.n_blocks for block in range(self.n_blocks + 1)]
        return [range(start, end) for start, end in pairwise(boundaries)]

    @property
    def block_radius(self) -> int:
        return self.radius // self.n_blocks


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window for each matching (document, benchmark item) pair.

    The columns are `doc_id`, `item_id`, `similarity`, `hamming`, and the window's `first_word`
    (zero-based) and `n_words`. Ties in similarity go to the earliest window.
    """
    matches = _find_matches(documents, benchmark, config)
    return matches.select("key.doc_id", *matches.drop("key").columns)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` matched and max `similarity`."""
    match_stats = stored(
        _find_matches(documents, benchmark, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    keys = documents.select(document_key().alias("key"))
    return keys.join(
        broadcast_if_small(match_stats, match_stats.count()), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    matched_keys = stored(
        _find_matches(documents, benchmark, config).select("key").distinct()
    )
    keyed_docs = documents.select(document_key().alias("key"), struct("*").alias("row"))
    return join_sparse(
        keyed_docs, matched_keys, matched_keys.count(), "left_anti"
    ).select("row.*")


def simhash(features: Column, max_features: int) -> Column:
    """Compute the SimHash of an array's distinct values: the bitwise majority of their hashes."""
    # Pack several per-bit counters into one long, using lanes wide enough to avoid overflow.
    lane_width = next(width for width in (8, 16, 32) if max_features < 1 << (width - 1))
    lanes = range(0, 64, lane_width)
    lsb_mask = sum(1 << lane for lane in lanes)

    def compute_fingerprint(hashes: Column) -> Column:
        def get_majority_bits(votes: Column) -> Column:
            counts = (
                shiftright(votes, lane).bitwiseAND((1 << lane_width) - 1)
                for lane in lanes
            )
            majority_bits = (
                (2 * count > size(hashes)).cast("long") for count in counts
            )
            return sum(map(shiftleft, majority_bits, lanes))

        def add_bits(acc: Column, shift: Column) -> Column:
            votes = total(
                hashes,
                lambda h: call_function("shiftright", h, shift).bitwiseAND(lsb_mask),
            )
            return acc.bitwiseOR(
                call_function("shiftleft", bind(votes, get_majority_bits), shift)
            )

        return aggregate(
            sequence(lit(0), lit(lane_width - 1)), lit(0).cast("long"), add_bits
        )

    return bind(
        array_distinct(transform(features, lambda f: xxhash64(f))), compute_fingerprint
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = stored(
        benchmark.select("item_id", _tokenize("text").alias("item_words"))
        .withColumn("size", size("item_words"))
        .filter(col("size") >= config.shingle_words)
        .distinct()
        .withColumn("item_shingles", _build_shingles(col("item_words"), config))
    )
    n_items, n_words, max_size = items.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    items = items.withColumn("item_print", simhash(col("item_words"), max_size or 0))

    texts = documents.select(document_key().alias("key"), "text")
    doc_shingles = _hash_shingles_with_positions(texts, config)
    shares = _compute_max_shingle_shares(items, config)
    hits = join_sparse(doc_shingles, shares, n_words or 0, on="shingle")
    windows = _generate_windows(texts, stored(_find_candidate_spans(hits, config)))
    # Wrap the fingerprint in a generator so the optimizer cannot inline it into join conditions.
    fingerprinted = windows.withColumn(
        "print", explode(array(simhash(col("window"), max_size or 0)))
    )
    candidates = _join_within_hamming_radius(fingerprinted, items, n_items, config)
    return _verify_candidates(candidates.join(items, ["size", "item_print"]), config)


def _tokenize(text_col: str) -> Column:
    return words(lower(text_col), r"[\p{L}\p{N}]+")


def _build_shingles(tokens: Column, config: MatchConfig) -> Column:
    k = config.shingle_words
    starts = sequence(lit(1), greatest(size(tokens) - k + 1, lit(1)))
    shingles = transform(
        starts, lambda start: concat_ws(" ", F.slice(tokens, start, k))
    )
    return array_distinct(shingles)


def _total_shingle_weight(shingles: Column) -> Column:
    return total(shingles, length)


def _compute_max_shingle_shares(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the maximum `share` of an item's total weight per `shingle` and item `size`."""
    weighted = items.withColumn("weight", _total_shingle_weight(col("item_shingles")))
    shingles = weighted.select("size", "weight", explode("item_shingles").alias("text"))
    tokens = (split("text", " ")[i] for i in range(config.shingle_words))
    return shingles.groupBy(xxhash64(*tokens).alias("shingle"), "size").agg(
        F.max(length("text") / col("weight")).alias("share")
    )


def _hash_shingles_with_positions(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each `shingle` hash with its document `key` and starting word offset `at`."""
    k = config.shingle_words

    def zip_shingles(tokens: Column) -> Column:
        n_shingles = greatest(size(tokens) - k + 1, lit(0))
        return arrays_zip(*(F.slice(tokens, i + 1, n_shingles) for i in range(k)))

    exploded = texts.select(
        "key", posexplode(bind(_tokenize("text"), zip_shingles)).alias("at", "parts")
    )
    shingle_hash = xxhash64(*(col("parts")[str(i)] for i in range(k)))
    return exploded.select("key", "at", shingle_hash.alias("shingle"))


def _find_candidate_spans(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Return `key`, `size` and `first` for each span of `size` windows that may contain a match.

    The fraction of the item's weight present in a window is an upper bound on the similarity.
    """
    span_starts = (
        "explode(array(at - at % size, greatest(at - at % size - size, 0))) AS first"
    )
    return (
        hits.selectExpr("key", "size", "shingle", "share", span_starts)
        .distinct()
        .groupBy("key", "size", "first")
        .agg(F.sum("share").alias("share"))
        .filter(col("share") >= config.threshold - 1e-9)
        .drop("share")
    )


def _generate_windows(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Expand spans into sliding windows: `key`, `size`, `first_word` and the `window` words."""
    spans_by_doc = spans.groupBy("key").agg(
        collect_list(struct("size", "first")).alias("runs")
    )

    def extract_spans(tokens: Column) -> Column:
        def with_words(span: Column) -> Column:
            return span.withField(
                "words", F.slice(tokens, span["first"] + 1, 2 * span["size"] - 1)
            )

        return transform("runs", with_words)

    return (
        join_sparse(texts, spans_by_doc, spans.count())
        .select("key", inline(bind(_tokenize("text"), extract_spans)))
        .filter("first = 0 OR size(words) >= size")
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - size, 0))) AS shift"
        )
        .selectExpr(
            "key",
            "size",
            "first + shift AS first_word",
            "slice(words, shift + 1, size) AS window",
        )
    )


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, n_items: int, config: MatchConfig
) -> DataFrame:
    """Join each window exactly once to every same-size `item_print` within the Hamming radius."""

    def extract_bits(fingerprint: Column, bits: range) -> Column:
        return shiftright(fingerprint, bits.start).bitwiseAND((1 << len(bits)) - 1)

    def get_slot(fingerprint_col: str, block: int) -> Column:
        table_id = col("size").cast("long") * config.n_blocks + block
        return shiftleft(table_id, 24) + extract_bits(
            col(fingerprint_col), config.blocks[block]
        )

    def get_neighbour_slots(block: int) -> Column:
        masks = expr(f"array({', '.join(map(str, flip_masks[block]))})")
        return transform(
            masks, lambda mask: get_slot("item_print", block).bitwiseXOR(mask)
        )

    blocks = range(config.n_blocks)
    flip_masks = [
        _build_flip_masks(len(bits), config.block_radius) for bits in config.blocks
    ]
    fingerprints = items.select("size", "item_print").distinct()
    index = fingerprints.select(
        "item_print", explode(concat(*map(get_neighbour_slots, blocks))).alias("slot")
    )
    window_slots = array(*(get_slot("print", block) for block in blocks))
    probes = windows.select("*", posexplode(window_slots).alias("block", "slot"))
    diff_bits = col("print").bitwiseXOR(col("item_print"))
    distances = (bit_count(extract_bits(diff_bits, bits)) for bits in config.blocks)
    within_radius = (distance <= config.block_radius for distance in distances)
    first_matching_block = coalesce(*map(when, within_radius, blocks))
    return (
        join_sparse(probes, index, n_items * sum(map(len, flip_masks)), on="slot")
        .withColumn("hamming", bit_count(diff_bits))
        .filter(
            (col("hamming") <= config.radius) & (col("block") == first_matching_block)
        )
    )


def _build_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in flipped_bits)
        for n_flips in range(max_flips + 1)
        for flipped_bits in combinations(range(n_bits), n_flips)
    ]


def _verify_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    def weighted_jaccard(shingles: Column) -> Column:
        total_weight = _total_shingle_weight(shingles) + _total_shingle_weight(
            col("item_shingles")
        )
        overlap_weight = _total_shingle_weight(
            array_intersect(shingles, "item_shingles")
        )
        return bind(overlap_weight, lambda weight: weight / (total_weight - weight))

    scored = struct(
        bind(_build_shingles(col("window"), config), weighted_jaccard).alias(
            "similarity"
        ),
        (-col("first_word")).alias("earliness"),
        size("window").alias("n_words"),
        "hamming",
    )
    by_pair = candidates.select("key", "item_id", scored.alias("best")).groupBy(
        "key", "item_id"
    )
    return (
        by_pair.agg(F.max("best").alias("best"))
        .filter(col("best.similarity") >= config.threshold)
        .selectExpr(
            "key",
            "item_id",
            "best.similarity",
            "best.hamming",
            "-best.earliness AS first_word",
            "best.n_words",
        )
    )
