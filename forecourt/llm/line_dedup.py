"""Line-level exact and near-duplicate removal across a corpus.

Two lines within edit distance `k` become equal after deleting at most `k` words from each (Bocek,
Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Candidate pairs are found
by joining on the hashes of these deletion variants. The edit distance is then verified on the
actual words, and the later line is dropped.

Two lossless pruning steps run first. Exact duplicates are reduced to their earliest occurrence.
Lines that share no segment with another line then skip variant generation: `k` edits leave at least
one of `k + 1` segments intact, so these lines cannot have a near duplicate.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_size,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.expressions import WORD_PATTERN, bind, words
from forecourt.llm.frames import document_key, join_sparse, stored
from forecourt.operators.skew import join_skewed

CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class EditDistanceConfig:
    """Near-duplicate criteria: at least `min_length` tokens and at most `max_edits` edits apart.

    An edit inserts, deletes or substitutes one token, defined as a match of the `unit` regex. Use
    `CHARACTER_PATTERN` as the unit to match typos. The cost per line is O(length ** `max_edits`).
    """

    max_edits: int = 1
    min_length: int = 6
    unit: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError("max_edits must be at least 0 and below min_length")


def drop_duplicate_lines(
    documents: DataFrame, config: EditDistanceConfig = EditDistanceConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from each document.

    Returns `doc_id`, the deduplicated `text`, the original line count `n_lines`, and the removal
    counts `n_exact` and `n_near` for each input row.

    Lines are split on line feeds and compared as token sequences. A line is dropped if it matches
    an earlier line (ordered by `doc_id` and line number), even if that line is also dropped.

    Lines without tokens are kept. Null text stays null and has zero lines. Rows with the same
    `doc_id` and `text` count as one document and get the same result. Null IDs sort first. Other
    columns are ignored.
    """
    duplicates = stored(_find_duplicates(documents, config))
    duplicates_by_doc = duplicates.groupBy("place.key").agg(
        sort_array(collect_list("place.line")).alias("removed"),
        count_if(col("edits") == 0).alias("n_exact"),
        count_if(col("edits") > 0).alias("n_near"),
    )
    texts = documents.select(document_key().alias("key"), "text")
    deduplicated_text = bind(
        split("text", "\n"), lambda lines: _remove_lines(lines, col("removed"))
    )
    return join_sparse(texts, duplicates_by_doc, duplicates.count(), "left").select(
        "key.doc_id",
        when(isnull("removed"), col("text")).otherwise(deduplicated_text).alias("text"),
        coalesce(array_size(split("text", "\n")), lit(0)).cast("long").alias("n_lines"),
        *(
            coalesce(count_col, lit(0)).alias(count_col)
            for count_col in ("n_exact", "n_near")
        ),
    )


def find_duplicate_lines(
    documents: DataFrame, config: EditDistanceConfig = EditDistanceConfig()
) -> DataFrame:
    """Return the lines that `drop_duplicate_lines` removes, with the earlier line each matches.

    `edits` is the edit distance between (`doc_id`, `line`) and (`earlier_doc_id`, `earlier_line`).
    Line numbers are zero-based. An exact duplicate points to its first occurrence, and a first
    occurrence points to its earliest near duplicate.
    """
    return _find_duplicates(documents, config).selectExpr(
        "place.key.doc_id",
        "place.line",
        "earlier.key.doc_id AS earlier_doc_id",
        "earlier.line AS earlier_line",
        "edits",
    )


def _find_duplicates(documents: DataFrame, config: EditDistanceConfig) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "text")
    lines = stored(_build_line_signatures(texts, config))
    distinct_lines = stored(
        lines.groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("n_copies"),
            first("segments").alias("segments"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    first_occurrences = distinct_lines.filter("n_copies > 1").selectExpr(
        "digest", "place AS earlier"
    )
    exact_duplicates = (
        join_skewed(lines.select("digest", "place"), first_occurrences, ["digest"])
        .filter("earlier < place")
        .selectExpr("place", "earlier", "0 AS edits")
        .distinct()
    )
    if not config.max_edits:
        return exact_duplicates
    candidates = stored(
        _with_words(
            stored(_filter_lines_sharing_segment(distinct_lines)), texts, config.unit
        )
    )
    return exact_duplicates.unionByName(
        _find_near_duplicates(candidates, config.max_edits)
    )


def _build_line_signatures(texts: DataFrame, config: EditDistanceConfig) -> DataFrame:
    """Return the position (`place`), `digest` and hashed `segments` of each line with tokens."""

    def build_signature(tokens: Column) -> Column:
        meets_min_length = size(tokens) >= config.min_length
        segments = when(meets_min_length, _hash_segments(tokens, config.max_edits))
        digest = unhex(md5(concat_ws(" ", tokens)))
        return array(struct(digest.alias("digest"), segments.alias("segments")))

    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line", "content")
    )
    return lines.filter(col("content").rlike(config.unit)).select(
        struct("key", "line").alias("place"),
        inline(bind(words("content", config.unit), build_signature)),
    )


def _hash_segments(tokens: Column, k: int) -> Column:
    """Hash a line's segments and every slice that could match a shorter near duplicate's segment.

    The shift ranges follow Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011.
    """
    hashes = []
    for length_diff in range(k + 1):
        length = size(tokens) - length_diff
        bounds = [(length * i / (k + 1)).cast("int") for i in range(k + 2)]
        for i in range(k + 1):
            for shift in range(
                max(-i, length_diff - k + i), min(i, length_diff + k - i) + 1
            ):
                start = greatest(bounds[i] + shift + 1, lit(1))
                segment = F.slice(tokens, start, bounds[i + 1] - bounds[i])
                hashes.append(xxhash64(length, lit(i), segment))
    return array_distinct(array(*hashes))


def _filter_lines_sharing_segment(lines: DataFrame) -> DataFrame:
    shared_segments = _filter_shared_hashes(
        lines.select("id", explode("segments").alias("hash"))
    )
    return lines.select("id", "place").join(shared_segments, "id", "left_semi")


def _filter_shared_hashes(line_hashes: DataFrame) -> DataFrame:
    """Keep rows whose `hash` occurs with more than one distinct `id`."""
    flags = line_hashes.groupBy("hash").agg(
        (F.min("id") < F.max("id")).alias("is_shared")
    )
    return join_skewed(
        line_hashes, flags.filter("is_shared").select("hash"), ["hash"], "left_semi"
    )


def _with_words(lines: DataFrame, texts: DataFrame, token_pattern: str) -> DataFrame:
    """Look up and tokenise each line, returning its `id`, `place` and `words`."""
    lines_by_doc = lines.groupBy("place.key").agg(
        collect_list(struct("id", "place")).alias("lines")
    )

    def tokenise_lines(line_texts: Column) -> Column:
        def with_words(line: Column) -> Column:
            return line.withField(
                "words", words(line_texts[line["place"]["line"]], token_pattern)
            )

        return transform("lines", with_words)

    matched_docs = join_sparse(texts, lines_by_doc, lines.count())
    return matched_docs.select(inline(bind(split("text", "\n"), tokenise_lines)))


def _generate_deletion_variants(lines: DataFrame, k: int) -> DataFrame:
    """Return `id`, `hash` and deletion positions (`gaps`) for variants with up to `k` deletions.

    A variant's hash is the XOR of its (word, position) hashes. The n-th deletion increases the left
    shift of all later words from `n - 1` to `n`. A cumulative XOR gives the resulting hash delta at
    every position, so the cost per variant is independent of line length.
    """

    def hash_word(word: Column, pos: Column, shift: int) -> Column:
        return xxhash64(word, pos - shift)

    def hash_line(shift: int) -> Column:
        word_hashes = transform("words", lambda word, pos: hash_word(word, pos, shift))
        return aggregate(
            word_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    word, pos = col("word"), col("at")
    cumulative_window = (
        Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    depths = range(1, k + 1)
    base_hashes = lines.select(
        "id", "words", array(*map(hash_line, depths)).alias("bases")
    )
    tokens = base_hashes.repartition("id").select(
        "id", "bases", posexplode("words").alias("at", "word")
    )
    variants = [lines.select("id", hash_line(0).alias("hash"), array().alias("gaps"))]
    for n in depths:
        prev_hash = hash_word(word, pos, n - 1)
        delta = (
            bit_xor(prev_hash.bitwiseXOR(hash_word(word, pos, n)))
            .over(cumulative_window)
            .bitwiseXOR(prev_hash)
        )
        if n == 1:
            deletions = tokens.select(
                "id", "bases", delta.alias("sum"), array(pos).alias("gaps")
            )
        else:
            next_deletions = tokens.select(
                "id", (pos - n + 1).alias("gap"), delta.alias("effect")
            )
            deletions = (
                deletions.join(next_deletions, "id")
                .filter("gap >= element_at(gaps, -1)")
                .selectExpr(
                    "id", "bases", "sum ^ effect AS sum", "gaps || array(gap) AS gaps"
                )
            )
        variants.append(
            deletions.selectExpr("id", f"sum ^ bases[{n - 1}] AS hash", "gaps")
        )
    return reduce(lambda acc, df: acc.unionByName(df), variants)


def _find_near_duplicates(lines: DataFrame, k: int) -> DataFrame:
    """Return `place`, `earlier` and `edits` for each line with an earlier near duplicate.

    Lines with the same (`hash`, `gaps`) are interchangeable, so only the earliest in each group is
    joined. The number of groups per variant is bounded by its length, however many lines share it.
    """
    shared_variants = stored(
        _filter_shared_hashes(_generate_deletion_variants(lines, k)).join(
            lines.select("id", "place"), "id"
        )
    )
    variant_groups = shared_variants.groupBy("hash", "gaps").agg(
        F.min(struct("place", "id")).alias("first")
    )
    # Deleting from both lines at the same position counts as one substitution.
    n_edits = size(array_union(_enumerate_gaps("gaps"), _enumerate_gaps("other_gaps")))
    earliest_matches = (
        variant_groups.drop("first")
        .join(variant_groups.withColumnRenamed("gaps", "other_gaps"), "hash")
        .filter(n_edits <= k)
        .groupBy("hash", "gaps")
        .agg(F.min("first").alias("first"))
    )
    candidate_pairs = (
        join_skewed(shared_variants, earliest_matches, ["hash", "gaps"])
        .filter("first.place < place")
        .groupBy("id")
        .agg(F.min("first")["id"].alias("other"))
    )
    earlier_lines = lines.selectExpr(
        "id AS other", "place AS earlier", "words AS other_words"
    )
    distance = _edit_distance(col("words"), col("other_words"), k)
    return (
        join_skewed(candidate_pairs.join(lines, "id"), earlier_lines, ["other"])
        .select("place", "earlier", explode(array(distance)).alias("edits"))
        .filter(col("edits") <= k)
    )


def _enumerate_gaps(gaps_col: str) -> Column:
    """Suffix each sorted deletion position with an occurrence index to make repeats distinct."""
    return transform(
        gaps_col, lambda gap, i: concat_ws(":", gap, i - array_position(gaps_col, gap))
    )


def _edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two arrays, capped at `max_edits + 1`."""
    if max_edits == 0:
        return (a != b).cast("int")

    def distance_from_mismatch(pos: Column) -> Column:
        def suffix_distance(skip_a: int, skip_b: int) -> Column:
            suffixes = array(
                F.slice(a, pos + skip_a, size(a)), F.slice(b, pos + skip_b, size(b))
            )
            return bind(
                suffixes, lambda pair: _edit_distance(pair[0], pair[1], max_edits - 1)
            )

        return when(pos == 0, 0).otherwise(
            1
            + least(suffix_distance(1, 1), suffix_distance(0, 1), suffix_distance(1, 0))
        )

    matches = zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return bind(array_position(matches, False).cast("int"), distance_from_mismatch)


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    """Join `lines` with line feeds, omitting those at `drop_indices`, which must be sorted."""
    starts = array_prepend(drop_indices, -1)
    ends = array_append(drop_indices, size(lines))
    slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)
    )
    return array_join(flatten(slices), "\n")
