"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical features.

The host runs from the first `://` to the next `/`, `?`, `#` or end of string, and is
ASCII-lowercased. The path runs from there to `?`, `#` or end of string. Both are empty if the URL
is null or lacks `://`, so no rule matches and the model decides. Rows are classified independently
without deduplication, and unrequested columns are ignored.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log1p,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from forecourt.llm.expressions import char_entropy, count_chars, null_to_empty, share
from forecourt.llm.frames import deterministic_sample, stored
from forecourt.llm.trees import Ensemble, fit_boosted_trees

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SUFFIXES = ("top_level", "domain", "extension")
_SMOOTHING = 10


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with each suffix's log frequency (`common`) and excess block rate (`excess`)."""

    trees: Ensemble
    suffixes: DataFrame


def train_url_model(
    labelled: DataFrame, max_examples: int = 30_000, n_trees: int = 12, depth: int = 3
) -> UrlModel:
    """Train a model on at most `max_examples` distinct (`url`, `label`) pairs, where 1 means block.

    Labels other than 0 and 1 are ignored. To avoid target leakage, a third of the sample is used
    for suffix statistics and the rest for training. If the training split lacks either class, all
    URLs get the same score, which is 0.5 when there are no examples.
    """
    pairs = labelled.select("url", "label").filter("label IN (0, 1)").distinct()
    sample = _with_url_parts(
        stored(deterministic_sample(pairs, ["url", "label"], max_examples))
    )
    in_stats_split = pmod(F.hash("url"), lit(3)) == 0
    suffix_stats = stored(_compute_suffix_statistics(sample.filter(in_stats_split)))
    examples, features = _with_features(sample.filter(~in_stats_split), suffix_stats)
    return UrlModel(fit_boosted_trees(examples, features, n_trees, depth), suffix_stats)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    keep_columns: Sequence[str] = ("page_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `keep_columns` plus `host`, `path`, `rule`, `verdict` and `block_score` for each `url`.

    `rules` maps patterns like `example.org/es/` to `allow` or `block`. A rule matches its host and
    all subdomains by path prefix. The longest rule takes precedence, with ties broken by code point
    order. If no rule matches, the URL is blocked when its score exceeds `threshold`.
    """
    if set(rules.values()) - {"allow", "block"}:
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    parts = _with_url_parts(df.select(struct(*keep_columns).alias("kept"), "url"))
    features_df, _ = _with_features(parts, model.suffixes)
    rule_match = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        rule_match = rule_match.when(_matches_rule(rule), lit([rule, rules[rule]]))
    scored = features_df.withColumns(
        {"ruling": rule_match, "block_score": model.trees.probability()}
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored.select(
        "kept.*",
        "host",
        "path",
        col("ruling")[0].alias("rule"),
        coalesce(col("ruling")[1], model_verdict).alias("verdict"),
        "block_score",
    )


def extract_host(url_column: str) -> Column:
    """Extract the ASCII-lowercased host from a URL column."""
    host = regexp_extract(null_to_empty(url_column), _URL_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = (col("host") == host) | col("host").endswith(f".{host}")
    return in_domain & col("path").startswith(slash + path)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = null_to_empty("url")
    path, query = (regexp_extract(url, _URL_PATTERN, group) for group in (2, 3))
    parts = df.withColumns(
        {"url": url, "host": extract_host("url"), "path": path, "query": query}
    )
    return parts.withColumns(
        {
            "top_level": substring_index("host", ".", -1),
            "domain": substring_index("host", ".", -2),
            "extension": lower(regexp_extract("path", r"\.(\w{1,5})\z", 1)),
        }
    )


def _suffix_key(kind: str) -> Column:
    return xxhash64(lit(kind), kind)


def _compute_suffix_statistics(sample: DataFrame) -> DataFrame:
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    keyed = sample.select(
        "label", explode(array(*map(_suffix_key, _SUFFIXES))).alias("suffix")
    )
    return keyed.groupBy("suffix").agg(
        log1p(count("*")).alias("common"),
        (F.sum(col("label") - base_rate) / (count("*") + _SMOOTHING)).alias("excess"),
    )


def _with_features(
    parts: DataFrame, suffix_stats: DataFrame
) -> tuple[DataFrame, list[str]]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_chars(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": count_chars(host, r"\-"),
        "digit_ratio": share(count_chars(url, "0-9"), length(url)),
        "host_digit_ratio": share(count_chars(host, "0-9"), length(host)),
        "url_entropy": char_entropy(url),
        "host_entropy": char_entropy(host),
        "n_parameters": regexp_count(query, lit("[^&;]+")),
        "n_tracking_parameters": regexp_count(query, lit(r"\b(utm_\w+|ref|\w+clid)=")),
    }
    for kind in _SUFFIXES:
        stat_columns = [f"{kind}_common", f"{kind}_excess"]
        # Small enough to broadcast: at most three rows per sampled URL.
        lookup = broadcast(suffix_stats.toDF(f"{kind}_key", *stat_columns))
        parts = parts.join(lookup, _suffix_key(kind) == col(f"{kind}_key"), "left")
        features |= {name: coalesce(name, lit(0.0)) for name in stat_columns}
    return parts.withColumns(features), list(features)
