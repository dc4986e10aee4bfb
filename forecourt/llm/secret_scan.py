"""Secret detection: regexes extract candidates and a random forest classifies them.

The patterns favour recall, so they also match digests, placeholders, identifiers and long words.
The forest learns to reject these false positives using a candidate's length, character class
transitions, dictionary word coverage, file path and surrounding words.

Input rows have `doc_id`, `path` and `text`. Null or empty text yields no candidates, and a null
path is treated as empty. Findings from duplicate rows are reported once, rows with a null ID are
scanned normally, and other columns are ignored.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.expressions import (
    bind,
    char_entropy,
    count_chars,
    null_to_empty,
    share,
)
from forecourt.llm.frames import document_key, deterministic_sample
from forecourt.llm.trees import Ensemble, fit_random_forest

# Matches a PEM private key block, a JWT, any assigned value of eight or more characters, or a long
# run of token characters.
_CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,31}-----)?",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
        r"""(?<=[:=][ "']{0,2})[^\s"'/@,;:=][^\s"'@,;:=]{7,}+={0,2}""",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
    )
)

# Well-known credential prefixes, by kind.
_SECRET_KIND_PATTERNS = {
    "private_key": "^-----BEGIN",
    "web_token": r"^eyJ[\w-]+\.",
    "cloud_access_key": "^(AKIA|ASIA|AIza)",
    "service_token": "^(gh[opsu]_|glpat-|xox[abpr]-|[sr]k_live_|sk-)",
}

# Words that are common in identifiers and placeholders but rare in random strings.
DICTIONARY = tuple("""
    access account admin and api application auth build cache change class client code config
    connection content context create data database default demo description dummy enable error
    example factory false file for from get handler here host image index info ing insert interface
    key list local login manager ment message name none null number object page password path
    placeholder private project property public read redacted replace request response sample
    secret server service session set setting string test text the this time tion token true type
    update user value version with write your
    """.split())

# Context keywords and path patterns that make a secret more or less likely.
_SECRET_WORDS = "key|token|secret|passw|pwd|credential|auth|bearer"
_BENIGN_WORDS = (
    r"commit|sha\d|md5|checksum|digest|hash|uuid|etag|revision|example|\bid\b|_id\b"
)
_CONFIG_PATHS = (
    r"\.env|\.pem|\.ini|\.ya?ml|config|settings|secret|credential|deploy|prod"
)
_BENIGN_PATHS = r"test|example|sample|mock|fixture|docs?/|readme|\.md|\.lock|vendor"

_CONTEXT_CHARS = 40
_FINDING_COLUMNS = ("path", "before", "candidate", "after")


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Ensemble
    dictionary: Sequence[str]


def find_candidates(texts: DataFrame) -> DataFrame:
    """Extract candidate secrets with their surrounding context.

    Returns `doc_id`, `start` (a zero-based character offset), `path`, `before`, `candidate` and
    `after`.
    """

    def add_context(raw_matches: Column) -> Column:
        def build_records(gaps: Column) -> Column:
            def build_record(candidate: Column, index: Column) -> Column:
                return struct(
                    index.alias("number"),
                    F.length(gaps[index]).alias("gap"),
                    right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                    candidate.alias("candidate"),
                    left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
                )

            return transform(raw_matches, build_record)

        return when(
            size(raw_matches) > 0,
            bind(split("text", _CANDIDATE_PATTERN), build_records),
        )

    matches = bind(regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0), add_context)
    keyed_texts = texts.select(document_key().alias("key"), "path", "text")
    candidates = keyed_texts.select("key", "path", inline(matches)).distinct()
    length = F.length("candidate")
    end = F.sum(col("gap") + length).over(
        Window.partitionBy("key", "path").orderBy("number")
    )
    return candidates.select(
        "key.doc_id", (end - length).alias("start"), *_FINDING_COLUMNS
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 20_000,
    n_trees: int = 32,
    depth: int = 7,
) -> SecretModel:
    """Fit a model to at most `max_examples` candidates that have a `label` (1 = true secret).

    Labels other than 0 and 1 are ignored. If either class is missing, all candidates get the same
    score, which is 0.5 when there are no training examples.
    """
    labelled = (
        findings.filter("label IN (0, 1)").select(*_FINDING_COLUMNS, "label").distinct()
    )
    features = _build_features(dictionary)
    examples = deterministic_sample(
        labelled, labelled.columns, max_examples
    ).withColumns(features)
    return SecretModel(
        fit_random_forest(examples, list(features), n_trees, depth), dictionary
    )


def scan_secrets(
    texts: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Run `find_candidates` and add `kind`, `score` and `is_secret` (`score >= threshold`)."""
    candidates = find_candidates(texts)
    kind_exprs = (
        when(col("candidate").rlike(pattern), kind)
        for kind, pattern in _SECRET_KIND_PATTERNS.items()
    )
    scored = candidates.withColumns(_build_features(model.dictionary)).select(
        *candidates.columns,
        coalesce(*kind_exprs, lit("generic")).alias("kind"),
        model.forest.probability().alias("score"),
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate = null_to_empty("candidate")
    path, before, after = (
        lower(null_to_empty(name)) for name in ("path", "before", "after")
    )
    length = F.length(candidate)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    n_unmatched_chars = F.length(
        regexp_replace(lower(candidate), dictionary_pattern, "")
    )

    def match_rate(pattern: str) -> Column:
        return share(regexp_count(candidate, lit(pattern)), length)

    return {
        "n_chars": length,
        "entropy": char_entropy(candidate),
        "digit_share": share(count_chars(candidate, "0-9"), length),
        "upper_share": share(count_chars(candidate, "A-Z"), length),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "symbol_changes": match_rate(r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"),
        "doubled_chars": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": share(length - n_unmatched_chars, length),
        "known_beginning": candidate.rlike("|".join(_SECRET_KIND_PATTERNS.values())),
        "config_path": path.rlike(_CONFIG_PATHS),
        "harmless_path": path.rlike(_BENIGN_PATHS),
        "assigned": before.rlike(r"""[:=][ "']{0,2}\z"""),
        "quoted": after.rlike("^[\"']"),
        "secret_word_before": before.rlike(_SECRET_WORDS),
        "harmless_word_before": before.rlike(_BENIGN_WORDS),
        "harmless_word_after": after.rlike(_BENIGN_WORDS),
    }
