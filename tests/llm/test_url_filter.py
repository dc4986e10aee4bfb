import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from forecourt.llm.trees import fit_boosted_trees, fit_random_forest
from forecourt.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import to_multiset, documents

PAGES = "page_id bigint, url string"
LABELLED = "url string, label int"


def random_url(rng: random.Random, blocked: int) -> str:
    domain, topic = rng.choices(
        ["garden", "library", "motors", "news", "city-hall", "recipes"], k=2
    )
    if not blocked:
        return (
            f"https://www.{domain}.example/{topic}/{rng.randrange(999)}"
            + rng.choice(["", "?p=2"])
        )
    return rng.choice(
        [
            f"https://{rng.getrandbits(60):x}.example/{topic}",
            f"https://www.{domain}.example/go?a=1&b=2&ref=3&id={rng.randrange(99)}",
            f"https://www.{domain}.invalid/{topic}/{rng.randrange(999)}",
        ]
    )


def test_model_classifies_unseen_urls(spark):
    rng = random.Random(10)
    labels = [int(rng.random() < 0.3) for _ in range(2500)]
    urls = [random_url(rng, label) for label in labels]
    train_rows = [*zip(urls[:2000], labels), (None, 1), ("x", None), ("y", 7)]
    model = train_url_model(
        spark.createDataFrame(train_rows, LABELLED), max_examples=1500
    )
    predictions_df = classify_urls(
        documents(spark, list(enumerate(urls))[2000:], PAGES), model, {}
    )
    assert (
        np.mean(
            [
                (r.verdict == "block") == labels[r.page_id]
                for r in predictions_df.collect()
            ]
        )
        >= 0.98
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    long_path = "/es/" + "x" * 200_000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?q=/a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("https://example.org?x=/es/", "example.org", "", None),
        ("https://example.org:80/es/", "example.org:80", "/es/", None),
        ("a://com/de/://b.org/", "com", "/de/://b.org/", "com/de/"),
        ("://Ä.com#/de/", "Ä.com", "", None),
        ("x\n://a\n.org/\n", "a\n.org", "/\n", "org/"),
        (
            f"https://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
        ),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    untrained_model = train_url_model(spark.createDataFrame([], LABELLED))
    pages_df = documents(spark, [(None, case[0]) for case in cases], PAGES)
    expected = [(None, *case[1:], rules.get(case[3], "allow"), 0.5) for case in cases]
    assert to_multiset(classify_urls(pages_df, untrained_model, rules)) == to_multiset(
        expected
    )
    assert (
        classify_urls(documents(spark, [], PAGES), untrained_model, rules).collect()
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, untrained_model, {"org/": "deny"})


@pytest.mark.parametrize("boosted", [True, False])
def test_sql_expression_matches_mllib_probabilities(spark, boosted):
    points = np.random.default_rng(3).normal(size=(400, 3))
    rows = [(a, b, float(a * b + noise / 3 > 0)) for a, b, noise in points.tolist()]
    train_df = spark.createDataFrame(
        sorted(rows), "a double, b double, label double"
    ).coalesce(1)
    if boosted:
        fit = fit_boosted_trees
        estimator = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=0)
    else:
        fit = fit_random_forest
        estimator = RandomForestClassifier(numTrees=3, maxDepth=3, seed=0)
    features_df = train_df.withColumn("features", array_to_vector(array("a", "b")))
    sql_probability = fit(train_df, ["a", "b"], n_trees=3, depth=3).probability()
    abs_error = F.abs(sql_probability - vector_to_array("probability")[1])
    assert (
        estimator.fit(features_df)
        .transform(features_df)
        .agg(F.max(abs_error))
        .first()[0]
        < 1e-12
    )
