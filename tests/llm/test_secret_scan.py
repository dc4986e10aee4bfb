"""Secret scanning tests. All credentials are fake and generated from random characters."""

import random
import string

import numpy as np

from forecourt.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents

TEXTS_SCHEMA = "doc_id bigint, path string, text string"
FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, label int"
)
ALPHANUMERIC = string.ascii_letters + string.digits


def random_string(rng: random.Random, length: int, alphabet: str = ALPHANUMERIC) -> str:
    return "".join(rng.choices(alphabet, k=length))


def random_snippet(rng: random.Random) -> tuple[str, str, int]:
    digest = random_string(rng, 40, "0123456789abcdef")
    token = random_string(rng, rng.randrange(16, 40))
    placeholder = "_".join(
        rng.choices(["your", "secret", "here", "default", "value", "user"], k=3)
    )
    return rng.choice(
        [
            ("app/main.py", f'token = "{digest}"', 1),
            ("app/main.py", f"api_key: {token}", 1),
            (None, f"paste ghp_{random_string(rng, 36)} there", 1),
            ("app/main.py", f'checksum = "{digest}"', 0),
            ("app/main.py", f"api_key: {placeholder}", 0),
            ("tests/fixtures/login.py", f"api_key: {token}", 0),
        ]
    )


def test_random_forest_uses_lexical_path_and_context_features(spark):
    rng = random.Random(11)
    rows = [(n, *random_snippet(rng)) for n in range(2000)]
    docs_df = spark.createDataFrame(rows, f"{TEXTS_SCHEMA}, label int")
    labels_df = docs_df.filter("doc_id < 1500").select("doc_id", "label")
    train_df = find_candidates(docs_df).join(labels_df, "doc_id")
    findings = scan_secrets(
        docs_df.filter("doc_id >= 1500"), train_secret_model(train_df)
    ).collect()
    assert len(findings) == 500
    assert np.mean([row.is_secret == rows[row.doc_id][3] for row in findings]) >= 0.98
    assert {row.kind for row in findings} == {"generic", "service_token"}


def test_reports_candidate_offsets_in_edge_case_rows(spark):
    rng = random.Random(12)
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(rng, 64)}\n-----END RSA PRIVATE KEY-----"
    jwt = (
        f"eyJ{random_string(rng, 20)}.{random_string(rng, 30)}.{random_string(rng, 30)}"
    )
    key = random_string(rng, 32)
    password = random_string(rng, 10)
    blob = random_string(rng, 300_000)
    segments = [
        ("", key),
        (" 𝔘é ", key),
        ("\n", pem_block),
        (" x ", jwt),
        (" db://me:", password),
    ]
    segments += [("@host " + "word " * 200_000, key), (" ", blob)]
    text, expected = "", [(None, 0, key)]
    for prefix, candidate in segments:
        expected.append((1, len(text + prefix), candidate))
        text += prefix + candidate
    rows = [
        (1, None, text),
        (1, None, text),
        (None, "a", key),
        *((2, "b", t) for t in EDGE_CASE_TEXTS),
    ]
    untrained_model = train_secret_model(
        spark.createDataFrame([(None,) * 5], FINDINGS_SCHEMA)
    )
    findings = scan_secrets(
        documents(spark, rows, TEXTS_SCHEMA), untrained_model
    ).collect()
    assert to_multiset(
        (r.doc_id, r.start, r.candidate) for r in findings
    ) == to_multiset(expected)
    assert all(row.score == 0.5 and row.is_secret for row in findings)
    assert (
        scan_secrets(documents(spark, [], TEXTS_SCHEMA), untrained_model).collect()
        == []
    )
