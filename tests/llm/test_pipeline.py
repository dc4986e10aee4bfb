import random

import corpus_pipeline
from forecourt.llm.frames import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    table_rows,
    write_table,
)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    columns = ("doc_id", "text", "source")
    rows = table_rows(corpus, "documents", *columns)
    labels = dict(table_rows(corpus, "labels", "doc_id", "quality"))
    high_quality_texts = [
        text for doc_id, text, _ in rows if labels.get(doc_id) and len(text) > 3000
    ]
    benchmark_text = table_rows(corpus, "benchmark", "text")[0][0]
    # Synthetic documents built from the sample corpus: one to trigger each filter, plus a control.
    synthetic_docs = {
        10_001: " ".join(f"{word}$$$" for word in high_quality_texts[0].split()),
        10_002: " ".join(
            apply_random_edits(random.Random(14), high_quality_texts[1].split(), 2)
        ),
        10_003: " ".join(high_quality_texts[2].split()[::-1]) + f" {benchmark_text}",
        10_004: " ".join(high_quality_texts[3].split()[::-1]),
    }
    rows += [(doc_id, text, "src0") for doc_id, text in synthetic_docs.items()]
    rows += [(20_000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    write_table(
        tmp_path, "documents", corpus, [dict(zip(columns, row)) for row in rows]
    )

    stage_dfs = [read_corpus(spark, str(tmp_path), "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids_by_stage = [to_multiset(df.select("doc_id")) for df in stage_dfs]
    for before, after, doc_id in zip(
        ids_by_stage[:3], ids_by_stage[1:], synthetic_docs
    ):
        assert after <= before and after.total() > 0.7 * before.total()
        assert (doc_id,) in before - after
    assert (10_004,) in ids_by_stage[3]
    assert (
        ids_by_stage[4].keys() < ids_by_stage[3].keys()
        and 1 < max(ids_by_stage[4].values()) <= 3
    )
    assert ids_by_stage[5] == ids_by_stage[4]
    spans = sorted(stage_dfs[5].select("start", "n_tokens").collect())
    assert [start for start, _ in spans] == [0, *map(sum, spans[:-1])]


def test_empty_tables(spark, corpus, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        write_table(tmp_path, table, corpus, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
