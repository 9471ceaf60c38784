"""End-to-end pipeline tests on a corpus with one test case per stage. Toxic text and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import rows


@pytest.fixture
def corpus_folder(table, tmp_path):
    def write_corpus(documents, labels, items):
        documents_df = table(documents).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(items, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, corpus_folder):
    benchmark_text = generate_text(-1000, 30)
    toxic_ids = range(0, 200, 5)
    texts = {
        n: generate_text(n, 80) + " grobnik zorgl" * (n in toxic_ids)
        for n in range(200)
    }
    texts |= {
        300: texts[1],
        301: f"{texts[2]} more",
        302: f"{generate_text(302, 50)} {benchmark_text}",
    }
    texts |= {303: "my password: hunter2hunter2", 304: None, 305: "", None: "no id"}
    corpus_dir = corpus_folder(
        [*texts.items(), (3, texts[3])],
        [(n, int(n in toxic_ids)) for n in range(150)],
        [(1, benchmark_text)],
    )

    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = documents_df.dtypes
    remaining_ids = set(texts)
    removed_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, documents_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        documents_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert documents_df.dtypes == expected_dtypes
        removed_by_stage.append(
            remaining_ids - {row.doc_id for row in documents_df.collect()}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(toxic_ids), {300, 301}, {302}, set()]
    assert documents_df.filter("doc_id = 303")["text", "n_chars"].first() == (
        "my [SECRET]",
        11,
    )
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.packed(spark, documents_df, corpus_dir).collect()
    ]
    assert (set(packed_ids), len(packed_ids)) == (remaining_ids, len(remaining_ids))


def test_handles_empty_inputs(spark, corpus_folder):
    assert rows(corpus_pipeline.run(spark, corpus_folder([], [], []))) == []
