"""Tests that Bloom filter joins match regular joins while avoiding a shuffle for most rows."""

import pytest

from skyledger.llm import joins
from skyledger.sources.scratch import materialize_with_count
from tests.support import assert_same_rows, get_final_plan, rows

JOIN_TYPES = ["inner", "left", "semi", "anti"]


@pytest.fixture(scope="module")
def texts(spark):
    join_key_expr = (
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id ELSE nullif(id % 2, 0) * -id END"
    )
    return spark.range(6000, numPartitions=3).selectExpr(
        "string(id) AS text", f"{join_key_expr} AS doc_id"
    )


@pytest.fixture(scope="module")
def findings(spark):
    return materialize_with_count(
        spark.range(240).selectExpr(
            "nullif(id div 2, 0) * 50 AS doc_id", "id AS finding"
        )
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("blocks", [2**20, 2, 1], ids=["roomy", "crowded", "saturated"])
def test_bloom_filter_join_matches_regular_join(
    texts, findings, monkeypatch, how, blocks
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    joined_df = joins.bloom_filter_join(texts, findings, "doc_id", how)
    expected_df = texts.join(findings.rows, "doc_id", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, rows(expected_df))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_empty_right_side_matches_no_rows(texts, findings, how):
    joined_df = joins.bloom_filter_join(
        texts,
        materialize_with_count(findings.rows.filter("finding < 0")),
        "doc_id",
        how,
    )
    assert joined_df.count() == (6000 if how in ("left", "anti") else 0)


def test_bloom_filter_has_few_false_positives(texts, findings):
    candidates_df, _ = joins._split_by_bloom_filter(texts, findings, "doc_id")
    assert (
        0
        <= candidates_df.count() - texts.join(findings.rows, "doc_id", "semi").count()
        < 10
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_bloom_filter_is_applied_before_shuffle(texts, findings, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(joins.bloom_filter_join(texts, findings, "doc_id", how))
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("getbit")
        < plan.index("Range (0, 6000")
    )
