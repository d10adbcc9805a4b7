"""The physical plans stay inside the JVM, push work to the scan, and join
every layout table on its layout."""

import os

import pytest

from typelens.plans import results


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["cleaned_bigram_counts", "bigram_counts", "key_counts",
                                  "rank_combos", "edge_heat", "combo_graph", "typist_key_counts",
                                  "unbound_easy_combos", "session_summary", "layout_typed_adjacency",
                                  "session_typing_bursts"])
def test_no_python_evaluation_and_no_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(results, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_log_scan_reads_only_needed_columns(spark, data_root):
    df = results.key_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_pair_counts_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(results.cleaned_bigram_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan
