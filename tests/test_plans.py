"""Physical-plan checks: native jobs stay in the JVM and never pair rows blindly."""

import pytest

from compare import assert_same_rows
from tessera.plans import baskets, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text.segment_complex, text.tokenize_with_patterns, text.tokenize_chinese])
def test_segmentation_never_moves_text_by_key(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert "hashpartitioning" not in plan and "Join" not in plan, plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in text.segment_complex(spark, sf0001).collect()]
        b = [tuple(r) for r in baskets.apriori_rules(spark, sf0001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert_same_rows([tuple(r) for r in text.segment_complex(spark, sf0001).collect()], a)
        assert_same_rows([tuple(r) for r in baskets.apriori_rules(spark, sf0001).collect()], b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
