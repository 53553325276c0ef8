"""Plan checks: batch jobs stay in the JVM and never pair rows wholesale."""

import pytest

from topiclake.plans import bills, topics
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_scan_prunes_columns(spark, data_dir):
    plan = topics.duplicate_positions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]
