"""Physical-plan checks: the feature pipeline stays inside the JVM and
filters reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import matrix as mx
from cohortlens.sources import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_has_no_python_udf(spark, small_dir):
    t = load_tables(spark, small_dir)
    inp = mx.sampled_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs)
    plan = _plan(mx.feature_matrix(inp))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    t = load_tables(spark, small_dir)
    df = t.procedures.filter(F.col("line_srvc_cnt") < 0).select("npi", "hcpcs_code")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(line_srvc_cnt), LessThan(line_srvc_cnt,0.0)]" in plan
    assert "ReadSchema: struct<npi:bigint,hcpcs_code:string,line_srvc_cnt:double>" in plan
