"""Physical plan properties the jobs rely on for large inputs."""

import re

from signalframe.plans import gait as G

from .conftest import scale_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_plan_reads_no_motion_file_text(spark):
    """The JSON bodies are parsed once, before the plan runs; the plan itself reads the parsed rows."""
    plan = _plan(G.labelled_windows(spark, scale_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", plan)
    assert all("body" not in s for s in schemas)
    assert plan.count("ArrowEvalPython") == 1


def test_catalogue_scan_pushes_the_phone_filter(spark):
    plan = _plan(G.catalogue_ios_scan(spark, scale_dir("sf0.01")))
    assert "StringContains(phoneInfo,iPhone)" in plan
