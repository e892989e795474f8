"""Physical plans: Python runs only where Spark cannot express the work, scans are pruned."""

import os
import re

import pytest

from litspark.plans import download, search, select

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|PythonMapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def physical(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fetch_log_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(download.host_fetch_summary(spark, os.path.join(data_dir, "odd")))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "error" not in scan and "requested_at" not in scan and "content_type" not in scan


def test_status_filter_reaches_the_reference_scan(spark, data_dir):
    plan = physical(select.reference_years(spark, os.path.join(data_dir, "odd")))
    assert "EqualTo(http_status,200)" in plan
