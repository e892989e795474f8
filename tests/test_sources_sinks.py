"""Writers and readers round-trip: quotes, commas, newlines and order survive."""

import os
import tempfile

from pyspark.sql import functions as F


def test_lenient_year(spark):
    from litspark.functions import lenient_year

    df = spark.createDataFrame([("2013.0",), ("2013.7",), ("nan",), ("",), (None,), (" 2020 ",), ("x",)], "x string")
    assert [r[0] for r in df.select(lenient_year(F.col("x"))).collect()] == [2013, 2013, None, None, None, 2020, None]
