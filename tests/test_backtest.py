"""Weekly backtest: each week sees only what was known on its first day."""

import pytest
from pyspark.sql import functions as F

from viewcube.operators import predict


def test_later_contexts_change_nothing(spark):
    days = spark.createDataFrame([("US", "2025-01-06"), ("US", "2025-01-13"), ("US", "2024-01-01"), ("GB", "2025-01-13")], "region string, period_start string")
    rows = [("US", "2025-01-06", 1.0), ("US", "2025-01-12", None), ("US", "2025-01-14", 3.0)]
    contexts = spark.createDataFrame(rows, "region string, context_date string, risk double").withColumn("context_date", F.to_date("context_date"))
    days = days.withColumn("period_start", F.to_date("period_start"))
    got = [(str(r.period_start), str(r.context_date), r.risk) for r in predict.latest_known(days, contexts).orderBy("period_start").collect()]
    assert got == [("2025-01-06", "2025-01-06", 1.0), ("2025-01-13", "2025-01-12", None)]
