"""Tests for how scores are partitioned for ranking. All test data is synthetic."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from touchline.frames import ordering
from touchline.operators.picks import pick_top_share


@pytest.mark.parametrize("count", [2001, 6001])
def test_ranking_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "_ROWS_PER_SEGMENT", 250, raising=False)
    scores_df = spark.range(count).selectExpr("id AS match_id", "id % 4 / 10 AS p_draw")
    result_pdf = (
        pick_top_share(scores_df, "p_draw")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(result_pdf) == count and result_pdf.task.value_counts().max() < 400
    assert (
        sorted(result_pdf.match_id[result_pdf.picked])
        == list(range(3, count, 4))[: math.ceil(count / 10)]
    )
