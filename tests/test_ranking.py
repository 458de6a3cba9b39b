"""Tests that score ranking optimizations do not change results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bugsift.operators.metrics import RANK_DECIMALS, round_score


def test_round_score_matches_spark_round(spark):
    rng = np.random.default_rng(2)
    samples = rng.normal(size=20_000) * 10.0 ** rng.integers(-12, 9, 20_000)
    midpoints = (np.floor(samples * 1e9) + 0.5) / 1e9
    edge_cases = [None, np.nan, np.inf, -np.inf, 0.0, -0.0, 1e300]
    df = spark.createDataFrame(
        pa.table(
            {"score": [*samples, *midpoints, *np.nextafter(midpoints, 0), *edge_cases]}
        )
    )
    actual = round_score(col("score"))
    expected = F.round("score", RANK_DECIMALS)
    assert (
        df.filter(~actual.cast("string").eqNullSafe(expected.cast("string"))).collect()
        == []
    )
