"""Tests that typical amounts sum exactly and no finite amount is dropped. All data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from claimlake.functions import money
from claimlake.runtime import run_in_parallel


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10 + [None], 1.0),
        ([0.1, 0.2, -0.3], 0.0),
        ([9_999_999_999.99, 0.01], 1e10),
        ([2e18, 1024.0], 2_000_000_000_000_001_024.0),
        ([1e300, 0.25, -1e300], 0.25),
        ([1e-12, 1e-12], 2e-12),
        ([1.7e308], 1.7e308),
        ([None], None),
    ],
)
def test_totals_are_exact_and_include_all_finite_amounts(spark, amounts, expected):
    df = spark.createDataFrame(pa.table({"amount": pa.array(amounts, pa.float64())}))
    assert df.selectExpr(money.total("amount")).first()[0] == expected
    assert df.selectExpr(money.total_or_zero("amount", over="")).first()[0] == (
        expected or 0
    )
    literals = (
        "double(NULL)" if amount is None else f"{amount!r}D" for amount in amounts
    )
    assert df.selectExpr(money.sum_row_amounts(*literals)).first()[0] == expected
