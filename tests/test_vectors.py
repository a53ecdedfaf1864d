"""Predictions from absent and unequal factor vectors."""

import pytest

from tessera.functions.vectors import predicted


def test_absent_vector_predicts_zero_and_unequal_lengths_fail(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), "w array<double>, h array<double>").coalesce(1)
    good = frame(([1.0, 2.0], [3.0, 4.0]), (None, [1.0]), ([1.0], None))
    assert [r[0] for r in good.select(predicted("w", "h")).collect()] == [11.0, 0.0, 0.0]
    with pytest.raises(Exception, match="unequal lengths 2 and 3"):
        frame(([1.0, 2.0], [1.0, 2.0, 3.0])).select(predicted("w", "h")).collect()
