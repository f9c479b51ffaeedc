"""The logit's inputs and summary: CSV round trip, joins on shared columns, levels, coefficients."""

import datetime as dt

import numpy as np
import pytest
from rentsignal.operators.ranking import natural_join


def test_natural_join_uses_all_shared_columns(spark):
    left = spark.createDataFrame([(1, None, "x"), (1, "b", "y"), (2, "b", "z")], "id int, k string, only_left string")
    right = spark.createDataFrame([("r", None, 1), ("s", "b", 2), ("t", "c", 1)], "only_right string, k string, id int")
    found = natural_join(left, right)
    assert found.columns == ["id", "k", "only_left", "only_right"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, None, "x", "r"), (2, "b", "z", "s")], key=str)
    with pytest.raises(ValueError):
        natural_join(left, right.select("only_right"))
