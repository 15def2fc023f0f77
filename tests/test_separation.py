"""How well columns separate the classes, against counting all pairs and against SQL."""

from __future__ import annotations

import math

import pytest

from dropcast.operators.separation import column_separation
from dropcast.plans.leakage import LEAKAGE_AUDIT_SQL, leakage_audit, leakage_audit_table
from dropcast.plans.prepare import load_features
from tests.sql_check import assert_same_rows


def all_pairs(rows, place):
    usable = [(row[0], row[place]) for row in rows if row[place] is not None and not math.isnan(row[place])]
    wins = [(a > b) + (a == b) / 2 for one, a in usable if one == 1 for other, b in usable if other == 0]
    return len(usable), sum(one == 1 for one, _ in usable), sum(wins) / len(wins) if wins else None


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_areas_equal_those_of_all_pairs(spark, ranges):
    odd = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    rows = [(k % 3 // 2, float(k * 7 % 23), 4.0, odd[k % 6], 1.0 if k % 3 == 2 else None) for k in range(90)]
    table = spark.createDataFrame(rows, "label int, spread double, same double, odd double, one_class double")
    columns = table.columns[1:]
    got = {row[0]: row[1:] for row in column_separation(table, columns, "label", ranges=ranges).collect()}
    for place, name in enumerate(columns, 1):
        assert got[name] == pytest.approx(all_pairs(rows, place)), name
    assert got["same"][2] == 0.5 and got["one_class"][2] is None


def test_columns_of_an_empty_table(spark, sf001):
    rows = leakage_audit(load_features(spark, sf001).limit(0)).collect()
    assert len(rows) == 15 and all(row[2:] == (0, 0, None) for row in rows)


def test_audit_equals_sql(spark, sf01):
    assert_same_rows(leakage_audit_table(spark, sf01), LEAKAGE_AUDIT_SQL, sf01)
