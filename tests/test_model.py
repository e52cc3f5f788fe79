from __future__ import annotations

import pytest

from ledgerlake import jobs


def test_export_round_trip(spark, small):
    original = jobs.profit_features(spark, small)
    back = jobs.export_features_csv(spark, small)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
