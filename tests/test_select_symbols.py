"""Selecting a run's symbols: case and padding ignored, nulls match nothing."""

import datetime as dt

from ledgerlake import schemas as S
from ledgerlake.operators import screening as SC

T0 = dt.datetime(2025, 1, 6)


def _responses(spark):
    rows = [
        (1, "OVERVIEW", "AAA", "b", T0, T0, 200, "{}"),
        (1, "OVERVIEW", "AAA", "b", T0, T0, 200, "{}"),
        (2, "OVERVIEW", " aaa", "b", T0, T0, 200, "{}"),
        (3, "OVERVIEW", "BBB.TO", "b", T0, T0, 200, "{}"),
        (4, "OVERVIEW", "CCC", "b", T0, T0, 200, "{}"),
    ]
    return spark.createDataFrame(rows, S.LANDED_RESPONSES)


def test_list_and_frame_give_the_same_rows(spark):
    responses = _responses(spark)
    wanted = ["aaa ", "bbb.to", None]
    by_list = sorted(r.response_id for r in SC.select_symbols(responses, wanted).collect())
    frame = spark.createDataFrame([(s,) for s in wanted], "symbol string")
    by_frame = sorted(r.response_id for r in SC.select_symbols(responses, frame).collect())
    assert by_list == by_frame == [1, 2, 3]


def test_empty_or_null_list_selects_nothing(spark):
    responses = _responses(spark)
    assert SC.select_symbols(responses, []).count() == 0
    assert SC.select_symbols(responses, [None]).count() == 0
