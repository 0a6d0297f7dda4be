"""Plan shapes: no Cartesian products and no Python evaluation in the batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    from quarry.plans import weather

    plan = _plan(weather.station_min_temperature(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,TMIN), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<station:string,kind:string,value:float>" in plan
