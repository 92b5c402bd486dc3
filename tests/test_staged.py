"""Staging-table transforms against their reference SQL, and their plans."""

from __future__ import annotations

import pytest
from conftest import bag, spark_rows

from listenhouse.operators import star
from listenhouse.plans import staged


def test_time_parts_ignore_session_zone(spark, sf):
    before = bag(spark_rows(staged.dim_time(spark, sf)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = bag(spark_rows(star.dim_time(staged.read_events(spark, sf))))
        parts = bag(spark_rows(staged.event_time_parts(spark, sf)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert parts == bag(spark_rows(staged.event_time_parts(spark, sf)))


def test_plans_avoid_python_and_cartesian(spark, sf):
    for q in (staged.top_songs, staged.fact_songplays, staged.match_events_rtrim):
        plan = q(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_texts_are_split_without_changing_rows(spark, sf):
    events, songs = staged.read_events(spark, sf), staged.read_songs(spark, sf)
    hot = star.hot_texts(events)
    assert 0 < len(hot) <= int(1 / star.HOT_TEXT_SHARE)
    salted = star.match_events(events, songs, split_hot=True, split_events=50)
    plain = star.match_events(events, songs, split_hot=False)
    assert star.broadcastable(songs)
    assert bag(spark_rows(salted)) == bag(spark_rows(plain))
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
