"""Physical plans: no cross or nested-loop joins, no Python UDFs, filters and pruning reach the scan."""

import pytest

from vitalflow.plans import queries

import support

NAMES = ["workout_bpm", "workout_bpm_summary", "gym_summary", "unmatched_readings", "idle_gym_visits",
         "user_profile", "latest_workout_events", "replayed_envelopes", "users", "payload_rejects"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_cross_join_or_python(spark, name):
    text = plan_text(getattr(queries, name)(spark, support.data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in text, bad


def test_topic_filter_and_columns_reach_scan(spark):
    text = plan_text(queries.heart_rate(spark, support.data_dir("sf0.001")))
    assert "EqualTo(topic,bpm)]" in text.split("PushedFilters: ", 1)[1].split("ReadSchema", 1)[0]
    assert "ReadSchema: struct<value:string,topic:string>" in text


def test_payload_parsed_once_per_row(spark):
    text = plan_text(queries.heart_rate(spark, support.data_dir("sf0.001")))
    assert text.count("from_json(") == 1


def test_interval_join_keys_on_device_and_bucket(spark):
    text = plan_text(queries.workout_bpm(spark, support.data_dir("sf0.001")))
    assert "_bucket" in text and "device_id" in text
