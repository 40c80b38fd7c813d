"""Physical plans: no Python per row, pruned and filtered scans, few shuffles."""

from __future__ import annotations

import inspect
import os

import pytest

from keyflow.plans import clicks, text, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _queries():
    found = []
    for module in (text, weather, clicks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    found.append(fn)
    return found


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("query", _queries(), ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_text_routing_does_not_shuffle(spark, tables):
    for query in (text.text_normalize, text.text_route, text.text_clean_output, text.text_dead_letter):
        assert "Exchange" not in _plan(query(spark, tables))


def test_station_means_parses_once_and_shuffles_once(spark, tables):
    plan = _plan(weather.station_means(spark, tables))
    assert plan.count("split(") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:string>" in plan


def test_click_scan_is_pruned_and_filtered(spark, tables):
    plan = _plan(clicks.clicks_per_user(spark, tables))
    assert "ReadSchema: struct<key:string,value:string>" in plan
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_state_queries_push_the_store_filter(spark, tables):
    plan = _plan(clicks.visible_users(spark, tables))
    assert "EqualTo(store,user-clicks-store)" in plan
    assert "Not(EqualTo(key,totalClicks))" in plan


def test_parse_stays_in_whole_stage_codegen(spark, tables):
    plan = _plan(weather.weather_parse(spark, tables))
    operators = [line.strip() for line in plan.splitlines() if line.strip().startswith(("+-", "*", ":"))]
    for name in ("Generate", "Filter", "Project"):
        lines = [op for op in operators if f" {name} " in f" {op.lstrip('+- ')}"]
        assert lines and all("*(" in op for op in lines), name
