"""Tests that physical plans push down predicates, prune columns and avoid unnecessary shuffles."""

import re

import pytest

from wardmill.queries import articles, claims, epidemic, sensors


@pytest.fixture
def plan(spark, awkward_dir):
    def explain(query) -> str:
        execution = query(spark, awkward_dir)._jdf.queryExecution()
        return spark._jvm.PythonSQLUtils.explainString(execution, "formatted")

    return explain


def parse_plan_nodes(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.M)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(cdc_act,AAFA003)" in plan(claims.procedure_volume)
    assert "ReadSchema: struct<eta_num:string,rsa_num:bigint,grg_ghm:string>" in plan(
        claims.stays_per_facility
    )
    assert "EqualTo(cl_age90,0)" in plan(epidemic.regional_series_arrays)
    assert "EqualTo(kind,article), EqualTo(layout,2)" in plan(
        articles.keyword_sentences
    )


def test_facility_report_uses_two_shuffles_and_no_join(plan):
    nodes = parse_plan_nodes(plan(claims.facility_activity_report))
    assert nodes.count("Exchange") == 2 and not any("Join" in node for node in nodes)


def test_asof_join_of_three_history_tables_uses_one_window(plan):
    nodes = parse_plan_nodes(plan(sensors.sensor_loss_audit))
    assert nodes.count("Window") == 1 and nodes.count("Exchange") == 1


def test_skew_handling_shuffles_series_only_once(plan, as_if_large):
    plan_text = plan(sensors.sensor_loss_audit)
    assert (
        plan_text.count("shufflepartitionidpassthrough") == 1
        and "SinglePartition" not in plan_text
    )
    assert [node for node in parse_plan_nodes(plan_text) if "Join" in node] == [
        "BroadcastHashJoin"
    ]
