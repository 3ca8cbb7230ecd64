"""The command line runs queries and the weekly load against folders."""

import datetime as dt
import os

import pytest

from tatami.__main__ import _parameters, main
from tatami.plans import jobs
from tatami.sources.store import TableStore
from tests.conftest import data_dir


def test_query_command(spark, capsys):
    assert main(["query", "kpi_summary", "--source", os.path.join(data_dir(), "sf0.001"), "--rows", "2"]) == 0
    assert "months_trained" in capsys.readouterr().out


def test_weekly_refresh_on_a_dirty_log_changes_nothing(spark, scratch, capsys):
    source = os.path.join(data_dir(), "sf0.001")
    assert main(["weekly-refresh", "--source", source, "--store", f"{scratch}/store"]) == 1
    said = capsys.readouterr()
    assert "skipped" in said.out and "unknown class: " in said.err
    assert TableStore(spark, f"{scratch}/store").tables() == {}


def test_load_sheets_names_refused_ones_and_stores_the_rest(spark, scratch, capsys):
    source = os.path.join(data_dir(), "sf0.001")
    assert main(["load-sheets", "--source", source, "--store", f"{scratch}/store"]) == 1
    assert " refused: [" in capsys.readouterr().err
    assert {"class_attendance", "refused_sheets", "move_metrics"} <= set(TableStore(spark, f"{scratch}/store").tables())


def test_unknown_query_names_the_known_ones():
    with pytest.raises(SystemExit, match="kpi_summary"):
        main(["query", "no_such_query", "--source", "unused"])


def test_query_parameters_take_their_declared_types():
    assert _parameters(jobs.recommend_moves_job, ["n=3"]) == {"n": 3}
    assert _parameters(jobs.dropout_risk_job, ["as_of=2023-04-01"]) == {"as_of": dt.date(2023, 4, 1)}
    assert _parameters(jobs.metric_value_job, ["view=2023"]) == {"view": "2023"}
    with pytest.raises(SystemExit, match="unknown parameter 'm'; known: n"):
        _parameters(jobs.recommend_moves_job, ["m=3"])
