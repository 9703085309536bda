"""Recorded states of the cost mart against a literal refresh after every load in pandas."""

import datetime
import math
import os
import tempfile

import pandas as pd
import pytest

import load_by_load as ref
import staged_frames as sf
from data_folders import data_root
from frames import assert_same_rows
from ragtrace.operators.marts import COSTS_COLUMNS
from ragtrace.plans import maintenance
from ragtrace.sources.tables import read_named

COLUMNS = ["date", "graph_version", "valid_from", "valid_to", *COSTS_COLUMNS[2:]]


def differs(new, old):
    if any(pd.isna(a) != pd.isna(b) for a, b in zip(new, old, strict=True)):
        return True
    return any(not math.isclose(a, b, rel_tol=1e-9) for a, b in zip(new, old, strict=True) if not pd.isna(a))


@pytest.fixture(scope="module")
def expected():
    staged = sf.staging_frame(os.path.join(data_root(), "sf0.001", "turn_log.parquet"))
    loads = sorted(staged["loaded_at"].unique())
    states = {}
    for at, fact in zip(loads, ref.replay_fact(sf.by_load(sf.turn_rows(staged), loads), ref.TURN_KEY), strict=True):
        days = ref.utc_date(fact["timestamp_start"])
        known = [d for d, _ in states if d is not None]
        seen = fact if not states else fact[days.notna() & (days >= (max(known) if known else datetime.date(1970, 1, 1)) - datetime.timedelta(days=3))]
        for date, version, *values in ref.costs_mart(seen).itertuples(index=False, name=None):
            recorded = states.setdefault((None if pd.isna(date) else date, None if pd.isna(version) else version), [])
            if not recorded or differs(values, recorded[-1][1]):
                recorded.append((at, values))
    return [(*group, at, after, *values) for group, recorded in states.items() for (at, values), after in zip(recorded, [*(at for at, _ in recorded[1:]), None], strict=True)]


@pytest.mark.parametrize("loads_per_batch", [None, 40])
def test_every_published_state_is_recorded_once(spark, expected, loads_per_batch):
    staging, wh = read_named(spark, os.path.join(data_root(), "sf0.001"), "turn_log"), maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    for _ in range(2):  # a run without new loads adds nothing
        mart = maintenance.refresh_incremental(spark, staging, wh, loads_per_batch, (), ("costs_per_query",), keep_history=True)["costs_per_query"]
    history = maintenance.cost_history(spark, wh)
    assert_same_rows(history, expected, COLUMNS, digits=9)
    assert_same_rows(history.where("valid_to is null").select(*COSTS_COLUMNS), mart.collect(), COSTS_COLUMNS, digits=9)
