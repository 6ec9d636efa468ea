"""Reports against pandas versions computed from the window table."""
import numpy as np
import pandas as pd
import pytest

from signalframe.checks import compare
from signalframe.plans import gait as G
from signalframe.plans import reports as R


@pytest.fixture(scope="module")
def windows(spark, sf001):
    rows = G.window_feature_matrix(spark, sf001).toPandas()
    return rows.drop_duplicates(["recordId", "test_type", "window"])


@pytest.fixture(scope="module")
def catalogue(spark, sf001):
    return G.standard_catalogue(spark, sf001).toPandas().drop_duplicates(["recordId", "file_column"])


def long_walks(rows):
    return rows[(rows.gait_segment == "walk") & (rows.window_size >= 5)]


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_retention_matches_sql(spark, request, scale):
    tables = request.getfixturevalue(scale)
    ok, message = compare(R.participant_retention(spark, tables), R.PARTICIPANT_RETENTION_SQL, tables)
    assert ok, message


def test_yield_counts(spark, sf001, catalogue, windows):
    got = R.recording_yield_report(spark, sf001).toPandas()
    failed = windows[windows.error_type.notna()]
    good = windows[windows.error_type.isna()]
    count = lambda rows: len(rows.drop_duplicates(["recordId", "test_type"]))
    assert got.recordings.sum() == len(catalogue)
    assert got.files_found.sum() == catalogue.file_found.sum()
    assert got.usable.sum() == len(catalogue) - count(failed)
    assert got.with_windows.sum() == count(good)
    assert got.with_walk.sum() == count(long_walks(good))
    assert got.with_turn.sum() == count(good[good.gait_segment == "rotation"])
    assert (got.top_error.isna() == (got.usable == got.recordings)).all()


def test_quality_shares(spark, sf001, catalogue, windows):
    got = R.gait_feature_quality(spark, sf001).toPandas()
    failed = windows[windows.error_type.notna()]
    assert len(got) == 4 * (len(catalogue) - len(failed.drop_duplicates(["recordId", "test_type"])))
    good = windows[windows.error_type.isna()].groupby(["recordId", "test_type"])
    want = {k: (len(g), g.x_avg_step_duration.isna().mean(), g.x_step_regularity.isna().mean()) for k, g in good}
    for r in got[(got.axis == "x") & (got.n_windows > 0)].itertuples():
        assert (r.n_windows, r.null_step_share, r.null_regularity_share) == pytest.approx(want[r.recordId, r.test_type])
    some = got[got.n_windows > 0]
    assert (some.still_share <= some.null_step_share).all() and (some.null_step_share <= some.null_stride_share).all()
    assert got[got.n_windows == 0].still_share.isna().all()


def medians(windows):
    rows = windows[(windows.test_type == "walking") & windows.error_type.isna()]
    keys = ["healthCode", "table_version", "createdOn", "recordId"]
    turns = rows[rows.gait_segment == "rotation"].groupby(keys).rotation_omega.median()
    return pd.concat([turns, long_walks(rows).groupby(keys)[G.feature_columns()].median()], axis=1).sort_index().reset_index()


def test_drift_from_first_to_last_recording(spark, sf001, windows):
    got = R.person_measure_drift(spark, sf001).toPandas().set_index(["healthCode", "table_version"])
    each = medians(windows)
    each = each[each.createdOn >= R.CLOCK_RESET_MS]
    for key, rows in each.groupby(["healthCode", "table_version"]):
        values = rows.rotation_omega.dropna().tolist()
        assert got.turn_recordings[key] == len(values)
        if len(values) > 1:
            assert got.turn_speed_change[key] == pytest.approx(values[-1] - values[0])
        else:
            assert np.isnan(got.turn_speed_change[key])


def test_reliability_counts_persons_recorded_twice(spark, sf001, windows):
    got = R.measure_reliability(spark, sf001).toPandas().set_index(["table_version", "measure"])
    for measure in ("rotation_omega", "y_cadence", "x_loco_freeze_index"):
        for version, rows in medians(windows).dropna(subset=[measure]).groupby("table_version"):
            sizes = rows.groupby("healthCode").size()
            sizes = sizes[sizes > 1]
            assert ((version, measure) in got.index) == (len(sizes) > 0)
            if len(sizes):
                assert tuple(got.loc[(version, measure), ["persons", "recordings"]]) == (len(sizes), sizes.sum())


def test_agreement_is_the_intraclass_correlation(spark):
    groups = {"a": [1.0, 1.5, 1.25], "b": [3.0, 2.0], "c": [5.0, 5.5, 7.0, 6.0], "alone": [40.0]}
    rows = [("v", "m", person, v) for person, values in groups.items() for v in values]
    rows += [("v", "one person", "a", 1.0), ("v", "one person", "a", 2.0), ("v", "same", "a", 2.0), ("v", "same", "a", 2.0),
             ("v", "same", "b", 2.0), ("v", "same", "b", 2.0), ("v", "m", "b", None)]
    got = {r.measure: r for r in R.agreement(spark.createDataFrame(rows, "table_version string, measure string, healthCode string, v double")).collect()}
    kept = [np.array(g) for g in groups.values() if len(g) > 1]
    values, n = np.concatenate(kept), 9
    between = sum(len(g) * (g.mean() - values.mean()) ** 2 for g in kept) / 2
    within = sum(((g - g.mean()) ** 2).sum() for g in kept) / (n - 3)
    k = (n - (9 + 4 + 16) / n) / 2
    assert (got["m"].persons, got["m"].recordings) == (3, n)
    assert got["m"].icc == pytest.approx((between - within) / (between + (k - 1) * within))
    assert got["one person"].icc is None and got["same"].icc is None


def test_bouts_are_runs_of_one_label(spark, sf001, windows):
    got = {(r.recordId, r.test_type, r.bout): r for r in R.activity_bouts(spark, sf001).collect()}
    rows = windows[windows.error_type.isna()].assign(number=lambda w: w.window.str.extract(r"(\d+)$", expand=False).astype(int))
    wanted = 0
    for (record, test), own in rows.sort_values("number").groupby(["recordId", "test_type"]):
        run = (own.gait_segment != own.gait_segment.shift()).cumsum()
        for bout, part in own.groupby(run):
            r, wanted = got[record, test, bout], wanted + 1
            assert (r.gait_segment, r.windows, r.bout_start, r.bout_end) == (part.gait_segment.iloc[0], len(part), part.window_start.min(), part.window_end.max())
            assert r.duration == r.bout_end - r.bout_start
            # a missing index counts as 7 in the window table
            measured = part.y_energy_freeze_index[part.y_energy_freeze_index != 7]
            assert r.peak_freeze_index == pytest.approx(measured.max()) if len(measured) else r.peak_freeze_index is None
    assert len(got) == wanted > 10
