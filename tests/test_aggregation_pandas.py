"""Aggregation and cohort queries against pandas computed from the same window and person rows."""

import math

import numpy as np
import pandas as pd
import pytest

from signalframe.functions.columns import PHONE_MODEL_OTHER, PHONE_MODEL_RULES
from signalframe.plans import aggregate as AG
from signalframe.plans import demographics as D
from signalframe.plans import gait as G

from .conftest import scale_dir

KEYS = ["healthCode", "table_version", "test_type"]


def phone_class(text):
    if text is None:
        return None
    model = text.split(";", 1)[0].replace(" ", "")
    for needles, label in PHONE_MODEL_RULES:
        if any(n in model for n in needles):
            return label
    return PHONE_MODEL_OTHER


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and a == pytest.approx(b, rel=1e-9, abs=1e-9)


def stats(values):
    v = pd.Series(values, dtype=float).dropna()
    if v.empty:
        return None, None, None
    std = v.std(ddof=1) if len(v) > 1 else None
    return v.median(), std, v.quantile(0.75) - v.quantile(0.25)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def window_rows(spark, request):
    tables = scale_dir(request.param)
    rows = G.window_rows_with_errors(spark, tables).toPandas()
    meta = spark.read.parquet(f"{tables}/walk_records.parquet").select("recordId", "phoneInfo", "appVersion") \
        .dropDuplicates(["recordId"]).toPandas()
    return rows.merge(meta, on="recordId", how="left"), tables


@pytest.mark.parametrize("by", ["healthCode", "recordId"])
def test_window_aggregates(spark, window_rows, by):
    rows, tables = window_rows
    keys = [by, "table_version", "test_type"]
    query = AG.person_window_aggregates if by == "healthCode" else AG.record_window_aggregates
    kept = rows[rows["gait_segment"] != "rest"]
    walk = kept[(kept["gait_segment"] == "walk") & (kept["window_size"] >= 5)]
    rot = kept[kept["gait_segment"] == "rotation"]
    got = query(spark, tables).toPandas().set_index(keys)
    expected_keys = set(map(tuple, walk[keys].values)) | set(map(tuple, rot[keys].values))
    assert set(got.index) == expected_keys
    for key in expected_keys:
        w = walk[(walk[keys] == pd.Series(key, index=keys)).all(axis=1)]
        r = rot[(rot[keys] == pd.Series(key, index=keys)).all(axis=1)]
        m, s, i = stats(w["window_size"])
        assert _close(got.loc[key, "median_window_size"], m)
        assert _close(got.loc[key, "std_window_size"], s)
        assert _close(got.loc[key, "iqr_window_size"], i)
        m, s, i = stats(r["rotation_omega"])
        assert _close(got.loc[key, "median_rotation_omega"], m)
        assert _close(got.loc[key, "iqr_rotation_omega"], i)


def test_person_recording_metadata(spark, window_rows):
    rows, tables = window_rows
    kept = rows[rows["gait_segment"] != "rest"].copy()
    kept["_null"] = kept["window_start"].isna()
    firsts = (kept.sort_values(["recordId", "_null", "window_start"]).drop_duplicates("recordId"))
    got = AG.person_recording_metadata(spark, tables).toPandas().set_index(KEYS)
    assert len(got) == firsts.groupby(KEYS).ngroups
    for key, g in firsts.groupby(KEYS):
        assert got.loc[key, "nrecords"] == g["recordId"].nunique()
        counts = g["phoneInfo"].dropna().value_counts()
        if len(counts):
            top = sorted(counts[counts == counts.max()].index)[0]
            assert got.loc[key, "phone_model"] == phone_class(top)
        apps = g["appVersion"].dropna().value_counts()
        assert got.loc[key, "app_version"] == sorted(apps[apps == apps.max()].index)[0]


def test_cohort_queries_from_person_table(spark):
    tables = scale_dir("sf0.1")
    people = AG.aggregate_with_demographics(spark, tables).toPandas()
    # regression of turn speed on age per class
    reg = AG.omega_age_regression(spark, tables).toPandas().set_index("class")
    ok = people.dropna(subset=["class", "age", "median_rotation_omega"])
    assert set(reg.index) == set(ok["class"])
    for cls, g in ok.groupby("class"):
        assert reg.loc[cls, "n"] == len(g)
        if g["age"].nunique() >= 2:
            slope, icpt = np.polyfit(g["age"], g["median_rotation_omega"], 1)
            assert reg.loc[cls, "slope"] == pytest.approx(slope, rel=1e-6)
            assert reg.loc[cls, "intercept"] == pytest.approx(icpt, rel=1e-6)
    # null fractions per column
    nf = AG.null_fraction_columns(spark, tables).toPandas().set_index("column_name")
    for c in people.columns:
        assert nf.loc[c, "null_fraction"] == pytest.approx(people[c].isna().mean())
    # top correlations among double columns, pairwise complete
    doubles = [c for c in people.columns if people[c].dtype == float and c != "nrecords"]
    top = AG.top_feature_correlations(spark, tables).toPandas()
    pairs = []
    for i, a in enumerate(doubles):
        for b in doubles[i + 1:]:
            both = people[[a, b]].dropna()
            r = both[a].corr(both[b]) if len(both) >= 2 else float("nan")
            pairs.append((a, b, None if not np.isfinite(r) else r))
    ranked = sorted(pairs, key=lambda t: (t[2] is None, -abs(t[2]) if t[2] is not None else 0, t[0], t[1]))
    for row, (a, b, r) in zip(top.sort_values("rank").itertuples(), ranked[:10]):
        assert (row.feature_a, row.feature_b) == (a, b)
        assert _close(row.correlation, r)
    # five-number summaries by quartile group of the demographics ages
    demo = D.demographics_rows(spark, tables).toPandas()
    q = demo["age"].quantile([0.25, 0.5, 0.75]).tolist()
    box = AG.boxplot_summary(spark, tables).toPandas()
    pos = people[people["median_rotation_omega"] > 0].copy()
    pos["age_group"] = [None if pd.isna(a) else 1 if a <= q[0] else 2 if a <= q[1] else 3 if a <= q[2] else 4
                        for a in pos["age"]]
    assert box["n"].sum() == len(pos)
    pos["_a"] = pos["age_group"].fillna(-1).astype(int)
    pos["_g"] = pos["gender"].fillna("<null>")
    pos["_c"] = pos["class"].fillna("<null>")
    expected = {}
    for key, grp in pos.groupby(["_a", "_g", "_c"]):
        v = grp["median_rotation_omega"]
        expected[key] = (len(v), v.min(), v.quantile(0.25), v.median(), v.quantile(0.75), v.max())
    assert len(box) == len(expected)
    for row in box.to_dict("records"):
        age_group = -1 if row["age_group"] is None or pd.isna(row["age_group"]) else int(row["age_group"])
        key = (age_group, row["gender"] or "<null>", row["class"] or "<null>")
        n, lo, q1, med, q3, hi = expected[key]
        assert row["n"] == n
        got = (row["min"], row["q25"], row["median"], row["q75"], row["max"])
        assert got == pytest.approx((lo, q1, med, q3, hi))


def test_impute_and_scale_cohort(spark):
    from signalframe.plans import models as M

    tables = scale_dir("sf0.1")
    people = AG.aggregate_with_demographics(spark, tables).toPandas()
    split = D.hash_split(spark, tables).toPandas().set_index("healthCode")["split"]
    cohort = people[(people["test_type"] == "walking") & (people["age"] > 0)
                    & (people["table_version"] != "STUDY_PASSIVE") & (people["class"] != "MS")].copy()
    cohort["split"] = [split.get(h, "train") for h in cohort["healthCode"]]
    cols = ["median_window_size", "median_rotation_omega", "age"]
    train = cohort[cohort["split"] == "train"]
    med = {c: train[c].median() for c in cols}
    got = M.median_impute(spark, tables).toPandas()
    assert len(got) == len(cohort)
    filled = cohort.copy()
    for c in cols:
        filled[c] = filled[c].fillna(med[c])
    exp = sorted(map(tuple, filled[["healthCode", *cols]].round(9).values.tolist()))
    assert sorted(map(tuple, got[["healthCode", *cols]].round(9).values.tolist())) == exp
    scaled = M.minmax_scale(spark, tables).toPandas()
    tr = filled[filled["split"] == "train"]
    for c in cols:
        lo, hi = tr[c].min(), tr[c].max()
        want = sorted(0.5 if hi == lo else (v - lo) / (hi - lo) for v in filled[c])
        assert sorted(scaled[c]) == pytest.approx(want)
