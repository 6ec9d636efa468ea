"""Series of the recordings chosen by model score; scores and recordings are made up for the test."""
import json
import random

import pytest

from signalframe.plans import review
from signalframe.sources.tables import SCHEMAS

from .conftest import scale_dir


def test_lists_take_the_latest_score_and_break_ties_by_id(spark):
    rng = random.Random(1)
    rows = [("p", f"r{i:03d}", m, t, rng.choice([0.0, 0.25, 0.5, 0.75, 1.0, None])) for i in range(90) for m in ("a", "b") for t in (1, 2)]
    rows += [("p", None, "a", 3, 1.0), *rows[:20]]
    latest = {}
    for _, record, model, at, p in rows:
        if record is not None and p is not None:
            latest[model, record] = max(latest.get((model, record), (0, 0)), (at, p))
    wanted = set()
    for model in "ab":
        own = [(p, r) for (m, r), (_, p) in latest.items() if m == model]
        wanted |= {(model, "top", r) for _, r in sorted(own, key=lambda x: (-x[0], x[1]))[:10]}
        wanted |= {(model, "bottom", r) for _, r in sorted(own)[:30]}
        wanted |= {(model, "middle", r) for _, r in sorted(x for x in own if x[0] == 0.5)[:10]}
    schema = "healthCode string, recordId string, model string, scoredOn long, probability double"
    found = [tuple(r) for r in review.recordings_to_review(spark.createDataFrame(rows, schema)).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_recordings_without_samples_keep_one_row(spark, tmp_path):
    table = lambda name, rows: spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])).write.parquet(f"{tmp_path}/{name}.parquet")
    record = lambda name, handle: (name, "p", "1", None, 5, "2020-01-01", "STUDY_V2", None, None, handle, 77)
    table("walk_records", [record("good", 1), record("good", 1), record("broken", 2), record("lost", 3), record("none", None)])
    body = json.dumps([{"sensorType": s, "timestamp": 100 + i * 40.0, "x": 3.0, "y": 4.0, "z": 0.0} for i in range(2) for s in ("userAcceleration", "rotationRate")])
    table("motion_files", [(1, "f", "", 0, body), (2, "f", "", 0, "[{"), (77, "f", "", 0, body)])
    table("model_scores", [("p", r, "m", 1, 0.9) for r in ("good", "broken", "lost", "none", "unknown")])
    rows = review.review_series_by_score(spark, str(tmp_path)).collect()
    top = [r for r in rows if r.group == "top"]
    assert sorted((r.sensor, r.td, r.aa) for r in top if r.recordId == "good") == [(s, td, 5.0) for s in ("rotationRate", "userAcceleration") for td in (0.0, 40.0)]
    assert sorted(r.recordId for r in top if r.sensor is None) == ["broken", "lost", "none", "unknown"]
    assert len(rows) == 2 * len(top)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_key_of_the_review_is_unique(spark, name):
    rows = review.review_series_by_score(spark, scale_dir(name))
    assert rows.count() == rows.select("model", "group", "recordId", "sensor", "td").distinct().count() > 0
