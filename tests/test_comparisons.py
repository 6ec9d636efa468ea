"""Statistics of the comparison queries against plain versions, on made-up persons and scores."""
import math
import random
from itertools import combinations
from statistics import correlation, mean, median, stdev, variance

import pytest

from signalframe.plans import comparisons as C

from .conftest import scale_dir


def share_higher(patients, controls):
    return mean((p > c) + (p == c) / 2 for p in patients for c in controls)


def normal_p(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_rank_sums_and_adjusted_p_values(spark):
    rng = random.Random(2)
    values = {(view, f"m{i}"): [(int(rng.random() < 0.4), float(rng.randint(0, 12 + i) + i * (rng.random() < 0.2))) for _ in range(60)] for view in "ab" for i in range(6)}
    values["a", "constant"] = [(1, 2.0), (0, 2.0), (0, 2.0)]
    values["a", "patients"] = [(1, 2.0), (1, 3.0)]
    rows = [(*group, patient, v) for group, own in values.items() for patient, v in own]
    tests = C.adjusted(C.rank_sum_tests(spark.createDataFrame(rows, "view string, measure string, patient int, v double"), "view", "measure"), "view")
    found = {(r.view, r.measure): r for r in tests.collect()}
    assert found.keys() == values.keys()
    p_values = {}
    for group, own in values.items():
        patients, controls = ([v for p, v in own if p == side] for side in (1, 0))
        assert (found[group].pd_n, found[group].control_n) == (len(patients), len(controls))
        if not controls:
            assert found[group].superiority is None is found[group].p_value is found[group].q_value
            continue
        share, n, pairs = share_higher(patients, controls), len(own), len(patients) * len(controls)
        assert found[group].superiority == pytest.approx(share)
        counts = [[v for _, v in own].count(x) for x in {v for _, v in own}]
        spread = pairs / 12 * (n + 1 - sum(c**3 - c for c in counts) / (n * (n - 1)))
        if len(counts) == 1:
            assert found[group].p_value is None is found[group].q_value
        else:
            p_values[group] = normal_p((share - 0.5) * pairs / math.sqrt(spread))
            assert found[group].p_value == pytest.approx(p_values[group])
    for group, p in p_values.items():
        own = sorted(x for (view, _), x in p_values.items() if view == group[0])
        assert found[group].q_value == pytest.approx(min(x * len(own) / (i + 1) for i, x in enumerate(own) if x >= p))


def test_models_are_compared_by_the_pairs_they_order(spark):
    rng = random.Random(4)
    people = {f"p{i}": int(rng.random() < 0.5) for i in range(50)}
    scores = {m: {p: rng.randint(0, 5) / 5 + 0.2 * good * sick for p, sick in people.items() if rng.random() < 0.9} for m, good in (("a", 0), ("b", 1), ("c", 3))}
    rows = [("all", None, p, people[p], m, s) for m, own in scores.items() for p, s in own.items()]
    rows += [("gender", "male", p, 1, m, 0.5) for p in ("p1", "p2") for m in "ab"]
    found = {(r.variable, r.model_a, r.model_b): r for r in C.compared_models(spark.createDataFrame(
        rows, "variable string, level string, healthCode string, patient int, model string, probability double")).collect()}
    assert len(found) == 4
    assert found["gender", "a", "b"][4:] == (2, 0, None, None, None, None)
    for a, b in combinations("abc", 2):
        both = scores[a].keys() & scores[b].keys()
        sick, well = ([p for p in sorted(both) if people[p] == side] for side in (1, 0))
        share = {(m, p): share_higher([scores[m][p]], [scores[m][c] for c in well]) if people[p] else share_higher([scores[m][s] for s in sick], [scores[m][p]])
                 for m in (a, b) for p in both}
        spread = sum(variance(share[a, p] - share[b, p] for p in side) / len(side) for side in (sick, well))
        aucs = [mean(share[m, p] for p in sick) for m in (a, b)]
        wanted = (len(sick), len(well), *aucs, aucs[0] - aucs[1], normal_p((aucs[0] - aucs[1]) / math.sqrt(spread)))
        assert found["all", a, b][4:] == pytest.approx(wanted)


def test_limits_of_agreement(spark):
    rng = random.Random(5)
    pairs = {"m": [(rng.random(), rng.random()) for _ in range(9)], "one": [(1.0, 3.0)], "constant": [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)]}
    rows = [("all", m, p, a) for m, own in pairs.items() for p, a in own]
    found = {r.measure: tuple(r)[2:] for r in C.agreement(spark.createDataFrame(rows, "view string, measure string, passive double, active double")).collect()}
    for m in ("m", "constant"):
        apart = [p - a for p, a in pairs[m]]
        margin = 1.96 * stdev(apart)
        assert found[m][:4] == pytest.approx((len(apart), mean(apart), mean(apart) - margin, mean(apart) + margin))
    assert found["m"][4] == pytest.approx(correlation(*zip(*pairs["m"])))
    assert found["constant"][4] is None and found["one"] == (1, -2.0, None, None, None)


def test_profiles_are_filled_and_scaled(spark):
    known = {"a": {"x": 1.0, "same": 2.0}, "b": {"x": 3.0}, "c": {"x": 8.0, "same": 2.0}, "d": {"same": 2.0}}
    rows = [(p, m, v) for p, own in known.items() for m, v in own.items()]
    profiles, varied = C.standardised(spark.createDataFrame(rows, "healthCode string, measure string, v double"), ["x", "same", "nobody"])
    assert varied == ["x"]
    filled = {p: own.get("x", median([1.0, 3.0, 8.0])) for p, own in known.items()}
    centre, spread = mean(filled.values()), stdev(filled.values())
    assert {r.healthCode: r.x for r in profiles.collect()} == pytest.approx({p: (v - centre) / spread for p, v in filled.items()})


def test_places_among_controls_of_the_same_age(spark):
    rng = random.Random(6)
    people = [(f"p{i}", rng.choice([None, *map(float, range(30, 60, 3)), 41.5]), rng.choice(["male", "female", None]),
               rng.choice(["control", "control", "PD", None]), float(rng.randint(0, 9))) for i in range(150)]
    people += [("alone", 99.0, "male", "control", 1.0), ("nobody near", 80.0, "male", "PD", 1.0)]
    table = spark.createDataFrame(people, "healthCode string, age double, gender string, class string, v double")
    found = {r.healthCode: r for r in C.placed_among_controls(table, 5).collect()}
    assert len(found) == len(people)
    for person, age, gender, _, v in people:
        norm = [w for p, a, g, c, w in people if c == "control" and p != person and None not in (a, g, age, gender) and g == gender and abs(a - age) <= 5]
        row = found[person]
        assert row.controls == len(norm)
        assert row.norm_median == (median(norm) if norm else None)
        assert row.percentile == (pytest.approx(100 * share_higher([v], norm)) if norm else None)


def test_latest_scores(spark):
    rows = [("p", 1, 0.9), ("p", 2, 0.1), ("p", 2, 0.4), ("p", 3, None), ("q", 1, None)]
    scores = C.latest_scores(spark.createDataFrame(rows, "recordId string, scoredOn long, probability double"), "recordId")
    assert [tuple(r) for r in scores.collect()] == [("p", 0.4)]


def test_queries_on_study_tables(spark):
    tables = scale_dir("odd")
    near = C.similar_gait_people(spark, tables).toPandas()
    assert len(near) and (near.healthCode != near.neighbour).all() and not near.duplicated(["healthCode", "rank"]).any()
    differences = C.gait_group_differences(spark, tables).toPandas()
    assert set(differences.measure) >= {"rotation_omega"} and not differences.duplicated(["view", "measure"]).any()
    assert C.passive_active_agreement(spark, tables).columns == ["view", "measure", "persons", "bias", "lower", "upper", "correlation"]
    compared = C.stored_model_comparison(spark, tables).toPandas()
    assert len(compared) and (compared.model_a < compared.model_b).all() and set(compared.variable) == {"all", "gender", "age_group"}
    norms = C.turn_speed_norms(spark, tables).toPandas()
    assert len(norms) and norms.healthCode.is_unique and norms.percentile.dropna().between(0, 100).all()
