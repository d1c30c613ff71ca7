"""Predictions from earlier months, the quality of communities, stores after a stopped first load, and tables that jobs write."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import pytest

from mailgraph.operators import community
from mailgraph.operators.growing_model import accuracy_by_month, predict_from_earlier_months
from mailgraph.plans import refresh
from mailgraph.plans.centrality import layout_meta
from mailgraph.sources.mail_store import MESSAGE_SCHEMA

EXAMPLES = "month string, node_id string, label int, x double"


def made_up_examples():
    rng = random.Random(4)
    rows = [("2001_01", f"p{i}", 1, rng.random()) for i in range(5)]
    for month in ("2001_02", "2001_04", "2001_05"):
        for i in range(40):
            x = rng.random()
            rows.append((month, f"p{i}", int(x > 0.6), x))
    return rows


def test_each_month_is_predicted_from_earlier_ones(spark):
    rows = made_up_examples()
    predictions = predict_from_earlier_months(spark.createDataFrame(rows, EXAMPLES), ["x"]).persist()
    found = {r.month: r for r in accuracy_by_month(predictions).collect()}
    assert {m: (r.train_rows, r.test_rows) for m, r in found.items()} == {"2001_02": (5, 40), "2001_04": (45, 40), "2001_05": (85, 40)}
    assert {r.predicted for r in predictions.where("month = '2001_02'").collect()} == {1}  # all earlier labels are 1
    for month, r in found.items():
        earlier = [y for m, _, y, _ in rows if m < month]
        usual = int(2 * sum(earlier) > len(earlier))
        own = [y for m, _, y, _ in rows if m == month]
        assert r.baseline_accuracy == pytest.approx(sum(y == usual for y in own) / len(own))
    assert found["2001_05"].accuracy > 0.85

    # Other labels in a month and later change none of its predictions.
    changed = [(m, n, 1 - y if m >= "2001_04" else y, x) for m, n, y, x in rows if m < "2001_05"]
    again = predict_from_earlier_months(spark.createDataFrame(changed, EXAMPLES), ["x"])

    def known(frame):
        return {(r.month, r.node_id): r.predicted for r in frame.where("month < '2001_05'").collect()}

    assert known(again) == known(predictions)
    assert predict_from_earlier_months(spark.createDataFrame([], EXAMPLES), ["x"]).count() == 0


def best_modularity(nodes, weights):
    """The highest modularity of all groupings, by trying every one."""
    m = sum(weights.values())
    strength = {n: sum(w * ((a == n) + (b == n)) for (a, b), w in weights.items()) for n in nodes}

    def value(groups):
        inside = sum(w for (a, b), w in weights.items() if any(a in g and b in g for g in groups))
        return inside / m - sum((sum(strength[n] for n in g) / (2 * m)) ** 2 for g in groups)

    def groupings(rest):
        if not rest:
            yield []
            return
        for sub in groupings(rest[1:]):
            yield [{rest[0]}, *sub]
            for i, g in enumerate(sub):
                yield [*sub[:i], g | {rest[0]}, *sub[i + 1 :]]

    return max(map(value, groupings(nodes)))


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_come_close_to_the_best_grouping(spark, seed):
    rng = random.Random(seed)
    nodes = list("abcdefgh")
    # Two teams that write to each other now and then.
    weights = {(a, b): rng.randrange(4, 9) if (a < "e") == (b < "e") else rng.randrange(3) for a, b in combinations(nodes, 2)}
    weights["a", "a"] = 2
    edges = spark.createDataFrame([(b, a, w) for (a, b), w in weights.items()], "source string, target string, weight long")
    frame = spark.createDataFrame([(n,) for n in [*nodes, "alone"]], "node_id string")
    grouping = community.communities(frame, edges).persist()
    assert grouping.count() == 9
    best = best_modularity(nodes, weights)
    assert 0.97 * best <= community.modularity(edges, grouping) <= best + 1e-9


def message(path, month, body):
    # Made-up stored message for the test.
    return (path, f"<{path}>", f"{month[:4]}-{month[5:]}-01T10:00:00Z", month, "a@corp.example", "b@corp.example", None, None, "s", body, datetime.datetime(2001, 6, 1))


def test_store_after_a_stopped_first_load(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "messages")
    first = spark.createDataFrame([message("p/1.", "2001_05", "a")], MESSAGE_SCHEMA)

    def stop(*_):
        (tmp_path / "messages").mkdir()
        raise RuntimeError("stopped with an empty store folder")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "_apply", stop)
        with pytest.raises(RuntimeError):
            refresh.merge_batch(spark, store, first)
    after = refresh.merge_batch(spark, store, spark.createDataFrame([message("p/2.", "2001_06", "b")], MESSAGE_SCHEMA))
    assert {(r.path, r.body) for r in after.collect()} == {("p/1.", "a"), ("p/2.", "b")}
    assert refresh.merge_batch(spark, store, first).count() == 2
