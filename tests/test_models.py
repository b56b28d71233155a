"""Models trained on the feed meet their accuracy goals and stay well-formed."""

import pytest

from feedline import jobs


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bot_classifier_held_out_auc(spark, data_root, scale):
    rows = jobs.bot_account_classifier(spark, f"{data_root}/{scale}").collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len({r["user"] for r in rows}) == len(rows)
    held_out = [(r["score"], r["label"]) for r in rows if r["label"] is not None and not r["in_training"]]
    assert any(y for _, y in held_out) and not all(y for _, y in held_out)
    assert _auc(held_out) >= 0.9


def test_forecast_covers_next_day(spark, data_root):
    rows = jobs.change_volume_forecast(spark, f"{data_root}/sf0.01").collect()
    per_site = {}
    for r in rows:
        per_site.setdefault(r["domain"], []).append(r)
        assert r["forecast_changes"] >= 0
    assert all(len(v) == 24 for v in per_site.values())


def test_clusters_assign_every_user(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clusters = jobs.user_behaviour_clusters(spark, folder)
    users = jobs.user_contributions(spark, folder).select("user")
    assert clusters.select("user").distinct().count() == clusters.count() == users.count()
    assert clusters.select("cluster").distinct().count() > 1
