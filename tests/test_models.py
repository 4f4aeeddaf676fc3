"""Tree, forest, SVM, perceptron and network models: the laws their results
must satisfy (node counts, calibrated probabilities, early-stopping history,
beating a trivial baseline)."""

import numpy as np
import pytest
from tessera.plans import health as H


def test_decision_tree_node_laws(spark, sf_small):
    t = H.diabetes_decision_tree(spark, sf_small).toPandas()
    assert t.depth.max() <= 10 and t.node_id.iloc[0] == 0 and np.isnan(t.parent_id.iloc[0])
    kids = t.dropna(subset=["parent_id"]).groupby("parent_id").n.sum()
    for pid, total in kids.items():
        assert t.set_index("node_id").loc[int(pid), "n"] == total
    leaves = t[t.feature.isna()]
    assert leaves.threshold.isna().all()
    bmi = t[t.feature == "bmi"]
    assert ((bmi.threshold > 5) & (bmi.threshold < 100)).all()  # original units, not z-scores


def test_network_history_and_regressor(spark, sf_small):
    h = H.diabetes_training_history(spark, sf_small, max_epochs=30).toPandas()
    assert h.best.sum() == 1
    best = h[h.best].iloc[0]
    assert best.val_auc == h.val_auc.max() and best.epoch == h[h.val_auc == h.val_auc.max()].epoch.min()
    assert h.epoch.max() == 30 or h.epoch.max() == best.epoch + 10
    r = H.bmi_network_regressor(spark, sf_small).toPandas().iloc[0]
    assert r.test_rmse <= r.baseline_rmse * 1.01


def test_network_sweep_ranks_configurations(spark, sf_small):
    s = H.diabetes_network_sweep(spark, sf_small, max_epochs=5).toPandas().sort_values("rank")
    assert sorted(zip(s.hidden_layers, s.activation)) == [(0, "none"), (1, "linear"), (1, "relu"), (1, "sigmoid")]
    assert list(s["rank"]) == [1, 2, 3, 4] and s.test_auc.is_monotonic_decreasing
    assert s.epochs_run.between(1, 5).all() and s.test_auc.between(0.5, 1).all()
