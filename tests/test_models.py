"""Learned estimates checked on held-out rows of the sample tables."""

from __future__ import annotations

from wildrange import jobs


def test_province_model_beats_garden_baseline(spark, data_root):
    row = jobs.province_model_holdout(spark, data_root).first()
    assert row["n_test"] > 0
    assert row["accuracy"] >= row["baseline_accuracy"]


def test_every_unlocated_accession_gets_one_prediction(spark, data_root):
    pred = jobs.accession_province_predict(spark, data_root)
    assert pred.count() == pred.select("acc_id").distinct().count()
    assert pred.where("predicted_province IS NULL").count() == 0
