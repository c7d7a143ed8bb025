"""The finishing-position model beats a constant guess on the held-out latest season."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import model


def test_model_beats_mean_baseline(spark, sf001):
    scored = jobs.finish_position_model(spark, sf001)
    st = jobs.processed(spark, sf001)
    data = model.finish_features(st.results(), st.races(), st.qualifying()).filter(F.col("position").isNotNull())
    latest = data.agg(F.max("race_year")).first()[0]
    mean_train = data.filter(F.col("race_year") < latest).agg(F.avg("position")).first()[0]
    got = scored.agg(F.avg("abs_error").alias("mae"), F.count(F.lit(1)).alias("n")).first()
    baseline = data.filter(F.col("race_year") == latest) \
        .agg(F.avg(F.abs(F.col("position") - F.lit(mean_train)))).first()[0]
    assert got.n == data.filter(F.col("race_year") == latest).count()
    assert got.mae < baseline
