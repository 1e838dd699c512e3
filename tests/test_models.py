import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hostlens.operators.forecast import forecast_next_day
from hostlens.operators.spam import FEATURES, host_features, train_and_score


def test_forecast_matches_brute_force(spark):
    # Made-up daily clicks; missing days count as zero.
    start = dt.date(2026, 8, 1)
    rows = [
        ("a.example", start + dt.timedelta(days=d), 10 + d) for d in range(20) if d % 5
    ] + [("b.example", start + dt.timedelta(days=19), 7), ("old.example", start, 3)]
    daily = spark.createDataFrame(rows, "host string, log_day date, clicks long")
    got = {r["host"]: r for r in forecast_next_day(daily, window=14, recent=7).collect()}
    assert (got["old.example"]["recent_mean"], got["old.example"]["trend"], got["old.example"]["forecast"]) == (0, 0, 0)
    last = start + dt.timedelta(days=19)
    for host in ("a.example", "b.example"):
        series = np.zeros(14)
        for h, day, c in rows:
            t = 13 - (last - day).days
            if h == host and t >= 0:
                series[t] = c
        slope, intercept = np.polyfit(np.arange(14), series, 1)
        trend = intercept + slope * 14
        recent = series[-7:].mean()
        r = got[host]
        assert r["next_day"] == last + dt.timedelta(days=1)
        assert abs(r["trend"] - trend) < 1e-9
        assert abs(r["recent_mean"] - recent) < 1e-12
        assert abs(r["forecast"] - max(0.0, (trend + recent) / 2)) < 1e-9


def test_classifier_held_out_accuracy(spark, scratch):
    # Made-up hosts: spam hosts have high reciprocal and same-host link shares.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        spam = i % 4 == 0
        feats = rng.normal(0, 1, len(FEATURES))
        if spam:
            feats[FEATURES.index("reciprocal_share")] += 2.5
            feats[FEATURES.index("same_host_share")] += 2.5
        rows.append((f"h{i}.example", "spam" if spam else "clean", *map(float, feats)))
    schema = "host string, truth string, " + ", ".join(f"{f} double" for f in FEATURES)
    df = spark.createDataFrame(rows, schema)
    features = df.drop("truth")
    train = df.where(F.regexp_extract("host", r"^h([0-9]+)", 1).cast("int") % 3 != 0)
    verdicts = train.select("host", F.col("truth").alias("verdict"))
    scored, _ = train_and_score(features, verdicts, f"{scratch}/model")
    assert scored.count() == 400
    held_out = scored.join(df.select("host", "truth"), "host").where(F.col("verdict").isNull())
    held_out = held_out.withColumn("label", (F.col("truth") == "spam").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="spam_score").evaluate(held_out)
    assert auc > 0.9


def test_a_judged_host_without_links_gets_a_score(spark, scratch):
    # Made-up links between hosts a to h; host z has a verdict but no vertex in the links.
    pairs = spark.createDataFrame([(i, (i * 3) % 8, 1) for i in range(8)], "src long, dst long, lines long")
    ranks = spark.createDataFrame([(i, (i + 1) / 36) for i in range(8)], "id long, rank double")
    hosts = spark.createDataFrame([*enumerate("abcdefgh"), (99, "z")], "id long, host string")
    clicks = spark.createDataFrame([("a", 3, 2)], "host string, clicks long, queries long")
    verdicts = spark.createDataFrame([("a", "clean"), ("b", "spam"), ("z", "spam")], "host string, verdict string")
    scored, _ = train_and_score(host_features(pairs, ranks, hosts, clicks), verdicts, f"{scratch}/model")
    scores = {r.host: r.spam_score for r in scored.collect()}
    assert len(scores) == 9 and all(0 <= score <= 1 for score in scores.values())
