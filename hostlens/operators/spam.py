"""Host-level link and click features, and a link-spam classifier.

Features per host (over the vertices mapped to it):

* ``vertices``, ``rank`` (summed PageRank) and ``log_rank_per_vertex``;
* ``out_lines`` and ``in_lines`` per vertex (log-scaled);
* ``reciprocal_share``: the share of the host's out-pairs whose target links
  straight back, and ``same_host_share``: the share that stays on the same
  host -- link farms score high on both;
* ``clicks`` and ``queries`` from the click log (log-scaled) -- spam hosts
  draw links, not searchers.

The classifier is Spark ML's logistic regression on standardised features,
trained on the hosts with a current verdict; every mapped host is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_vertices",
    "log_rank_per_vertex",
    "log_out_per_vertex",
    "log_in_per_vertex",
    "reciprocal_share",
    "same_host_share",
    "log_clicks",
    "log_queries",
]


def host_features(
    pairs: DataFrame, ranks: DataFrame, hosts: DataFrame, host_clicks: DataFrame
) -> DataFrame:
    """One row per mapped host with the features above.

    ``pairs``: distinct ``(src, dst)`` with ``lines``; ``ranks``: ``(id, rank)``;
    ``hosts``: ``(id, host)``; ``host_clicks``: ``(host, clicks, queries)``.
    """
    mapped = hosts.where(F.col("host").isNotNull())
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_back"))
    flagged = pairs.join(back, ["src", "dst"], "left").withColumn("_back", F.coalesce("_back", F.lit(0)))
    src_host = mapped.select(F.col("id").alias("src"), F.col("host"))
    dst_host = mapped.select(F.col("id").alias("dst"), F.col("host").alias("dst_host"))
    out_links = (
        flagged.join(src_host, "src")
        .join(dst_host, "dst", "left")
        .groupBy("host")
        .agg(
            F.sum("lines").alias("out_lines"),
            F.count(F.lit(1)).alias("out_pairs"),
            F.sum("_back").alias("reciprocal_pairs"),
            F.count_if(F.col("dst_host") == F.col("host")).alias("same_host_pairs"),
        )
    )
    in_links = pairs.join(dst_host, "dst").groupBy(F.col("dst_host").alias("host")).agg(
        F.sum("lines").alias("in_lines")
    )
    # A mapped vertex may be missing from the links; it counts, with rank 0, and takes the lowest rank in logarithms.
    lowest = F.lit(ranks.agg(F.min("rank")).first()[0] or 1.0)
    authority = mapped.join(ranks, "id", "left").groupBy("host").agg(
        F.count(F.lit(1)).alias("vertices"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank")
    )
    joined = (
        authority.join(out_links, "host", "left")
        .join(in_links, "host", "left")
        .join(host_clicks, "host", "left")
        .na.fill(0, ["out_lines", "out_pairs", "reciprocal_pairs", "same_host_pairs", "in_lines", "clicks", "queries"])
    )
    v = F.col("vertices").cast("double")
    def share(num: str) -> F.Column:
        return F.when(F.col("out_pairs") > 0, F.col(num) / F.col("out_pairs")).otherwise(F.lit(0.0))

    return joined.select(
        "host",
        "vertices",
        "rank",
        F.log1p(v).alias("log_vertices"),
        F.log(F.greatest(F.col("rank") / v, lowest)).alias("log_rank_per_vertex"),
        F.log1p(F.col("out_lines") / v).alias("log_out_per_vertex"),
        F.log1p(F.col("in_lines") / v).alias("log_in_per_vertex"),
        share("reciprocal_pairs").alias("reciprocal_share"),
        share("same_host_pairs").alias("same_host_share"),
        F.log1p(F.col("clicks").cast("double")).alias("log_clicks"),
        F.log1p(F.col("queries").cast("double")).alias("log_queries"),
    )


def train_and_score(
    features: DataFrame, verdicts: DataFrame, model_path: str, reg: float = 0.01
) -> tuple[DataFrame, PipelineModel]:
    """Fit on hosts with a verdict, save the model to ``model_path``, score every host.

    Returns ``(scored, model)``; ``scored`` has ``host, spam_score, predicted,
    verdict`` (null verdict for unjudged hosts) plus the features. Scoring
    uses the saved model as a later scoring job would.
    """
    labelled = features.join(verdicts.select("host", "verdict"), "host", "left")
    train = labelled.where(F.col("verdict").isNotNull()).withColumn(
        "label", (F.col("verdict") == "spam").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(regParam=reg, maxIter=100),
        ]
    )
    pipeline.fit(train).write().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(labelled).select(
        "host",
        vector_to_array("probability")[1].alias("spam_score"),
        (F.col("prediction") == 1.0).alias("predicted"),
        "verdict",
        *FEATURES,
    )
    return scored, model
