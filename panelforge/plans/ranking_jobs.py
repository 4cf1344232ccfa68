"""Ranking and evaluation jobs over a stand-in score.

Before a model exists, the score is each client's mobile operations up to the anchor month:
whole numbers with many ties, which exercises tie handling in every metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import evaluation
from panelforge.operators.cohort import label_expr
from panelforge.operators.ranking import percentile_rank, with_row_index
from panelforge.plans.common import DEDUPED_SQL, records, sql_with
from panelforge.spec import BANK_PANEL

SPEC = BANK_PANEL

SCORES_SQL = """scores AS (
    SELECT client_id,
           CAST(coalesce(sum(Operations_Mobile) FILTER (WHERE "Month" <= DATE '2019-01-01'), 0) AS DOUBLE) AS score,
           CAST(max(CASE WHEN "Month" IN (DATE '2019-03-01', DATE '2019-04-01') AND Target = 1
                         THEN 1 ELSE 0 END) AS INTEGER) AS TGT
    FROM deduped GROUP BY client_id
)"""

RANKED_SQL = """ranked AS (
    SELECT *, rank() OVER (ORDER BY score) - 1 AS below,
           count(*) OVER (PARTITION BY score) AS ties, count(*) OVER () AS n
    FROM scores
)"""


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: ``score`` (mobile operations up to the anchor, nulls as 0) and label ``TGT``."""
    recs = records(spark, data_dir, ["Operations_Mobile", "Target"])
    upto = F.col("Month") <= F.lit(SPEC.anchor)
    return recs.groupBy("client_id").agg(
        F.coalesce(F.sum(F.when(upto, F.col("Operations_Mobile"))), F.lit(0)).cast("double").alias("score"),
        label_expr(SPEC).alias("TGT"),
    )


PERCENTILE_RANK_SCORES_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, RANKED_SQL, body="""
SELECT client_id, score, 100.0 * (below + (ties + 1) / 2.0) / n AS porc FROM ranked""")


def percentile_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each client's score, ties sharing their mean rank."""
    ranked = percentile_rank(stand_in_scores(spark, data_dir), "client_id", "score")
    return ranked.select("client_id", "score", "porc")


ASSIGN_SCORE_DECILES_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, RANKED_SQL, body="""
SELECT client_id, score,
       CAST(11 - (10 * (2 * below + ties + 1) + 2 * n - 1) // (2 * n) AS INTEGER) AS decil
FROM ranked""")


def assign_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deciles from 10 (lowest) to 1 (highest); ties share a decile."""
    ranked = percentile_rank(stand_in_scores(spark, data_dir), "client_id", "score")
    return ranked.select("client_id", "score", "decil")


ROC_AUC_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, RANKED_SQL, body="""
SELECT CASE WHEN sum(TGT) = 0 OR sum(1 - TGT) = 0 THEN NULL
            ELSE (sum(CASE WHEN TGT = 1 THEN below + (ties + 1) / 2.0 ELSE 0 END)
                  - sum(TGT) * (sum(TGT) + 1) / 2.0) / (sum(TGT) * sum(1 - TGT)) END AS auc
FROM ranked""")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the score against the label, ties counting half."""
    return evaluation.roc_auc(stand_in_scores(spark, data_dir), "score", "TGT")


ROC_CURVE_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, """pts AS (
    SELECT score, sum(1 - TGT) AS neg, sum(TGT) AS pos FROM scores GROUP BY score
)""", """cum AS (
    SELECT score, neg, pos,
           sum(neg) OVER (ORDER BY score DESC) AS cneg, sum(pos) OVER (ORDER BY score DESC) AS cpos,
           sum(neg) OVER () AS tneg, sum(pos) OVER () AS tpos,
           lead(neg) OVER (ORDER BY score DESC) AS nneg, lead(pos) OVER (ORDER BY score DESC) AS npos,
           row_number() OVER (ORDER BY score DESC) AS i
    FROM pts
)""", body="""
SELECT CAST('infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score, cneg / tneg, cpos / tpos FROM cum
WHERE i = 1 OR nneg IS NULL OR neg <> nneg OR pos <> npos""")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct score, collinear points dropped, from (+inf, 0, 0)."""
    return evaluation.roc_curve(stand_in_scores(spark, data_dir), "score", "TGT")


LOG_LOSS_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, body="""
SELECT avg(-(TGT * ln(p) + (1 - TGT) * ln(1 - p))) AS logloss
FROM (SELECT TGT, least(greatest(score / (score + 10), 1e-15), 1 - 1e-15) AS p FROM scores)""")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary cross-entropy of p = score / (score + 10) against the label."""
    scores = stand_in_scores(spark, data_dir)
    probs = scores.select("TGT", (F.col("score") / (F.col("score") + F.lit(10.0))).alias("p"))
    return evaluation.log_loss(probs, "p", "TGT")


DECILE_REPORT_SQL = sql_with(DEDUPED_SQL, SCORES_SQL, """split_ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY score) - 1 AS below,
           count(*) OVER (PARTITION BY split, score) AS ties, count(*) OVER (PARTITION BY split) AS n
    FROM (SELECT *, CASE WHEN client_id % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM scores)
)""", """deciled AS (
    SELECT split, CAST(11 - (10 * (2 * below + ties + 1) + 2 * n - 1) // (2 * n) AS INTEGER) AS decil, TGT
    FROM split_ranked
)""", """grid AS (
    SELECT s.split, CAST(d.decil AS INTEGER) AS decil
    FROM (VALUES ('train'), ('test')) s(split), range(1, 11) d(decil)
)""", body="""
SELECT g.split, g.decil, CAST(count(x.TGT) AS BIGINT) AS "rows", CAST(coalesce(sum(x.TGT), 0) AS BIGINT) AS positives
FROM grid g LEFT JOIN deciled x ON x.split = g.split AND x.decil = g.decil
GROUP BY g.split, g.decil""")


def decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and converters per score decile, train (id mod 5 != 0) and test ranked apart."""
    scores = stand_in_scores(spark, data_dir).select(
        "score", "TGT",
        F.when(F.pmod(F.col("client_id"), F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
    return evaluation.decile_report(scores, "score", "TGT", "split")


ROW_INDEX_SQL = sql_with(DEDUPED_SQL, body="""
SELECT client_id, "Month", row_number() OVER (ORDER BY client_id, "Month") - 1 AS idx FROM deduped""")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each deduplicated record ordered by client and month."""
    recs = records(spark, data_dir, ["Month"]).select("client_id", "Month")
    return with_row_index(recs, ["client_id", "Month"])
