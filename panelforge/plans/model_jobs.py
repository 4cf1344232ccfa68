"""Modelling jobs: split, train, score, importance, refit, early stopping, round selection,
cross-validated tuning and the whole report.

All use the leak-free base table, so no feature sees a month after the anchor; the label
alone comes from the prediction months.  Fitted models are saved under the shared folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.model import boosting
from panelforge.model import propensity as pm
from panelforge.model.explain import explain
from panelforge.operators import evaluation
from panelforge.operators.ranking import percentile_rank
from panelforge.plans import abt
from panelforge.plans.abt_jobs import prune_and_encode
from panelforge.plans.common import cohort, price_index, records
from panelforge.session import materialize, output_path
from panelforge.spec import BANK_PANEL

SPEC = BANK_PANEL
TOP_N = 25
ROUND_CANDIDATES = (25, 50, 75, 100, 125, 150)
DEPTHS = (4, 5)
RATES = tuple(round(0.02 * i, 2) for i in range(1, 15))


def leak_free_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return abt.build_abt(records(spark, data_dir), price_index(spark, data_dir), SPEC,
                         abt.AbtOptions(leak_free=True))


def encoded(spark: SparkSession, data_dir: str) -> pm.Encoded:
    """Leak-free features encoded and split.  The table is not pruned here: pruning by
    pairwise correlation drops the per-client activity summaries that carry most of the
    signal, and trees cope with correlated inputs on their own."""
    return pm.prepare(leak_free_table(spark, data_dir))


def _fit_and_save(spark, data_dir: str, name: str, depth: int = 4, rate: float = 0.1,
                  rounds: int = 100) -> tuple[boosting.Binned, boosting.Trees]:
    """The binned table and the model of its train clients, which is saved."""
    table = pm.binned(encoded(spark, data_dir))
    model = boosting.fit(table, boosting.Settings(depth, rate), rounds)
    model.save(spark, output_path(spark, name))
    return table, model


# Columns of scored rows, as SQL.
IS_TEST = f"fold = {boosting.TEST}"
SPLIT = f"if({IS_TEST}, 'test', 'train') AS split"
LABEL = "CAST(TGT AS int) AS TGT"


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort clients with their label and a seeded 'train'/'test' split (exactly 20% test, rounded up)."""
    return pm.split_clients(cohort(spark, data_dir)).select(
        "client_id", F.col("TGT").cast("int").alias("TGT"), "split")


def train_boosted_model(spark: SparkSession, data_dir: str, depth: int = 4, rate: float = 0.1,
                        rounds: int = 100) -> DataFrame:
    """Boosted trees fitted on train and saved; the held-out test clients with Prob1."""
    table, model = _fit_and_save(spark, data_dir, "gbt-model", depth, rate, rounds)
    return boosting.score(model, table.table.where(IS_TEST)).selectExpr("client_id", LABEL, "Prob1")


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort client scored by the model fitted on train, with its split."""
    table, model = _fit_and_save(spark, data_dir, "gbt-model")
    return boosting.score(model, table.table).selectExpr("client_id", SPLIT, LABEL, "Prob1")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the fitted model ranked by the number of tree splits that use them."""
    _, model = _fit_and_save(spark, data_dir, "gbt-model")
    return spark.createDataFrame(list(model.split_counts().items()), "feature string, splits long")


def refit_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the 25 most-split features; test AUC of the refit and of the full model."""
    table, full = _fit_and_save(spark, data_dir, "gbt-model")
    narrow = table.only(top_features(full))
    refit = boosting.fit(narrow, boosting.Settings(), 100)
    refit_auc, full_auc = (pm.auc(boosting.score(m, t.table.where(IS_TEST))) for m, t in ((refit, narrow), (full, table)))
    return spark.createDataFrame([(len(narrow.names), refit_auc, full_auc)],
                                 "n_features int, test_auc double, full_test_auc double")


# About 20 leaves, 90% of the features for each tree and at least 50 clients in a leaf.
EARLY_STOPPING = boosting.Settings(depth=6, rate=0.05, max_leaves=20, feature_share=0.9, min_rows=50)


def _stopped_early(table: boosting.Binned, max_rounds: int, patience: int) -> tuple[boosting.Trees, int]:
    """The model with all its rounds, and the round of the lowest test log-loss."""
    model = boosting.fit(table, EARLY_STOPPING, max_rounds, patience)
    return model, model.curve.index(min(model.curve)) + 1


def train_early_stopping(spark: SparkSession, data_dir: str, max_rounds: int = 1000,
                         patience: int = 150) -> DataFrame:
    """Validation log-loss per round until 150 rounds pass without improvement (at most 1000);
    the model truncated at the best round is saved."""
    model, best = _stopped_early(pm.binned(encoded(spark, data_dir)), max_rounds, patience)
    model.first(best).save(spark, output_path(spark, "early-stopped"))
    rows = [(i, float(loss), i == best) for i, loss in enumerate(model.curve, 1)]
    return spark.createDataFrame(rows, "round int, valid_logloss double, is_best boolean")


def early_stopping_top_features(spark: SparkSession, data_dir: str, max_rounds: int = 1000,
                                patience: int = 150) -> DataFrame:
    """Early stopping on all features and again on the 25 that the first model splits on most.

    Both models are saved, cut at their best round, and so is the first one's split count of every feature.
    """
    out = output_path(spark, "early-stopped-pair")
    table = pm.binned(encoded(spark, data_dir))
    rows = []
    for name in ("all", f"top_{TOP_N}"):
        model, best = _stopped_early(table, max_rounds, patience)
        kept = model.first(best)
        kept.save(spark, f"{out}/{name}")
        test_auc = pm.auc(boosting.score(kept, table.table.where(F.col("fold") == boosting.TEST)))
        rows.append((name, len(table.names), best, float(model.curve[best - 1]), test_auc))
        if name == "all":
            splits = kept.split_counts()
            counts = [(f, splits.get(f, 0)) for f in table.names]
            spark.createDataFrame(counts, "feature string, splits long").write.parquet(f"{out}/split_counts")
            table = table.only(top_features(kept))
    return spark.createDataFrame(
        rows, "model string, n_features int, best_round int, valid_logloss double, test_auc double")


def top_features(model: boosting.Trees) -> list[str]:
    """The 25 features with most splits, ties by name."""
    splits = model.split_counts()
    return sorted(splits, key=lambda f: (-splits[f], f))[:TOP_N]


def explain_client_scores(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """What every feature adds to the log-odds of each cohort client's score.  The model is saved."""
    table, model = _fit_and_save(spark, data_dir, "explained-model", rounds=rounds)
    return explain(model, table.table).selectExpr("client_id", SPLIT, "feature", "contribution", "base", "Prob1")


def _aucs_by_rounds(model: boosting.Trees, rows: DataFrame) -> list[float | None]:
    """ROC AUC of the model cut at each of the candidate numbers of rounds."""
    scored = boosting.score_prefixes(model, rows, ROUND_CANDIDATES)
    found = {r["rounds"]: r["auc"] for r in evaluation.roc_auc(scored, "Prob1", "TGT", groups=["rounds"]).collect()}
    return [found.get(k) for k in ROUND_CANDIDATES]


def select_boost_rounds(spark: SparkSession, data_dir: str, depth: int = 4, rate: float = 0.1) -> DataFrame:
    """Test ROC AUC for 25..150 rounds, each the first trees of one 150-round fit; the first best wins."""
    table, model = _fit_and_save(spark, data_dir, "gbt-rounds", depth, rate, max(ROUND_CANDIDATES))
    test = table.table.where(IS_TEST)
    aucs = _aucs_by_rounds(model, test)
    best = max(range(len(aucs)), key=lambda i: (aucs[i] if aucs[i] is not None else -1.0, -i))
    rows = [(k, a, i == best) for i, (k, a) in enumerate(zip(ROUND_CANDIDATES, aucs))]
    return spark.createDataFrame(rows, "rounds int, test_auc double, is_best boolean")


def _tuned(table: boosting.Binned, depths, rates, rounds: int, folds: int) -> tuple[list[tuple], int]:
    """All candidates with their mean AUC, in order, and the index of the first best."""
    rows = pm.cross_validate(table, depths, rates, rounds, folds)
    return rows, max(range(len(rows)), key=lambda i: (-1.0 if rows[i][2] is None else rows[i][2], -i))


def grid_search_cv(spark: SparkSession, data_dir: str, depths=DEPTHS, rates=RATES,
                   rounds: int = 100, folds: int = 5) -> DataFrame:
    """Mean five-fold stratified ROC AUC for every depth and learning rate; the best is refit on
    all of train and saved."""
    table = pm.binned(encoded(spark, data_dir), folds)
    rows, top = _tuned(table, depths, rates, rounds, folds)
    depth, rate, _ = rows[top]
    boosting.fit(table, boosting.Settings(depth, rate), rounds).save(spark, output_path(spark, "tuned-model"))
    out = [(d, r, m, i == top) for i, (d, r, m) in enumerate(rows)]
    return spark.createDataFrame(out, "max_depth int, learning_rate double, mean_auc double, is_best boolean")


def propensity_model_report(spark: SparkSession, data_dir: str, depths=DEPTHS, rates=RATES,
                            tuning_rounds: int = 100, folds: int = 5) -> DataFrame:
    """The whole modelling job on the leak-free base table: prune and encode, tune depth and
    rate, choose rounds, train, rank features, refit on the top 25, and report ROC AUCs,
    the test ROC curve and train/test deciles as ``(section, key, value)`` rows.

    Only train clients decide what is pruned, how values are scaled and, through a held-out fifth of
    them, the number of rounds; test clients are scored once, at the end."""
    out = output_path(spark, "propensity-report")
    clients = pm.split_clients(leak_free_table(spark, data_dir))
    table = pm.binned(pm.prepare(prune_and_encode(clients, out, fit_on=F.col("split") == "train").drop("split")), folds)
    grid, top = _tuned(table, depths, rates, tuning_rounds, folds)
    depth, rate, cv_auc = grid[top]

    # One model without a fifth of train tells how many rounds to keep of the model of all train.
    booster = boosting.Booster(table, [boosting.Settings(depth, rate, held_out=0), boosting.Settings(depth, rate)])
    booster.boost(max(ROUND_CANDIDATES))
    held = table.table.where(F.col("fold") == 0)
    aucs = [auc or 0.0 for auc in _aucs_by_rounds(booster.model(0), held)]
    rounds = ROUND_CANDIDATES[aucs.index(max(aucs))]
    final = booster.model(1).first(rounds)
    final.save(spark, f"{out}/model")
    narrow = table.only(top_features(final))
    refit = boosting.fit(narrow, boosting.Settings(depth, rate), rounds)
    is_test = F.col("fold") == boosting.TEST
    scored = materialize(boosting.score(refit, narrow.table).withColumn("split", F.when(is_test, "test").otherwise("train")))
    test_scored = scored.where(is_test)

    curve = materialize(evaluation.roc_curve(test_scored, "Prob1", "TGT"))
    points = curve.select(F.col("threshold").cast("string").alias("key"), "fpr", "tpr").unpivot(
        "key", ["fpr", "tpr"], "axis", "value").select(F.concat(F.lit("roc_"), "axis").alias("section"), "key", "value")
    summary = [
        ("tuning", "max_depth", float(depth)), ("tuning", "learning_rate", float(rate)),
        ("tuning", "cv_mean_auc", cv_auc), ("rounds", "selected", float(rounds)),
        ("auc", "full_model_test", pm.auc(boosting.score(final, table.table.where(is_test)))),
        ("auc", "top_features_test", pm.auc(test_scored)),
        ("features", "kept", float(len(narrow.names))),
        *[("splits", name, float(n)) for name, n in final.split_counts().items()],
    ]
    head = spark.createDataFrame(summary, "section string, key string, value double")
    deciles = evaluation.decile_report(scored, "Prob1", "TGT", "split").unpivot(
        ["split", "decil"], ["rows", "positives"], "what", "value").select(
        F.concat(F.lit("decile_"), "split").alias("section"), F.concat_ws("_", "decil", "what").alias("key"),
        F.col("value").cast("double").alias("value"))
    return head.unionByName(deciles).unionByName(points)


# --- the next campaign -------------------------------------------------------------------------

HISTORY = len(SPEC.training_months)
# The same conditions at the latest month, from which no later month is left to predict.
LATEST = replace(SPEC, anchor=SPEC.last_month, lead=0, predict=0)
# Dates and amounts in current prices drift between the two anchors; tenures and real amounts do not.
DRIFTING = ("Month", "First_product_dt", "Last_product_dt", "Payments",
            *[c for c in abt.money_names(SPEC) if "_CER" not in c])


def score_next_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clients eligible in the latest month with their probability to convert and its decile.

    The model learns from the clients eligible at the anchor month, six months of features and the
    conversions that followed.  The same features three months later are scored.  The model is saved
    and the ranked list is written as a table.
    """
    out = output_path(spark, "next-campaign")
    recs, prices = materialize(records(spark, data_dir)), price_index(spark, data_dir)
    options = abt.AbtOptions(leak_free=True, history=HISTORY)
    past, latest = (materialize(abt.build_abt(recs, prices, spec, options).drop(*DRIFTING)) for spec in (SPEC, LATEST))
    cats = pm.text_categories(past)
    (seen, names), (new, _) = (pm.encode_features(table, cats) for table in (past, latest))
    table = boosting.bin_features(materialize(seen.withColumn("fold", F.lit(0))), names)
    model = boosting.fit(replace(table, table=materialize(table.table)), boosting.Settings(), 100)
    model.save(spark, f"{out}/model")
    scored = boosting.score(model, boosting.binned_rows(new.withColumn("fold", F.lit(0)), table.cuts)).drop("fold")
    percentile_rank(scored, "client_id", "Prob1").select("client_id", "Prob1", "decil").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
