"""Evaluation jobs for any factor model: predictions, list metrics and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.config import EVAL, RECOMMEND
from reelrank.operators import interactions, metrics, models
from reelrank.operators.models import FactorModel
from reelrank.operators.recommend import recommend_for_users
from reelrank.plans.inputs import Inputs
from reelrank.session import cut_lineage
from reelrank.sources.sinks import read_written, write_table


def model_popularity(inp: Inputs, model: FactorModel) -> DataFrame:
    """Popularity from the cleaned ratings, scaled by the largest count among model items."""
    return interactions.item_popularity(inp.clean(), model.items.select("item_id"))


def predictions(inp: Inputs, model: FactorModel, rows: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_id, rating, prediction)`` for ``rows`` (default: filtered ratings)."""
    rows = inp.filtered() if rows is None else rows
    return models.predict_ratings(rows.select("user_id", "item_id", "rating"), model)


def evaluation_lists(inp: Inputs, model: FactorModel, penalty: float = RECOMMEND.popularity_penalty,
                     n_users: int | None = EVAL.sample_users, k: int = EVAL.k) -> DataFrame:
    """Top-k lists of the first ``n_users`` users in index order (all if None), seen items left in."""
    users = interactions.first_n_users(inp.index(), n_users)
    users = users.join(model.users.select("user_id"), "user_id", "left_semi")
    return recommend_for_users(model, users, model_popularity(inp, model), None, k, penalty)


def penalty_sweep(inp: Inputs, model: FactorModel, penalties=(0.0, 0.05, 0.1, 0.15, 0.2)) -> DataFrame:
    """Coverage, diversity and mean popularity of the evaluation lists per penalty weight.

    Each penalty's lists (at most 500 users x 10 rows) are checkpointed once and then
    feed the three figures, so the scoring pass runs once per penalty."""
    spark = inp.spark
    pop_all = interactions.item_popularity(inp.clean()).select("item_id", "popularity")
    rows = []
    for p in penalties:
        lists = cut_lineage(evaluation_lists(inp, model, p))
        cov = metrics.catalog_coverage(lists, model.items).first()["coverage"]
        div = metrics.intra_list_diversity(lists, inp.catalog()).first()["diversity"]
        mp = lists.join(pop_all, "item_id", "left").agg(F.avg(F.coalesce("popularity", F.lit(0.0)))).first()[0]
        rows.append((float(p), cov, div, mp))
    return spark.createDataFrame(rows, "penalty double, coverage double, diversity double, mean_popularity double")


def report_values(inp: Inputs, model: FactorModel, pred: DataFrame, lists: DataFrame,
                  penalty: float = RECOMMEND.popularity_penalty) -> dict:
    """The nine report figures as scalars."""
    err = metrics.prediction_error(pred).first()
    pr = metrics.precision_recall_at_k(pred).first()
    cov = metrics.catalog_coverage(lists, model.items.select("item_id")).first()
    div = metrics.intra_list_diversity(lists, inp.catalog()).first()
    n_users = interactions.first_n_users(inp.index(), EVAL.sample_users).count()
    return {"n_rows": err["n_rows"], "n_users_sampled": n_users, "popularity_penalty": penalty,
            "rmse": err["rmse"], "mae": err["mae"], "precision_at_10": pr["precision_at_k"],
            "recall_at_10": pr["recall_at_k"], "coverage": cov["coverage"], "diversity": div["diversity"]}


def metrics_report(inp: Inputs, model: FactorModel, pred: DataFrame | None = None) -> DataFrame:
    """The evaluation report for ``model`` (predictions default to all filtered rows)."""
    pred = predictions(inp, model) if pred is None else pred
    pred = pred.persist()
    lists = evaluation_lists(inp, model).persist()
    try:
        values = report_values(inp, model, pred, lists)
    finally:
        pred.unpersist()
        lists.unpersist()
    return metrics.metrics_report(values, inp.spark)


def metrics_report_job(inp: Inputs, model: FactorModel, out_dir: str) -> DataFrame:
    """Write the evaluation report to ``out_dir/report`` and return it."""
    return read_written(inp.spark, write_table(metrics_report(inp, model), f"{out_dir}/report"))


def auc_for_users(inp: Inputs, model: FactorModel, n_users: int = 200, threshold: float = 3.5) -> DataFrame:
    """The mean-comparison ranking proxy over the first ``n_users`` users with a positive."""
    filtered = inp.filtered()
    positives = filtered.where(F.col("rating") >= threshold).select("user_id", "item_id")
    pos_users = positives.select("user_id").distinct()
    users = (interactions.first_n_users(inp.index(), None).join(pos_users, "user_id", "left_semi")
             .orderBy("idx").limit(n_users))
    scored = models.score_pairs(positives.join(users.select("user_id"), "user_id", "left_semi"), model)
    return metrics.auc_proxy(scored, model.users, model.items, users)
