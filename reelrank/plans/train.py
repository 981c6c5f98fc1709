"""Model-building jobs: initial factors, bias baseline, MF and BPR training, history and
evaluation of the trained model."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import BPR, MF, BPRConfig, MFConfig
from reelrank.operators import interactions, models, sampling, training
from reelrank.operators.models import FactorModel
from reelrank.plans import evaluate
from reelrank.plans.inputs import Inputs
from reelrank.session import shared_dir
from reelrank.sources.sinks import write_table
from reelrank.sources.tables import POS


def init_factors(spark: SparkSession, base: str, k: int = MF.k, std: float = MF.init_std) -> DataFrame:
    """Initial factor rows for every filtered user and item."""
    f = Inputs.of(spark, base).filtered()
    u = models.init_factors(f.select(F.col("user_id").alias("id")).distinct(), "user", k, std)
    i = models.init_factors(f.select(F.col("item_id").alias("id")).distinct(), "item", k, std)
    return u.unionByName(i)


def bias_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Bias-only model of the filtered ratings: mu, item and user offsets."""
    mu, users, items = models.bias_baseline(Inputs.of(spark, base).filtered())
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias")
            .unionByName(items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "bias"))
            .withColumn("mu", F.lit(mu)))


def sample_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Five uniform negative draws per liked row of the filtered ratings."""
    return sampling.sample_negatives(Inputs.of(spark, base).filtered())


class MFRun:
    """One MF training run over a folder: split, fit (or reuse) and the stored outputs."""

    def __init__(self, inp: Inputs, cfg: MFConfig = MF, model_dir: str | None = None):
        self.inp, self.cfg = inp, cfg
        spark = inp.spark
        filtered = inp.filtered()
        self.split = interactions.split_rows(filtered, inp.data_cfg.val_ratio, inp.data_cfg.seed)
        fp = training.fingerprint(cfg, training.data_fingerprint(filtered),
                                  f"split={inp.data_cfg.val_ratio},{inp.data_cfg.seed}")
        self.model_dir = model_dir or shared_dir(spark, "models", f"mf-{fp}")
        self.train = self.split.where(F.col("split") == "train")
        self.val = self.split.where(F.col("split") == "validation")
        self.model, self.history = training.fit_mf(
            self.train, self.val, filtered.select("user_id").distinct(),
            filtered.select("item_id").distinct(), self.model_dir, cfg)
        settings = asdict(cfg) | {"val_ratio": inp.data_cfg.val_ratio, "split_seed": inp.data_cfg.seed}
        write_table(spark.createDataFrame([(self.model.mu, fp, json.dumps(settings))],
                                          "mu double, fingerprint string, configuration string"), f"{self.model_dir}/meta")
        write_table(self.val.select("user_id", "item_id", "rating"), f"{self.model_dir}/validation")
        write_table(self.model.as_table(), f"{self.model_dir}/factors")

    def history_table(self) -> DataFrame:
        return history_frame(self.inp.spark, self.history, "rmse", higher_is_better=False)


def history_frame(spark, history: list[tuple], metric: str, higher_is_better: bool) -> DataFrame:
    """``(epoch, metric, train, val, is_best)``; the best is the first extreme val."""
    vals = [h[2] for h in history]
    best = None
    for idx, v in enumerate(vals):
        if v is None:
            continue
        if best is None or (v > vals[best] if higher_is_better else v < vals[best]):
            best = idx
    rows = [(int(e), metric, tr, va, i == best) for i, (e, tr, va) in enumerate(history)]
    return spark.createDataFrame(rows, "epoch int, metric string, train double, val double, is_best boolean")


def train_mf(spark: SparkSession, base: str) -> DataFrame:
    """Biased MF factors ``(side, id, bias, factors)`` trained with early stopping."""
    return MFRun(Inputs.of(spark, base)).model.as_table()


def training_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch train-sample and validation RMSE of the MF run."""
    return MFRun(Inputs.of(spark, base)).history_table()


def evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    """The evaluation report of the trained MF model on its validation rows; the report
    and the rating histogram are written beside the model."""
    inp = Inputs.of(spark, base)
    run = MFRun(inp)
    pred = evaluate.predictions(inp, run.model, run.val)
    report = evaluate.metrics_report(inp, run.model, pred)
    write_table(report, f"{run.model_dir}/report")
    from reelrank.operators.metrics import rating_histogram
    write_table(rating_histogram(pred), f"{run.model_dir}/rating_histogram")
    return spark.read.parquet(f"{run.model_dir}/report")


class BPRRun:
    """One BPR training run: whole-user split, fit (or reuse) and the stored outputs."""

    def __init__(self, inp: Inputs, cfg: BPRConfig = BPR, model_dir: str | None = None):
        self.inp, self.cfg = inp, cfg
        spark = inp.spark
        filtered = inp.filtered()
        users_split = interactions.split_users(filtered, inp.index(), cfg.pos_threshold, cfg.user_split)
        positives = filtered.where(F.col("rating") >= cfg.pos_threshold)
        train_users = users_split.where(F.col("split") == "train").select("user_id")
        val_users = users_split.where(F.col("split") == "validation").select("user_id")
        train_pos = positives.join(train_users, "user_id", "left_semi")
        val_pos = positives.join(val_users, "user_id", "left_semi")
        fp = training.fingerprint(cfg, training.data_fingerprint(filtered), "split=users")
        self.model_dir = model_dir or shared_dir(spark, "models", f"bpr-{fp}")
        self.model, self.history = training.fit_bpr(
            train_pos, val_pos, val_users, filtered.select("user_id").distinct(),
            filtered.select("item_id").distinct(), self.model_dir, cfg)
        self.train_pos, self.train_users = train_pos, train_users
        self.val_pos, self.val_users = val_pos, val_users
        write_table(self.model.as_table(), f"{self.model_dir}/factors")

    def serving_model(self) -> FactorModel:
        """The model with factors for the held-out users too, learnt from what they like.  Users who
        like nothing have none of their own to learn and get the mean of the others'."""
        model = training.fit_new_users(self.model, self.val_pos, f"{self.model_dir}/held_out", self.cfg)
        liking = self.train_pos.select("user_id").union(self.val_pos.select("user_id")).distinct().withColumn("_likes", F.lit(True))
        users = model.users.join(liking, "user_id", "left")
        mean = users.where("_likes").agg(F.array(*[F.avg(F.col("factors")[d]) for d in range(model.k)])).first()[0]
        own = F.when(F.col("_likes"), F.col("factors")).otherwise(F.lit([float(m or 0.0) for m in mean]))
        return FactorModel(users.select("user_id", "bias", own.alias("factors")), model.items, model.mu, model.k)


def bpr_training_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch ranking proxy of the BPR run: over the training users ('train') and
    the held-out users ('val'); is_best marks the epoch early stopping keeps."""
    run = BPRRun(Inputs.of(spark, base))
    return history_frame(spark, run.history, "auc_proxy", higher_is_better=True)


def recommend_top_n_bpr(spark: SparkSession, base: str) -> DataFrame:
    """The request batch's penalised top-n lists scored with the trained pairwise model
    (score = p_u . q_i minus the popularity penalty), for comparison with the rating
    model's lists on the same requests."""
    from reelrank.plans import serve
    inp = Inputs.of(spark, base)
    return serve.top_n_lists(inp, BPRRun(inp).serving_model())


def evaluate_bpr(spark: SparkSession, base: str) -> DataFrame:
    """Report ``(metric, value)`` for the trained pairwise model: its ranking proxy over
    training and held-out users, and the coverage and diversity of its evaluation lists
    (all users, seen items left in, popularity penalty 0.05), rounded to 4 decimals."""
    from reelrank.operators import metrics
    from reelrank.session import cut_lineage
    inp = Inputs.of(spark, base)
    run = BPRRun(inp)
    _, proxy_train, proxy_validation = run.history[training.kept_epoch(run.history, run.cfg.patience, higher_is_better=True) - 1]
    lists = cut_lineage(evaluate.evaluation_lists(inp, run.serving_model(), n_users=None))
    cov = metrics.catalog_coverage(lists, run.model.items.select("item_id")).first()["coverage"]
    div = metrics.intra_list_diversity(lists, inp.catalog()).first()["diversity"]
    rows = [("auc_proxy_train", proxy_train), ("auc_proxy_validation", proxy_validation),
            ("coverage", cov), ("diversity", div)]
    return spark.createDataFrame(rows, "metric string, value double").select(
        "metric", F.bround("value", 4).alias("value"))


def train_bpr(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-ranking factors ``(side, id, factors)``."""
    return BPRRun(Inputs.of(spark, base)).model.as_table().select("side", "id", "factors")


__all__ = ["init_factors", "bias_baseline", "sample_negatives", "train_mf", "training_history",
           "evaluate_model", "train_bpr", "bpr_training_history", "recommend_top_n_bpr", "evaluate_bpr", "POS"]
