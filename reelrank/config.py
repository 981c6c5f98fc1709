"""Frozen parameter groups with the library defaults."""

from __future__ import annotations

from dataclasses import dataclass

from reelrank.functions.shipping import ship_by_value

ship_by_value(__name__)


@dataclass(frozen=True)
class MFConfig:
    """Biased matrix factorisation fitted by stochastic gradient descent."""

    k: int = 50
    lr: float = 0.005
    reg: float = 0.02
    epochs: int = 20
    patience: int | None = 3
    init_std: float = 0.1
    seed: int = 42
    clip_lo: float = 0.5
    clip_hi: float = 5.0
    train_sample: int = 10_000


@dataclass(frozen=True)
class BPRConfig:
    """Bayesian personalised ranking (pairwise) factor model."""

    k: int = 50
    lr: float = 0.01
    reg: float = 0.01
    epochs: int = 20
    patience: int | None = 3
    n_samples: int = 5
    init_std: float = 0.01
    seed: int = 42
    pos_threshold: float = 3.5
    user_split: float = 0.9


@dataclass(frozen=True)
class DataConfig:
    """Validation share and sparsity-filter minimums."""

    val_ratio: float = 0.1
    min_user_ratings: int = 5
    min_item_ratings: int = 10
    max_passes: int = 5
    rating_lo: float = 0.5
    rating_hi: float = 5.0
    seed: int = 42


@dataclass(frozen=True)
class ContentConfig:
    """TF-IDF vocabulary size and hybrid blending."""

    max_features: int = 20_000
    alpha: float = 0.7
    n_anchor: int = 5


@dataclass(frozen=True)
class RecommendConfig:
    """Popularity penalty and default list length."""

    popularity_penalty: float = 0.05
    n: int = 10


@dataclass(frozen=True)
class EvalConfig:
    """List-metric settings."""

    k: int = 10
    threshold: float = 3.5
    sample_users: int = 500


MF = MFConfig()
BPR = BPRConfig()
DATA = DataConfig()
CONTENT = ContentConfig()
RECOMMEND = RecommendConfig()
EVAL = EvalConfig()
