"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it speak for one
label, and transition weights tie neighbours together. Forward-backward gives each line's
probability of being bad; the mean over a document's lines, weighted by their length, is
turned into its score.

Only whole documents are labelled. A good document has good lines only, and a bad one has
a bad line at least, so training maximises the probability of exactly that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import fit_logistic, in_fold, labelled_sample, model_score, read_table, scored

#: Characters whose share of a line is a feature: capitals, digits, symbols, bars, exclamation marks, end marks.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>{}[]\\^~_=+@", b"|", b"!", b".,;:?"]
N_FEATURES = 2 * (len(KINDS) + 4) + 1
GOOD, BAD = 0, 1


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each line with a word, and the lines' lengths in bytes."""
    rows, lengths = [], []
    for line in text.encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, count = len(line), len(words)
        shares = [1 - len(line.translate(None, kind)) / size for kind in KINDS]
        rows.append([*shares, 1 - len(set(words)) / count, count / size, min(count, 40) / 40, float(count == 1)])
        lengths.append(size)
    own = np.array(rows, float).reshape(len(rows), len(KINDS) + 4)
    padded = np.vstack([own[:1], own, own[-1:]])
    beside = (padded[:-2] + padded[2:]) / 2
    return np.hstack([own, beside, np.ones((len(own), 1))]), np.array(lengths, float)


@dataclass
class Chains:
    """The lines of many texts, side by side: step t holds the t-th line of every text that has one."""

    features: np.ndarray
    steps: list[np.ndarray]
    lengths: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: list[str]) -> Chains:
        found = [line_features(text) for text in texts]
        sizes = np.array([len(lengths) for _, lengths in found])
        starts = np.cumsum(sizes) - sizes
        longest_first = np.argsort(-sizes, kind="stable")
        alive = [int((sizes > t).sum()) for t in range(sizes.max(initial=0))]
        steps = [starts[longest_first[:n]] + t for t, n in enumerate(alive)]
        features = np.concatenate([np.empty((0, N_FEATURES)), *(f for f, _ in found)])
        return cls(features, steps, np.concatenate([np.empty(0), *(n for _, n in found)]), np.repeat(np.arange(len(texts)), sizes), len(texts))


def forward_backward(chains: Chains, weights: np.ndarray, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's probability of being bad, each line's share of its text's log-partition, and expected arcs.

    ``arcs`` are the log-weights of label pairs. Good lines and good pairs weigh nothing, so
    the log-partition is minus the log-probability that all lines are good. Expected arcs are
    given for each line and the one before it.
    """
    own = np.stack([np.zeros(len(chains.features)), np.clip(chains.features @ weights, -30, 30)], 1)
    own, pairs = np.exp(own), np.exp(arcs)
    ahead, behind = np.ones_like(own), np.ones_like(own)
    scale = np.ones(len(own))
    for t, lines in enumerate(chains.steps):
        found = own[lines] * (ahead[chains.steps[t - 1][: len(lines)]] @ pairs if t else 1)
        scale[lines] = found.sum(1)
        ahead[lines] = found / scale[lines, None]
    expected = np.zeros((len(own), 2, 2))
    for t in range(len(chains.steps) - 1, 0, -1):
        lines = chains.steps[t]
        before = chains.steps[t - 1][: len(lines)]
        message = own[lines] * behind[lines] / scale[lines, None]
        behind[before] = message @ pairs.T
        expected[lines] = ahead[before][:, :, None] * pairs * message[:, None, :]
    return ahead[:, BAD] * behind[:, BAD], np.log(scale), expected


@dataclass
class QualityModel:
    weights: np.ndarray
    arcs: np.ndarray
    slope: float
    intercept: float

    def bad_share(self, chains: Chains) -> np.ndarray:
        """Each text's share of bad lines, weighted by length; 0 without lines."""
        bad, _, _ = forward_backward(chains, self.weights, self.arcs)
        total = np.bincount(chains.owners, chains.lengths, chains.texts)
        return np.bincount(chains.owners, chains.lengths * bad, chains.texts) / np.maximum(total, 1)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is of good quality."""
        return 1 / (1 + np.exp(-(self.slope * self.bad_share(Chains.of(texts)) + self.intercept)))


def train_line_quality(sample: list[tuple[str, int]], turns: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> QualityModel:
    """Fit the random field on texts labelled 1 (good) or 0, then the step from bad lines to a score.

    Without texts of both labels the score is 1 for all, or 0 if only bad ones are known.
    """
    labels = np.array([label for _, label in sample], float)
    parameters = np.zeros(N_FEATURES + 4)
    parameters[N_FEATURES - 1] = -1.0  # lines are good unless something speaks against it
    if len(set(labels.tolist())) < 2:
        return QualityModel(parameters[:-4], np.zeros((2, 2)), 0.0, -20.0 if len(labels) and not labels.any() else 20.0)
    chains = Chains.of([text for text, _ in sample])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, turns + 1):
        bad, partition, expected = forward_backward(chains, parameters[:-4], parameters[-4:].reshape(2, 2))
        all_good = np.exp(-np.maximum(np.bincount(chains.owners, partition, chains.texts), 1e-6))
        pull = np.where(labels == 1, 1.0, -all_good / (1 - all_good))[chains.owners] / len(labels)
        slope = np.append(chains.features.T @ (pull * bad), np.tensordot(pull, expected, 1)) + penalty * parameters
        slope[-4] = 0  # pairs of good lines stay at nothing
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        parameters = parameters - rate * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    model = QualityModel(parameters[:-4], parameters[-4:].reshape(2, 2), 0.0, 0.0)
    rows = np.arange(len(labels))
    fitted = fit_logistic(rows, rows * 0, model.bad_share(chains), labels, 1, 1e-4, turns=3000)
    return QualityModel(model.weights, model.arcs, float(fitted[0]), float(fitted[1]))


def quality_score(documents: DataFrame, labels: DataFrame, held_out: F.Column, sample_rows: int = 2000) -> F.Column:
    """The score of the column ``text`` by a model of at most ``sample_rows`` labelled documents that are not held out."""
    return model_score(documents.sparkSession, train_line_quality(labelled_sample(documents, labels, "quality", held_out, sample_rows)))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: F.Column, threshold: float = 0.5) -> DataFrame:
    """Score every text by a model of labelled ones that are not held out.

    Returns doc_id, held_out, score (0 to 1, higher for better texts) and predicted (1 from
    ``threshold`` on), one row per input row. A null text is scored as an empty one, which
    has no bad lines. Only texts are scored; other columns are ignored.
    """
    return scored(documents, held_out, quality_score(documents, labels, held_out), threshold)


def line_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, learning from two thirds of the labelled ones."""
    documents, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return score_quality(documents, labels, in_fold(F.col("doc_id"), 3, 1))
