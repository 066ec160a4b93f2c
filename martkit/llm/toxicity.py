"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams that it holds, each scaled by its naive Bayes log-count
ratio: how much more often toxic than clean training texts hold it. A logistic regression
on the scaled features gives the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import in_fold, labelled_sample, model_score, read_table, scored

SHORTEST, LONGEST, BITS = 4, 6, 22
NO_LETTERS = re.compile(r"[\W_]+")


def gram_bins(text: str) -> list[np.ndarray]:
    """The hash bins of all character n-grams, one array for each length; words are set off by single spaces."""
    plain = f" {NO_LETTERS.sub(' ', text.lower())} "
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    bins, hashes = [], codes
    for n in range(2, LONGEST + 1):
        if len(codes) < n:
            break
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n >= SHORTEST:
            bins.append((hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - BITS)).astype(np.int32))
    return bins


@dataclass
class ToxicityModel:
    """``weights`` of the n-gram bins, already multiplied by their log-count ratios."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        margins, last = [], np.zeros(len(self.weights), np.int32)
        for text in texts:
            held = np.concatenate([np.empty(0, np.int32), *gram_bins(text)])
            places = np.arange(len(held), dtype=np.int32)
            last[held] = places  # each bin counts once, where it occurs last; this is faster than sorting the bins
            margins.append(self.weights[held[last[held] == places]].sum(dtype=float))
        return 1 / (1 + np.exp(-(np.array(margins, float) + self.intercept)))


def fit_weights(held: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, penalty: float, turns: int = 50) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L2 ``penalty``, by dual coordinate ascent.

    ``held`` lists the features of each text, which have the values ``scale``. Each step moves one
    text's share in the weights to its best value, so memory and time follow the features that are held.
    """
    weights, intercept = np.zeros(len(scale)), 0.0
    signs, shares = 2 * labels - 1, np.zeros(len(held))
    order = np.random.default_rng(1)
    for _ in range(turns):
        moved = 0.0
        for i in order.permutation(len(held)):
            values = scale[held[i]]
            margin = float(signs[i] * (weights[held[i]] @ values + intercept))
            stiffness = float(values @ values + 1) / (penalty * len(held))
            old, low, high = float(shares[i]), 0.0, 1.0
            for _ in range(40):  # the best share lies where this slope, which only rises, is zero
                share = (low + high) / 2
                slope = math.log(share / (1 - share)) + margin + stiffness * (share - old)
                low, high = (low, share) if slope > 0 else (share, high)
            step = signs[i] * (share - old) / (penalty * len(held))
            weights[held[i]] += step * values
            intercept += step
            shares[i] = share
            moved += abs(share - old)
        if moved < 1e-4 * len(held):
            break
    return weights, intercept


def train_toxicity(sample: list[tuple[str, int]], least_texts: int = 4, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on texts labelled 1 (toxic) or 0.

    Every n-gram that at least ``least_texts`` texts hold has a weight. Without texts of both
    labels the score is the share of toxic ones, or 0 without any.
    """
    labels = np.array([label for _, label in sample], float)
    size = 1 << BITS
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(size), 20.0 if labels.any() else -20.0)
    toxic, clean = np.zeros(size, np.int32), np.zeros(size, np.int32)
    held = []
    for text, label in sample:
        held.append(np.unique(np.concatenate([np.empty(0, np.int32), *gram_bins(text)])))
        (toxic if label else clean)[held[-1]] += 1
    # from here on only n-grams with a weight take memory, numbered in the order of their bins
    known = np.flatnonzero(toxic + clean >= least_texts)
    places = np.full(size, -1, np.int32)
    places[known] = np.arange(len(known))
    toxic, clean = toxic[known], clean[known]
    for i, own in enumerate(held):
        held[i] = places[own][places[own] >= 0]
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / ((1 - labels).sum() + 2))
    weights, intercept = fit_weights(held, ratio, labels, penalty)
    of_bins = np.zeros(size, np.float32)
    of_bins[known] = weights * ratio
    return ToxicityModel(of_bins, float(intercept))


def toxicity_score(documents: DataFrame, labels: DataFrame, held_out: F.Column, sample_rows: int = 3000) -> F.Column:
    """The score of the column ``text`` by a model of at most ``sample_rows`` labelled documents that are not held out."""
    return model_score(documents.sparkSession, train_toxicity(labelled_sample(documents, labels, "toxic", held_out, sample_rows)))


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: F.Column, threshold: float = 0.3) -> DataFrame:
    """Score every text by a model of labelled ones that are not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on), one row
    per input row. A null text is scored as an empty one. Only texts are scored; other
    columns are ignored.
    """
    return scored(documents, held_out, toxicity_score(documents, labels, held_out), threshold)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, learning from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return score_toxicity(documents, labels, in_fold(F.col("doc_id"), 4, 2))
