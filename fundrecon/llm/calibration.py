"""Folds, labelled samples and the logistic curve that turns evidence into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.words import mix


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its identifier's text, modulo ``folds``; a null identifier is in fold 0."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def hashed_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Up to ``size`` rows, those with the smallest hashes of ``columns``.

    Rows are first thinned to about twice that number by a bound on the hash,
    so what the tasks hand over for the final choice does not grow with the table.
    """
    total, scale = rows.count(), 1 << 40
    place = F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(scale))
    near = rows.where(place < int(scale * 2 * size / total)) if total > 2 * size else rows
    return near.orderBy(place, *columns).limit(size)


def unambiguous(labels: DataFrame) -> DataFrame:
    """One row of ``labels`` (``doc_id, label``) for each identifier whose labels do not contradict each other."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("_other"))
            .where(F.col("label") == F.col("_other")).drop("_other"))


def labelled_sample(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Up to ``rows_per_class`` rows of each class of ``labels`` (``doc_id, label``), chosen by a hash.

    Identifiers with contradictory labels are left out.
    """
    clean = unambiguous(labels)
    parts = [hashed_sample(clean.where(F.col("label") == c), rows_per_class, "doc_id") for c in (0, 1)]
    return parts[0].unionByName(parts[1])


def for_the_curve(ids: np.ndarray) -> np.ndarray:
    """Which sample rows are kept for fitting the curve: a quarter, by a hash, since labels may follow the identifiers."""
    return mix(np.asarray(ids, dtype=np.int64).view(np.uint64)) % np.uint64(4) == 0


@dataclass
class Logistic:
    """Logistic regression on standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _design(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        z = np.clip((x - mean) / scale, -6, 6)
        return np.concatenate([np.ones((len(z), 1)), z, z ** 2], axis=1)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, row_weights: np.ndarray | None = None, penalty: float = 0.5,
            steps: int = 50) -> Logistic:
        """Newton's method; without rows of both classes every score is the (smoothed) share of class 1.

        Only the proportions of ``row_weights`` matter.
        """
        x = np.asarray(x, dtype=float)
        counts = np.ones(len(y)) if row_weights is None else row_weights * (len(y) / max(row_weights.sum(), 1e-9))
        mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        z = cls._design(x, mean, scale)
        weights = np.zeros(z.shape[1])
        share = (np.sum(counts * y) + 1) / (len(y) + 2)
        weights[0] = np.log(share / (1 - share))
        if 0 < np.sum(y) < len(y):
            ridge = penalty * np.eye(len(weights))
            ridge[0, 0] = 1e-6
            for _ in range(steps):
                p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
                slope = z.T @ (counts * (p - y)) + ridge @ weights
                bend = (z * (counts * p * (1 - p))[:, None]).T @ z + ridge
                step = np.linalg.solve(bend, slope)
                weights -= np.clip(step, -2, 2)
                if np.abs(step).max() < 1e-8:
                    break
        return cls(mean, scale, weights)

    def score(self, x: np.ndarray) -> np.ndarray:
        z = self._design(np.asarray(x, dtype=float), self.mean, self.scale)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
