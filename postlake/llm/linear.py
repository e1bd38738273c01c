"""Linear models over hashed binary features, trained with numpy on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class SparseRows:
    """Rows of distinct feature numbers: row i has ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def unpack(rows: list[bytes]) -> SparseRows:
        sizes = np.array([len(r) // 4 for r in rows], np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return SparseRows(np.frombuffer(b"".join(rows), "<i4"), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.bounds[rows], sizes)
        return SparseRows(self.features[at], bounds)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def gradient(self, per_row: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.features, np.repeat(per_row, np.diff(self.bounds)), n_features)

    def occurrences(self, n_features: int) -> np.ndarray:
        return np.bincount(self.features, minlength=n_features)


class Adam:
    """Adam updates of one weight vector."""

    def __init__(self, size: int, rate: float):
        self.rate, self.step, self.mean, self.square = rate, 0, np.zeros(size), np.zeros(size)

    def change(self, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.step), self.square / (1 - 0.999**self.step)
        return -self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their key (all rows when there are no more)."""
    total = df.count()
    if total <= most:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * most / total))
