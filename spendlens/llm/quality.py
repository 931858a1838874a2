"""Text quality by a linear classifier on naive-Bayes-scaled n-grams.

A text's features are the byte n-grams it contains, each counted once. Every
feature is scaled by the logarithm of how much more common it is in good texts
than in bad ones, and a linear hinge-loss model (a support vector machine) is
fitted to the scaled features by dual coordinate descent. The margin is turned
into a probability on labelled rows that the model was not fitted to.

The model is fitted to at most ``TRAINING_ROWS`` labelled documents, drawn by a
hash of their ids, so the fit costs the same however many labels there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, record_batch, text_blocks

TRAINING_ROWS = 5_000
ORDERS = (1, 2, 3, 4)
FEATURE_BITS = 18
ACCEPT_FROM = 0.3
_PIECE = 1 << 20
_BITMAP_BYTES = (1 << FEATURE_BITS) // 8


def features(text: bytes) -> np.ndarray:
    """Sorted hashed ids of the byte n-grams in ``text``."""
    present = np.zeros(1 << FEATURE_BITS, dtype=bool)
    for at in range(0, len(text), _PIECE):
        row = np.frombuffer(text, np.uint8, min(len(text) - at, _PIECE + max(ORDERS)), at)
        grams = np.zeros(len(row), dtype=np.uint32)
        for n in range(1, min(max(ORDERS), len(row)) + 1):
            grams = (grams[:len(row) - n + 1] << np.uint32(8)) | row[n - 1:]
            if n in ORDERS:
                hashed = (grams + np.uint32(n * 0x3C6EF372)) * np.uint32(0x9E3779B1)
                present[hashed >> np.uint32(32 - FEATURE_BITS)] = True
    return np.flatnonzero(present).astype(np.int32)


def packed(found: np.ndarray) -> bytes:
    """Feature ids as a list of numbers, or as a bitmap where that is shorter: a
    text takes 32 KB at most, however long it is."""
    if 4 * len(found) < _BITMAP_BYTES:
        return found.tobytes()
    present = np.zeros(1 << FEATURE_BITS, dtype=bool)
    present[found] = True
    return np.packbits(present).tobytes()


def unpacked(row: bytes) -> np.ndarray:
    if len(row) < _BITMAP_BYTES:
        return np.frombuffer(row, np.int32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(row, np.uint8)).view(bool))


@dataclass
class QualityModel:
    ratios: np.ndarray  # log-count ratio of each feature
    weights: np.ndarray  # of scaled features
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        ratios = self.ratios[found]
        size = np.sqrt((ratios * ratios).sum()) or 1.0
        return float((self.weights[found] * ratios).sum() / size + self.bias)

    def score(self, text: bytes) -> float:
        z = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def log_count_ratios(rows: list[bytes], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for found, label in zip(rows, good):
        counts[int(label), unpacked(found)] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def scaled(found: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The features' values in a training row: their ratios, at unit length."""
    own = ratios[found]
    return own / (np.sqrt((own ** 2).sum()) or 1.0)


def fit_hinge(rows: list[bytes], good: np.ndarray, ratios: np.ndarray,
              cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the least hinge loss, by dual coordinate descent:
    one training row's dual variable at a time moves to its best value. Rows are
    unpacked and scaled when their turn comes, so that only one is held in full."""
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    sign = np.where(good, 1.0, -1.0)
    squares = np.array([((x := scaled(unpacked(r), ratios)) * x).sum() + 1.0 for r in rows])
    costs = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    dual, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found = unpacked(rows[i])
            x = scaled(found, ratios)
            gradient = sign[i] * ((weights[found] * x).sum() + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[found] += step * x
                bias += step
                dual[i] = new
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to label shares,
    with smoothed targets so that separable labels keep a finite slope."""
    up, down = good.sum(), (~good).sum()
    target = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p))
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def fit(rows: list[bytes], good: list[bool]) -> QualityModel:
    """A model of labelled texts, given by their packed features. Every fifth text only
    serves to calibrate. Without texts of both labels the score is the share of
    good ones, or 0.5."""
    label = np.array(good, dtype=bool)
    kept = np.arange(len(rows)) % 5 != 0
    if len({*label[kept].tolist()}) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        empty = np.zeros(1 << FEATURE_BITS)
        return QualityModel(empty, empty, 0.0, 1.0, float(np.log(share / (1 - share))))
    own = [r for r, k in zip(rows, kept) if k]
    ratios = log_count_ratios(own, label[kept])
    model = QualityModel(ratios, *fit_hinge(own, label[kept], ratios))
    if len({*label[~kept].tolist()}) == 2:
        margins = np.array([model.margin(unpacked(r)) for r, k in zip(rows, kept) if not k])
        model.slope, model.shift = calibrate(margins, label[~kept])
    return model


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``most`` labelled texts in a fixed order drawn by id."""
    drawn = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return id_and_text(docs).join(F.broadcast(drawn), "doc_id")


def score_column(model: QualityModel, text: Column) -> Column:
    """The score of a text column (0 to 1, higher for better); a null text is
    read as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t.encode()) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model does not reject, as they are."""
    return docs.filter(score_column(model, F.col("text")) >= ACCEPT_FROM)


def held_out() -> Column:
    """Whether a row's label is set aside: its text never trains the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int64()), ("found", pa.binary())])
    for batch in batches:
        found = [packed(features(t)) for _, texts in text_blocks(batch.column(2)) for t in texts]
        yield record_batch([*batch.columns[:2], found], schema)


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of the labels that are not held out. Texts stay in their tasks:
    only packed features are gathered, at most 32 KB for each text."""
    texts = training_rows(docs, labels.filter(~held_out()))
    rows = (texts.select("doc_id", F.col("quality").cast("bigint"), "text")
            .mapInArrow(_features, "doc_id long, quality long, found binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    return fit(rows["found"].to_pylist(), [q == 1 for q in rows["quality"].to_pylist()])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, learnt from the labels that are
    not held out."""
    docs = read_documents(spark, data_dir)
    model = fit_on_tables(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    scores = id_and_text(docs).select("doc_id", score_column(model, F.col("text")).alias("score"))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))
