"""Score texts by a logistic model over hashed word n-grams, trained on labelled documents.

Words and runs of marks are tokens; a token that repeats the one before it becomes a
marker of its own. Single tokens and pairs are hashed into one sparse vector per text.
The weights are learned one document at a time by follow-the-regularised-leader updates
in a single task, over a bounded sample of the labels; every text is then scored in
parallel as a sparse dot product. Null and empty texts get the model's base rate.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
AGAIN = 0x9E3779B1
BITS = 18


class TokenHashes(dict):
    """Hash of each token, remembered for the tokens of one task up to a bound."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = h = zlib.crc32(token.encode())
        return h


def features(text: str | None, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's vector; its length is 1 unless the text has no token."""
    tokens = TOKEN.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    h[1:][h[1:] == h[:-1]] = AGAIN
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    single = h * np.uint64(0xC2B2AE3D27D4EB4F)
    index, count = np.unique(np.concatenate([single, pairs]) >> np.uint64(64 - BITS), return_counts=True)
    value = np.log1p(count)
    return index.astype(np.int64), value / max(1e-9, float(np.sqrt(value @ value)))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader; the last is the bias."""
    size = (1 << BITS) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    for _ in range(epochs):
        for index, value, label in examples:
            i, x = np.append(index, size - 1), np.append(value, 1.0)
            w[i] = np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / rate + l2))
            g = (sigmoid(w[i] @ x) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w[i]
            n[i] += g * g
    return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Without any usable label all weights
    are 0, and every score is a half.
    """
    usable = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("label")).orderBy(F.xxhash64("doc_id")).limit(max_rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows = TokenHashes(), []
        for batch in batches:
            for doc_id, text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append((zlib.crc32(str(doc_id).encode()), doc_id, *features(text, hashes), label))
        rows.sort(key=lambda r: r[:2])
        if rows:
            yield pa.RecordBatch.from_pydict({"weights": [train_ftrl([r[2:] for r in rows])]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    learned = sample.select("doc_id", "text", "label").coalesce(1).mapInArrow(learn, "weights array<double>").collect()
    return np.array(learned[0].weights) if learned else np.zeros((1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` plus ``score``, between 0 and 1; a column of that name is replaced."""
    docs = docs.drop("score")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, hashes = shared.value, TokenHashes()
        for batch in batches:
            scores = []
            for text in batch.column(at):
                index, value = features(text.as_py(), hashes)
                scores.append(sigmoid(w[index] @ value + w[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(rate, docs.withColumn("score", F.lit(0.0)).schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    return score(docs.withColumnRenamed("score", "own score"), train(docs, labels)).filter(
        F.col("score") >= threshold).drop("score").withColumnRenamed("own score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from the labels of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weights = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
