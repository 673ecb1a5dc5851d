"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character 1- to 3-grams. A multinomial
logistic regression is fitted with the follow-the-regularised-leader update,
whose L1 and L2 penalties keep the weights sparse, and its confidence is
calibrated with a temperature on held-back rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epipanel.llm.text import map_batches

FEATURES = 1 << 15
# The classifier is fitted on at most this many labelled texts per language.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 3
STEP, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character 1- to 3-grams of a whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    mixed, grams = np.zeros(len(codes), np.uint32), []
    for size in range(1, 4):
        if len(codes) < size:
            break
        mixed = (mixed[: len(codes) - size + 1] + codes[size - 1 :]) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
        grams.append(mixed >> np.uint32(17))
    return np.bincount(np.concatenate(grams), minlength=FEATURES) if grams else np.zeros(FEATURES, np.int64)


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = counts * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Weights (FEATURES, n_labels), temperature applied, from sparse (index, value) vectors."""
    z, n = np.zeros((FEATURES, n_labels)), np.zeros((FEATURES, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / STEP + L2)

    order = np.random.default_rng(5).permutation(len(vectors))
    held = order[: len(order) // 5]
    for k in np.tile(order[len(held) :], EPOCHS):
        at, x = vectors[k]
        w = weights(at)
        error = _softmax(x @ w)
        error[labels[k]] -= 1
        gradient = x[:, None] * error
        squared = gradient**2
        z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / STEP * w
        n[at] += squared
    w = weights(slice(None))
    if len(held):
        logits = np.stack([vectors[k][1] @ w[vectors[k][0]] for k in held])
        scales = np.geomspace(0.1, 30, 60)
        losses = [
            -np.log(_softmax(s * logits)[np.arange(len(held)), labels[held]] + 1e-12).mean() for s in scales
        ]
        w = w * scales[int(np.argmin(losses))]
    return w


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of documents that hold each feature, and of documents, over all rows."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for text in batch.column(0):
            seen[:-1] += gram_counts(text.as_py() or "") > 0
            seen[-1] += 1
        return {"feature": np.arange(FEATURES + 1, dtype=np.int32), "n": seen}

    rows = map_batches(docs, work, "feature int, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[table["feature"].to_numpy()] = table["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def _sample(docs: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_PER_LANGUAGE`` rows per language, picked by a hash of the id."""
    picked = (
        docs.select("id", "label")
        .withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")))
        .filter(F.col("n") <= SAMPLE_PER_LANGUAGE)
    )
    return docs.join(F.broadcast(picked.select("id").distinct()), "id", "left_semi")


def identify_language(
    docs: DataFrame,
    *,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Predict the language of every whole text; returns (id, lang_pred, score).

    Learns from the rows where ``train`` holds and the label is not null:
    document frequencies from all of them, weights from a bounded sample.
    ``score`` is the calibrated probability of the predicted language.
    Null texts and texts without a letter are ``und`` with score 0, as is
    every text if there is nothing to learn from. One row comes out for each
    row that goes in; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = docs.filter(train & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    )
    frequencies, n_docs = _document_frequencies(labelled.select("text"))
    idf = np.log((1 + n_docs) / (1 + frequencies))

    def fit_sample(table: pa.Table) -> pa.Table:
        names = sorted(set(table["label"].to_pylist()))
        vectors = []
        for text in table["text"]:
            vector = _scaled(gram_counts(text.as_py()), idf)
            at = np.flatnonzero(vector)
            vectors.append((at, vector[at]))
        labels = np.array([names.index(x) for x in table["label"].to_pylist()])
        w = fit(vectors, labels, len(names)).astype(np.float32)
        return pa.table({"name": names, "weights": [w[:, k].tobytes() for k in range(len(names))]})

    model = (
        _sample(labelled)
        .groupBy(F.lit(0).alias("all"))
        .applyInArrow(fit_sample, "name string, weights binary")
        .collect()
    )
    names = [row["name"] for row in model]
    weights = np.array([np.frombuffer(row["weights"], np.float32) for row in model]).T

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        found, scores = [], []
        for value in batch.column(1):
            text = value.as_py()
            if not names or not text or not any(map(str.isalpha, text)):
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            shares = _softmax(_scaled(gram_counts(text), idf) @ weights)
            best = int(np.argmax(shares))
            found.append(names[best])
            scores.append(float(shares[best]))
        return {"id": batch.column(0), "lang_pred": pa.array(found, pa.string()), "score": scores}

    kind = dict(rows.dtypes)["id"]
    return map_batches(rows, predict, f"id {kind}, lang_pred string, score double").withColumnRenamed(
        "id", id_col
    )
