"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadstar.llm.storage import stored

UNDETERMINED = "und"
FEATURES = 1 << 16
SEGMENT = 1 << 19
#: Odd factors that spread the code points of an n-gram over its hash.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The feature numbers of all 1-, 2- and 3-grams of a text in lower case, in bounded arrays."""
    text = text.lower()
    for at in range(0, len(text), SEGMENT):
        points = np.frombuffer(text[at : at + SEGMENT + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in (1, 2, 3):
            hashed = np.full(max(0, min(len(points) - n + 1, SEGMENT)), n, np.uint32)
            for place in range(n):
                hashed = (hashed ^ points[place : place + len(hashed)]) * FACTORS[place]
                hashed ^= hashed >> np.uint32(15)
            yield hashed & np.uint32(FEATURES - 1)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class Model:
    """What prediction needs: the weights already hold each feature's idf."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for features in ngrams(text):
            total += np.ones(len(features), np.float32) @ self.weights.take(features, axis=0)
            n += len(features)
        odds = softmax((total / n + self.bias) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many of ``documents`` (text) each feature occurs; the last entry is their number."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen = np.zeros(FEATURES + 1, bool)
                seen[FEATURES] = True
                for features in ngrams(text.as_py()):
                    seen[features] = True
                counts += seen
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["feature", "n"])

    rows = documents.select("text").mapInArrow(work, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most FEATURES + 1 rows
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[found["feature"]] = found["n"]
    return counts


def fit(
    texts: list[str], labels: list[str], idf: np.ndarray, epochs: int, alpha: float, l1: float, l2: float, seed: int = 7
) -> Model:
    """Train with follow-the-regularised-leader; a fifth of the texts only sets the temperature.

    A feature's value is its share of the text's n-grams times its idf.  The
    temperature is the one that gives those whole texts the likeliest labels.  Each
    label is taken as wrong with the chance of one in their number plus two, so
    that scores stay below 1 even if the model errs on none of them.
    """
    languages = sorted(set(labels))
    classes, beta = np.array([languages.index(x) for x in labels]), 1e-3

    def valued(text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = np.unique(np.concatenate(list(ngrams(text))), return_counts=True)
        return features, (counts / counts.sum() * idf[features])[:, None]

    rows = [valued(text) for text in texts]
    z, n = np.zeros((FEATURES + 1, len(languages))), np.zeros((FEATURES + 1, len(languages)))

    def weights(features: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[features]) * l1 - z[features]
        return np.where(np.abs(z[features]) > l1, pull / ((beta + np.sqrt(n[features])) / alpha + l2), 0.0)

    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    calibrate, train = order[: len(order) // 5], order[len(order) // 5 :]
    for _ in range(epochs):
        for row in random.permutation(train):
            features, values = np.append(rows[row][0], FEATURES), np.vstack((rows[row][1], [[0.1]]))
            now = weights(features)
            error = softmax((now * values).sum(axis=0))
            error[classes[row]] -= 1
            slope = values * error
            z[features] += slope - (np.sqrt(n[features] + slope**2) - np.sqrt(n[features])) / alpha * now
            n[features] += slope**2
    final = weights(slice(None))
    bias = final[FEATURES] * 0.1
    held = calibrate if len(calibrate) else train
    scores = np.array([(final[features] * values).sum(axis=0) + bias for features, values in (rows[r] for r in held)])
    scores -= scores.max(axis=1, keepdims=True)
    doubt = 1 / (len(held) + 2)
    wanted = np.full(scores.shape, doubt / max(1, len(languages) - 1))
    wanted[np.arange(len(held)), classes[held]] = 1 - doubt
    grid = np.geomspace(0.001, 20, 121)
    loss = [(wanted * (np.log(np.exp(scores / t).sum(axis=1, keepdims=True)) - scores / t)).sum() for t in grid]
    return Model(languages, (final[:FEATURES] * idf[:FEATURES, None]).astype(np.float32), bias, float(grid[int(np.argmin(loss))]))


def train(
    labelled: DataFrame, per_language: int = 600, epochs: int = 3, alpha: float = 0.5, l1: float = 1e-4, l2: float = 1e-4
) -> Model:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without a letter or label are left out.

    Document frequencies come from every row.  The weights are fitted in one
    task on at most ``per_language`` documents of each language, those with the
    least hashes of their ids.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = document_frequencies(labelled)
    idf = np.log((1 + counts[-1]) / (1 + counts)) + 1
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(labelled.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= per_language).select("doc_id").distinct(), "sample")

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[frame["text"].map(has_letter)].sort_values(["doc_id", "text"])
        if frame.empty:
            return pd.DataFrame([], columns=["languages", "weights", "bias", "temperature"], dtype=object)
        model = fit(frame["text"].tolist(), frame["lang"].tolist(), idf, epochs, alpha, l1, l2)
        row = {"languages": model.languages, "weights": model.weights.tobytes(), "bias": model.bias.tolist(), "temperature": model.temperature}
        return pd.DataFrame([row])

    sample = labelled.join(chosen, "doc_id", "left_semi").select("doc_id", "text", "lang")
    found = sample.groupBy().applyInPandas(work, "languages array<string>, weights binary, bias array<double>, temperature double").first()
    if found is None:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    weights = np.frombuffer(found["weights"], np.float32).reshape(FEATURES, -1)
    return Model(list(found["languages"]), weights, np.array(found["bias"]), found["temperature"])


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1), from the whole text alone.

    A null text or one without a letter is ``und`` with score 0, as is any text
    if the model saw no labels.  Columns of these two names are replaced.
    """
    columns = [x for x in documents.columns if x not in ("lang_pred", "score")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            more = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "lang_pred", "score"])

    kept = documents.select(*columns)
    schema = StructType(list(kept.schema)).add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(work, schema)


def identify(documents: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``documents`` (doc_id, text, lang) with held_out, lang_pred and score.

    The model learns from the rows whose crc32 of doc_id, modulo ``folds``, isn't
    ``held_out``, so the rest measure its accuracy.  Rows without a doc_id are
    predicted but not learned from.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    model = train(documents.where(fold != held_out).select("doc_id", "text", "lang"))
    return predict(documents.withColumn("held_out", F.coalesce(fold == held_out, F.lit(False))), model)
