"""Tell a text's language with a small convolutional network over its bytes.

Bytes are embedded, filters of several widths run over them, each filter's
highest value in a window feeds a softmax over the languages. A text is cut
into windows of fixed length that cover it whole; their probabilities are
averaged. The network is trained in numpy on at most ``SAMPLE`` labelled texts.

Edge cases: null texts and texts without a letter give ``und`` with score 0;
rows without a label are not learned from; without any labelled row every text
gives ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus

SAMPLE = 4000  # labelled texts that are learned from, at most about
WINDOW = 256
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 12, 8
BATCH, PASSES, RATE = 64, 6, 0.01


class ByteNetwork:
    """Embedding, filters of each width with their highest values, and a softmax."""

    def __init__(self, classes: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        self.classes = classes
        self.weights = {"bytes": draw.normal(0, 0.5, (256, DEPTH)),
                        "out": draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(classes))),
                        "bias": np.zeros(len(classes))}
        for w in WIDTHS:
            self.weights[f"w{w}"] = draw.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS))
            self.weights[f"b{w}"] = np.zeros(FILTERS)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def highest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value over a window, and its values at all places."""
        count, n = len(windows), windows.shape[1] - WIDTHS[-1] + 1
        embedded = self.weights["bytes"][windows]
        views = np.lib.stride_tricks.sliding_window_view(embedded.reshape(count, -1), WIDTHS[-1] * DEPTH, axis=1)
        # One product for all widths: the narrower filters are zero beyond their width.
        filters = np.zeros((WIDTHS[-1] * DEPTH, len(WIDTHS) * FILTERS), np.float32)
        for k, w in enumerate(WIDTHS):
            filters[:w * DEPTH, k * FILTERS:(k + 1) * FILTERS] = self.weights[f"w{w}"]
        values = (views[:, ::DEPTH].reshape(count * n, -1) @ filters).reshape(count, n, -1)
        bias = np.concatenate([self.weights[f"b{w}"] for w in WIDTHS])
        return np.maximum(values.max(axis=1) + bias, 0), values

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._softmax(self.highest(windows)[0])

    def _softmax(self, tops: np.ndarray) -> np.ndarray:
        logits = tops @ self.weights["out"] + self.weights["bias"]
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        tops, values = self.highest(windows)
        error = self._softmax(tops)
        error[np.arange(len(answers)), answers] -= 1
        error /= len(answers)
        back = (error @ self.weights["out"].T) * (tops > 0)
        out = {"out": tops.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        for n, w in enumerate(WIDTHS):
            own = slice(n * FILTERS, (n + 1) * FILTERS)
            part = back[:, own]
            at = values[:, :, own].argmax(axis=1)[:, :, None] + np.arange(w)
            looked = windows[np.arange(len(windows))[:, None, None], at]
            inputs = self.weights["bytes"][looked].reshape(len(windows), FILTERS, w * DEPTH)
            out[f"w{w}"] = np.einsum("nfi,nf->if", inputs, part)
            out[f"b{w}"] = part.sum(axis=0)
            spread = part[:, :, None] * self.weights[f"w{w}"].T
            np.add.at(out["bytes"], looked.reshape(-1), spread.reshape(-1, DEPTH))
        return out

    def fit(self, windows: np.ndarray, answers: np.ndarray, seed: int = 7) -> None:
        """Train with Adam."""
        draw, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(PASSES):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                pick, step = order[at:at + BATCH], step + 1
                for k, g in self.gradients(windows[pick], answers[pick]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    unbiased = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] -= (RATE * mean[k] / (1 - 0.9**step) / unbiased).astype(np.float32)


def cut_windows(text: str) -> np.ndarray:
    """The whole text in windows of ``WINDOW`` bytes; the last is filled with spaces."""
    raw = text.encode()
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW or WINDOW), np.uint8).reshape(-1, WINDOW)


def train(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Fit a network on text and lang; each text gives the window that its hash picks.

    Texts are chosen by hash, in equal numbers for each language as far as they go.
    """
    known = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    classes = sorted(counts)
    chance = F.create_map(*(F.lit(x) for c in classes for x in (c, min(1.0, sample / len(classes) / counts[c]))))
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1)
    rows = known.filter(picked).select("lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).alias("part"))
    rows = sorted(rows.collect())
    if not rows:
        return None
    network = ByteNetwork(classes)
    network.fit(np.concatenate([cut_windows(r["part"])[:1] for r in rows]),
                np.array([classes.index(r["lang"]) for r in rows]))
    return network


def identify(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score, the predicted language's mean probability."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, scores = [], []
            for text, letters in zip(batch["text"].to_pylist(), batch["has_letter"].to_pylist()):
                if not letters or network is None:
                    predicted.append("und")
                    scores.append(0.0)
                    continue
                windows = cut_windows(text)
                total = sum(network.probabilities(windows[k:k + BATCH]).sum(axis=0) for k in range(0, len(windows), BATCH))
                best = int(total.argmax())
                predicted.append(network.classes[best])
                scores.append(min(1.0, float(total[best]) / len(windows)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from four fifths of the labels; the rest is held out."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return identify(documents, train(documents.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
