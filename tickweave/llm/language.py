"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the largest
response of each filter in a window feeds a softmax over the languages. A text's
prediction is the mean over windows that cover all of it. Since a byte is one of
256 symbols, a filter is a table of weights for each of its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import whole

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def windows(texts: pa.LargeBinaryArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that cover each non-empty text, zero behind its end, and each window's text number."""
    ends = np.cumsum([0, *(len(t) for t in (v.as_buffer() for v in texts))])
    data = np.frombuffer(b"".join(v.as_buffer() for v in texts) + bytes(WINDOW), np.uint8)
    sizes = np.diff(ends)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The last window is moved back to end with the text.
    start = np.minimum(number * WINDOW, np.maximum(sizes - WINDOW, 0)[text]) + ends[text]
    for i in range(0, len(text), 512):
        at = start[i:i + 512, None] + np.arange(WINDOW)
        yield np.where(at < ends[text[i:i + 512] + 1, None], data[at], 0), text[i:i + 512]


@dataclass
class Network:
    """The languages and the weights: a table per filter position, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]  # for each width: positions x 256 x filters
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        return cls(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, data: np.ndarray) -> list[np.ndarray]:
        """Each width's filters at every position: windows x positions x filters."""
        found = []
        for table in self.tables:
            last = WINDOW - len(table) + 1
            total = table[0][data[:, :last]]
            for i in range(1, len(table)):
                total += table[i][data[:, i:last + i]]
            found.append(total)
        return found

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, data: np.ndarray) -> np.ndarray:
        return self.softmax(np.hstack([r.max(axis=1) for r in self.responses(data)]))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        responses = self.responses(data)
        at = [r.argmax(axis=1) for r in responses]  # only the largest response passes a gradient
        pooled = np.hstack([np.take_along_axis(r, a[:, None], 1)[:, 0]
                            for r, a in zip(responses, at, strict=True)])
        error = self.softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = np.split(error @ self.weights.T, len(WIDTHS), axis=1)
        tables = []
        rows, filters = np.arange(len(data))[:, None], np.arange(FILTERS)
        for table, a, b in zip(self.tables, at, back, strict=True):
            tables.append(np.zeros_like(table))
            for i in range(len(table)):
                np.add.at(tables[-1][i], (data[rows, a + i], filters), b)
        return [*tables, pooled.T @ error, error.sum(axis=0)]


def fit(data: np.ndarray, labels: list[str], epochs: int = 8, batch: int = 64,
        rate: float = 0.01) -> Network:
    """Train on labelled windows by Adam; the same windows always give the same network."""
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    network = Network.new(languages, rng)
    values = [*network.tables, network.weights, network.bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for chosen in np.split(order, range(batch, len(order), batch)):
            step += 1
            for value, mean, square, slope in zip(
                    values, means, squares, network.gradients(data[chosen], target[chosen]), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def train(docs: DataFrame, sample: int = 4000, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> Network | None:
    """Learn from one window of each of at most ``sample`` labelled texts, chosen by a hash.

    Rows without a label or a letter are left out; without any, there is no network.
    """
    body = F.col(text)
    start = F.pmod(F.xxhash64(doc_id), F.greatest(F.length(body) - WINDOW, F.lit(1))).cast("int") + 1
    labelled = docs.where(F.col(lang).isNotNull())
    # About twice the sample passes this hash, however many rows there are.
    share = 2 * sample / max(1, labelled.count())
    place = F.xxhash64(doc_id, text)
    rows = labelled.where((F.pmod(place, F.lit(1 << 40)) < int(share * (1 << 40))) & body.rlike(r"\p{L}")) \
        .select(place.alias("place"), F.substring(body, start, F.lit(WINDOW)).alias("body"),
                F.col(lang).alias("lang")).repartition(8, "place").orderBy("place").limit(sample).collect()
    if not rows:
        return None
    data = np.stack([np.frombuffer(r["body"].encode()[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for r in rows])
    return fit(data, [r["lang"] for r in rows])


def identify(docs: DataFrame, network: Network | None, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of the predicted language. A text that is
    null, empty or has no letter is ``und`` with score 0, and so is every text
    where there was nothing to learn from. Repeated rows are kept; other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            total = np.zeros((len(texts), len(network.languages) if network else 1))
            for data, text in windows(texts) if network else ():
                np.add.at(total, text, network.predict(data))
            known = total.sum(axis=1) > 0
            best = total.argmax(axis=1)
            score = total.max(axis=1) / np.where(known, total.sum(axis=1), 1)
            names = [network.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.when(
        F.col(text).rlike(r"\p{L}"), F.col(text)).otherwise("").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "lang_pred string, score double")
