"""Language identification by a byte-level convolutional network.

Bytes are embedded, filters of several widths slide over fixed-length windows,
the greatest response of each filter over a window feeds a softmax layer. The
network is trained in numpy on a bounded sample of labelled text; the prediction
runs over all windows of every text, and a text gets the language with the
highest mean probability, each window counting by its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 256
EMBEDDING = 6
WIDTHS = (2, 4)
FILTERS = 16
#: Labelled rows that a network is trained on at most, and windows taken from each.
TRAINING_ROWS = 3000
WINDOWS_PER_ROW = 2
LEAST_STEPS = 300
#: Languages that a network can tell apart at most, the most frequent ones.
MOST_LANGUAGES = 500
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights: byte embeddings, one filter matrix and bias per width, output layer; and the languages."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray
    languages: list[str]

    def _responses(self, windows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The embedded slices under each filter position, and each filter's responses to them."""
        embedded = np.take(self.embedding, windows, axis=0)
        n, length, size = embedded.shape
        slices, responses = [], []
        for width, filters in zip(WIDTHS, self.filters):
            view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(n, length * size), width * size, axis=1)
            slices.append(np.ascontiguousarray(view[:, ::size]))
            flat = slices[-1].reshape(-1, width * size)
            responses.append((filters.T @ flat.T).reshape(FILTERS, n, -1))
        return slices, responses

    def _pooled(self, responses: list[np.ndarray]) -> np.ndarray:
        """The greatest response of each filter over each window, with the filter's bias."""
        return np.concatenate([r.max(axis=2) for r in responses]).T + np.concatenate(self.biases)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each row of a (windows, WINDOW) byte matrix."""
        found = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for start in range(0, len(windows), 16):
            pooled = self._pooled(self._responses(windows[start:start + 16])[1])
            scores = np.maximum(pooled, 0) @ self.out + self.out_bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            found[start:start + 16] = scores / scores.sum(axis=1, keepdims=True)
        return found

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``weights``."""
        slices, responses = self._responses(windows)
        best = [r.argmax(axis=2).T for r in responses]
        pooled = self._pooled(responses)
        active = np.maximum(pooled, 0)
        scores = active @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (pooled > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            chosen = slices[k][rows, best[k]]
            filters.append(np.einsum("nf,nfd->df", part, chosen))
            biases.append(part.sum(axis=0))
            into = np.einsum("nf,df->nfd", part, self.filters[k]).reshape(-1, EMBEDDING)
            at = windows[rows[:, :, None], best[k][:, :, None] + np.arange(width)].reshape(-1)
            np.add.at(embedding, at, into)
        return [embedding, *filters, *biases, active.T @ error, error.sum(axis=0)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.out, self.out_bias]


def windows_of(data: bytes) -> np.ndarray:
    """A text's bytes as rows of ``WINDOW`` bytes, the last one filled up with spaces."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW), dtype=np.uint8).reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], passes: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts by Adam on mini-batches of their windows, in more passes if these are few."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, classes = [], []
    for text, label in zip(texts, labels):
        own = windows_of(text.encode("utf-8", "replace"))
        own = own[rng.permutation(len(own))[:WINDOWS_PER_ROW]]
        windows.append(own)
        classes += [languages.index(label)] * len(own)
    windows, classes = np.concatenate(windows), np.array(classes)
    normal = lambda *shape: (rng.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)
    net = ByteNetwork(rng.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5,
                      [normal(w * EMBEDDING, FILTERS) for w in WIDTHS], [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      normal(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32), languages)
    mean, square, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(max(passes, LEAST_STEPS * 64 // len(windows))):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            chosen, step = order[start:start + 64], step + 1
            for w, g, m, s in zip(net.weights, net.gradients(windows[chosen], classes[chosen]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return net


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Train on at most ``rows`` of ``docs(doc_id, text, lang)``, as many of each language, chosen by a hash of id and text.

    Only rows with a language and a text with letters count; without any there is
    nothing to learn, and the result is None. Each row gives a few windows from
    places all over its text. About twice as many rows as needed pass the hash, so
    that little is ordered and only the windows reach the driver.
    """
    text, lang = F.col("text").cast("string"), F.col("lang").cast("string")
    labelled = docs.where(lang.isNotNull() & _has_letters(text))
    counts = labelled.groupBy(lang.alias("lang")).count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return None
    share = max(1, rows // len(counts))
    passing = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1_000_000, 2_000_000 * share // r["count"] + 1))])
    starts = [F.pmod(F.xxhash64(text, F.lit(i)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1).cast("int") + 1
              for i in range(WINDOWS_PER_ROW)]
    place = F.xxhash64(F.col("doc_id"), text)
    nearest = Window.partitionBy("lang").orderBy("place", "windows")
    sample = labelled.where(F.pmod(place, F.lit(1_000_000)) < F.try_element_at(passing, lang)) \
                     .select(lang.alias("lang"), place.alias("place"),
                             F.array_distinct(F.array(*[F.substring(text, s, F.lit(WINDOW)) for s in starts])).alias("windows")) \
                     .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= share) \
                     .orderBy("place", "lang", "windows").select("lang", F.explode("windows").alias("text")).collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predict_texts(texts: list[str | None], network: ByteNetwork) -> tuple[list[str], list[float]]:
    """Languages and scores of a few texts at once: the mean over each text's windows, weighted by their bytes."""
    data = [text.encode("utf-8", "replace") for text in texts if text is not None]
    languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if data:
        windows = [windows_of(d) for d in data]
        ends = np.cumsum([len(w) for w in windows])
        weights = np.full(ends[-1], WINDOW, dtype=np.float64)
        weights[ends - 1] -= [len(w) * WINDOW - len(d) for w, d in zip(windows, data)]
        weighted = network.probabilities(np.concatenate(windows)) * weights[:, None]
        mean = np.add.reduceat(weighted, ends - [len(w) for w in windows]) / np.array([[len(d)] for d in data])
        for row, own in zip([i for i, text in enumerate(texts) if text is not None], mean):
            languages[row], scores[row] = network.languages[int(own.argmax())], min(1.0, float(own.max()))
    return languages, scores


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of lang_pred and score for each text, from all of it.

    A text that is null or has no letters gets ``und`` and a score of 0, other
    texts a language that the network knows and its mean probability. Without a
    network every text gets ``und``.
    """
    if network is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(texts), 200):
            found = _predict_texts(texts.slice(start, 200).to_pylist(), network)
            languages += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    text = text.cast("string")
    return predicted(F.when(_has_letters(text), text))


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs(doc_id, text)``, as ``language_of`` tells them.

    Rows that repeat a doc_id or have none are predicted like all others.
    """
    return docs.select("doc_id", language_of(F.col("text"), network).alias("found")) \
               .select("doc_id", "found.lang_pred", "found.score")


def _held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id alone, that no network learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training.

    Without a labelled text outside the held-out third, every language is ``und``.
    """
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    network = fit(docs.where(~_held_out(F.col("doc_id"))))
    found = predict(docs, network)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
