"""Language identification with a small convolutional network over bytes.

Texts are lower-cased, everything but letters becomes a space, and the UTF-8
bytes are cut into windows of fixed length.  Filters of width 2, 3 and 4 run
over each window; the largest response of each filter feeds a softmax over
the languages.  A document's language is the one with the highest mean
probability over all of its windows, so whole texts count, not prefixes.

The network is trained here, in numpy, on one window from each of a bounded
number of different labelled texts per language (``WINDOWS_PER_LANGUAGE``).  The
first layer acts on one-hot bytes, so a filter is a lookup table, and the
responses to pairs of bytes are looked up at once.

A text that is null or has no letter gets ``und`` with score 0.  Rows are
judged one by one: repeated rows get equal results, an empty table gives an
empty result.  Without any labelled text, every document is ``und``.
"""

import math
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.text_batches import map_texts
from feedpulse.sources.messages import table_path

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Held-out accuracy is level from 500 to 6000 different texts, and Spark cuts a
# top list of up to 1000 rows before its shuffle.
WINDOWS_PER_LANGUAGE = 1000
# Passes over the training windows, and the fewest steps whatever their number.
EPOCHS, LEAST_STEPS = 8, 600
TRAINING_CHARS = 400
# Windows judged at once, which bounds the memory of a task.
BLOCK = 256

# Symbols: 0 for anything but a letter, 1 to 26 for a to z, then each byte beyond ASCII.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155

_PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: list[np.ndarray]  # one of (width, symbols, filters) for each filter width
    weights: np.ndarray
    bias: np.ndarray


def symbols(text: str) -> np.ndarray:
    """The text as symbols, with single spaces around words."""
    letters = _SYMBOL[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    return letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]


def windows(text: str) -> np.ndarray:
    """All windows of a text; the last one is filled up with spaces."""
    s = symbols(text)
    rows = max(1, math.ceil(len(s) / WINDOW))
    return np.pad(s, (0, rows * WINDOW - len(s))).reshape(rows, WINDOW)


def _probabilities(features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    z = features @ weights + bias
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _responses(x: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Responses of the filters of one width at every position of every window."""
    width = len(table)
    return sum(table[k][x[:, k:x.shape[1] - width + k + 1]] for k in range(width))


def train(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit the network by gradient descent with Adam steps."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.stack([windows(text)[0] for text in texts])
    # Half of the windows are cut short, so that short texts are known as well.
    length = np.where(rng.random(len(x)) < 0.5, WINDOW, rng.integers(12, WINDOW, len(x)))
    x = np.where(np.arange(WINDOW) < length[:, None], x, 0)
    y = np.searchsorted(languages, labels)
    params = [rng.normal(0, 0.1, (w, _SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(max(EPOCHS, math.ceil(64 * LEAST_STEPS / len(x)))):
        order = rng.permutation(len(x))
        for begin in range(0, len(x), 64):
            rows = order[begin:begin + 64]
            best, at = [], []
            for table in params[:-2]:
                r = _responses(x[rows], table)
                at.append(r.argmax(axis=1))
                best.append(np.take_along_axis(r, at[-1][:, None], axis=1)[:, 0])
            pooled = np.concatenate(best, axis=1)
            features = np.maximum(pooled, 0)
            slope = _probabilities(features, *params[-2:])
            slope[np.arange(len(rows)), y[rows]] -= 1
            slope /= len(rows)
            back = (slope @ params[-2].T) * (pooled > 0)
            grads = [np.zeros_like(p) for p in params[:-2]] + [features.T @ slope, slope.sum(axis=0)]
            for i, width in enumerate(WIDTHS):
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(x[rows], at[i] + k, axis=1)
                    np.add.at(grads[i][k], (seen, np.arange(FILTERS)), own)
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, params[:-2], params[-2], params[-1])


def _pair_tables(model: LanguageModel) -> list[list[np.ndarray]]:
    """Per filter width, lookup tables by pairs of adjoining symbols."""
    def pairs(a, b):
        return (a[:, None] + b[None]).reshape(-1, FILTERS)
    none = np.zeros((_SYMBOLS, FILTERS), np.float32)
    return [[pairs(t[k], t[k + 1] if k + 1 < len(t) else none) for k in range(0, len(t), 2)] for t in model.tables]


def classify(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and score of each text."""
    tables = _pair_tables(model)
    totals = np.zeros((len(texts), len(model.languages)))
    known = [bool(text) and re.search(r"[^\W\d_]", text) is not None for text in texts]

    def judge(rows: list[np.ndarray], owners: list[int]) -> None:
        x = np.concatenate(rows)
        pair = x.copy()
        pair[:, :-1] = x[:, :-1] * _SYMBOLS + x[:, 1:]
        pair[:, -1] *= _SYMBOLS
        features = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            last = WINDOW - width + 1
            features.append(sum(part[pair[:, 2 * k:2 * k + last]] for k, part in enumerate(parts)).max(axis=1))
        chances = _probabilities(np.maximum(np.concatenate(features, axis=1), 0), model.weights, model.bias)
        letters = (x != 0).sum(axis=1, keepdims=True)
        np.add.at(totals, np.repeat(owners, [len(r) for r in rows]), chances * letters)

    rows, owners, held = [], [], 0
    for i, text in enumerate(texts):
        if known[i] and model.languages:
            own = windows(text)
            for begin in range(0, len(own), BLOCK):
                rows.append(own[begin:begin + BLOCK])
                owners.append(i)
                held += len(rows[-1])
                if held >= BLOCK:
                    judge(rows, owners)
                    rows, owners, held = [], [], 0
    if rows:
        judge(rows, owners)
    weight = totals.sum(axis=1)
    best = totals.argmax(axis=1) if model.languages else weight
    return [(model.languages[int(b)], float(min(1.0, totals[i, b] / weight[i]))) if known[i] and weight[i] > 0
            else (UNKNOWN, 0.0) for i, b in enumerate(best)]


def fit_language_model(labelled: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE) -> LanguageModel:
    """Train on ``text`` and ``lang``: one passage of up to ``per_language`` different texts of each language.

    The sample is drawn by a hash of the text, so it is the same in every run,
    and copies of a text count once.
    """
    drawn = (labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
             .selectExpr("lang", "xxhash64(text) AS draw", "text")
             .selectExpr("lang", "draw", "substring(text, CAST(1 + pmod(draw, greatest(1, length(text) - "
                         f"{TRAINING_CHARS} + 1)) AS INT), {TRAINING_CHARS}) AS passage")
             .groupBy("lang", "draw").agg(F.min("passage").alias("passage")))
    order = Window.partitionBy("lang").orderBy("draw")
    rows = (drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
            .select("lang", "passage").orderBy("lang", "passage").collect())
    if not rows:
        return LanguageModel([], [np.zeros((w, _SYMBOLS, FILTERS), np.float32) for w in WIDTHS],
                             np.zeros((len(WIDTHS) * FILTERS, 0)), np.zeros(0))
    return train([r.passage for r in rows], [r.lang for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept document columns), ``lang_pred`` and ``score`` of every document."""
    return map_texts(docs, lambda texts: classify(model, texts), _PREDICTION, keep)


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_language_model(docs.where(~is_held_out()).select("text", "lang"))
    found = predict_languages(docs.select("doc_id", "text"), model, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
