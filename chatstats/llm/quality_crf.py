"""Document quality from a conditional random field over lines.

Each line is good or bad. What speaks for either are features of the line and
of its neighbours, and what its neighbours are. The forward-backward method
gives each line's probability to be good; their mean, weighted by length, is
the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.quality_rules import list_bounds
from chatstats.llm.texts import filled, text_slices

MAX_EXAMPLES = 4000
MAX_LINES = 400_000

#: Characters whose share of a line is a feature, by class.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>@^~=+_\\/{}[]", "!?", "|", ".,;:'\"()-", " \t")
CLASS_OF_BYTE = np.full(256, len(CLASSES), np.uint8)
for number, characters in enumerate(CLASSES):
    CLASS_OF_BYTE[list(characters.encode())] = number
OWN_FEATURES = len(CLASSES) + 3
N_FEATURES = 3 * OWN_FEATURES


@dataclass
class Lines:
    """Lines of several texts: features, lengths in bytes, and where each text's begin."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    split = pc.split_pattern(texts, "\n")
    bounds = list_bounds(split)
    lines = pa.concat_arrays([split.flatten()]).cast(pa.large_binary())
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    kinds = CLASS_OF_BYTE[np.frombuffer(b"".join(lines.to_pylist()), np.uint8)]
    own = np.zeros((len(lines), OWN_FEATURES), np.float32)
    own[:, 0] = 1
    own[:, 1] = np.log1p(sizes) / 8
    for number in range(len(CLASSES)):
        seen = np.concatenate([[0], np.cumsum(kinds == number)])
        own[:, 2 + number] = np.sqrt((seen[ends] - seen[ends - sizes]) / np.maximum(sizes, 1))
    words = pc.ascii_split_whitespace(split.flatten())
    codes = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    word_bounds = list_bounds(words)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], codes[1:] == codes[:-1]]))])
    own[:, -1] = (same[word_bounds[1:]] - same[word_bounds[:-1]]) / np.maximum(np.diff(word_bounds), 1)

    features = np.zeros((len(lines), N_FEATURES), np.float32)
    features[:, :OWN_FEATURES] = own
    features[1:, OWN_FEATURES : 2 * OWN_FEATURES] = own[:-1]
    features[:-1, 2 * OWN_FEATURES :] = own[1:]
    features[bounds[:-1], OWN_FEATURES : 2 * OWN_FEATURES] = 0
    features[bounds[1:] - 1, 2 * OWN_FEATURES :] = 0
    return Lines(features, sizes, bounds)


@dataclass
class LineField:
    """Weights of the features for "good", and of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def messages(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of "good" from each line with those before it, and from those after it.

        All texts advance by one line at a time, longest first.
        """
        pairs, sizes = self.pairs, np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        begins, ends, lengths = bounds[:-1][order], bounds[1:][order] - 1, -sizes[order]
        before, after = scores.astype(np.float64), np.zeros(len(scores))
        for step in range(1, int(sizes.max(initial=0))):
            active = np.searchsorted(lengths, -step)
            at = begins[:active] + step
            odds = before[at - 1]
            before[at] += np.logaddexp(pairs[0, 1], pairs[1, 1] + odds) - np.logaddexp(pairs[0, 0], pairs[1, 0] + odds)
            at = ends[:active] - step
            odds = scores[at + 1] + after[at + 1]
            after[at] = np.logaddexp(pairs[1, 0], pairs[1, 1] + odds) - np.logaddexp(pairs[0, 0], pairs[0, 1] + odds)
        return before, after

    def document_scores(self, lines: Lines) -> np.ndarray:
        before, after = self.messages(lines.features @ self.weights, lines.bounds)
        good = 1 / (1 + np.exp(-np.clip(before + after, -500, 500)))
        weights = lines.sizes + 1.0
        return np.add.reduceat(good * weights, lines.bounds[:-1]) / np.add.reduceat(weights, lines.bounds[:-1])


def fit_field(lines: Lines, labels: np.ndarray, steps: int = 200, rate: float = 0.1) -> LineField:
    """Maximum likelihood by gradient ascent; every line has its document's label."""
    field = LineField(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not len(labels):
        return field
    truth = np.repeat(labels, np.diff(lines.bounds)).astype(np.float64)
    inner = np.ones(len(truth), bool)
    inner[lines.bounds[:-1]] = False
    right = np.flatnonzero(inner)
    true_pairs = np.array([[np.sum((truth[right - 1] == i) & (truth[right] == j)) for j in (0, 1)] for i in (0, 1)])
    mean, square = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        scores = lines.features @ field.weights
        before, after = field.messages(scores, lines.bounds)
        good = 1 / (1 + np.exp(-np.clip(before + after, -500, 500)))
        joint = np.stack(
            [
                i * before[right - 1] + field.pairs[i, j] + j * (scores[right] + after[right])
                for i in (0, 1)
                for j in (0, 1)
            ]
        )
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        gradient = np.concatenate([lines.features.T @ (truth - good), true_pairs.ravel() - expected]) / len(truth)
        gradient -= 1e-4 * np.concatenate([field.weights, field.pairs.ravel()])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights += move[:N_FEATURES]
        field.pairs += move[N_FEATURES:].reshape(2, 2)
    return field


def train(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_lines: int = MAX_LINES
) -> LineField:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents``.

    The fit uses whole labelled documents in the order of a hash of their id:
    at most ``max_examples``, as long as they have at most ``max_lines`` lines
    together. One that alone has more is passed over. Only their features reach
    the driver. Without any, all scores are 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).withColumnRenamed("doc_id", "labelled")
    texts = documents.select("doc_id", "text")
    n_lines = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1
    sized = (
        texts.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
        .groupBy("labelled", "label")
        .agg(F.sum(n_lines).alias("n_lines"))
        .where(F.col("n_lines") <= max_lines)
    )
    so_far = F.sum("n_lines").over(Window.orderBy(F.xxhash64("labelled"), "labelled"))
    chosen = sized.withColumn("so_far", so_far).where(F.col("so_far") <= max_lines).select("labelled", "label")
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = line_features(filled(batch))
            found = [
                (label, lines.sizes[a:b].astype("<i8").tobytes(), lines.features[a:b].tobytes())
                for label, a, b in zip(batch.column("label").to_pylist(), lines.bounds[:-1], lines.bounds[1:])
            ]
            columns = zip(*found) if found else ([], [], [])
            kinds = (pa.int32(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["label", "sizes", "features"])

    rows = rows.select("text", F.col("label").cast("int")).mapInArrow(extract, "label int, sizes binary, features binary")
    examples = sorted(tuple(map(bytes, row[1:])) + (row[0],) for row in rows.collect())
    sizes = [np.frombuffer(size, "<i8") for size, _, _ in examples]
    lines = Lines(
        np.frombuffer(b"".join(features for _, features, _ in examples), np.float32).reshape(-1, N_FEATURES),
        np.concatenate([np.empty(0, np.int64), *sizes]),
        np.concatenate([[0], np.cumsum([len(size) for size in sizes])]).astype(np.int64),
    )
    return fit_field(lines, np.array([label for _, _, label in examples]))


def score(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null and empty texts are one empty line. Repeated rows are scored each.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = field.document_scores(line_features(filled(batch)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(compute, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def good_documents(documents: DataFrame, field: LineField, min_score: float = 0.5) -> DataFrame:
    """The documents that score at least ``min_score``, with all their columns.

    Null and empty texts are one empty line. Repeated rows are judged each.
    """

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(field.document_scores(line_features(filled(batch))) >= min_score))

    return documents.mapInArrow(choose, documents.schema)
