"""Text probabilities from a causal self-attention model over subword ids.

Each id has its own vector. Attention over the ids before a place gathers what
precedes it, and from that the next id is chosen out of the whole vocabulary.
To weigh every id at every place would cost too much, so an id is reached by
choices between two sides, down a binary tree in which frequent ids need few;
context decides each choice. The weights are trained in parallel: each task fits
the shared weights to the whole texts of its documents, and the tasks' results
are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.quality_rules import list_bounds
from chatstats.llm.texts import filled, once_per_worker, share, text_slices
from chatstats.llm.word_tokens import WordEncoder
from chatstats.session import materialize

WIDTH = 16
STEP = 16  # ids scored by a window; as many before them are context only
BATCH_WINDOWS = 512
TOP = 32  # nodes of the tree that are weighed at every place
SLICE_BYTES = 2 << 20  # of text whose ids are held at a time
MAX_FREQUENT = 500_000
END = ""  # stands for the end of a text among its words


@dataclass
class Tree:
    """Binary tree over ids; each is reached by taking side 1 or -1 at some nodes.

    The last nodes are the most frequent. ``top`` has the side that each id
    takes at each of these, 0 where it does not pass. The other choices of id
    ``i`` are those from ``starts[i]`` to ``starts[i + 1]`` in ``nodes`` and
    ``sides``. ``odds`` has the log odds of side 1 at each node by the ids' counts.
    """

    top: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray


def make_tree(counts: np.ndarray) -> Tree:
    """Huffman's tree for ids with these counts; each id counts once more, so none is impossible."""
    size = len(counts)
    order = np.argsort(counts, kind="stable")
    leaves, joined = (counts[order] + 1.0).tolist(), []
    parent, side = np.full(2 * size - 1, -1), np.zeros(2 * size - 1, np.float32)
    odds = np.zeros(size - 1)
    leaf = inner = 0
    for node in range(size - 1):
        weights = []
        for sign in (1, -1):
            if inner == len(joined) or (leaf < size and leaves[leaf] <= joined[inner]):
                child, weight, leaf = order[leaf], leaves[leaf], leaf + 1
            else:
                child, weight, inner = size + inner, joined[inner], inner + 1
            parent[child], side[child] = node, sign
            weights.append(weight)
        joined.append(sum(weights))
        odds[node] = np.log(weights[0] / weights[1])
    ids, at, steps = np.arange(size), np.arange(size), []
    while len(ids := ids[parent[at] >= 0]):
        at = at[parent[at] >= 0]
        steps.append((ids, parent[at], side[at]))
        at = size + parent[at]
    owners, nodes, sides = (np.concatenate(part) for part in zip(*steps))
    top = np.zeros((size, min(TOP, size - 1)), np.int8)
    first = size - 1 - top.shape[1]
    is_top = nodes >= first
    top[owners[is_top], nodes[is_top] - first] = sides[is_top]
    deep = np.flatnonzero(~is_top)
    deep = deep[np.argsort(owners[deep], kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(owners[deep], minlength=size))])
    return Tree(top, starts, nodes[deep].astype(np.min_scalar_type(size)), sides[deep], odds)


class Weights:
    """All weights as rows of one table, so that tasks' results can be averaged row by row.

    First a vector for each id and one for a text's begin, then one for each
    node of the tree, whose last number is the node's own log odds; then the
    matrices that all places share, and the weight of each distance.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.shared = len(rows) - 3 * WIDTH - 2 * STEP // WIDTH
        self.ids = self.shared // 2
        self.vectors, self.nodes = rows[: self.ids + 1], rows[self.ids + 1 : self.shared]
        self.match, self.value, self.direct = rows[self.shared :][: 3 * WIDTH].reshape(3, WIDTH, WIDTH)
        self.distance = rows[self.shared + 3 * WIDTH :].ravel()

    @classmethod
    def initial(cls, tree: Tree) -> Weights:
        """Weights to start from, which give each id its share of the counts."""
        random = np.random.default_rng(0)
        size = len(tree.odds) + 1
        weights = cls(np.zeros((2 * size + 3 * WIDTH + 2 * STEP // WIDTH, WIDTH), np.float32))
        weights.vectors[:] = random.normal(0, 0.3, weights.vectors.shape)
        weights.value[:] = weights.direct[:] = np.eye(WIDTH)
        weights.nodes[:, -1] = tree.odds
        return weights


PLACES = np.arange(STEP)[:, None] + STEP - np.arange(2 * STEP)[None, :]  # distance from query to key


@dataclass
class Windows:
    """Places of a stream of texts in overlapping windows.

    ``inputs`` has the id before each place, from ``STEP`` places before the
    first window on; ``texts`` numbers the texts they belong to.
    """

    inputs: np.ndarray
    texts: np.ndarray
    targets: np.ndarray


def windows(ids: np.ndarray, bounds: np.ndarray, begin: int) -> Iterator[Windows]:
    """Cut texts, one after another in ``ids``, into batches of windows.

    A window scores ``STEP`` places and sees as many before them. A place sees
    what precedes it in its own text, so each id is scored exactly once.
    ``begin`` stands before the first id of a text.
    """
    count = len(ids)
    size = -(-count // STEP) * STEP
    inputs = np.full(size + STEP, begin)
    inputs[STEP + 1 : STEP + count] = ids[:-1]
    inputs[STEP + bounds[:-1][np.diff(bounds) > 0]] = begin
    around = [STEP, *np.diff(bounds), size - count]  # what fills up windows counts as texts of its own
    texts = np.repeat(np.arange(len(around)), around)
    for first in range(0, size, STEP * BATCH_WINDOWS):
        places = slice(first, first + STEP * (BATCH_WINDOWS + 1))
        yield Windows(inputs[places], texts[places], ids[first : first + STEP * BATCH_WINDOWS])


def overlapping(rows: np.ndarray) -> np.ndarray:
    """The rows of each window: those of ``STEP`` places and of as many before them."""
    return np.lib.stride_tricks.sliding_window_view(rows, 2 * STEP, axis=0)[::STEP]


@dataclass
class Attended:
    """What the places of a batch see: their own vectors, the windows', the attention and what it gathers.

    ``attention`` has each place's weights before they are divided by their sum in ``totals``.
    """

    queries: np.ndarray
    matched: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray


def attend(weights: Weights, batch: Windows) -> Attended:
    vectors = weights.vectors.take(batch.inputs, axis=0)
    queries, around = vectors[STEP:], overlapping(vectors)
    keys = np.ascontiguousarray(around)
    matched = (queries @ weights.match).reshape(-1, STEP, WIDTH)
    attention = matched @ keys
    np.exp(np.clip(attention, -60, 60, out=attention), out=attention)
    attention *= np.exp(weights.distance[np.maximum(PLACES, 0)]) * (PLACES >= 0)
    texts = overlapping(batch.texts)
    mixed = np.flatnonzero(texts[:, 0] != texts[:, -1])
    attention[mixed] *= texts[mixed, STEP:, None] == texts[mixed, None, :]
    totals = attention.reshape(-1, 2 * STEP) @ np.ones((2 * STEP, 1), attention.dtype)
    gathered = (attention @ around.transpose(0, 2, 1)).reshape(-1, WIDTH)
    gathered /= totals
    hidden = gathered @ weights.value
    hidden += queries @ weights.direct
    hidden[:, -1] = 1
    return Attended(queries, matched, keys, attention, totals, gathered, hidden)


@dataclass
class Level:
    """One choice below the top for each place that has it, with the logit of the side taken."""

    nodes: np.ndarray
    sides: np.ndarray
    node_rows: np.ndarray
    logits: np.ndarray


@dataclass
class Choices:
    """The choices that lead to the next ids: at the top nodes, and below them level by level.

    The logits are those of the side taken. ``order`` puts the places with most
    choices below the top first, so that each level belongs to the first of them.
    """

    top_sides: np.ndarray
    top_logits: np.ndarray
    order: np.ndarray
    hidden: np.ndarray
    levels: list[Level]


def choose(weights: Weights, tree: Tree, hidden: np.ndarray, targets: np.ndarray) -> Choices:
    top_sides = tree.top.take(targets, axis=0).astype(hidden.dtype)
    top_logits = hidden @ weights.nodes[-top_sides.shape[1] :].T
    top_logits *= top_sides
    first = tree.starts.take(targets)
    sizes = tree.starts[1:].take(targets) - first
    order = np.argsort((sizes.max() - sizes).astype(np.uint16), kind="stable")  # short integers are sorted much faster
    first, hidden = first.take(order), hidden.take(order, axis=0)
    levels = []
    for level, count in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        at = first[:count] + level
        nodes, sides = tree.nodes.take(at), tree.sides.take(at)
        node_rows = weights.nodes.take(nodes, axis=0)
        levels.append(Level(nodes, sides, node_rows, sides * np.einsum("ij,ij->i", node_rows, hidden[:count])))
    return Choices(top_sides, top_logits, order, hidden, levels)


def choice_errors(sides: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """The side taken times the probability of the other; ``logits`` is overwritten."""
    logits *= 0.5
    np.tanh(logits, out=logits)
    np.subtract(1, logits, out=logits)
    logits *= sides
    logits *= 0.5
    return logits


def sums_by(index: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value of ``index`` (below ``size``), the sum of its rows, and their number."""
    index = index.astype(np.min_scalar_type(size), copy=False)
    order = np.argsort(index, kind="stable")
    ordered = index.take(order)
    firsts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + 1))
    columns = np.ascontiguousarray(rows.take(order, axis=0).T)  # sums along rows of numbers are much faster
    return ordered[firsts].astype(np.int64), np.add.reduceat(columns, firsts, axis=1).T, np.diff(firsts, append=len(index))


def gradient(weights: Weights, tree: Tree, batch: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the true ids' summed log probability: the rows of weights concerned, their slopes and uses."""
    seen = attend(weights, batch)
    hidden = seen.hidden[: len(batch.targets)]
    made = choose(weights, tree, hidden, batch.targets)
    top_error = choice_errors(made.top_sides, made.top_logits)
    top_rows = weights.nodes[-top_error.shape[1] :]
    back = np.zeros_like(seen.hidden)
    np.matmul(top_error, top_rows, out=back[: len(hidden)])
    below, slopes = np.zeros_like(hidden), [hidden[:0]]
    for level in made.levels:
        error = choice_errors(level.sides, level.logits)[:, None]
        slopes.append(error * made.hidden[: len(error)])
        level.node_rows *= error
        below[: len(error)] += level.node_rows
    back[made.order] += below
    passed = np.concatenate([tree.nodes[:0], *(level.nodes for level in made.levels)])
    nodes, node_slopes, node_uses = sums_by(passed, np.concatenate(slopes), weights.ids)
    back[:, -1] = 0

    to_gathered = back @ weights.value.T
    to_gathered /= seen.totals
    mean = np.einsum("ij,ij->i", to_gathered, seen.gathered).reshape(-1, STEP, 1)
    to_gathered = to_gathered.reshape(-1, STEP, WIDTH)
    scores = to_gathered @ seen.keys
    scores -= mean
    scores *= seen.attention
    to_match = (scores @ seen.keys.transpose(0, 2, 1)).reshape(-1, WIDTH)
    to_keys = seen.attention.transpose(0, 2, 1) @ to_gathered
    to_keys += scores.transpose(0, 2, 1) @ seen.matched
    to_vectors = np.zeros((len(to_keys) + 1, STEP, WIDTH), back.dtype)
    to_vectors[:-1] = to_keys[:, :STEP]
    to_vectors[1:] += to_keys[:, STEP:]
    to_vectors = to_vectors.reshape(-1, WIDTH)
    to_vectors[STEP:] += back @ weights.direct.T
    to_vectors[STEP:] += to_match @ weights.match.T
    ids, id_slopes, id_uses = sums_by(batch.inputs, to_vectors, weights.ids + 1)

    distance = np.bincount(np.maximum(PLACES, 0).ravel(), scores.sum(axis=0).ravel(), 2 * STEP)
    shared = [
        top_error.T @ hidden,
        seen.queries.T @ to_match,
        seen.gathered.T @ back,
        seen.queries.T @ back,
        distance.astype(back.dtype).reshape(-1, WIDTH),
    ]
    shared_at = np.arange(weights.shared - len(top_rows), len(weights.rows))
    return (
        np.concatenate([ids, nodes + weights.ids + 1, shared_at]),
        np.concatenate([id_slopes, node_slopes, *shared]),
        np.concatenate([id_uses, node_uses, np.full(len(shared_at), len(batch.targets))]),
    )


def fit(
    weights: Weights, tree: Tree, parts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.1
) -> tuple[Weights, np.ndarray]:
    """One pass of Adagrad over all windows, and how often each row was used.

    Each part has the ids of some texts and their bounds.
    """
    rows = weights.rows.copy()
    fitted, squares, used = Weights(rows), np.ones_like(rows), np.zeros(len(rows), np.int64)
    for batch in (batch for part in parts for batch in windows(*part, weights.ids)):
        at, slopes, uses = gradient(fitted, tree, batch)
        total = squares.take(at, axis=0) + slopes**2
        squares[at] = total
        rows[at] = rows.take(at, axis=0) + rate * slopes / np.sqrt(total)
        used[at] += uses
    return fitted, used


def log_against(logits: np.ndarray) -> np.ndarray:
    """Minus the log probability of choices with these logits, which are overwritten."""
    np.exp(np.clip(np.negative(logits, out=logits), -80, 80, out=logits), out=logits)
    logits += 1
    return np.log(logits, out=logits)


def log10_probabilities(weights: Weights, tree: Tree, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 probability of each text; ``bounds`` cuts ``ids`` into texts, none of them empty."""
    parts = []
    for batch in windows(ids, bounds, weights.ids):
        hidden = attend(weights, batch).hidden[: len(batch.targets)]
        made = choose(weights, tree, hidden, batch.targets)
        top = log_against(made.top_logits)
        top *= made.top_sides != 0
        total = top.sum(axis=1, dtype=np.float64)
        for level in made.levels:
            total[made.order[: len(level.logits)]] += log_against(level.logits)
        parts.append(total)
    return np.add.reduceat(-np.concatenate(parts), bounds[:-1]) / np.log(10)


def lower_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text with A-Z as a-z, and an empty one at least."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; the empty word counts their ends."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = lower_words(filled(batch)).flatten().value_counts()
            words, counts = found.field("values"), found.field("counts")
            real = pc.not_equal(words, END)
            yield pa.record_batch(
                [
                    pa.concat_arrays([words.filter(real), pa.array([END])]),
                    pa.concat_arrays([counts.filter(real), pa.array([len(batch)], pa.int64())]),
                ],
                names=["word", "count"],
            )

    counted = documents.select("text").mapInArrow(count, "word string, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def count_ids(words: DataFrame, definition: object, end_id: int) -> np.ndarray:
    """How often each subword id occurs in texts with these word counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(definition, WordEncoder)
        totals = np.zeros(end_id + 1)
        for batch in text_slices(batches, "word"):
            ids, bounds = encoder.encode(batch.column("word"))
            times = batch.column("count").to_numpy()
            totals += np.bincount(ids, np.repeat(times, np.diff(bounds)), end_id + 1)
            totals[end_id] += times[np.array(pc.equal(batch.column("word"), END))].sum()
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], names=["id", "count"])

    found = words.mapInArrow(count, "id long, count double").groupBy("id").agg(F.sum("count")).collect()
    counts = np.zeros(end_id + 1)
    for number, total in found:
        counts[number] = total
    return counts


def with_ends(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts and their bounds, with ``end_id`` behind each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def packed(ids: np.ndarray, bounds: np.ndarray, id_type: np.dtype) -> pa.Array:
    """The ids of each text as bytes."""
    joined = ids.astype(id_type).tobytes()
    return pa.array([joined[start:end] for start, end in pairwise((bounds * id_type.itemsize).tolist())], pa.binary())


def unpacked(texts: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of packed texts, and where each text's ids begin and end."""
    parts = texts.to_pylist()
    ids = np.frombuffer(b"".join(parts), id_type).astype(np.int64)
    return ids, np.cumsum([0, *map(len, parts)]) // id_type.itemsize


def train(encoded: DataFrame, id_type: np.dtype, tree: Tree, rounds: int = 2) -> Weights:
    """Fit the weights to the packed ``ids`` of every text; each round averages what its tasks found.

    ``n_bytes`` has the sizes of the texts, by which they are taken in parts.

    A row of weights is averaged by how often each task used it, so tasks that
    never met an id leave its row alone.
    """
    weights = Weights.initial(tree)
    columns = [F.col("row")[at] for at in range(WIDTH)]
    for _ in range(rounds):
        start = encoded.sparkSession.sparkContext.broadcast((weights.rows, vars(tree)))

        def fit_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, tables = start.value
            parts = (
                unpacked(batch.column("ids"), id_type) for batch in text_slices(batches, "n_bytes", max_bytes=SLICE_BYTES)
            )
            fitted, used = fit(Weights(rows), Tree(**tables), parts)
            at = np.flatnonzero(used)
            values = pa.array(fitted.rows[at].ravel())
            row = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WIDTH, pa.int32()), values)
            yield pa.record_batch([pa.array(at), pa.array(used[at]), row], names=["at", "uses", "row"])

        found = (
            encoded.select("ids", "n_bytes")
            .mapInArrow(fit_part, "at long, uses long, row array<float>")
            .groupBy("at")
            .agg(F.array(*(F.sum(value * F.col("uses")) / F.sum("uses") for value in columns)).alias("row"))
            .toArrow()
        )
        rows = weights.rows.copy()
        rows[found["at"].to_numpy()] = found["row"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
        weights = Weights(rows)
    return weights


def score_texts(documents: DataFrame, is_training: Column, tokenizer_path: str, end_id: int) -> DataFrame:
    """Log10 probabilities of every whole text, by the model and by word counts.

    Learns from the documents for which ``is_training`` holds. Returns
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in training), ``train_tokens``, ``base_score`` (from word counts plus one)
    and ``score`` (the model's, over subword ids and the end). Null and empty
    texts have only an end; repeated rows are scored each.

    The frequent words' counts are sent to all tasks; their number is bounded. All other words are joined with their counts.
    """
    spark = documents.sparkSession
    definition = share(spark.sparkContext, Path(tokenizer_path).read_text("utf-8"))
    training = documents.where(is_training)
    counts = materialize(count_words(training))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = train_tokens + distinct + 1
    tree = make_tree(count_ids(counts, definition, end_id))
    # No more than ``MAX_FREQUENT`` words can each have that share of all tokens.
    head = counts.where(F.col("count") * MAX_FREQUENT >= train_tokens).collect()
    words, times = [row["word"] for row in head], [row["count"] for row in head]
    known = spark.sparkContext.broadcast((words, times))
    id_type = np.min_scalar_type(end_id)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(definition, WordEncoder)
        words, times = known.value
        frequent = pa.array(words, pa.string())
        logs = np.log10(np.append(times, 0) + 1) - np.log10(total)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = filled(batch)
            split = lower_words(texts)
            coded = split.flatten().dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            places = pc.fill_null(pc.index_in(coded.dictionary, frequent), len(times)).to_numpy(zero_copy_only=False)[codes]
            is_word = np.array(pc.not_equal(coded.dictionary, END), bool)[codes]
            rare = is_word & (places == len(times))
            sums = np.concatenate([[0], np.cumsum(np.where(is_word & ~rare, logs[places], 0))])
            word_bounds = list_bounds(split)

            def per_text(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(flags)])[word_bounds])

            yield pa.record_batch(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    batch.column("is_training"),
                    pa.array(per_text(is_word) + 1, pa.int64()),
                    pa.array(per_text(is_word & ~rare), pa.int64()),
                    pa.array(np.diff(sums[word_bounds])),
                    pc.binary_length(texts).cast(pa.int64()),
                    packed(*with_ends(*encoder.encode(texts), end_id), id_type),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(per_text(rare))]), pa.int32()),
                        coded.dictionary.take(pa.array(codes[rare])),
                    ),
                ],
                names=schema.names,
            )

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        "text",
    )
    schema = T.StructType(
        [
            rows.schema["row"],
            rows.schema["doc_id"],
            rows.schema["is_training"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_frequent", T.LongType()),
            T.StructField("frequent_score", T.DoubleType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("rare", T.ArrayType(T.StringType())),
        ]
    )
    encoded = materialize(rows.mapInArrow(encode, schema))
    weights = train(encoded.where("is_training"), id_type, tree)
    model = spark.sparkContext.broadcast((weights.rows, vars(tree)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tables = model.value
        weights, tree = Weights(rows), Tree(**tables)
        for batch in text_slices(batches, "n_bytes", max_bytes=SLICE_BYTES):
            scores = log10_probabilities(weights, tree, *unpacked(batch.column("ids"), id_type))
            yield batch.drop_columns(["n_bytes", "ids"]).append_column("score", pa.array(scores))

    counted = encoded.drop("is_training", "rare")
    scored = materialize(
        counted.mapInArrow(score, T.StructType([*counted.drop("n_bytes", "ids").schema, T.StructField("score", T.DoubleType())]))
    )
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    times = F.coalesce("count", F.lit(0))
    by_row = rare.groupBy("row").agg(
        F.sum(F.log10(times + 1) - F.log10(F.lit(float(total)))).alias("rare_score"), F.count("count").alias("n_rare")
    )
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    end_score = float(np.log10(ends + 1) - np.log10(total))
    return scored.join(by_row, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + end_score).alias("base_score"),
        "score",
    )
