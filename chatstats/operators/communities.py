"""Groups of channels whose chats use the same emotes."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.operators.counts import top_k
from chatstats.session import materialize

# Tasks compare vectors; sent by value, this needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS_PER_CHECKPOINT = 5
PARTS = 12  # of all vectors; each is compared with each by one task
TILE = 2048  # vectors, or emotes, multiplied at a time
MILLION = 1_000_000


def nearest_in_part(rows: pa.Table, others: pa.Table, keep: int) -> pa.Table:
    """For each vector in ``rows`` those in ``others`` with the highest cosine: ``number, other, cosine``.

    Both tables have one row per entry of a vector: ``number``, ``emote``,
    ``count`` and the vector's ``square``. Vectors are compared tile by tile,
    and only ``keep`` of the nearest are held for each; of equally near ones
    those with the lowest numbers.
    """
    emotes = pa.chunked_array([*rows["emote"].chunks, *others["emote"].chunks], pa.string()).unique()

    def tiles(entries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Numbers and squares of some vectors, with their entries' row, emote and count."""
        entries = entries.sort_by("number")
        numbers, first, row = np.unique(entries["number"].to_numpy(), return_index=True, return_inverse=True)
        squares = entries["square"].to_numpy()[first]
        emote, count = pc.index_in(entries["emote"], emotes).to_numpy(), entries["count"].to_numpy()
        bounds = np.append(first, len(row))
        for start in range(0, len(numbers), TILE):
            end = min(start + TILE, len(numbers))
            span = slice(bounds[start], bounds[end])
            yield numbers[start:end], squares[start:end], row[span] - start, emote[span], count[span]

    def dense(tile: tuple, start: int) -> np.ndarray:
        numbers, _, row, emote, count = tile
        chosen = (emote >= start) & (emote < start + TILE)
        block = np.zeros((len(numbers), min(TILE, len(emotes) - start)))
        block[row[chosen], emote[chosen] - start] = count[chosen]
        return block

    found = []
    columns = list(tiles(others))
    for tile in tiles(rows):
        best_cosine, best_other = np.zeros((len(tile[0]), 0), np.int64), np.zeros((len(tile[0]), 0), np.int64)
        for column in columns:
            dots = sum(dense(tile, start) @ dense(column, start).T for start in range(0, len(emotes), TILE))
            dots /= np.sqrt(tile[1][:, None] * column[1])
            # Millionths, halves rounded up; then one key that puts low numbers first among equals.
            keys = np.floor(dots * MILLION + (0.5 + 1e-9)).astype(np.int64) * TILE + (TILE - 1 - np.arange(len(column[0])))
            if keys.shape[1] > keep:
                keys = np.partition(keys, keys.shape[1] - keep, axis=1)[:, -keep:]
            best_cosine = np.hstack([best_cosine, keys // TILE])
            best_other = np.hstack([best_other, column[0][TILE - 1 - keys % TILE]])
            order = np.lexsort((best_other, -best_cosine), axis=1)[:, :keep]
            best_cosine, best_other = np.take_along_axis(best_cosine, order, 1), np.take_along_axis(best_other, order, 1)
        near = best_cosine > 0
        number = np.broadcast_to(tile[0][:, None], near.shape)
        found.append(pa.table({"number": number[near], "other": best_other[near], "cosine": best_cosine[near]}))
    return pa.concat_tables(found)


def nearest_channels(totals: DataFrame, neighbours: int) -> DataFrame:
    """For each channel those with the highest cosine of emote counts: ``channel, neighbour``.

    Takes ``channel, emote, count``. Cosines are rounded to six decimals and
    above 0; of equal ones the lowest names count. Most channels are small and
    many use emotes in the same proportions, so channels are compared by their
    different proportions, each of which stands for all channels that have it.
    Every two of these are compared, in parts that are multiplied as matrices;
    only the nearest leave a part.
    """
    keep = neighbours + 1
    vectors = totals.groupBy("channel").agg(F.array_sort(F.collect_list(F.struct("emote", "count"))).alias("vector"))
    largest = F.array_max(F.col("vector")["count"])
    shares = F.transform("vector", lambda e: F.struct(e["emote"], e["count"] / largest))
    members = materialize(vectors.withColumn("kind", F.md5(F.to_json(shares))))
    names = (
        top_k(members.select("kind", "channel"), ["kind"], [F.col("channel")], keep)
        .groupBy("kind")
        .agg(F.array_sort(F.collect_list("channel")).alias("names"))
    )
    # Numbers follow the lowest names, so the lower number wins among equals.
    names = materialize(names.orderBy(F.col("names")[0]).withColumn("number", F.monotonically_increasing_id()))
    square = F.aggregate("vector", F.lit(0).cast("double"), lambda total, e: total + e["count"] * e["count"])
    kinds = members.groupBy("kind").agg(F.min_by("vector", "channel").alias("vector")).join(names, "kind")
    part = F.pmod(F.xxhash64("number"), F.lit(PARTS))
    entries = materialize(kinds.select("number", part.alias("part"), square.alias("square"), F.inline("vector")))

    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    rows = entries.select("*", every_part.alias("with")).withColumn("pair", F.col("part") * PARTS + F.col("with"))
    others = entries.select("*", every_part.alias("with")).withColumn("pair", F.col("with") * PARTS + F.col("part"))
    columns = ["pair", "number", "square", "emote", "count"]

    def compare(rows: pa.Table, others: pa.Table) -> pa.Table:
        if not len(rows) or not len(others):
            return pa.table({name: pa.array([], pa.int64()) for name in ("number", "other", "cosine")})
        return nearest_in_part(rows, others, keep)

    near = (
        rows.select(columns)
        .repartition(PARTS * PARTS, "pair")
        .groupBy("pair")
        .cogroup(others.select(columns).repartition(PARTS * PARTS, "pair").groupBy("pair"))
        .applyInArrow(compare, "number long, other long, cosine long")
    )
    # The nearest channels lie in the nearest kinds, with each kind standing in the place of its lowest name.
    nearest = top_k(near, ["number"], [F.desc("cosine"), F.col("other")], keep).drop("rank")
    candidates = nearest.join(names.select(F.col("number").alias("other"), "names"), "other").select(
        "number", "cosine", F.explode("names").alias("neighbour")
    )
    best = top_k(candidates, ["number"], [F.desc("cosine"), F.col("neighbour")], keep)
    ordered = best.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour"))).alias("best"))
    others = F.filter("best", lambda found: found["neighbour"] != F.col("channel"))
    return members.select("kind", "channel").join(names.select("kind", "number"), "kind").join(ordered, "number").select(
        "channel", F.explode(F.slice(others, 1, neighbours)["neighbour"]).alias("neighbour")
    )


def communities(totals: DataFrame, neighbours: int = 10, rounds: int = 20) -> DataFrame:
    """Label propagation over nearest channels: ``channel, community, size``.

    Every channel starts in a community of its own name. In each round all
    channels move at once to the most common community among themselves and
    the channels linked to them; of equally common ones, to the lowest.
    """
    near = nearest_channels(totals, neighbours)
    own = totals.select("channel", F.col("channel").alias("neighbour"))
    links = materialize(near.union(near.select("neighbour", "channel")).union(own).distinct())
    labels = links.select("channel").distinct().withColumn("community", F.col("channel"))
    for number in range(1, rounds + 1):
        heard = links.join(labels.withColumnRenamed("channel", "neighbour"), "neighbour")
        votes = heard.groupBy("channel", "community").agg(F.count(F.lit(1)).alias("votes"))
        chosen = F.min(F.struct(-F.col("votes"), F.col("community"))).getField("community")
        labels = votes.groupBy("channel").agg(chosen.alias("community"))
        if number % ROUNDS_PER_CHECKPOINT == 0 or number == rounds:
            labels = materialize(labels)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("channel", "community", "size")
