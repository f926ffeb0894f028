"""When the use of an emote shifted for good.

The series of an emote is cut where that explains its counts best: each span
has one share of messages with the emote, and every cut has a price. The best
cuts are found exactly, from left to right. A place that is worse than a later
one as the start of the last span stays so, and is dropped from the search.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.functions import times
from chatstats.operators import chat
from chatstats.operators.catalog import Dictionary

# The search runs inside tasks; sent by value, it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLACK = 1e-9  # scores closer than this are equal


def best_cuts(held: np.ndarray, total: np.ndarray) -> list[int]:
    """Where to cut a series of ``held`` out of ``total`` messages: the first entry after each cut.

    Of equally good cuts, the fewest and then the earliest are taken.
    """
    price = np.log(len(held))
    sums, totals = np.concatenate([[0], np.cumsum(held)]), np.concatenate([[0], np.cumsum(total)])
    score, cuts = np.zeros(len(held) + 1), [[]]
    starts = np.array([0])
    for end in range(1, len(held) + 1):
        part = (sums[end] - sums[starts]).astype(float)
        whole = totals[end] - totals[starts]
        fit = score[starts] + part * np.log(np.where(part > 0, part, whole) / whole)
        best = fit.max()
        equal = [[*cuts[start], int(start)] if start else [] for start in starts[fit >= best - SLACK].tolist()]
        cuts.append(min(equal, key=lambda found: (len(found), found)))
        score[end] = best - price
        starts = np.append(starts[fit >= score[end] - SLACK], end)
    return cuts[-1]


def emote_hours(records: DataFrame, dictionary: Dictionary) -> tuple[DataFrame, DataFrame]:
    """Messages per hour, and messages that hold each emote per hour."""
    messages = chat.dedupe_positions(chat.parsed_messages(records).select(*chat.POSITION, "ts"))
    hours = messages.groupBy(times.utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    words = dictionary.keep_matches(chat.record_words(chat.parsed_messages(records)))
    holding = chat.dedupe_positions(words.select(*chat.POSITION, "ts", F.col("word").alias("emote")))
    held = holding.groupBy("emote", times.utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("held"))
    return hours, held


def change_points(hours: DataFrame, held: DataFrame) -> DataFrame:
    """One row per shift: ``emote, change_ts, share_before, share_after``.

    ``hours`` has ``hour, messages`` and ``held`` has ``emote, hour, held``. The
    hourly numbers of messages, one an hour however busy the chat, go to every task.
    """
    series = hours.select(times.as_micros("hour").alias("hour"), "messages").orderBy("hour").toPandas()
    times_of, total = series["hour"].to_numpy(np.int64), series["messages"].to_numpy(np.int64)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(total), np.int64)
        counts[np.searchsorted(times_of, rows["at"].to_numpy())] = rows["held"].to_numpy()
        places = [0, *best_cuts(counts, total), len(total)]
        shares = [counts[a:b].sum() / total[a:b].sum() for a, b in zip(places, places[1:])]
        return pd.DataFrame(
            {
                "emote": rows["emote"].iloc[0],
                "at": times_of[places[1:-1]],
                "share_before": shares[:-1],
                "share_after": shares[1:],
            }
        )

    found = held.select("emote", times.as_micros("hour").alias("at"), "held").groupBy("emote").applyInPandas(
        cut, "emote string, at long, share_before double, share_after double"
    )
    return found.select("emote", F.timestamp_micros("at").alias("change_ts"), "share_before", "share_after")
