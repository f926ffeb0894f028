"""Deterministic row ids for the count tables.

A count row is identified by its window start and its key columns. The id is
the MD5 of ``"<UTC time> <key> <key> ..."`` laid out as a UUID string, so it
has the shape of the random ids older rows carry, is equal on every rerun and
replay, and lets writers skip rows that already exist. Channels and emotes
never contain U+0020 (both come from space-split text), and the time has a
fixed width, so distinct keys give distinct texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstats.functions import times

def key_text(timestamp: Column, *keys: Column) -> Column:
    return F.concat_ws(" ", times.utc_text(timestamp), *keys)


def uuid_from_md5(text: Column) -> Column:
    h = F.md5(text)
    return F.concat_ws(
        "-",
        h.substr(1, 8),
        h.substr(9, 4),
        h.substr(13, 4),
        h.substr(17, 4),
        h.substr(21, 12),
    )


def count_row_id(timestamp: Column, *keys: Column) -> Column:
    """Stable id of a count row from its window start and key columns."""
    return uuid_from_md5(key_text(timestamp, *keys))
