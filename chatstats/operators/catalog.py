"""Emote catalogs from stored catalog-service responses.

Two endpoints were stored: ``emoticon_sets`` (codes grouped by set id, set
"0" being the global set) and ``emoticons`` (a flat list). A response is
usable when its status is 200 and its body parses to the expected shape;
error bodies and bodies cut off mid-way are not. Entries without a code are
skipped, never fatal.

The counting dictionary D is the distinct non-null set "0" codes of the latest
usable by-set response (by ``fetched_ts``, then ``response_id``). It is small
(one response's global set) and is counted before use, so joins against it
can be broadcast behind that size check.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.functions.json_schemas import EMOTICON_SETS_BODY, EMOTICONS_BODY, elements
from chatstats.session import materialize

GLOBAL_SET = "0"

# Largest dictionary shipped to every task as a broadcast; larger ones are
# joined with a shuffle instead.
BROADCAST_MAX_CODES = 2_000_000


class EmptyDictionaryError(RuntimeError):
    """No usable catalog response, or its global set holds no codes."""


def _sets_body(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id",
        "fetched_ts",
        "endpoint",
        "http_status",
        F.from_json("body", EMOTICON_SETS_BODY).alias("j"),
    )


def usable_set_responses(responses: DataFrame) -> DataFrame:
    """Usable by-set responses: ``response_id, fetched_ts, sets`` (a map).

    Sets that are not lists are null, and so are the codes of entries that are not objects.
    """
    sets = F.transform_values(
        "j.emoticon_sets", lambda _, entries: elements(F.from_json(entries, "array<string>"), "code string")
    )
    return (
        _sets_body(responses.where(F.col("endpoint") == "emoticon_sets"))
        .where((F.col("http_status") == 200) & F.col("j.emoticon_sets").isNotNull())
        .select("response_id", "fetched_ts", sets.alias("sets"))
    )


def usable_flat_responses(responses: DataFrame) -> DataFrame:
    """Usable flat-list responses: ``response_id, fetched_ts, emoticons``."""
    entries = F.transform(
        elements(F.col("j.emoticons"), "code string, emoticon_set string"),
        lambda e: F.struct(e["code"].alias("code"), e["emoticon_set"].try_cast("long").alias("emoticon_set")),
    )
    return (
        responses.where(F.col("endpoint") == "emoticons")
        .select(
            "response_id",
            "fetched_ts",
            "http_status",
            F.from_json("body", EMOTICONS_BODY).alias("j"),
        )
        .where((F.col("http_status") == 200) & F.col("j.emoticons").isNotNull())
        .select("response_id", "fetched_ts", entries.alias("emoticons"))
    )


def emote_catalog_by_sets(responses: DataFrame, sets: Iterable[str] | None = None) -> DataFrame:
    """One row per listed code of the requested sets (all when None), duplicates kept."""
    entries = usable_set_responses(responses).select(
        "response_id", F.explode("sets").alias("set_id", "entries")
    )
    if sets is not None:
        entries = entries.where(F.col("set_id").isin(list(sets)))
    return (
        entries.select("response_id", "set_id", F.explode("entries").alias("e"))
        .select("response_id", "set_id", F.col("e.code").alias("code"))
        .where(F.col("code").isNotNull())
    )


def emote_catalog_global(responses: DataFrame) -> DataFrame:
    """The global set's codes of every usable by-set response, duplicates kept."""
    return (
        usable_set_responses(responses)
        .select(
            "response_id",
            F.explode(F.try_element_at("sets", F.lit(GLOBAL_SET))).alias("e"),
        )
        .select("response_id", F.col("e.code").alias("code"))
        .where(F.col("code").isNotNull())
    )


def emote_catalog_all(responses: DataFrame) -> DataFrame:
    """One row per element of every usable flat catalog, duplicates kept."""
    return (
        usable_flat_responses(responses)
        .select("response_id", F.explode("emoticons").alias("e"))
        .select(
            "response_id",
            F.col("e.code").alias("code"),
            F.col("e.emoticon_set").alias("emoticon_set"),
        )
        .where(F.col("code").isNotNull())
    )


def latest_set_codes(responses: DataFrame) -> DataFrame:
    """Distinct ``emoticon_set, code`` of the latest usable flat catalog; elements lacking either are skipped."""
    usable = usable_flat_responses(responses)
    latest = usable.agg(F.max_by("response_id", F.struct("fetched_ts", "response_id")).alias("response_id"))
    elements = usable.join(F.broadcast(latest), "response_id", "left_semi").select(F.explode("emoticons").alias("e"))
    return elements.select("e.emoticon_set", "e.code").dropna().distinct()


def emote_dictionary(responses: DataFrame) -> DataFrame:
    """Distinct codes found in any set or element of any usable response."""
    by_sets = emote_catalog_by_sets(responses).select("code")
    flat = emote_catalog_all(responses).select("code")
    return by_sets.unionByName(flat).select(F.col("code").alias("emote")).distinct()


def global_set_versions(responses: DataFrame) -> DataFrame:
    """Usable by-set responses that carry the global set: ``response_id, fetched_ts, codes``."""
    return (
        usable_set_responses(responses)
        .select(
            "response_id",
            "fetched_ts",
            F.try_element_at("sets", F.lit(GLOBAL_SET)).alias("entries"),
        )
        .where(F.col("entries").isNotNull())
    )


def global_dictionary(responses: DataFrame) -> DataFrame:
    """D: distinct non-null global codes of the latest usable by-set response."""
    versions = global_set_versions(responses)
    latest = versions.agg(
        F.max_by("response_id", F.struct("fetched_ts", "response_id")).alias("response_id")
    )
    return (
        versions.join(F.broadcast(latest), "response_id", "left_semi")
        .select(F.explode("entries").alias("e"))
        .select(F.col("e.code").alias("emote"))
        .where(F.col("emote").isNotNull())
        .distinct()
    )


@dataclass
class Dictionary:
    """A distinct ``emote`` column together with its row count."""

    codes: DataFrame
    size: int

    @property
    def broadcastable(self) -> bool:
        return self.size <= BROADCAST_MAX_CODES

    def right_side(self) -> DataFrame:
        return F.broadcast(self.codes) if self.broadcastable else self.codes

    def keep_matches(self, words: DataFrame, word_col: str = "word") -> DataFrame:
        """Rows of ``words`` whose word equals a code (semi-join: no fan-out)."""
        codes = self.right_side()
        return words.join(codes, words[word_col] == codes["emote"], "left_semi")


def load_dictionary(responses: DataFrame, require_codes: bool = True) -> Dictionary:
    """Build D once, count it, and refuse an empty dictionary unless told otherwise.

    D is materialised in the shared checkpoint folder, so the catalog bodies
    are parsed once; the count and every join read the stored codes.
    """
    codes = materialize(global_dictionary(responses))
    size = codes.count()
    if require_codes and size == 0:
        raise EmptyDictionaryError(
            "no usable catalog response with a non-empty global set was found"
        )
    return Dictionary(codes, size)


def catalog_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used: reason ``status`` or ``unparsable``."""
    sets = F.from_json("body", EMOTICON_SETS_BODY).getField("emoticon_sets")
    flat = F.from_json("body", EMOTICONS_BODY).getField("emoticons")
    parsed_ok = (
        F.when(F.col("endpoint") == "emoticon_sets", sets.isNotNull())
        .when(F.col("endpoint") == "emoticons", flat.isNotNull())
        .otherwise(F.lit(False))
    )
    reason = F.when(F.col("http_status") != 200, F.lit("status")).when(
        ~parsed_ok, F.lit("unparsable")
    )
    return responses.select(
        "response_id", "fetched_ts", "endpoint", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
