"""Set phrases: successive words that many messages share, of any length.

A phrase can only be frequent if the phrases at its start and end are. So once
the places of frequent phrases of ``size`` words are known, those of up to twice
that length need counting only where two such places lie close enough. Lengths
double from round to round; few places are left after the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstats.functions import text
from chatstats.operators import chat
from chatstats.operators.catalog import Dictionary
from chatstats.session import materialize


def frequent_phrases(records: DataFrame, dictionary: Dictionary, one_in: int = 1000) -> DataFrame:
    """Phrases of two or more words with an emote among them: ``phrase, words, messages``.

    Each is held by at least one in ``one_in`` of all messages, and by two or more.
    """
    messages = chat.dedupe_positions(chat.parsed_messages(records).select(*chat.POSITION, "message"))
    texts = materialize(messages.select("message"))
    needed = max(2, -(-texts.count() // one_in))
    texts = texts.select(text.message_words(F.col("message")).alias("words")).where(F.size("words") > 1)

    def frequent(texts: DataFrame, phrases: Column) -> DataFrame:
        """Those of each text's ``phrases`` that enough messages hold."""
        held = texts.select(F.explode(F.array_distinct(phrases)).alias("phrase"))
        return materialize(held.groupBy("phrase").agg(F.count(F.lit(1)).alias("messages")).where(F.col("messages") >= needed))

    def phrase(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start + 1, size), " ")

    size, found = 1, None
    common = frequent(texts, F.col("words"))
    while True:
        # Each is held by one in ``one_in`` messages, so their number is bounded however many messages there are.
        known = [row["phrase"] for row in common.select("phrase").collect()]
        every_place = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
        starts = F.filter(every_place, lambda start: phrase(start, F.lit(size)).isin(known))
        marked = texts.select("words", starts.alias("starts"))
        longer = F.transform(
            "starts",
            lambda start: F.transform(
                F.filter("starts", lambda end: (end > start) & (end <= start + size)),
                lambda end: phrase(start, end - start + size),
            ),
        )
        common = frequent(marked, F.flatten(longer))
        found = common if found is None else found.union(common)
        size *= 2
        common = common.where(F.size(F.split("phrase", " ")) == size)
        if common.isEmpty():
            break
    listed = dictionary.keep_matches(found.select("phrase", F.explode(F.split("phrase", " ")).alias("word")))
    with_emote = found.join(listed.select("phrase").distinct(), "phrase", "left_semi")
    return with_emote.select("phrase", F.size(F.split("phrase", " ")).alias("words"), "messages")
