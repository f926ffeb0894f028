"""How chat uses emotes: highlights, emotes used together, and the use of each emote set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstats.operators import catalog, chat, counts
from chatstats.plans.counting import CHAT_WORDS_CTES, load_inputs, occurrences
from chatstats.session import materialize
from chatstats.sources import tables

CHAT_HIGHLIGHTS_SQL = CHAT_WORDS_CTES + """,
per_emote AS (
  SELECT channel, date_trunc('minute', ts) AS minute, emote, count(*) AS n FROM occ GROUP BY ALL),
minutes AS (
  SELECT channel, minute, sum(n)::BIGINT AS "count",
         first(emote ORDER BY n DESC, emote) AS top_emote
  FROM per_emote GROUP BY ALL),
with_prior AS (
  SELECT m.channel, m.minute, m."count", m.top_emote, coalesce(sum(p."count"), 0)::BIGINT AS prior_hour
  FROM minutes m LEFT JOIN minutes p
    ON p.channel = m.channel AND p.minute < m.minute AND p.minute >= m.minute - INTERVAL 60 MINUTE
  GROUP BY ALL)
SELECT channel, minute, "count", prior_hour, top_emote FROM with_prior
WHERE "count" >= 10 AND "count" * 12 >= prior_hour
"""

EMOTE_SET_USAGE_SQL = CHAT_WORDS_CTES + """,
flat AS (
  SELECT body FROM catalog_responses
  WHERE endpoint = 'emoticons' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$.emoticons') = 'ARRAY'
  ORDER BY fetched_ts DESC, response_id DESC LIMIT 1),
set_codes AS (
  SELECT DISTINCT TRY_CAST(json_extract(e, '$.emoticon_set') AS BIGINT) AS emoticon_set,
         json_extract_string(e, '$.code') AS code
  FROM flat, unnest(json_extract(body, '$.emoticons[*]')) AS t(e)),
used AS (SELECT word AS code, count(*) AS n FROM words GROUP BY ALL)
SELECT emoticon_set, count(*)::BIGINT AS codes, count(n)::BIGINT AS used_codes,
       coalesce(sum(n), 0)::BIGINT AS "count"
FROM set_codes LEFT JOIN used USING (code)
WHERE emoticon_set IS NOT NULL AND code IS NOT NULL GROUP BY emoticon_set
"""

EMOTE_PAIRS_SQL = CHAT_WORDS_CTES + """,
held AS (SELECT DISTINCT topic, "partition", "offset", emote FROM occ),
holders AS (SELECT emote, count(*) AS n FROM held GROUP BY emote),
pairs AS (
  SELECT a.emote AS emote_a, b.emote AS emote_b, count(*)::BIGINT AS messages
  FROM held a JOIN held b USING (topic, "partition", "offset") WHERE a.emote < b.emote GROUP BY ALL)
SELECT emote_a, emote_b, messages,
       messages::DOUBLE * (SELECT count(*) FROM messages) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN holders a ON a.emote = emote_a JOIN holders b ON b.emote = emote_b
"""


def chat_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a channel used far more emotes than in the hour before."""
    return counts.highlights(occurrences(spark, data_dir))


def emote_set_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emote set of the full catalog: its codes, those used in chat, and their occurrences."""
    set_codes = materialize(catalog.latest_set_codes(tables.catalog_responses(spark, data_dir)))
    codes = set_codes.select(F.col("code").alias("emote")).distinct()
    words = counts.match_emotes(tables.topic_records(spark, data_dir), catalog.Dictionary(codes, codes.count()))
    used = counts.emote_totals(words)
    return set_codes.join(used, set_codes["code"] == used["emote"], "left").groupBy("emoticon_set").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count("count").alias("used_codes"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
    )


def emote_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotes used in the same message: the messages, and how much more often than by chance."""
    records, dictionary = load_inputs(spark, data_dir)
    together = materialize(counts.emotes_together(counts.emote_occurrences(records, dictionary)))
    messages = chat.dedupe_positions(chat.parsed_messages(records).select(*chat.POSITION)).count()
    holders = together.where("emote_b IS NULL")
    a = holders.select("emote_a", F.col("messages").cast("double").alias("with_a"))
    b = holders.select(F.col("emote_a").alias("emote_b"), F.col("messages").cast("double").alias("with_b"))
    lift = F.col("messages") * F.lit(float(messages)) / (F.col("with_a") * F.col("with_b"))
    return together.join(a, "emote_a").join(b, "emote_b").select("emote_a", "emote_b", "messages", lift.alias("lift"))
