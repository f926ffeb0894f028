"""Emote and roster analytics for live chat, built on Spark DataFrames.

The package turns raw chat traffic (topic records or captured feed lines) into
message and word tables, matches words against an emote catalog, and counts
emote use per channel and overall in time windows. A second family of jobs
reads crawls of the live-channel directory, keeps a roster of the most-watched
channels and tracks which channels start, stay and stop.

Layout:

* ``functions`` - column expressions (line parsing, ids, JSON schemas).
* ``sources`` - readers for the stored tables and for topic / log streams.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sinks`` - idempotent writers for the count tables and the chat topic.
* ``streaming`` - the long-running services (counting, roster, windows).
* ``plans`` - complete jobs of the form ``job(spark, data_dir) -> DataFrame``.
"""

__all__ = ["session"]
