"""Column expressions for chat lines.

All parsing is done with Spark's built-in string functions so it stays inside
whole-stage code generation. Positions follow Spark SQL (1-based, 0 when a
search fails).

A chat line looks like ``:nick!nick@host PRIVMSG #channel :words and emotes``.
The rules, kept from the original service so counts stay comparable:

* a line is chat when it contains ``PRIVMSG`` anywhere (case-sensitive), so a
  server notice that merely mentions it passes;
* the body starts at the first ``#`` of the line, and the first ``:`` after
  that ``#`` is deleted wherever it is (``::)`` becomes ``:)``);
* the channel runs from after ``#`` to the first space of the body, case kept;
  the message is the rest; a body without a space has no message;
* words are the message split on U+0020 only, empty words dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAT_MARKER = "PRIVMSG"

# Host name the chat server uses in keep-alive pings ("PING :<daemon>"). It is
# a regular expression, so each "." matches any character.
DEFAULT_DAEMON = ":irc.chat.example"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def is_chat(line: Column) -> Column:
    return line.contains(CHAT_MARKER)


def keepalive_regex(daemon: str = DEFAULT_DAEMON) -> str:
    """Full-match pattern for ``PING <daemon>``; "." also matches newlines."""
    return rf"(?s)\A(?:PING {daemon})\z"


def is_keepalive(line: Column, daemon: str = DEFAULT_DAEMON) -> Column:
    return F.coalesce(line.rlike(keepalive_regex(daemon)), F.lit(False))


def envelope_body(line: Column) -> Column:
    """The line from its first '#', minus the first ':' after it; null without '#'.

    One anchored replacement does the colon removal: ``^`` matches only at the
    start of the tail, so at most one ':' goes, wherever it is.
    """
    hash_pos = F.instr(line, "#")
    return F.when(hash_pos > 0, F.regexp_replace(F.substr(line, hash_pos), r"^([^:]*):", "$1"))


def has_message(line: Column) -> Column:
    """True when the body would have a space, i.e. some '#' is followed by a space.

    If the first '#' has a space after it, the pattern matches there; a match at
    any later '#' also lies after the first one. The test may run on the raw
    record bytes cast to text: repairing invalid UTF-8 never adds or removes
    ASCII characters, so the answer is the same as on the decoded line.
    """
    return line.rlike("#[^ ]* ")


def body_channel(body: Column) -> Column:
    """Text between '#' and the body's first space; null when there is no space."""
    space = F.instr(body, " ")
    return F.when(space > 0, F.substr(body, F.lit(2), space - 2))


def body_message(body: Column) -> Column:
    """Text after the body's first space (possibly empty); null without a space."""
    space = F.instr(body, " ")
    return F.when(space > 0, F.substr(body, space + 1))


def hash_tail(line: Column) -> Column:
    """The line from its first '#' (the whole line when there is none)."""
    return F.substr(line, F.instr(line, "#"))


def channel_and_message(tail: Column) -> tuple[Column, Column]:
    """Channel and message from ``hash_tail`` of a line that passes ``has_message``.

    The same result as ``body_channel`` / ``body_message`` of
    ``envelope_body``, from character positions alone: the first ':' of the
    tail falls either inside the channel (before the first space) or inside
    the message, and is cut from that part only. No regular expression runs
    and no intermediate body is built. Pass the tail as a column of an earlier
    projection so it is computed once.
    """
    space = F.instr(tail, " ")
    colon = F.instr(tail, ":")
    channel = F.when(
        (colon > 0) & (colon < space),
        F.concat(F.substr(tail, F.lit(2), colon - 2), F.substr(tail, colon + 1, space - colon - 1)),
    ).otherwise(F.substr(tail, F.lit(2), space - 2))
    message = F.when(
        colon > space,
        F.concat(F.substr(tail, space + 1, colon - space - 1), F.substr(tail, colon + 1)),
    ).otherwise(F.substr(tail, space + 1))
    return channel, message


def message_words(message: Column) -> Column:
    """Array of the message's non-empty words, split on U+0020 only."""
    return F.array_remove(F.split(message, " "), "")


def sender(line: Column) -> Column:
    """Who wrote a line: of its first word that begins with ':', the text up to the first '!'; else null."""
    rest = F.when(line.startswith(":"), line).when(F.instr(line, " :") > 0, F.substr(line, F.instr(line, " :") + 1))
    word = F.substring_index(rest, " ", 1)
    bang = F.instr(word, "!")
    return F.when(bang > 2, F.substr(word, F.lit(2), bang - 2))


def normalize_channel(display_name: Column) -> Column:
    """Directory display name to channel login: lower case, U+0020 removed."""
    return F.replace(F.lower(display_name), F.lit(" "), F.lit(""))
