"""Chat line parsing: hand-made golden lines and a comparison with a plain model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chatstats.operators import catalog, chat, counts
from tests.helpers import catalog_frame, topic_frame

P = ":u!u@h PRIVMSG "

# Made-up chat lines: (line, channel or None when not a usable message, emotes).
GOLDEN = [
    (P + "#alpha :Kappa hi Kappa", "alpha", ["Kappa", "Kappa"]),
    (P + "#alpha :kappa Kappa, KappaKappa", "alpha", []),
    (P + "#beta ::) LUL", "beta", [":)", "LUL"]),
    (P + "#beta :  LUL  Kappa ", "beta", ["LUL", "Kappa"]),
    (P + "#beta :Kappa\tLUL", "beta", []),
    (P + "#alpha :see #beta at 12:30 LUL", "alpha", ["LUL"]),
    (P + "#alpha Kap:pa", "alpha", ["Kappa"]),
    (P + "#alpha :", "alpha", []),
    (P + "#alpha :\x01ACTION LUL Kappa\x01", "alpha", ["LUL"]),
    ("PING :irc.example", None, []),
    (":u!u@h JOIN #alpha", None, []),
    (":srv NOTICE #beta :PRIVMSG Kappa", "beta", ["Kappa"]),
    (P + "bob :Kappa", None, []),
    (P + "#alpha", None, []),
    ("@color=#FF0000;mod=0 " + P + "#alpha :Kappa LUL", "FF0000;mod=0", ["LUL"]),
    (P + "#Alpha :Kappa", "Alpha", ["Kappa"]),
    (P + "# :LUL", "", ["LUL"]),
]

GLOBAL_BODY = (
    '{"emoticon_sets": {"0": [{"code": "Kappa"}, {"code": "LUL"}, {"code": ":)"}, '
    '{"code": "Kappa"}]}}'
)


@pytest.fixture(scope="module")
def golden(spark):
    records = topic_frame(spark, [line for line, _, _ in GOLDEN])
    dictionary = catalog.load_dictionary(catalog_frame(spark, [GLOBAL_BODY]))
    return records, dictionary


def test_channels_and_messages(spark, golden):
    records, _ = golden
    got = {r.offset: r.channel for r in chat.parse_chat(records).collect()}
    want = {i: ch for i, (_, ch, _) in enumerate(GOLDEN) if ch is not None}
    assert got == want


def test_emotes_per_line(spark, golden):
    records, dictionary = golden
    occ = counts.emote_occurrences(records, dictionary)
    got: dict[int, list[str]] = {}
    for r in occ.orderBy("offset", "pos").collect():
        got.setdefault(r.offset, []).append(r.emote)
    want = {i: em for i, (_, _, em) in enumerate(GOLDEN) if em}
    assert got == want


def test_batch_totals(spark, golden):
    records, dictionary = golden
    occ = counts.emote_occurrences(records, dictionary)
    totals = {r.emote: r["count"] for r in counts.emote_totals(occ).collect()}
    assert totals == {"Kappa": 6, "LUL": 6, ":)": 1}
    assert counts.channel_totals(occ).count() == 8


def test_rejects(spark):
    # Made-up records: a null value, a line without '#', one without a space.
    records = topic_frame(spark, [None, P + "bob :Kappa", P + "#alpha", P + "#ok :fine", "NOTICE x"])
    got = {r.offset: r.reason for r in chat.parse_rejects(records).collect()}
    assert got == {0: "null_value", 1: "no_channel", 2: "no_message"}


def test_invalid_utf8_becomes_replacement_char(spark):
    from chatstats.sources.tables import TOPIC_RECORDS
    import datetime as dt

    raw = b":u!u@h PRIVMSG #chan :Kappa \xff\xfe LUL"
    df = spark.createDataFrame([(None, raw, "t", 0, 0, dt.datetime(2026, 11, 2), 0)], TOPIC_RECORDS)
    row = chat.parse_chat(df).first()
    assert row.message == raw.decode("utf-8", "replace").split("#chan ", 1)[1].replace(":", "", 1)


def _model(line: str):
    """Plain-Python statement of the parsing rules."""
    if "PRIVMSG" not in line:
        return None
    h = line.find("#")
    if h < 0:
        return None
    tail = line[h:]
    c = tail.find(":")
    body = tail[:c] + tail[c + 1:] if c >= 0 else tail
    s = body.find(" ")
    if s < 0:
        return None
    return body[1:s], [w for w in body[s + 1:].split(" ") if w]


def test_parser_matches_model_on_random_lines(spark):
    rnd = random.Random(20261102)
    alphabet = ["#", ":", " ", " ", "a", "b", "\t", "é", "PRIVMSG", " ", "::", "# "]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    records = topic_frame(spark, lines)
    parsed = {r.offset: (r.channel, r.message) for r in chat.parse_chat(records).collect()}
    words: dict[int, list[tuple[int, str]]] = {}
    for r in chat.tokenize(records).collect():
        words.setdefault(r.offset, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        expected = _model(line)
        if expected is None:
            assert i not in parsed, line
            continue
        assert parsed[i][0] == expected[0], line
        assert [w for _, w in sorted(words.get(i, []))] == expected[1], line


def test_raw_byte_filter_agrees_with_decoded_lines(spark):
    """Records with invalid UTF-8 next to '#', ':' and spaces parse as their decoded line."""
    from chatstats.sources.tables import TOPIC_RECORDS
    import datetime as dt

    rnd = random.Random(7)
    pieces = [b"#", b":", b" ", b"a", b"PRIVMSG", b"\xff", b"\xf0", b"\xe2\x82", b"\xc3", b"\xf0#", b"\xe2 ", b"\xc3:"]
    values = [b"".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12))) for _ in range(3000)]
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 11, 2), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORDS)
    decoded = {r.offset: r.line for r in chat.decoded_records(records).collect()}
    parsed = {r.offset: (r.channel, r.message) for r in chat.parse_chat(records).collect()}
    for i in range(len(values)):
        expected = _model(decoded[i])
        if expected is None:
            assert i not in parsed, values[i]
        else:
            assert parsed[i][0] == expected[0], values[i]
            assert [w for w in parsed[i][1].split(" ") if w] == expected[1], values[i]


def test_keepalive_pattern(spark):
    from chatstats.functions import text

    # Made-up feed lines around the keep-alive form.
    lines = ["PING :irc.chat.example", "PING :irc-chat-example", "PING :irc.chat.example ",
             "PING :irc.chat.example\n", "PING :irc.chat.exampl", "xPING :irc.chat.example",
             "PING :irc\nchat.example"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.k for r in df.select(text.is_keepalive(F.col("line")).alias("k")).collect()]
    assert got == [True, True, False, False, False, False, True]
