"""The Spark jobs on small made-up tables with nulls, repeated rows, odd texts and clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from chatstats.llm import (
    attention_lm,
    byte_bpe,
    chat_format,
    contamination,
    personal_data,
    quality_crf,
    quality_rules,
    simhash,
    token_counts,
    token_files,
)
from chatstats.llm.word_tokens import load_tokenizer
from chatstats.session import fresh_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
CLASHING = ["score", "row", "word", "count", "found", "ruled", "kept_id", "item_id", "token_ids", "fingerprint", "head", "node", "named", "times", "first"]
ITEM = " ".join(f"item{n}" for n in range(12))


def odd_rows() -> list[tuple]:
    source = random.Random(5)
    story = " ".join(source.choices(["sea", "ship", "Wind", "and", "rain", "the", "old", "harbour"], k=300))
    texts = [
        (1, story),
        (2, story + " end"),
        (3, ""),
        (4, None),
        (5, " \n\t "),
        (6, "ONE"),
        (7, "one"),
        (8, f"before it {ITEM.upper()}. after it"),
        (9, "Write to made.up@example.org or +1 (555) 010-9999 from 10.0.0.1"),
        (9, "Write to made.up@example.org or +1 (555) 010-9999 from 10.0.0.1"),
        (None, "a row without an id"),
        (-3, "é\x1c漢字 <|endoftext|> 😀\r\n" * 30),
        (2**40, "word " * 60_000),
    ]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """Texts beside columns that have the names the jobs use inside."""
    rows = spark.createDataFrame(odd_rows(), "doc_id long, text string").repartition(3)
    return rows.select("*", *[F.lit("x").alias(name) for name in CLASHING], F.lit(0).alias("n_chars"))


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def rows_of(frame) -> Counter:
    return Counter(tuple(row) for row in frame.collect())


def test_token_counts(documents, nothing):
    tokenizer = load_tokenizer(open(WORDS, encoding="utf-8").read())
    expected = Counter()
    for doc_id, text in odd_rows():
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), size, size > 2048] += 1
    assert rows_of(token_counts.token_counts(documents, WORDS)) == expected
    assert token_counts.token_counts(nothing, WORDS).count() == 0


def test_byte_bpe_round_trip(documents, nothing):
    codec = tiktoken.Encoding(
        "t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )
    expected = Counter(
        (doc_id, np.array(codec.encode_ordinary(text or ""), "<u4").tobytes(), text or "") for doc_id, text in odd_rows()
    )
    found = byte_bpe.round_trip(documents, RANKS)
    assert Counter((r["doc_id"], bytes(r["token_ids"]), r["text"]) for r in found.collect()) == expected
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, RANKS), RANKS)
    assert Counter((r["doc_id"], bytes(r["token_ids"]), r["text"]) for r in decoded.collect()) == expected
    assert byte_bpe.round_trip(nothing, RANKS).count() == 0


def test_token_files(spark, documents, nothing):
    tokenizer = load_tokenizer(open(WORDS, encoding="utf-8").read())
    folder = f"{fresh_dir(spark, 'files')}/ids"
    token_files.write_token_files(documents, WORDS, folder, end_id=1)
    expected = Counter(
        (doc_id, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
        for doc_id, text in odd_rows()
    )
    stored = token_files.read_token_files(spark, folder).collect()
    assert Counter((row["doc_id"], bytes(row["token_ids"])) for row in stored) == expected
    ordered = sorted(stored, key=lambda row: (row["shard"], row["position"]))
    assert [r["doc_id"] for r in ordered] == sorted((d for d, _ in odd_rows()), key=lambda d: (d is not None, d or 0))
    empty = f"{fresh_dir(spark, 'files')}/ids"
    token_files.write_token_files(nothing, WORDS, empty, end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("broadcast_rows", [simhash.BROADCAST_ROWS, 0])
def test_near_duplicate_groups(documents, nothing, monkeypatch, broadcast_rows):
    monkeypatch.setattr(simhash, "BROADCAST_ROWS", broadcast_rows)
    prints = [simple_fingerprint(text) for _, text in odd_rows()]
    ids = [doc_id for doc_id, _ in odd_rows()]
    group = list(range(len(ids)))
    for a, b in combinations(range(len(ids)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, p - (p >> 63 << 64), smallest[g]) for i, p, g in zip(ids, prints, group))
    assert rows_of(simhash.near_duplicates(documents)) == expected
    assert simhash.near_duplicates(nothing).count() == 0

    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert Counter(row["doc_id"] for row in kept.collect()) == Counter(smallest[g] for g in set(group))
    assert simhash.one_of_each_group(nothing).count() == 0


def groups_of(nodes: list[int], links: list[tuple[int, int]]) -> set[frozenset]:
    group = {node: {node} for node in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    return {frozenset(members) for members in group.values()}


@pytest.mark.parametrize(("max_bits", "list_rows"), [(0, 2048), (2, 5), (4, 2048), (5, 7)])
def test_links_connect_what_all_pairs_within_the_distance_connect(spark, max_bits, list_rows):
    source = random.Random(max_bits)
    values = {source.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(12):
            value ^= 1 << source.randrange(64)
            value ^= 1 << source.randrange(64)
            values.add(value)
    signed = [v - (v >> 63 << 64) for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(3)
    links = [tuple(row) for row in simhash.near_links(table, max_bits, list_rows).collect()]
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert {frozenset(link) for link in links} <= {frozenset(pair) for pair in near}
    assert groups_of(signed, links) == groups_of(signed, near)


def test_a_large_group_of_like_fingerprints_has_few_links(spark):
    values = [(1 << a) | (1 << b) for a, b in combinations(range(63), 2)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits=4)
    found = [tuple(row) for row in links.collect()]
    assert len(groups_of(values, found)) == 1
    assert len(found) < 35 * len(values)


def test_groups_without_any_document_id_keep_one_row(spark):
    rows = [(None, "a text of its own", "x"), (None, "A text of its own", "x"), (None, "known text", "y"), (4, "known text", "z")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted((r["doc_id"] or 0, r["text"].lower(), r["fingerprint"]) for r in kept.collect()) == [
        (0, "a text of its own", "x"),
        (4, "known text", "z"),
    ]


def test_contaminated_documents(spark, documents, nothing):
    items = [(1, ITEM), (1, ITEM), (2, None), (3, ""), (4, "one"), (None, "no such words are in any text")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(contamination.contained_items(documents, benchmark)) == Counter([(8, 1, 1.0)])
    assert rows_of(contamination.contained_items(documents, benchmark, block_items=1)) == Counter([(8, 1, 1.0)])
    clean = contamination.without_leaks(documents, benchmark)
    assert rows_of(clean) == rows_of(documents.where("doc_id IS NULL OR doc_id <> 8"))
    assert contamination.contained_items(nothing, benchmark).count() == 0
    assert contamination.contained_items(documents, benchmark.where("false")).count() == 0
    assert contamination.without_leaks(documents, benchmark.where("false")).count() == documents.count()


def test_personal_data(documents, nothing):
    model = personal_data.train_secrets(documents)
    found = personal_data.find_personal_data(documents, model)
    assert found.count() == len(odd_rows())
    spans = found.where("doc_id = 9").select(personal_data.listing(F.col("found")).alias("spans")).collect()
    assert [row["spans"] for row in spans] == ["email:9:28,phone:32:49,ip:55:63"] * 2
    assert found.where("doc_id < 9 AND size(found) > 0").count() == 0

    clean = personal_data.redact(documents, model)
    assert clean.columns == documents.columns
    texts = dict(clean.select("doc_id", "text").collect())
    assert all(part not in texts[9] for part in ("made.up", "555", "10.0"))
    assert {i: t for i, t in texts.items() if i != 9} == {i: t for i, t in odd_rows() if i != 9}
    untrained = personal_data.train_secrets(nothing)
    assert personal_data.find_personal_data(nothing, untrained).count() == 0
    assert personal_data.redact(nothing, untrained).count() == 0


def test_spans_that_begin_together_are_listed_by_kind(spark):
    # Made-up addresses that begin with a number of another kind.
    texts = ["1.2.3.4@example.org", "4111 1111 1111 1111@example.org", "4111111111111111@example.org or 9.9.9.9"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ruled = personal_data.listing(F.array_sort(personal_data.rule_spans(F.col("text"))))
    assert [row[0] for row in rows.orderBy("doc_id").select(ruled).collect()] == [
        "email:0:19,ip:0:7",
        "card:0:19,email:15:31",
        "email:0:28,card:0:16,ip:32:39",
    ]


def test_many_numbers_and_plain_sentences(spark):
    sentence = "Your password: required for login. Each token: a small thing. Secret: None"
    numbers = "".join(f"{n}; " for n in range(100_000))
    texts = spark.createDataFrame([(1, sentence), (2, numbers)], "doc_id long, text string")
    assert dict(personal_data.redact(texts, personal_data.train_secrets(texts)).collect()) == {1: sentence, 2: numbers}


def test_short_items_and_items_without_spaces_are_found(spark):
    items = [(1, "Quartz glows blue"), (2, "海の向こうに古い船が見える"), (3, "old ship"), (4, "one two three four")]
    texts = ["why quartz, glows blue at night", "昨日、海の向こうに古い船が見えると言った。", "the old ship", "one two three or four"]
    documents = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contained_items(documents, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_passwords_of_any_shape_are_found_behind_their_names(spark):
    # Made-up passwords.
    secrets = ["hunter2", "correct-horse-battery", "P@ssw0rd!2024", "abcdef123456!xyz"]
    forms = ["Her password: {}, he said", "pwd={}", 'a "Secret": "{}"}} b', "old token = {}.", 'token = "{}"### that']
    rows = [(n, form.format(secret), secret) for n, (form, secret) in enumerate((f, s) for f in forms for s in secrets)]
    rows += [(100 + n, f"part {n}-2024-0000-{n} of the old list", "") for n in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    clean = personal_data.redact(texts, personal_data.train_secrets(texts)).where("doc_id < 100").collect()
    assert {r["doc_id"]: r["text"] for r in clean} == {n: t.replace(s, "[secret]") for n, t, s in rows if n < 100}


def test_quality_scores(spark, documents, nothing):
    source = random.Random(8)
    good = ["the harbour was quiet and the old ship lay still.", "rain came in from the sea at night."]
    bad = ["CLICK $$$ >>> free !!!", "buy | buy | buy | now", "### 111 222 333"]
    rows = [(n, "\n".join(source.choices(bad if n % 2 else good, k=source.randrange(1, 9)))) for n in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    odd_labels = labels.union(spark.createDataFrame([(None, 1, 0), (5, None, 0), (999, 1, 0)], labels.schema))
    field = quality_crf.train(texts, odd_labels.where("doc_id < 100 OR doc_id IS NULL OR doc_id = 999"))
    scores = dict(quality_crf.score(texts.where("doc_id >= 100"), field).collect())
    assert len(scores) == 100
    assert sum((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores.items()) >= 95

    scored = quality_crf.score(documents, field).collect()
    assert Counter(row["doc_id"] for row in scored) == Counter(doc_id for doc_id, _ in odd_rows())
    assert all(0 <= row["score"] <= 1 for row in scored)
    by_id = {row["doc_id"]: row["score"] for row in scored}
    assert by_id[3] == by_id[4]
    chosen = quality_crf.good_documents(documents, field)
    assert chosen.columns == documents.columns
    assert Counter(r["doc_id"] for r in chosen.collect()) == Counter(r["doc_id"] for r in scored if r["score"] >= 0.5)
    unlearned = quality_crf.train(nothing, labels)
    assert {row["score"] for row in quality_crf.score(documents, unlearned).collect()} == {0.5}
    assert quality_crf.score(nothing, field).count() == 0


def test_long_labelled_documents_are_learned_from(spark):
    # Made-up texts, all longer than most documents.
    lines = ["CLICK $$$ >>> free !!!", "the harbour was quiet and the old ship lay still."]
    rows = [(n, "\n".join([lines[n % 2]] * (500 + n)), n % 2) for n in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for max_lines in (quality_crf.MAX_LINES, 3000):
        field = quality_crf.train(texts.drop("quality"), texts.drop("text"), max_lines=max_lines)
        scores = dict(quality_crf.score(texts, field).collect())
        assert all((score >= 0.5) == (doc_id % 2 == 1) for doc_id, score in scores.items())
    unlearned = quality_crf.train(texts.drop("quality"), texts.drop("text"), max_lines=400)
    assert {row["score"] for row in quality_crf.score(texts, unlearned).collect()} == {0.5}


def test_quality_rules(documents, nothing):
    found = quality_rules.quality_rules(documents).collect()
    assert len(found) == len(odd_rows())
    texts = dict(odd_rows())
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = text.encode().split()
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(word.decode()) for word in words)
        assert row["n_symbols"] == sum(text.count(symbol) for symbol in "#*$%&|<>")
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * row["n_repeat_words"] > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality_rules.quality_rules(nothing).count() == 0


def test_text_probabilities(documents, nothing):
    is_training = F.coalesce(F.col("doc_id") != 2, F.lit(False))
    found = attention_lm.score_texts(documents, is_training, WORDS, end_id=49_407).collect()
    assert len(found) == len(odd_rows())
    end = object()
    split = [(i, [*(text or "").encode().lower().split(), end]) for i, text in odd_rows()]
    counts = Counter(word for i, words in split if i not in (None, 2) for word in words)
    total = sum(counts.values())
    by_id = dict(split)
    for row in found:
        words = by_id[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(word in counts for word in words)
        expected = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert math.isclose(row["base_score"], expected, rel_tol=1e-9)
        assert row["score"] < 0 and math.isfinite(row["score"])
    assert attention_lm.score_texts(nothing, is_training, WORDS, end_id=49_407).count() == 0
    unlearned = attention_lm.score_texts(documents, F.lit(False), WORDS, end_id=49_407).collect()
    assert all(row["n_known"] == 0 and math.isfinite(row["score"]) for row in unlearned)


def test_text_model_learns_from_the_whole_of_each_text(spark):
    # Made-up texts: "red" and "blue" take turns, but only far behind the beginning.
    source = random.Random(3)
    begins = [" ".join(source.choices(["sea", "ship", "wind", "rain"], k=100)) for _ in range(400)]
    rows = [(number, begin + " red blue" * 300) for number, begin in enumerate(begins)]
    rows += [(1000, begins[0] + " red blue" * 40), (1001, begins[0] + " red red blue blue" * 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scored = attention_lm.score_texts(documents, F.col("doc_id") < 1000, WORDS, end_id=49_407)
    scores = {row["doc_id"]: row["score"] for row in scored.collect()}
    assert scores[1000] > scores[1001] + 10


def test_formatted_conversations(spark):
    # Made-up turns, some of them with the template's own control strings.
    turns = [
        (1, 2, "assistant", "fine <|end|> \\"),
        (1, 1, "user", "how are you?"),
        (2, 1, "user", None),
        (3, 1, "assistant", "same"),
        (3, 1, "assistant", "same"),
        (4, None, None, "no turn and no role"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    clashing = table.select("*", F.lit("x").alias("part"), F.lit("x").alias("learned"))
    found = {row["conv_id"]: row for row in chat_format.transcript_digests(chat_format.format_conversations(clashing)).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert {i: row["n_turns"] for i, row in found.items()} == {1: 2, 2: 1, 3: 2, 4: 1}
    assert found[1]["turns_sha256"] == digest("user\nhow are you?\nassistant\nfine <|end|> \\\n")
    assert found[1]["loss_sha256"] == digest("fine <|end|> \\")
    assert found[2]["turns_sha256"] == digest("user\n\n")
    assert (found[3]["loss_chars"], found[3]["loss_sha256"]) == (8, digest("samesame"))
    assert found[4]["turns_sha256"] == digest("\nno turn and no role\n")
    assert chat_format.transcript_digests(chat_format.format_conversations(clashing.where("false"))).count() == 0
