"""Tokenizers, file formats, templates and models on small made-up inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from chatstats.llm import attention_lm, byte_bpe, chat_template, personal_data, quality_crf, quality_rules
from chatstats.llm.contamination import ItemSearch
from chatstats.llm.token_counts import TokenCounter
from chatstats.llm.token_files import pack_block, unpack_block
from chatstats.llm.word_tokens import WordEncoder, load_tokenizer

PIECES = ["a", "th", "in", "  ", " ", "\n", "\t", "'s", "'", "12", "é", "é", "漢字", " ", "\x1c", "aaaa", "!", "😀", "<|endoftext|>"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count: int, length: int) -> list[str]:
    source = random.Random(1)
    return ["".join(source.choices(PIECES, k=source.randrange(length))) for _ in range(count)]


@pytest.mark.parametrize("lookahead", [3, 1 << 16])
def test_transducer_encodes_as_rank_merging_does(monkeypatch, lookahead):
    monkeypatch.setattr(byte_bpe, "LOOKAHEAD", lookahead)
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoder = byte_bpe.TextEncoder(ranks, max_words=50)
    encoder.machine.max_states = 500  # states are dropped and built again on the way
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*random_texts(2000, 25), "", "a" * 20_000, " " * 999, "=-" * 999]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == expected.encode_ordinary(text)
        assert "".join(byte_bpe.decode_stream(ids, encoder.machine.token_bytes, step=3)) == text


def test_spliced_chunks_count_as_the_whole_text():
    definition = open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = load_tokenizer(definition)
    counter = TokenCounter(definition, chunk_chars=40, overlap_chars=4)
    texts = [*random_texts(300, 120), "x" * 500, " " * 300, "word " * 200, ""]
    expected = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_distinct_words_give_the_ids_of_the_texts():
    definition = open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read()
    spellings = ["The", "thé,", "THÉ!!", "ΟΔΟΣ", "İstanbul", "e\u0301t\u00e9", "x²", "don't", "it's.", "a_b", "ﬁn", "각", "가", "<|ENDOFTEXT|>", "ǅ", "ß"]
    texts = random_texts(300, 40) + spellings + [" ".join(spellings)]
    ids, bounds = WordEncoder(definition).encode(pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert ids[start:end].tolist() == load_tokenizer_once(definition).encode(text, add_special_tokens=False).ids


def load_tokenizer_once(definition: str, loaded: dict = {}):
    if definition not in loaded:
        loaded[definition] = load_tokenizer(definition)
    return loaded[definition]


@pytest.mark.parametrize("count", [1, 2, 7, 1024])
@pytest.mark.parametrize("high", [1, 2, 50_000, 2**32])
def test_blocks_round_trip(count, high):
    ids = np.random.default_rng(count).integers(0, high, count, dtype=np.uint64).astype("<u4")
    ids[-1] = 2**32 - 1 if count == 7 else ids[-1]  # an exception
    assert np.array_equal(unpack_block(b"xx" + pack_block(ids), 2), ids)


def test_templates_fold_constants_and_mark_generation():
    tree = chat_template.parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}")
    assert tree == [chat_template.Write(chat_template.Constant("abcd"))]
    render = chat_template.compile_template(
        "{% for m in ms %}{% if m.r == 'x' %}{% generation %}{{ m.t | upper }}{% endgeneration %}{% endif %};{% endfor %}"
    )
    assert list(render({"ms": iter([{"r": "x", "t": "a"}, {"r": "y", "t": "b"}])})) == [("A", True), (";", False), (";", False)]


def test_templates_compute_only_what_they_choose():
    render = chat_template.compile_template(
        "{% for m in ms %}{{ loop.index }}{% if m.r == 'x' %}a{% elif m.r == 'y' %}b{% elif m.r %}c{% else %}d{% endif %}"
        "{{ m.r and m.t or 'none' }}{{ '' if loop.first else m.u }};{% endfor %}"
    )
    turns = [{"r": "x", "t": "1"}, {"r": "y", "t": "", "u": "+"}, {"r": "z", "t": "3", "u": ""}, {"r": "", "u": "-"}]
    assert "".join(text for text, _ in render({"ms": turns})) == "1a1;2bnone+;3c3;4dnone-;"
    assert chat_template.parse("{{ 'a' and 'b' or x }}") == [chat_template.Write(chat_template.Constant("b"))]


@pytest.mark.parametrize("source", ["{{ x.__class__() }}", "{{ open('f') }}", "{% for x in y %}", "{% include 'f' %}", "{{ x[0] }}"])
def test_templates_allow_nothing_else(source):
    with pytest.raises(chat_template.TemplateError):
        chat_template.compile_template(source)


def test_escaping_is_reversible():
    for text in [r"\|<|end|>\\", "|", "\\", "", "\\\n|"]:
        escaped = chat_template.escape(text)
        assert chat_template.unescape(escaped) == text and "<|" not in escaped


def test_line_marginals_match_enumeration():
    source = np.random.default_rng(0)
    field = quality_crf.LineField(np.zeros(1), source.normal(size=(2, 2)))
    scores, bounds = source.normal(size=7), np.array([0, 4, 5, 7])
    before, after = field.messages(scores, bounds)
    for start, end in zip(bounds, bounds[1:]):
        size = end - start
        labels = (np.arange(2**size)[:, None] >> np.arange(size)) & 1
        weight = np.exp(labels @ scores[start:end] + field.pairs[labels[:, :-1], labels[:, 1:]].sum(axis=1))
        expected = (weight @ labels) / weight.sum()
        assert np.allclose(1 / (1 + np.exp(-(before + after)[start:end])), expected)


def test_attention_gradient_matches_differences():
    source = np.random.default_rng(1)
    ids, bounds = source.integers(0, 90, 60), np.array([0, 7, 40, 60])
    tree = attention_lm.make_tree(np.arange(90.0))
    weights = attention_lm.Weights.initial(tree)
    batch = next(attention_lm.windows(ids, bounds, weights.ids))
    rows = weights.rows.astype(np.float64)
    rows[weights.shared :] += source.normal(0, 0.3, rows[weights.shared :].shape)

    def mean_log(rows):
        return attention_lm.log10_probabilities(attention_lm.Weights(rows), tree, ids, bounds).sum() * np.log(10) / len(ids)

    at, found, _ = attention_lm.gradient(attention_lm.Weights(rows), tree, batch)
    slopes = np.zeros_like(rows)
    slopes[at] = found / len(ids)
    shared = source.integers(weights.shared, len(rows), 60)
    for row, column in zip([*source.integers(0, len(rows), 60), *shared], source.integers(0, attention_lm.WIDTH, 120)):
        step = np.zeros_like(rows)
        step[row, column] = 1e-5
        assert abs((mean_log(rows + step) - mean_log(rows - step)) / 2e-5 - slopes[row, column]) < 1e-5


def test_model_probabilities_sum_to_one_and_ignore_other_texts():
    tree = attention_lm.make_tree(np.arange(200.0))
    weights = attention_lm.Weights.initial(tree)
    weights.nodes[:] += np.random.default_rng(0).normal(0, 0.3, weights.nodes.shape)
    nexts = [np.array([5, 9, last]) for last in range(200)]
    alone = attention_lm.log10_probabilities(weights, tree, np.concatenate(nexts), np.arange(0, 601, 3))
    first = attention_lm.log10_probabilities(weights, tree, np.array([5, 9]), np.array([0, 2]))
    assert np.isclose((10**alone).sum(), 10 ** first[0], rtol=1e-4)


def test_context_tells_apart_ids_that_are_equally_rare():
    # Made-up ids: each even one is followed by the next, and all are equally frequent.
    source = np.random.default_rng(0)
    ids = (source.integers(0, 200, 30_000)[:, None] * 2 + [0, 1]).ravel()
    bounds = np.arange(0, len(ids) + 1, 100)
    tree = attention_lm.make_tree(np.bincount(ids, minlength=400).astype(float))
    weights, _ = attention_lm.fit(attention_lm.Weights.initial(tree), tree, [(ids, bounds)] * 20)
    right, wrong = attention_lm.log10_probabilities(weights, tree, np.array([40, 41, 40, 43]), np.array([0, 2, 4]))
    assert right > wrong + 1


def test_packed_ids_come_back():
    ids, bounds = np.array([5, 49_407, 49_407, 0, 300, 49_407]), np.array([0, 2, 3, 6])
    found = attention_lm.unpacked(attention_lm.packed(ids, bounds, np.dtype(np.uint16)), np.dtype(np.uint16))
    assert found[0].tolist() == ids.tolist() and found[1].tolist() == bounds.tolist()


def test_repeated_words_match_a_direct_count():
    source = random.Random(2)
    texts = [[source.randrange(2) for _ in range(source.randrange(40))] for _ in range(50)]
    bounds = np.cumsum([0, *map(len, texts)])
    found = quality_rules.repeated_words(np.array(sum(texts, [])), bounds)
    for words, count in zip(texts, found):
        windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        covered = {p for at, window in enumerate(windows) if windows.count(window) > 1 for p in range(at, at + 8)}
        assert count == len(covered)


def test_short_items_are_found_in_long_texts_despite_changed_words():
    item = " ".join(f"word{n}" for n in range(40))
    search = ItemSearch([(1, item), (2, "only four words here"), (3, None)], 0.8)
    filler = " ".join(f"other{n}" for n in range(5000))
    texts = [f"{filler} {item.upper()}! {filler}", item.replace("word7 ", "x "), item.replace("word7 ", "x ").replace("word20 ", "y "), "only four words here", ""]
    assert [(row, number) for row, number, _ in search.search(pa.array(texts))] == [(0, 0), (1, 0), (3, 1)]


def test_labelers_that_agree_are_trusted():
    # Votes of three labelers; the third contradicts the other two.
    chance, _ = personal_data.estimate_secrets([((1, 1, 0), 50), ((0, 0, 1), 50), ((1, 1, -1), 20)])
    assert chance[1, 1, 0] > 0.9 > 0.1 > chance[0, 0, 1]
