"""Byte-level BPE as a finite-state transducer that is determinised on demand.

A sequence of tokens is the BPE encoding of its bytes exactly if each pair of
neighbours is: no merge may cross the border between them. So a piece can be
encoded from left to right. The machine's state holds every place where a token
that is still being read may have begun, as that token's bytes so far and the
token before it. Each state names the last token of what has been read, which
leads back to the tokens before. These are certain up to where the ways from
all open places meet. States and steps are built when a piece first needs them
and then only looked up.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatstats.llm.texts import once_per_worker, raw_texts, share, text_slices

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The split pattern never joins a space that precedes a word to what stands
# before it, so texts can be cut there and each part be encoded on its own.
WORD_START = re.compile(r" (?=\S)")

NEVER = 1 << 62
BEGIN = -1
NO_TOKEN = -1
SECTION = 1 << 16  # characters of a text that are split into words at once
LOOKAHEAD = 1 << 16  # bytes of a long piece after which its certain tokens are emitted


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """The next state by byte.

    ``ways`` has the open places in turn: the token before a place, then the
    node of the bytes read since in the tree of all tokens. ``token`` is the last token so far.
    """

    __slots__ = ("machine", "token", "ways")

    def __init__(self, machine: Transducer, ways: tuple[int, ...]):
        self.machine, self.ways, self.token = machine, ways, ways[-2]

    def __missing__(self, byte: int) -> State:
        after = self[byte] = self.machine.step(self.ways, byte)
        return after


class Transducer:
    """Encodes one piece of text at a time, as merging by rank would.

    Built states are dropped when there are more than ``max_states``, which
    bounds the memory.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # by node * 256 + byte
        self.node_tokens, self.node_sizes, self.grows = [NO_TOKEN], [0], [True]
        for token, rank in ranks.items():
            self.node_tokens[self.node_of(token)] = rank
        self.max_states = max_states
        self.borders: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list | None] = {}
        self.states: dict[tuple[int, ...], State] = {}
        self.start = State(self, (BEGIN, 0))

    def reset(self) -> None:
        for state in [self.start, *self.states.values()]:
            state.clear()  # states refer to each other
        self.states.clear()

    def node_of(self, token: bytes) -> int:
        node = 0
        for byte in token:
            child = self.children.get(node << 8 | byte)
            if child is None:
                child = self.children[node << 8 | byte] = len(self.grows)
                self.grows[node] = True
                self.node_tokens.append(NO_TOKEN)
                self.node_sizes.append(self.node_sizes[node] + 1)
                self.grows.append(False)
            node = child
        return node

    def encode(self, piece: bytes) -> list[int]:
        state, read, ids = self.start, [], []
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                certain = self.certain(read)
                ids += self.tokens_before(read, certain)
                del read[:certain]
            read += [state := state[byte] for byte in piece[start : start + LOOKAHEAD]]
        return ids + self.tokens_before(read, len(read))

    def tokens_before(self, read: list[State], end: int) -> list[int]:
        """The tokens of the first ``end`` bytes, from the states after each byte."""
        ids = []
        while end:
            token = read[end - 1].token
            ids.append(token)
            end -= self.sizes[token]
        ids.reverse()
        return ids

    def certain(self, read: list[State]) -> int:
        """How many bytes have tokens that no later byte can change."""
        places = {len(read) - self.node_sizes[node] for node in read[-1].ways[1::2]}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self.sizes[read[last - 1].token])
        return places.pop()

    def step(self, ways: tuple[int, ...], byte: int) -> State:
        found, after = NO_TOKEN, []
        each = iter(ways)
        for before, node in zip(each, each):
            child = self.children.get(node << 8 | byte)
            if child is not None:
                token = self.node_tokens[child]
                if found == NO_TOKEN and token != NO_TOKEN and self.fits(before, token):
                    found = token  # exactly one way ends here
                if self.grows[child]:
                    after += before, child
        key = (*after, found, 0)
        state = self.states.get(key)
        if state is None:
            if len(self.states) >= self.max_states:
                self.reset()
            state = self.states[key] = State(self, key)
        return state

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when they are neighbours."""
        border = left << 32 | right
        known = self.borders.get(border)
        if known is None:
            if len(self.borders) >= self.max_states:
                self.borders.clear()
            known = self.borders[border] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        heads = self.edge(right, 0)
        if heads is None or left == BEGIN:
            return heads is not None
        for a, a_from, a_until in self.edge(left, 1):
            for b, b_from, b_until in heads:
                merged = self.ranks.get(a + b)
                # Of two equal merges the one further left comes first.
                if merged is not None and a_from < merged < a_until and b_from < merged <= b_until:
                    return False
        return True

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]] | None:
        """What stands at one edge of a token while its merges go on, with the
        ranks from and until which it does; None if merging never makes it."""
        if (token, side) not in self.edges:
            found, part, until = [], self.token_bytes[token], NEVER
            while len(part) > 1:
                halves = self.last_merge(part)
                if halves is None:
                    found = None
                    break
                found.append((part, self.ranks[part], until))
                part, until = halves[side], self.ranks[part]
            if found is not None:
                found.append((part, BEGIN, until))
            self.edges[token, side] = found
        return self.edges[token, side]

    def last_merge(self, token: bytes) -> list[bytes] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min(
                (self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if rank == NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class TextEncoder(dict):
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    As a dictionary it keeps the ids of words met before. When there are
    ``max_words``, they become the older half, of which those met again stay.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_words: int = 150_000):
        self.pieces = regex.compile(pattern).findall
        self.machine = Transducer(ranks)
        self.max_words = max_words
        self.older: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        ids = array("I")
        for piece in [part] if part[1:].isalpha() and part[0] == " " else self.pieces(part):
            ids.extend(self.machine.encode(piece.encode()))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.max_words:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode_part(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        ids, start = [], 0
        while start < len(text):
            # Long texts are split into words section by section, so their words need little memory at once.
            cut = WORD_START.search(text, start + SECTION)
            end = cut.start() if cut else len(text)
            first, *words = WORD_START.split(text[start:end])
            ids += self.encode_part(first) if first else b"", b"".join(map(self.__getitem__, words))
            start = end
        return b"".join(ids)


def decode_stream(ids: Iterable[int], token_bytes: dict[int, bytes], step: int = 65_536) -> Iterator[str]:
    """Text of a stream of ids, part by part.

    A character may begin in one token and end in a later one; the decoder
    keeps the state of an unfinished UTF-8 sequence between the parts.
    Sequences that never become valid turn into U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    part: list[bytes] = []
    for token in ids:
        part.append(token_bytes[token])
        if len(part) >= step:
            yield decoder.decode(b"".join(part))
            part = []
    yield decoder.decode(b"".join(part), final=True)


def encode_batches(batches: Iterable[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = once_per_worker(ranks, TextEncoder)
    # States are many small objects, and searching them for cycles takes long.
    gc.disable()
    try:
        for batch in text_slices(batches):
            ids = [encoder.encode(raw.decode("utf-8", "replace")) for raw in raw_texts(batch)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"]
            )
            del ids, batch
            pa.default_memory_pool().release_unused()
    finally:
        gc.enable()


def decode_batches(batches: Iterable[pa.RecordBatch], token_bytes: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "token_ids"):
        texts = [
            "".join(decode_stream(np.frombuffer(ids or b"", "<u4").tolist(), token_bytes))
            for ids in batch.column("token_ids").to_pylist()
        ]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])


TOKEN_IDS = T.StructField("token_ids", T.BinaryType())
TEXT = T.StructField("text", T.StringType())


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``token_ids``.

    ``token_ids`` is binary, four little-endian bytes an id. Null and empty
    texts have no ids; repeated rows are encoded each. Strings that look like
    special tokens are ordinary text.
    """
    ranks = share(documents.sparkSession.sparkContext, read_ranks(ranks_path))
    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], TOKEN_IDS])
    return rows.mapInArrow(lambda batches: encode_batches(batches, ranks), schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``token_ids``, to the output of ``encode_texts``."""
    ranks = share(encoded.sparkSession.sparkContext, read_ranks(ranks_path))
    rows = encoded.select("doc_id", "token_ids")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = once_per_worker(ranks, lambda known: {rank: token for token, rank in known.items()})
        return decode_batches(batches, token_bytes)

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, TEXT]))


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass: ``doc_id``, ``token_ids``, ``text``.

    Each Python worker then does both with one vocabulary.
    """
    ranks = share(documents.sparkSession.sparkContext, read_ranks(ranks_path))
    rows = documents.select("doc_id", "text")

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = once_per_worker(ranks, TextEncoder).machine.token_bytes
        return decode_batches(encode_batches(batches, ranks), token_bytes)

    return rows.mapInArrow(both, T.StructType([rows.schema["doc_id"], TOKEN_IDS, TEXT]))
