"""Byte-pair encoding and decoding of whole texts.

A text is cut where no token can span: before white space, and between a letter
and a punctuation mark. Each distinct word of a batch is encoded once. A long
run without such a cut is encoded in pieces, in parallel, which are then joined
two by two: a window around each join is encoded anew and grows until it agrees
with the tokens on both sides, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickweave.llm.texts import whole

PIECE_CHARS = 512
WORDS_AT_ONCE = 10_000
SPACES = b" \t\n\v\f\r"
MARKS = b".,;:!?*$%&#()\""


@lru_cache(maxsize=8)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _table(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


@lru_cache(maxsize=8)
def _stops(path: str) -> np.ndarray:
    """Marks before which a word may end: those in no special token."""
    special = "".join(t.content for t in load(path).get_added_tokens_decoder().values())
    return _table(bytes(set(MARKS) - set(special.encode())))


def split_words(texts: pa.LargeStringArray, stops: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, dictionary-encoded, and the number of words up to each text's end."""
    size = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + size + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start:end]
    space, letter = _table(SPACES)[data], ((data | 32) >= 97) & ((data | 32) <= 122)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (letter[:-1] & stops[data[1:]])
    # White space wider than a byte may stand before such a cut. Leaving a cut out is always right.
    wide = np.flatnonzero(cut[3:-1] & (data[2:-1] >= 128)) + 3
    cut[wide[(data[wide - 2] == 0xC2) | ((data[wide - 3] >= 0xE1) & (data[wide - 3] <= 0xE3))]] = False
    cut[offsets - start] = True
    at = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(
        len(at) - 1, pa.py_buffer(at + start), texts.buffers()[2] or pa.py_buffer(b""))
    return words.dictionary_encode(), np.searchsorted(at, offsets[1:] - start)


class _Run:
    """Tokens of a stretch of text with the characters each covers."""

    def __init__(self, ids: list[int], spans: list[tuple[int, int]]):
        self.ids, self.spans = ids, spans

    @classmethod
    def of(cls, encoding, start: int) -> _Run:
        return cls(encoding.ids, [(a + start, b + start) for a, b in encoding.offsets])


def _joined(tokenizer: Tokenizer, text: str, left: _Run, right: _Run) -> _Run:
    width = 4
    while True:
        first, last = max(0, len(left.ids) - width), min(len(right.ids), width)
        # A character may span several tokens: never cut inside one.
        while 0 < first and left.spans[first][0] < left.spans[first - 1][1]:
            first -= 1
        while last < len(right.ids) and right.spans[last][0] < right.spans[last - 1][1]:
            last += 1
        start, end = left.spans[first][0], right.spans[last - 1][1]
        middle = _Run.of(tokenizer.encode(text[start:end], add_special_tokens=False), start)
        if (first == 0 or middle.ids[:2] == left.ids[first:first + 2]) and (
                last == len(right.ids) or middle.ids[-2:] == right.ids[last - 2:last]):
            return _Run(left.ids[:first] + middle.ids + right.ids[last:],
                        left.spans[:first] + middle.spans + right.spans[last:])
        width *= 2


def encode_run(tokenizer: Tokenizer, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """The ids of one long run of text, by tree concatenation."""
    starts = range(0, len(text), piece_chars)
    pieces = tokenizer.encode_batch([text[i:i + piece_chars] for i in starts],
                                    add_special_tokens=False)
    runs = [run for run in map(_Run.of, pieces, starts) if run.ids]
    while len(runs) > 1:
        pairs = zip(runs[::2], runs[1::2], strict=False)
        runs = [_joined(tokenizer, text, *pair) for pair in pairs] + runs[len(runs) & ~1:]
    return runs[0].ids if runs else []


def encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each word.

    A word of unaccented letters, alone or after one space, needs no splitting
    and goes straight to the model, in the form that the tokenizer gives it.
    """
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    (form, _), = tokenizer.pre_tokenizer.pre_tokenize_str(normal(" A"))
    space, lower = form[:-1], form[-1] == "a"
    ids: list = [None] * len(words)
    rest = []
    for i, word in enumerate(words):
        letters = word.removeprefix(" ")
        if len(word) > PIECE_CHARS:
            ids[i] = encode_run(tokenizer, word)
        elif letters.isalpha() and letters.isascii():
            ids[i] = [t.id for t in tokenizer.model.tokenize(
                (space if word[0] == " " else "") + (letters.lower() if lower else letters))]
        else:
            rest.append(i)
    for i, encoding in zip(rest, tokenizer.encode_batch_fast(
            [words[i] for i in rest], add_special_tokens=False), strict=True):
        ids[i] = encoding.ids
    return ids


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of all texts, one after another, and the number of ids up to each text's end."""
    words, ends = split_words(texts.cast(pa.large_string()), _stops(path))
    tokenizer = load(path)
    known = []
    for start in range(0, len(words.dictionary), WORDS_AT_ONCE):
        ids = encode_words(tokenizer, words.dictionary[start:start + WORDS_AT_ONCE].to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        known.append(ragged(np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes))
    found = pa.concat_arrays(known or [pa.array([], pa.large_binary())]).take(words.indices)
    offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] if len(found) else np.zeros(1, np.int64)
    return (np.frombuffer(found.buffers()[2] or b"", np.uint32, offsets[-1] // 4), offsets[ends] // 4)


def ragged(values: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Consecutive runs of ``values`` as binary elements."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)])


@lru_cache(maxsize=8)
def token_bytes(path: str) -> pa.LargeBinaryArray:
    """The bytes of each id of a byte-level vocabulary.

    Such a vocabulary writes printable Latin-1 characters as they are and the
    other bytes, in order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = {i: t for t, i in load(path).get_vocab(with_added_tokens=True).items()}
    return pa.array([
        bytes(to_byte[c] for c in t) if all(c in to_byte for c in t) else t.encode()
        for t in (tokens.get(i, "") for i in range(max(tokens) + 1))], pa.large_binary())


def decode_texts(ids: np.ndarray, ends: np.ndarray, path: str) -> pa.StringArray:
    """The text of each run of ids, bytes that are no valid UTF-8 replaced."""
    found = token_bytes(path).take(pa.array(ids))
    at = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] if len(found) else np.zeros(1, np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(at[np.concatenate([[0], ends]).astype(np.int64)]), found.buffers()[2] or pa.py_buffer(b"")])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def encode_and_decode(docs: DataFrame, path: str, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, ids, decoded``.

    ``ids`` are those the tokenizers library gives for the whole text with the
    byte-level vocabulary in the file ``path``, without added special tokens,
    and ``decoded`` is the text they decode to. A null text counts as empty and
    has no ids. Repeated rows and rows without an identifier are kept as they
    are, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = encode_texts(batch["text"], path)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, decode_texts(ids, ends, path)], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
