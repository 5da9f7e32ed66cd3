"""Byte-level subword ids of documents, found in one pass with bounded memory, and the way back.

A text is cut into words, and the bytes of a word join by the tokenizer's list
of merges. A word can be as long as its text (a row of dashes, a base64 blob),
so it isn't merged whole: the list itself tells how many bytes to the left of
a cut the text to its right can still change (``lookahead``). Ids that end
further back are final and leave; only the rest waits for more bytes.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import pieces
from .merges import Pairs, merge

#: How byte-level tokenizers cut a text into words: contractions, letters, numbers, signs, blanks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+"
#: Characters after its end that can change where a word ends.
WORD_LOOKAHEAD = 3

WINDOW = 1 << 15  # characters cut into words at a time
BLOCK = 1 << 12  # bytes of a long word merged at a time, besides those that wait
KNOWN_WORDS = 1 << 18  # words whose ids a task remembers


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it shows on paper, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes left of a cut can still change with what follows the cut.

    A change crosses a symbol ``left`` only by a merge (left, right) whose right
    half starts where the last change stopped, so with the symbol crossed then;
    and each such merge stands later in the list than the one before. The
    farthest such chain is found in one pass over the list, whose merges must
    follow those that make their halves.
    """
    crossed: dict[str, int] = {}  # how far the farthest chain goes that ends with this symbol
    first_half: dict[str, str] = {}
    for left, right in merges:
        start, farthest = right, 0
        while start is not None:
            farthest = max(farthest, crossed.get(start, 0))
            start = first_half.get(start)
        crossed[left] = max(crossed.get(left, 0), farthest + len(left))
        first_half[left + right] = left
    return max(crossed.values(), default=0)


class ByteTokenizer:
    """A byte-level tokenizer file of the BPE kind, without a normalizer, dropout or a leading blank.

    Unless ``special_tokens``, their strings in a text are ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"]
        plain = (model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "byte_fallback", "ignore_merges", "end_of_word_suffix"))
                 and spec["normalizer"] is None and cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
                 and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        byte_of, vocab = byte_letters(), model["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        self.id_of_byte = np.zeros(256, np.int32)
        for letter, byte in byte_of.items():
            self.id_of_byte[byte] = vocab[letter]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.pairs = Pairs(*np.array([(vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(merges)]).T,
                           np.array([vocab[a + b] for a, b in merges]))
        self.lookahead = lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        if not special_tokens:
            self.special = {}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self._set_word_patterns(Tokenizer.from_file(path).pre_tokenizer)
        self.known: dict[str, bytes] = {}  # the 32-bit ids of words

    def _set_word_patterns(self, cutter) -> None:
        """Characters younger than the tokenizers library are signs to it, whatever ``regex`` holds them for.

        In a row of letters, it cuts exactly at those that it doesn't know.
        """
        unknown = ""
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        for first, kind in (("a", r"\p{L}"), ("1", r"\p{N}")):
            row = first + "".join(regex.findall(kind, every))
            unknown += "".join(row[a:b] for _, (a, b) in cutter.pre_tokenize_str(row)[1::2])
        self.unknown = frozenset(unknown)
        self.words = regex.compile(WORDS.format(letter=r"\p{L}", number=r"\p{N}", sign=r"[^\s\p{L}\p{N}]"))
        self.words_with_unknown = self.words
        if unknown:
            among = f"[{regex.escape(unknown)}]"
            self.words_with_unknown = regex.compile("(?V1)" + WORDS.format(
                letter=rf"[\p{{L}}--{among}]", number=rf"[\p{{N}}--{among}]", sign=rf"(?:[^\s\p{{L}}\p{{N}}]|{among})"))

    def _windows(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of about ``WINDOW`` characters; special tokens stand alone among them."""
        start = 0
        for found in chain(self.special_pattern.finditer(text) if self.special else (), [None]):
            end = found.start() if found else len(text)
            yield from self._cut(text, start, end)
            if found:
                yield [found.group()]
                start = found.end()

    def _cut(self, text: str, start: int, end: int) -> Iterator[list[str]]:
        if start == end:
            return
        pattern = self.words if text.isascii() or self.unknown.isdisjoint(text) else self.words_with_unknown
        text, width, start, end = text[start:end], WINDOW, 0, end - start
        while start < end:
            stop = min(start + width, end)
            words = pattern.findall(text, start, stop)
            settled = stop
            while stop < end and words and settled > stop - WORD_LOOKAHEAD:
                settled -= len(words.pop())
            if words:
                yield words
                start, width = settled, WINDOW
            else:  # one word fills the window
                width *= 2

    def stream(self, blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of one word that comes in blocks of bytes, each as soon as it is final."""
        waiting = b""
        for block in blocks:
            waiting += block
            ids, at = merge(self.id_of_byte[np.frombuffer(waiting, np.uint8)], np.zeros(1, np.int64), self.pairs)
            ends = np.append(at[1:], len(waiting))
            final = int(np.searchsorted(ends, len(waiting) - self.lookahead, side="right"))
            yield ids[:final]
            rest = ids[final:]
            waiting = waiting[ends[final - 1]:] if final else waiting
        if waiting:
            yield rest

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of words: all short ones in one go, a long one block by block."""
        coded = [(w, w.encode()) for w in words]
        short = [(w, b) for w, b in coded if len(b) <= BLOCK]
        if short:
            starts = np.r_[0, np.cumsum([len(b) for _, b in short])]
            text = np.frombuffer(b"".join(b for _, b in short), np.uint8)
            ids, at = merge(self.id_of_byte[text], starts[:-1], self.pairs)
            ids, ends = ids.tobytes(), (np.searchsorted(at, starts) * ids.itemsize).tolist()
            self.known.update((w, ids[a:b]) for (w, _), a, b in zip(short, ends, ends[1:]))
        for word, b in coded:
            if len(b) > BLOCK:
                blocks = (b[i:i + BLOCK] for i in range(0, len(b), BLOCK))
                self.known[word] = np.concatenate([*self.stream(blocks)]).tobytes()
        self.known.update((t, np.int32(i).tobytes()) for t, i in self.special.items())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start, with the end of the last."""
        parts, counts = [np.zeros(0, np.int32)], np.zeros(len(texts) + 1, np.int64)
        windows = ((i, words) for i, text in enumerate(texts) for words in self._windows(text))
        for group in batched(windows, 128):
            words = set(chain.from_iterable(w for _, w in group))
            if not words <= self.known.keys():
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                self._learn([w for w in words if w not in self.known])
            for i, words in group:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                parts.append(ids)
                counts[i + 1] += len(ids)
        return np.concatenate(parts), np.cumsum(counts)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids: a character comes out once all its bytes are in; broken ones become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [decoder.decode(b"".join(map(self.bytes_of.__getitem__, part))) for part in batched(ids, 1 << 12)]
        return "".join(parts) + decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids of each document (doc_id, text), as the tokenizers library gives them without added special tokens.

    A special token's string in a text becomes its id, as there. A null text
    has null ids, an empty one none. Repeated rows and null doc_ids are kept as
    they are, other columns are left out, and long texts are cut into words
    window by window.
    """

    def encode(batches):
        model = tokenizer(tokenizer_path)
        for batch in pieces(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            ids, starts = model.encode([t or "" for t in texts])
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids), mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and the text that they stand for; null ids give a null text."""

    def decode(batches):
        model = tokenizer(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column("ids")
                ids, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
                text = pa.array([model.decode(ids[a:b]) if known else None for a, b, known in zip([0, *ends], ends, lists.is_valid().to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
