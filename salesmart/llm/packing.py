"""Documents packed into training sequences of a fixed number of tokens.

Each document's tokens end with a separator. Only documents longer than a
sequence are cut. The others are packed best-fit first; then, as long as it
leaves less room, the smallest document of a sequence gives way to two
unpacked ones that fill the gap more tightly.
"""

from __future__ import annotations

import bisect
import json
import string
import zlib
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import pieces
from .merges import SIDE_BY_SIDE, Pairs, merge
from .storage import checkpointed

SEPARATOR = 0
#: Words whose tokens a worker remembers; then it starts anew.
REMEMBERED_WORDS = 500_000
#: Tokens packed in one task: enough for full sequences, and as many at every size of the corpus.
GROUP_TOKENS = 4 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: What a character is to ``WordTokens``; all from the end of ``KINDS`` on are like the last.
BLANK, LETTER, SIGN, OTHER = range(4)
KINDS = np.array([BLANK if c == " " else SIGN if c in string.punctuation else LETTER if c.isalpha() and c != "\u0130" else OTHER
                  for c in map(chr, range(0x250))] + [OTHER], np.uint8)


class WordTokens:
    """Token ids of texts, as a byte-level merge tokenizer with word ends gives them, from a store of words seen before.

    The tokenizer never joins across white space, so a text's ids are those of
    its parts between blanks, one after the other. Short new words of Latin
    letters, with or without signs behind them, are merged together on arrays,
    all others go to the tokenizer. Ids are little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        couples = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in couples])
        self.pairs = Pairs(ids[:, 0], ids[:, 1], np.arange(len(ids)), ids[:, 2])
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        sign = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.inside = np.array([vocab[sign[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[sign[b] + end] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {"": b""}

    def by_tokenizer(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for k in range(0, len(words), 10_000)
                for e in self.tokenizer.encode_batch_fast(words[k:k + 10_000], add_special_tokens=False)]

    def by_merges(self, words: list[str]) -> list[bytes]:
        """Letters and the signs behind them are merged apart; so is the blank after each word, which is then left out."""
        text = np.frombuffer((" ".join(words) + " ").lower().encode(), np.uint8)
        kinds = np.where(text < 128, KINDS[text], LETTER)
        ends = np.flatnonzero(kinds[1:] != kinds[:-1])
        symbols = self.inside[text]
        symbols[ends] = self.last[text[ends]]
        ids, at = merge(symbols, np.r_[0, ends + 1], self.pairs)
        blanks = (4 * np.searchsorted(at, np.flatnonzero(kinds == BLANK))).tolist()
        ids = ids.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *(b + 4 for b in blanks)], blanks)]

    def learn(self, words: list[str]) -> None:
        """Remembers the ids of new words, none of them empty or with a blank."""
        if not words:
            return
        kinds = KINDS[np.minimum(np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), "<u4"), len(KINDS) - 1)]
        odd = kinds == OTHER
        odd[1:] |= (kinds[1:] == LETTER) & (kinds[:-1] == SIGN)
        ends = np.flatnonzero(kinds == BLANK)
        starts = np.r_[0, ends[:-1] + 1]
        odd = np.logical_or.reduceat(odd, starts) | (ends - starts > SIDE_BY_SIDE)
        for chosen, ids_of in ((odd, self.by_tokenizer), (~odd, self.by_merges)):
            if chosen.any():
                some = list(compress(words, chosen.tolist()))
                self.known.update(zip(some, ids_of(some)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null one has none."""
        import pyarrow.compute as pc

        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        self.learn([w for w in distinct if w not in self.known])
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        ends = np.r_[0, np.cumsum(words.value_lengths().to_numpy())]
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), ids), pa.scalar(b"", ids.type)).to_pylist()


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a worker, which keeps the words that its earlier tasks have seen."""
    return WordTokens(path)


def document_pieces(docs: DataFrame, tokenizer_path: str, most: int) -> DataFrame:
    """Each document's tokens with the separator, in pieces of at most ``most`` tokens."""

    def cut(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(tokenizer_path)
        for batch in pieces(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text"))):
                ids += SEPARATOR.to_bytes(4, "little")
                rows += [(doc_id, i, i * most, len(part) // 4, zlib.crc32(part))
                         for i, part in enumerate(ids[k:k + 4 * most] for k in range(0, len(ids), 4 * most))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class Lengths:
    """Unpacked documents by length; finds the longest that fits."""

    def __init__(self, lengths: np.ndarray):
        self.of: dict[int, list[int]] = {}
        for i in np.argsort(lengths, kind="stable")[::-1]:
            self.of.setdefault(int(lengths[i]), []).append(int(i))
        self.sizes = sorted(self.of)

    def longest(self, room: int) -> int:
        """0 if none fits."""
        k = bisect.bisect_right(self.sizes, room)
        return self.sizes[k - 1] if k else 0

    def take(self, size: int) -> int:
        i = self.of[size].pop()
        if not self.of[size]:
            del self.of[size]
            self.sizes.remove(size)
        return i

    def give(self, size: int, i: int) -> None:
        if size not in self.of:
            self.of[size] = []
            bisect.insort(self.sizes, size)
        self.of[size].append(i)

    def best_two(self, room: int, least: int) -> tuple[int, int] | None:
        """The two lengths with the largest sum up to ``room``, if that is over ``least``."""
        best, pair = least, None
        low, high = 0, bisect.bisect_right(self.sizes, room) - 1
        while low <= high:
            a, b = self.sizes[low], self.sizes[high]
            if a + b > room or (low == high and len(self.of[a]) < 2):
                high -= 1
                continue
            if a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
            low += 1
        return pair


def pack(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``; every one fits ``most``."""
    left, out = Lengths(lengths), []
    while left.sizes:
        members, room = [], most
        for tightened in (False, True):
            while size := left.longest(room):
                members.append((size, left.take(size)))
                room -= size
            small, i = members[-1]
            if not tightened and room and (pair := left.best_two(room + small, small)):
                members[-1:] = [(size, left.take(size)) for size in pair]
                left.give(small, i)
                room += small - sum(pair)
        out.append([i for _, i in members])
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, most: int = 2048) -> DataFrame:
    """One row for each piece of a document (doc_id, text) with its sequence and its place in it.

    ``start`` counts the document's tokens before the piece, ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit numbers, ``offset`` the
    place in the sequence, without gaps from 0. Documents are dealt at random into
    groups of about ``GROUP_TOKENS`` tokens, packed apart from each other, so
    that a lost executor costs one group and each group at most one sequence
    that is not full. A null text counts as empty: one piece that holds the
    separator. Repeated rows are packed each.
    """
    cut = document_pieces(docs, tokenizer_path, most)
    stored = checkpointed(cut)
    total = stored.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / GROUP_TOKENS))

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = table["length"].to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for s, members in enumerate(pack(lengths, most)):
            sequence[members] = s
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        deal = table["deal"].to_numpy()
        return (table.drop_columns("deal").append_column("sequence_id", pa.array(sequence * groups + deal))
                .append_column("offset", pa.array(offset)))

    dealt = stored.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("deal").applyInArrow(packed, PIECES + ", sequence_id long, offset long")
