"""Varied subword segmentations of documents, and the way back to their text.

Encoding follows a SentencePiece model of the merge type, but each possible
merge is left out with a fixed probability, so that a model sees a text cut
in many ways. A keyed hash of the seed, the document and the merge's place
decides, not a random generator: a task that runs again gives the same ids.
Whatever was left out, decoding restores the text exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import pieces
from .merges import Pairs, merge, mixed

SPACE = "▁"


class PieceModel:
    """Pieces of a SentencePiece model file of the merge type with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = {p: i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes_of = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(names)]
        self.id_of_char = np.full(0x110000, -1, np.int32)
        for p, i in plain.items():
            if len(p) == 1:
                self.id_of_char[ord(p)] = i
        self.id_of_char[32] = self.id_of_char[ord(SPACE)]
        self.id_of_char[ord(SPACE)] = -1  # in a text, this sign is itself, not a space
        order = sorted((i for p, i in plain.items() if len(p) > 1), key=lambda i: (-model.get_score(i), i))
        rank_of = {i: r for r, i in enumerate(order)}
        rows = [(plain[a], plain[b], rank_of[i]) for i in order for k in range(1, len(names[i]))
                if (a := names[i][:k]) in plain and (b := names[i][k:]) in plain]
        self.pairs = Pairs(*np.array(rows).T, np.array(order))

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start, with the end of the last."""
        chars = np.frombuffer("".join(f" {t}" if t else "" for t in texts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        text_starts = np.r_[0, np.cumsum(lengths)]
        symbols = self.id_of_char[chars]
        unknown = symbols < 0
        new = np.zeros(len(chars), bool)  # no piece goes past the start of a blank, and none holds an unknown character
        new[1:] = (chars[1:] == 32) & (chars[:-1] != 32) | unknown[1:] | unknown[:-1]
        new[text_starts[:-1][lengths > 0]] = True
        skipped = None
        if dropout:
            text_keys = mixed(keys.astype(np.int64).view(np.uint64) + mixed(np.array([seed], np.int64).view(np.uint64)))
            most = np.uint64(min(dropout, 1) * (2**64 - 2**11))

            def skipped(start, middle, rank):
                text = np.searchsorted(text_starts, start, side="right") - 1
                place = (start - text_starts[text]) << 32 | (middle - start).astype(np.int64) << 20
                return mixed(text_keys[text] ^ mixed(place.view(np.uint64) + rank.astype(np.uint64))) < most

        ids, at = merge(symbols, np.flatnonzero(new), self.pairs, skipped)
        if unknown.any():
            ids, at = self._with_bytes(ids, at, chars)
        return ids, np.searchsorted(at, text_starts)

    def _with_bytes(self, ids: np.ndarray, at: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each unknown character as the ids of its UTF-8 bytes."""
        lost = np.flatnonzero(ids < 0)
        code = chars[at[lost]]
        sizes = np.ones(len(ids), np.int64)
        sizes[lost] = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ends = np.cumsum(sizes)
        out, where = np.repeat(ids, sizes), np.repeat(at, sizes)
        text = np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        n = sizes[lost]
        out[np.repeat(ends[lost] - n, n) + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)] = self.byte_ids[text]
        return out, where

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes_of[i] for i in ids])[1:].decode()


def encode_documents(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """doc_id and ids of each document (doc_id, text), with merges left out at rate ``dropout``.

    With ``dropout`` 0 the ids are the model's own. A null text has null ids,
    an empty one none. Repeated rows get the same ids;
    equal texts under other ids are cut in another way.
    """

    def encode(batches):
        model = PieceModel(model_path)
        for batch in pieces(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            keys = batch.column("doc_id").fill_null(-1).to_numpy()
            ids, starts = model.encode([t or "" for t in texts], keys, dropout, seed)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids),
                                             mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and the text that they stand for; null ids give a null text."""

    def decode(batches):
        model = PieceModel(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                text = pa.array([None if ids is None else model.decode(ids) for ids in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
