import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesmart.llm.packing import Lengths, pack, pack_documents, word_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["A plain sentence, isn't it?", "", None, "İstanbul Ünïcode's naïve… «à» 12ab ΣΑΣ", "one two three " * 40, "\x1cq z 日本", "x" * 300]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(documents):
    tokenizer, most = Tokenizer.from_file(PATH), 50
    rows = [*enumerate(TEXTS), (None, "no id"), (0, TEXTS[0])]
    got = pack_documents(documents(rows), PATH, most).collect()
    want = []
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k // most, k, len(ids[k:k + most]), zlib.crc32(ids[k:k + most].tobytes())) for k in range(0, len(ids), most)]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= most
    assert len(places) <= sum(r.length for r in got) / most + 2


def test_ids_of_mixed_signs_are_the_tokenizers():
    draw, tokenizer = random.Random(3), Tokenizer.from_file(PATH)
    parts = ["the", "ING", "'s", "'", "<|endoftext|>", "<|", "|>", ".", ",", "(", " ", "  ", "\t", "\n", "\r", "\x1c", "\x85", "\u00a0", "\u2003",
             "İ", "Σ", "ΑΣ", "é", "\u0301", "\u0338", "=", "×", "÷", "µ", "Ⱥ", "ɐ", "12", "²", "日本", "\x00", "_", *map(chr, range(0xC0, 0x250))]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]  # made up for the test
    got = word_tokens(PATH).encode(pa.array([None, *texts]))
    assert got == [b"", *(np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False))]


def test_a_worker_learns_a_word_once_and_merges_plain_ones_itself(monkeypatch):
    asked = []
    monkeypatch.setattr(word_tokens(PATH), "known", {"": b""})
    monkeypatch.setattr(word_tokens(PATH), "by_tokenizer", lambda words: asked.extend(words) or [b""] * len(words))
    for _ in range(2):
        word_tokens(PATH).encode(pa.array(["Plain words, naïve ones... and 1st", "words, 1st", "-" * 99]))
    assert asked == ["1st", "-" * 99]


def test_two_documents_fill_a_gap_best():
    left = Lengths(np.array([3, 3, 5, 8, 9]))
    assert left.best_two(12, 9) == (3, 9)
    assert left.best_two(6, 5) == (3, 3)
    assert left.best_two(5, 0) is None
    assert pack(np.array([6, 5, 4, 4, 3]), 11) == [[0, 1], [3, 2, 4]] or len(pack(np.array([6, 5, 4, 4, 3]), 11)) == 2


def test_random_lengths_need_about_the_least_sequences():
    draw = random.Random(5)
    lengths = np.array([min(2048, int(draw.lognormvariate(5.5, 1.2)) + 1) for _ in range(4000)])
    sequences = pack(lengths, 2048)
    assert sorted(i for s in sequences for i in s) == list(range(4000))
    assert max(lengths[s].sum() for s in sequences) <= 2048
    assert len(sequences) <= np.ceil(lengths.sum() / 2048) + 1


def test_empty_table(documents):
    assert pack_documents(documents([]), PATH).count() == 0
