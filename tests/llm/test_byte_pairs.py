import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.byte_pairs import BLOCK, WINDOW, ByteTokenizer, decode_documents, encode_documents, lookahead

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "   ", "We'll see:  two  blanks \n\n\t and a line ", "x<|endoftext|> y<|endoftext|>", "naïve 日本語 😀 \u0000 ՘a",
         "guaranteeing" * 3000, "-" * 70000 + "x", " " * (WINDOW + 5) + "a", "a" * WINDOW + "'" + "ll", "the end\n" * 20000]


@pytest.fixture(scope="module")
def model():
    return ByteTokenizer(MODEL)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


def test_ids_and_texts_are_the_librarys_own(documents, library):
    docs = documents([*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])])
    rows = decode_documents(encode_documents(docs, MODEL), MODEL).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert row.text == text
        assert row.ids == (None if text is None else library.encode(text, add_special_tokens=False).ids)


def test_broken_characters_decode_as_in_the_library(model, library):
    ids = library.encode("日本 😀é", add_special_tokens=False).ids
    for part in (ids[1:], ids[:-1], ids[::-1], ids[::2]):
        assert model.decode(part) == library.decode(part, skip_special_tokens=False)


def test_long_words_stream_to_the_same_ids_whatever_the_blocks(model, library):
    draw = random.Random(5)
    for _ in range(20):
        word = "".join(draw.choice(["guarantee", "ing", "er", "the", "in", "a", "s"]) for _ in range(draw.randrange(3000)))
        coded, blocks = word.encode(), []
        while sum(map(len, blocks)) < len(coded):
            start = sum(map(len, blocks))
            blocks.append(coded[start:start + draw.randrange(1, BLOCK)])
        parts = [*model.stream(blocks)]
        assert np.concatenate([np.zeros(0, int), *parts]).tolist() == library.encode(word, add_special_tokens=False).ids
        waiting = len(coded) - sum(len(model.bytes_of[i]) for part in parts[:-1] for i in part.tolist())
        assert waiting <= model.lookahead + 128  # no more waits than the lookahead and one symbol


def merged(word, merges):
    parts = list(word)
    for left, right in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (left, right):
                parts[i:i + 2] = [left + right]
            i += 1
    return parts


def test_nothing_changes_further_left_than_the_lookahead():
    """Random small merge lists: whatever follows a prefix, its symbols that end before the lookahead stay."""
    draw = random.Random(9)
    for _ in range(60):
        symbols, merges = list("abc"), []
        while len(merges) < 8:
            pair = draw.choice(symbols), draw.choice(symbols)
            if "".join(pair) not in symbols:
                merges.append(pair)
                symbols.append("".join(pair))
        reach = lookahead(merges)
        for _ in range(40):
            prefix = "".join(draw.choice("abc") for _ in range(reach + 12))
            final, end = [], 0
            for part in merged(prefix, merges):
                end += len(part)
                if end <= len(prefix) - reach:
                    final.append(part)
            for _ in range(5):
                longer = merged(prefix + "".join(draw.choice("abc") for _ in range(12)), merges)
                assert longer[:len(final)] == final


def test_empty_table(documents):
    assert decode_documents(encode_documents(documents([]), MODEL), MODEL).count() == 0
