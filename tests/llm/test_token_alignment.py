import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.byte_pairs import byte_letters
from salesmart.llm.token_alignment import align_documents, pair_counts, score_links, shared_ends
from salesmart.llm.storage import stored

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["Neighbouring tokens, and other tokens.", "", None, "  two  blanks \n\n\t and a line ", "naïve 日本語 😀 x", "a▁b is spelt another way",
         "<|endoftext|> and <s> are plain text", "-" * 3000, "Neighbouring tokens, and other tokens.", "z", "tokens " * 500]


def brute(texts):
    """Groups and scores from every pair of overlapping tokens."""
    a_model, b_model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters, rows, held = byte_letters(), [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            rows.append((0, 0, "", []))
            continue
        spans = []
        for tokens in (a, b):
            end, side = 0, []
            for i, t in tokens:
                side.append((i, end, end := end + len(t)))
            spans.append(side)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
                          for start, end in zip([0, *cuts], cuts))
        held.update(set(links))
        rows.append((len(a), len(b), groups, links))
    highest = {}
    for (i, _), n in held.items():
        highest[i] = max(highest.get(i, 0), n)
    return [(n_a, n_b, groups.count("|"), groups, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links))
            for n_a, n_b, groups, links in rows]


def aligned(docs):
    result = stored(align_documents(docs, BYTES, PIECES))
    return score_links(result, pair_counts(result)).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")


def test_groups_and_scores_equal_brute_force(documents):
    draw = random.Random(2)
    words = ["token", "izer", " the", "\n", "é", "over", "lapping", " 12", "...", "日", "  "]
    texts = TEXTS + ["".join(draw.choice(words) for _ in range(draw.randrange(1, 60))) for _ in range(60)]
    got = {r.doc_id: tuple(r)[1:] for r in aligned(documents(enumerate(texts)).repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_missing_ids_and_repeated_rows_count_as_documents(documents):
    rows = aligned(documents([(1, "one text"), (1, "one text"), (None, "one text")])).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}


def test_shared_ends_are_found_wherever_they_lie():
    draw = np.random.default_rng(4)
    for n in (1, 2, 3, 10, 400):
        for share in (0.0, 0.01, 0.3, 1.0):
            ends = np.unique(draw.integers(1, 10 * n, n)) * 2
            others = np.unique(np.r_[np.where(draw.random(len(ends)) < share, ends, ends - 1), ends[-1]])
            assert shared_ends(ends, others).tolist() == np.flatnonzero(np.isin(ends, others)).tolist()


def test_empty_table(documents):
    assert aligned(documents([])).count() == 0
