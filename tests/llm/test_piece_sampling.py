import os

from sentencepiece import SentencePieceProcessor

from salesmart.llm.piece_sampling import decode_documents, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Merging the neighbouring characters of words, word by word.", "", None, "  two  blanks \n\n\t and a line ",
         "naïve 日本語 😀 \u0000 ▁ x▁y", "a" * 700, "the " * 3000, "   "]


def test_without_dropout_the_ids_are_the_models_own(documents):
    model = SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r.ids for r in encode_documents(documents(enumerate(TEXTS)), MODEL, dropout=0).collect()}
    for i, text in enumerate(TEXTS):
        if text is None:
            assert got[i] is None
        elif "▁" not in text and "\0" not in text:
            assert got[i] == model.encode(text)


def test_every_segmentation_decodes_to_the_text(documents):
    docs = documents([*enumerate(TEXTS), (None, "no id")])
    for dropout in (0.0, 0.1, 0.5, 1.0):
        rows = decode_documents(encode_documents(docs, MODEL, dropout, seed=3), MODEL).collect()
        assert {r.doc_id: r.text for r in rows} == {**dict(enumerate(TEXTS)), None: "no id"}


def test_segmentations_vary_with_the_seed_and_the_document_only(documents):
    text = TEXTS[0]
    docs = documents([(1, text), (2, text), (1, text)])
    ids = lambda seed: sorted((r.doc_id, r.ids) for r in encode_documents(docs, MODEL, 0.3, seed).collect())
    first = ids(1)
    assert first == ids(1) and first[0] == first[1]
    assert first[0][1] != first[2][1] and first != ids(2)


def test_empty_table(documents):
    assert decode_documents(encode_documents(documents([]), MODEL), MODEL).count() == 0
