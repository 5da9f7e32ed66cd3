import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DRAW = random.Random(12)


def prose(n):
    return " ".join("".join(DRAW.choices("etaoinshr", k=DRAW.randint(2, 8))) for _ in range(n))


@pytest.fixture
def corpus(spark, documents, tmp_path):
    """Writes made-up documents and labels the way a corpus folder holds them."""
    def build(rows, labels):
        documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return build


def test_stages_keep_what_they_should_and_all_of_it_is_packed(spark, corpus):
    good = {i: prose(150) for i in range(0, 120, 2)}
    junk = {i: " ".join([prose(1).upper() + "!!"] * 80) for i in range(1, 120, 2)}
    near = good[10].split()
    near[70] = "changed"
    passage = " ".join(good[20].split()[40:110])
    own = prose(90)
    rows = [*good.items(), *junk.items(), (200, " ".join(near)), (201, good[12]), (201, good[12]), (202, f"{own} {passage}"), (203, None), (None, prose(60)), (None, None)]
    folder = corpus(rows, [(i, int(i % 2 == 0), 0) for i in range(100)] + [(None, 1, 0), (5000, 0, None)])
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        texts.append({r.doc_id: r.text for r in docs.collect()})
    assert not set(junk) & set(texts[0]) and {*good, 200, 201, 202} <= set(texts[0])
    assert {*good, 202} <= set(texts[1]) and not {200, 201} & set(texts[1])
    assert texts[2][202].split() == own.split() and all(texts[2][i] == t for i, t in good.items())
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = sum(len(ids.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sum(r.length for r in packed) == tokens and {r.doc_id for r in packed} == set(texts[2])


def test_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0
