"""All stages of the corpus pipeline, one after the other, on made-up documents with odd rows among them."""
import random

import pytest

import corpus_pipeline
from signalframe.llm import pieces
from signalframe.storage import spool


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    copied, junk = prose(80), " ".join("".join(rng.choices("#$%&*", k=6)) for _ in range(60))
    edited = copied.replace(" ", "  ", 3) + " one more"
    # the password is made up for this test
    rows = [(i, prose(60), "ab"[i % 2]) for i in range(40)]
    rows += [(100, copied, "a"), (101, copied, "b"), (102, edited, None), (103, copied, "a"), (103, copied, "a"), (None, prose(50), "a"), (104, None, "b"), (105, "", None),
             (106, junk, "a"), (107, prose(50) + " password = 'correcthorsebattery' " + prose(10), "b"), (108, prose(50), "a"), (108, prose(50), "a"), (109, prose(30_000), "a")]
    rows.append(rows[-2])
    folder = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i != 106), 0) for i in (*range(40), 100, 101, 102, 103, 106, 107, 108, 109)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_keeps_columns_and_does_its_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = after[name] = spool(stage(spark, docs, tables))
        if len(after) < len(corpus_pipeline.STAGES):
            assert docs.columns == columns
    good, distinct, masked, mixed, encoded = after.values()
    ids = lambda d: sorted((r.doc_id for r in d.select("doc_id").collect()), key=lambda i: (i is None, i))
    assert ids(good) == [*range(40), 100, 101, 102, 103, 103, 107, 108, 108, 108, 109, None]
    # one of the copies, and both of the different texts that share an id
    assert ids(distinct) == [*range(40), 100, 107, 108, 108, 109, None]
    assert masked.where("text like '%correcthorsebattery%'").count() == 0 and ids(masked) == ids(distinct)
    assert set(ids(mixed)) <= set(ids(masked))
    assert encoded.where("not round_trip").count() == 0 and encoded.count() == mixed.count()
    codec = pieces.PieceCodec(pieces.read_model())
    texts = {r.text for r in mixed.collect()}
    assert {codec.decode(r.ids) for r in encoded.collect()} == texts


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_neighbouring_pieces_are_tried_once_though_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_CHARACTERS", 0)
    codec = pieces.PieceCodec(pieces.read_model())
    text = "The quick  brown fox, again and again \n jumps over ▁ it "
    ids = codec.encode(text)
    tried = []
    monkeypatch.setattr(codec, "side_by_side", lambda *pair: tried.append(pair))
    assert codec.encode(text) == ids and codec.decode(ids) == text
    assert not tried
