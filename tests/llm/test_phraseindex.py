"""Benchmark phrases found through the index against a search of every run of words."""
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from signalframe.llm import phraseindex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrases(items, size: int) -> dict[tuple, set[str]]:
    found: dict[tuple, set[str]] = {}
    for item, text in items:
        own = words(text)
        n = min(size, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            found.setdefault(tuple(own[k:k + n]), set()).add(str(item))
    return found


@pytest.fixture(scope="module")
def corpus():
    """Invented prose with whole, cut, shuffled and split passages of the items."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé1", k=rng.randint(1, 5))) for _ in range(80)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.choice([3, 9, 10, 11, 40]))) for i in range(30)] + [(30, None), (31, " .,"), (32, "one"), (33, prose(30))]
    items.append((34, items[33][1]))
    long_item = items[33][1].split()
    shuffled = long_item[:10]
    rng.shuffle(shuffled)
    texts = [None, "", "...", "one", items[33][1].upper(), prose(20) + "! " + items[33][1] + "? " + prose(5), " ".join(long_item[:9]), " ".join(long_item[3:13]),
             "\n".join(long_item[:15]) + ";;" + " ".join(long_item[8:]), "zz " + " ".join(shuffled) + " zz", " ".join(long_item[:5]), " ".join(long_item[5:10]),
             prose(6000) + " " + items[0][1], *[prose(60) for _ in range(40)]]
    docs = [(None if i == 2 else i // 2 if i < 2 else i, t, "kept") for i, t in enumerate(texts)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [300, phraseindex.BLOCK_BYTES])
def test_found_phrases_equal_a_search_of_all_runs(spark, corpus, block_bytes):
    docs, items = corpus
    index = phraseindex.build_index(spark.createDataFrame(docs, "doc_id long, text string, block string").repartition(2))
    matches = phraseindex.find_phrases(index, spark.createDataFrame(items, "item_id long, text string").repartition(2))
    found = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in phraseindex.contaminated(index, matches).collect())
    known, wanted = phrases(items, phraseindex.PHRASE_WORDS), []
    for doc, text, _ in docs:
        own, hit, names = words(text), set(), set()
        for n in {len(p) for p in known}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in known:
                    hit |= set(range(k, k + n))
                    names |= known[tuple(own[k:k + n])]
        wanted.append((str(doc), len(own), len(hit), sorted(names)))
    assert found == sorted(wanted)


def test_near_matches_take_words_in_any_order_within_one_document(spark, corpus):
    docs, items = corpus
    index = phraseindex.build_index(spark.createDataFrame(docs, "doc_id long, text string, block string").coalesce(1))
    matches = phraseindex.find_phrases(index, spark.createDataFrame(items[33:34], "item_id long, text string"))
    near = {r.doc_id for r in matches.where("not exact").collect()}
    assert {5, 8, 9} <= near
    # the first ten words, divided between two neighbouring documents
    assert not near & {10, 11}


def test_blocks_keep_every_row(monkeypatch):
    monkeypatch.setattr(phraseindex, "BLOCK_BYTES", 10)
    batches = [pa.record_batch([pa.array(t)], names=["text"]) for t in (["a" * 4, "b" * 4, "c" * 4], ["d" * 30], ["", None, "e"])]
    blocks = [t["text"].to_pylist() for t in phraseindex._blocks_of(iter(batches))]
    assert [t for b in blocks for t in b] == ["a" * 4, "b" * 4, "c" * 4, "d" * 30, "", None, "e"]
    assert all(len(b) == 1 or sum(len(t or "") for t in b) <= 10 for b in blocks)


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = " ".join(["word", "other", "é1"] * 50).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = phraseindex.word_hashes(data, offsets)[0]
    monkeypatch.setattr(phraseindex, "_PART", 16)
    assert (phraseindex.word_hashes(data, offsets)[0] == whole).all() and len(set(whole.tolist())) == 3


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    index = phraseindex.build_index(docs)
    assert phraseindex.contaminated(index, phraseindex.find_phrases(index, items)).count() == 0
    index = phraseindex.build_index(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert phraseindex.contaminated(index, phraseindex.find_phrases(index, items)).first().n_words == 2
