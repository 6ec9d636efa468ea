"""Rows that share ids, ids in even steps and unusual names; calls and pages are made up for the tests."""
import numpy as np

from signalframe.llm import repeats, toolcalls, warc


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "first"), (1, "u", "second"), (2, "u", "second"), (3, "u", "first"), (4, "u", "third")], "page_id long, url string, html string")
    found = {(r.page_id, r.html): r.refers_to for r in warc.with_references(pages).collect()}
    assert found == {(1, "first"): 3, (1, "second"): 2, (2, "second"): None, (3, "first"): None, (4, "third"): None}


def test_ids_in_steps_fill_all_groups():
    ids = np.arange(4000) * 16
    packs = [group for group, _ in repeats._marks(ids, ids, ids + 50, 16)]
    assert sorted(packs) == list(range(16))


def test_both_sides_put_a_document_in_the_same_group(spark):
    ids = [0, 1, 16, -5, 2**40 + 3, None]
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    found = {r.doc: r.bucket for r in repeats._by_group(docs, 16).agg({"doc_id": "collect_list"}).selectExpr("bucket", "explode(`collect_list(doc_id)`) as doc").collect()}
    for i in ids[:-1]:
        own = np.array([i])
        assert [g for g, _ in repeats._marks(own, own, own, 16)] == [found[i]]


def test_names_of_arguments_hold_any_character(spark):
    schema = "conv_id long, turn int, kind string, call_id string, tool string, arguments string, needs array<string>, text string"
    call = lambda name, arguments: (1, 0, "call", name, "t", arguments, None, None)
    messages = spark.createDataFrame([call("a", """{"it's \\"x\\"": 1}"""), call("b", """{"it's \\"x\\"": "1"}"""), call("c", "{}"), call("d", "[1]")], schema)
    parameters = spark.createDataFrame([("t", "it's \"x\"", "integer", True)], "tool string, parameter string, type string, required boolean")
    assert {r.call_id: r.valid for r in toolcalls.linked(messages, parameters).collect()} == {"a": True, "b": False, "c": False, "d": False}
