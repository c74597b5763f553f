"""The pipeline on documents with missing and repeated ids. All texts are invented for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose
from tremolo.llm.common import stored


def test_rows_without_an_own_id_pass_all_stages(spark, documents):
    ids = [*range(10, 60), None, None, None, 20, 20]
    docs = documents([(d, f"The {prose(i, 90 + i)}.") for i, d in enumerate(ids)])
    beginnings = {(r["doc_id"], r["text"][:60]) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        # The mix may take the beginning of a document once more.
        assert {(r["doc_id"], r["text"][:60]) for r in docs.collect()} >= beginnings
    pieces = corpus_pipeline.packed(spark, docs, "").where("piece = 0")
    assert sorted(r["doc_id"] or 0 for r in pieces.collect()) == sorted(r["doc_id"] or 0 for r in docs.collect())


def test_own_columns_pass_unchanged(documents):
    rows = documents([(i, f"The {prose(i, 90 + i)}.\n{prose(1, 30)}\nEnd {i}.") for i in range(10, 50)])
    docs = rows.selectExpr("*", "7 as row_number", "doc_id + 1000 as n_lines", "'own' as n_removed", "0.5 as removed_chars", "doc_id as `order`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(docs.sparkSession, docs, ""), "stage")
    got = docs.collect()
    assert {r["doc_id"] for r in got} == set(range(10, 50))
    assert all((r["row_number"], r["n_lines"], r["n_removed"], r["order"]) == (7, r["doc_id"] + 1000, "own", r["doc_id"]) for r in got)
