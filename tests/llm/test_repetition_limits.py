"""Documents that pass the base rule, but repeat longer stretches of their own words."""

from quarry.llm.repetition import document_repetition


def test_repeated_passages_decide_whether_a_document_stays(spark, scratch):
    words = [f"w{i}" for i in range(200)]
    texts = {
        "plain": words,
        "one short repeat": words[:192] + words[:8],
        "two short repeats": words[:184] + words[:8] + words[20:28],
        "one longer repeat": words[:189] + words[:11],
    }
    rows = [(i, " ".join(text)) for i, text in enumerate(texts.values())]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {list(texts)[r.doc_id]: r for r in document_repetition(spark, scratch).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {name: r.kept for name, r in found.items()} == {
        "plain": True, "one short repeat": True, "two short repeats": False, "one longer repeat": False}
