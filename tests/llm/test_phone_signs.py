"""Phone numbers written with signs between single digits. The numbers are made up."""

from tessera.llm.personal_data import find_personal_data, redact_texts


def test_single_digits_between_signs_are_a_phone_number(spark):
    text = "call +4 (9) (1) (7) (2) (5) (5) (5) (0) now"
    texts = [(1, text), (2, "+4 - 9 - 1 - 7 - 2 - 5 - 5 - 5"), (3, "1 + 2 (3) + 4"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["stop"], s["kind"]) for s in r["base"]] for r in find_personal_data(docs).collect()}
    start, stop = text.index("+"), text.rindex("0") + 1
    assert found == {1: [(start, stop, "phone")], 2: [], 3: [], 4: []}
    masked = {r["doc_id"]: r["text"] for r in redact_texts(docs).collect()}
    assert masked[1] == text[:start] + "[PHONE]" + text[stop:]
    assert masked[4] is None
