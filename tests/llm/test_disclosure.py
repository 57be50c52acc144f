from __future__ import annotations

import hashlib
import os
import re

from spendcast.llm.disclosure import apart, document_personal_data, find_personal_data, described, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(out))


def test_patterns_equal_a_plain_search(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = _expected(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("term")) == expected


def test_odd_texts(spark):
    # Addresses and numbers are made up for the test.
    texts = [None, "", "😀 a@b.c_d@e.f a@b@c.d", "1.2.3.4.5.6.7.8 256.1.1.1 0000001.2.3.4", "9" * 20_000 + "@", "x" * 30_000, "+1 (222) 555-0100... 4111 1111-11111111 4111111111111112", "+" * 500 + "1 2", "a@b.co " * 300]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r["out"] for r in found.select("row.doc_id", described(found["spans"]).alias("out")).collect()}
    assert rows == {k: _expected(t or "") for k, t in enumerate(texts)}
    clean = {r["doc_id"]: r for r in sanitised(found).collect()}
    assert clean[0]["text"] is None and clean[1]["text"] == "" and clean[0]["spans"] == "s"
    assert clean[2]["text"] == "😀 [email][email] a@[email]"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_a_text_with_very_many_addresses(spark):
    # Addresses are made up for the test.
    text = "".join(f"né{k}@b.co 1.2.3.{k % 300}, " for k in range(20_000))
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.select(described(found["spans"])).head()[0] == _expected(text)
    expected = re.sub(r"(?<![0-9.])1\.2\.3\.([0-9]+)", lambda m: "[ip]" if int(m[1]) < 256 else m[0], re.sub(r"[0-9]+@b\.co", "[email]", text))
    assert sanitised(found).head()["text"] == expected


def test_words_that_give_a_value_away(spark):
    # "Quillon" stands only beside one made-up address, in different sentences; "report" stands everywhere.
    rows = [f"report {k}a: Quillon can be reached at q.one@example.com, says note {k}b" for k in range(6)]
    rows += ["report from Petra, p.two@example.com"] * 9 + [f"another report about item{k}" for k in range(400)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in sanitised(found).collect()}
    assert "Quillon" not in clean[0] and "[term]" in clean[0] and clean[0].startswith("report")
    assert clean[7] == "report from Petra, [email]"  # one sentence, copied
    assert clean[100] == rows[100]


def test_copies_and_distance_do_not_hide_a_telling_word(spark):
    # Names and addresses are made up for the test.
    far = " ".join(["and so on"] * 30)
    rows = [f"Quillon wrote note {k}a. {far} Reach q.one@example.com for {k}b" for k in range(6)]
    rows += [rows[0]] * 300 + [f"another report about item{k}" for k in range(400)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in sanitised(found).collect()}
    assert all(clean[k].startswith("[term] ") for k in range(306))


def test_a_telling_word_is_found_without_its_value(spark):
    # Names and addresses are made up for the test.
    rows = [f"report {k}a: Quillon can be reached at q.one@example.com, says note {k}b" for k in range(6)]
    rows += ["Yesterday QUILLON was here"] + [f"another report about item{k}" for k in range(400)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in sanitised(found).collect()}
    assert clean[6] == "Yesterday [term] was here"


def test_few_texts_move_for_a_join_with_few_keys(spark):
    rows, keys = spark.range(20_000).withColumnRenamed("id", "key"), spark.range(0, 20_000, 50).withColumnRenamed("id", "key")
    without, others = ({r["key"] for r in part.collect()} for part in apart(rows, keys))
    assert without | others == set(range(20_000)) and not without & others
    assert set(range(0, 20_000, 50)) <= others and len(others) < 500
    assert [part.count() for part in apart(rows, keys.limit(0))] == [20_000, 0]
