"""Personal data against Python's regular expressions. All addresses and numbers
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from cadence.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def brute_force(text: str) -> str:
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text) if passes(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_base_spans_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["a@b.com", "x_y@", "@", "1.2.3.4", "256.1.1.1", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (212) 555-0123", "+49.30.1", "é", "\U0001f600", "\n", " ", ".", "-", "7", "42", "b.c", "%%", "+", "(", "a.b@c-d.e.f."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += ["1.2.3.4 " * 700 + "\U0001f600 a@b.co", "a" * 30_000, "1" * 30_000, "a." * 20_000 + "@", "x@" + "a." * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id bigint, text string, kind int")
    found = personal_data.personal_spans(docs)
    rows = found.select("doc_id", personal_data.span_list("base").alias("base"), personal_data.span_list("spans").alias("spans"))
    for r in rows.collect():
        expected = brute_force((texts[r.doc_id] if r.doc_id < len(texts) else "") or "")
        assert r.base == expected, texts[r.doc_id][:200]
        assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))


def test_counts_of_each_kind(spark, tmp_path):
    texts = ["a@b.com c@d.org e@f.net 1.2.3.4", "+1 (212) 555-0123, 4111 1111 1111 1111 or 4111-1111-1111-1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.documents_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(3, 1, 0, 0), (0, 0, 2, 1), (0, 0, 0, 0)]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(brute_force(t or "").encode()).hexdigest() for t in texts]


def test_loose_forms_are_added_by_their_votes(spark):
    texts = ["mail jo (at) example (dot) com now", "call (212) 555-0123", "order x123-456-7890"]
    texts += [f"mail user{i}@example.com or call +1 (212) 555-{1000 + i}" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = personal_data.personal_spans(docs).select("doc_id", personal_data.span_list("spans").alias("spans"))
    found = {r.doc_id: r.spans for r in rows.collect()}
    assert found[0] == "email:5:30"
    assert found[1] == "phone:5:19"
    assert found[2] == ""


def test_empty_table(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_digest_of_no_spans():
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
