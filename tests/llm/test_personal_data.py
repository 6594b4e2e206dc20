"""Personal data found from anchors, against whole-text patterns. All persons, numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from fuelcast.llm import personal_data
from tests.llm.frames import no_documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, found: str) -> bool:
    number = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return 14 <= len(number) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(number) <= 15


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    order = list(PATTERNS)
    found = [(m.start(), order.index(kind), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if is_valid(kind, m[0])]
    return [(start, order[kind], end) for start, kind, end in sorted(found)]


def base_spans(text: str) -> list[tuple[int, str, int]]:
    return [(s, personal_data.KINDS[k], e) for s, k, e in personal_data.personal_spans(text) if k < 4]


def added(text: str) -> list[tuple[str, str]]:
    return [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.personal_spans(text) if k >= 4]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(
    ["1", "20", "9", "255", "256", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "é", "_", "4111111111111111", "+4930123456"]),
    max_size=30).map("".join))
def test_finds_equal_whole_text_patterns(text):
    assert base_spans(text) == plain_spans(text)


def test_announced_numbers_and_logins():
    assert added("my IBAN: DE89 3704 0044 0532 0130 00 BIC") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert added("my IBAN: DE88 3704 0044 0532 0130 00") == []
    assert added("Passport no. C0123456, account number 4417 2209 31") == [("account", "C0123456"), ("account", "4417 2209 31")]
    assert added("on account of 150000 people; accounts: 123456789; discount: 123456789") == []
    assert added("see ftp://ann:pw@files.example.com:21/x and https://example.com/a@b") == [
        ("login", "ftp://ann:pw@files.example.com:21")]


def test_time_grows_with_the_length_only():
    for text in ("a" * 400_000, "1" * 400_000, "1.1 " * 100_000, "a@" * 200_000, "+1(" * 130_000, "1.1.1." * 70_000,
                 "account: " * 40_000, "://" * 130_000):
        start = time.time()
        personal_data.personal_spans(text)
        assert time.time() - start < 20


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumnRenamed("size", "personal")
    found = personal_data.with_personal_data(docs)
    assert found.columns == docs.columns and found.count() == docs.count()
    assert found.where("text is null or text = ''").selectExpr("sum(size(personal))").first()[0] == 0
    assert personal_data.with_personal_data(no_documents(spark)).count() == 0


def test_report_digests(spark, tmp_path):
    texts = {1: "é ann.lee@mail.example.com, 10.0.0.7 or +1 (564) 555-4526", 2: None, 3: "4111 1111 1111 1111", 4: "300.1.1.1"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.personal_data_report(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert tuple(row) == (row.doc_id, *(sum(k == kind for _, k, _ in spans) for kind in PATTERNS),
                              hashlib.sha256(listed.encode()).hexdigest(), listed)
