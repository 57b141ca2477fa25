"""Personal data found in whole tables and in made-up texts, against plain Python."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from stratus.llm import jobs, pii


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(value):
    return re.sub("[^0-9]", "", value)


PLAIN_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda value: all(int(part) <= 255 for part in value.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda value: 14 <= len(digits_of(value)) <= 19 and luhn(digits_of(value))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits_of(value)) <= 15),
}


def plain_spans(text):
    found = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, check)) in enumerate(PLAIN_KINDS.items())
        for match in re.finditer(pattern, text or "")
        if check(match.group())
    ]
    return [span for *_, span in sorted(found)]


def test_base_kinds_equal_plain_python_on_whole_tables(spark, data_dir):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = jobs.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), row.doc_id
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN_KINDS]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 5000])
def test_places_hold_for_any_number_of_matches(spark, count):
    """Made-up addresses after letters that take several bytes."""
    text = "é🙂" + " ".join(f"10.{i % 300}.0.{i % 7} ü" for i in range(count))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string").withColumn("spans", F.lit("x"))
    found = {row.doc_id: row.found for row in pii.find_personal_data(docs, into="found").select("doc_id", pii.span_list(F.col("found")).alias("found")).collect()}
    assert found == {1: ",".join(plain_spans(text)), 2: "", 3: ""}
