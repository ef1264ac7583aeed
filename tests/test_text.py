"""Cleaning, flags and sizes on hand-made messages, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from spamsift.functions import text as T

# (input, cleaned, has_url, has_phone, has_email); inputs are made up for the test.
CASES = [
    ("Visit HTTPS://Ex.com/a?b=1, now!", "visit URL now", False, False, False),
    ("문의: 010-2468-1357 (광고)", "문의 PHONE 광고", False, True, False),
    ("mail <a.b@ex.org>.", "mail EMAIL", False, False, True),
    ("me@home", "EMAIL", False, False, False),
    ("call 1588-1234", "call 1588 1234", False, False, False),
    ("1234567890123456", "PHONE 3456", False, True, False),
    ("http://u@ex.kr/01024681357", "URL", True, True, True),
    ("a_x000D_ b", "a_x000d_ b", False, False, False),
    ("Café 50%　off\U0001F600", "café 50 off", False, False, False),
    ("０１０-２４６８-１３５７", "PHONE", False, True, False),
    ("!!!", "", False, False, False),
    (None, "", None, None, None),
]


def test_cleaning_and_flags(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, m string")
    rows = df.select("id", T.normalize_text_expr("m").alias("c"), T.has_url_expr("m").alias("u"),
                     T.has_phone_expr("m").alias("p"), T.has_email_expr("m").alias("e")).orderBy("id").collect()
    for r, (_, cleaned, u, p, e) in zip(rows, CASES):
        assert (r["c"], r["u"], r["p"], r["e"]) == (cleaned, u, p, e)


def test_cleaning_twice_differs(spark):
    # Placeholders come out upper-case, so a second pass lower-cases them.
    df = spark.createDataFrame([("go www.x.kr",)], "m string")
    once = df.select(T.normalize_text_expr("m").alias("c"))
    twice = once.select(T.normalize_text_expr("c")).first()[0]
    assert once.first()[0] == "go URL" and twice == "go url"


def test_sender_normalisation(spark):
    df = spark.createDataFrame([("+82-10-1234-5678 ",), ("010 1234 5678",), ("15990000",)], "s string")
    got = [r[0] for r in df.select(T.normalize_sender_expr("s")).collect()]
    assert got == ["01012345678", "01012345678", "15990000"]
