"""Forms of personal data in several countries. All values are made up for the test or published as examples."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from visitlens.llm import pseudonyms

VALUES = [
    "25/12/2020", "12/25/2020", "+49 30 1234567", "+33 6 12 34 56 78", "+1 555 123 4567", "+15551234567", "+49 (0)30/1234567", "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "2223000048400011", "3782 822463 10005", "3782-822463-10005",
]
OTHERS = ["32/12/2020", "DE88 3704 0044 0532 0130 00", "3782 822463 10006", "+12 34", "2223000048400012"]


def test_common_forms_are_replaced_and_come_back(spark):
    texts = [f"so {v} BIC, and" for v in VALUES + OTHERS] + ["+33 6 12 34 56 78 4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key").orderBy("doc_id")
    rows = hidden.collect()
    assert [r["n_values"] for r in rows] == [1] * len(VALUES) + [0] * len(OTHERS) + [2]
    for r, text in zip(rows, texts, strict=True):
        assert (r["text"] == text) == (r["n_values"] == 0)
        assert [c.isdigit() for c in r["text"]] == [c.isdigit() for c in text]
    assert rows[2]["text"].startswith("so +49 ") and rows[5]["text"].startswith("so +1") and rows[7]["text"].startswith("so DE")
    assert [r["text"] for r in pseudonyms.pseudonymize(hidden, "key", restore=True).orderBy("doc_id").collect()] == texts


def test_late_days_get_different_late_days(spark):
    days = spark.range(0, 150_000, 37).select("id", F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    days = days.filter("day(day) > 12").select("id", F.date_format("day", "dd/MM/yyyy").alias("text"))
    hidden = pseudonyms.pseudonymize(days, "key", "id").checkpoint()
    assert hidden.select("text").distinct().count() == days.count() == hidden.filter("int(left(text, 2)) > 12 AND n_values = 1").count()
    assert pseudonyms.pseudonymize(hidden, "key", "id", restore=True).select("id", "text").exceptAll(days).count() == 0


def test_the_key_is_asked_for_and_hidden(spark, capsys):
    docs = spark.createDataFrame([(1, "born 1980-05-17")], "doc_id long, text string")
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(docs, "")
    pseudonyms.pseudonymize(docs, "made up").explain("extended")
    plan = capsys.readouterr().out
    assert "(redacted)" in plan and not re.search(pseudonyms.SECRET + "[0-9a-f]", plan)


def test_dates_stay_near_their_time(spark):
    born = spark.range(0, 30_000, 11).select("id", F.date_add(F.lit("1940-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    for form in ("yyyy-MM-dd", "dd/MM/yyyy"):
        text = born.select("id", F.date_format("day", form).alias("text"))
        new = pseudonyms.pseudonymize(text, "key", "id").join(born, "id").filter("text NOT LIKE '__/__/____' OR day(day) > 12")
        far = new.select(F.max(F.abs(F.datediff(F.to_date("text", form), "day")))).first()[0]
        assert 1000 < far < 3700
