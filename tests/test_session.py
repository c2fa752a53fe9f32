"""Settings that jobs give to a session."""

from __future__ import annotations

from visitlens.session import WHOLE_TEXTS, WIDE_ROWS, prepare
from visitlens.sources.tables import RawTables


def test_reading_tables_prepares_the_session_but_keeps_what_was_set(spark, tmp_path):
    size, hashed = WIDE_ROWS
    session = spark.newSession()
    session.conf.set(hashed, "1MB")
    RawTables(session, str(tmp_path))
    assert session.conf.get(size) == "8000"
    assert session.conf.get(hashed) == "1MB"


def test_few_whole_texts_go_through_python_at_once(spark):
    session = spark.newSession()
    prepare(session, WHOLE_TEXTS)
    sizes = session.range(3000, numPartitions=1).mapInArrow(lambda bs: (b.slice(0, 1) for b in bs), "id long")
    assert sizes.count() == 3
