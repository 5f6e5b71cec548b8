"""Where names end, and secrets in very long lines. All names and secrets are made up."""

import time

from stridecast.llm.pii import replace_personal_data


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_names_end_where_another_or_something_else_begins(spark):
    couple, office, three, four = replaced(
        spark, "Mr. Karl Weber Mrs. Anna Schmidt", "Mr. Karl Weber Berlin Office called. Berlin is big.",
        "Frau Anna Maria Schmidt und Mr. J. R. R. Tolkien", "Señora María José García López vino")
    assert "Mrs." in couple and not {"Karl", "Weber", "Anna", "Schmidt"} & set(couple.split())
    assert office.endswith(" Berlin Office called. Berlin is big.") and "Weber" not in office
    assert not any(name in three for name in ("Anna", "Maria", "Schmidt", "Tolkien"))
    assert not any(name in four for name in ("María", "José", "García", "López")) and four.endswith(" vino")


def test_an_unclosed_quote_takes_time_in_line_with_its_length(spark):
    begin = time.monotonic()
    text, = replaced(spark, 'password="' + "a - " * 250_000)
    assert text.startswith('password="') and time.monotonic() - begin < 120
