"""Message intake and stored receipt pages.

Intake admits messages of allowed senders, collapses redelivered copies and tags
each message as text, URL or PDF. Pages are reduced to plain text lines with
regular expressions in the JVM; only decoding of HTML character references runs
in Python, as an Arrow-batched pandas UDF over the already-stripped text, because
Spark has no built-in for the full HTML5 entity table.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.sources.tables import read_table


def intake_messages(messages: DataFrame, allowed_ids=()) -> DataFrame:
    """One row per (account_id, id) of allowed senders, tagged and accepted or rejected.

    ``allowed_ids`` is a list of account ids (empty allows every account) or a
    one-column DataFrame of them, which is joined rather than collected.
    """
    rows = messages.dropDuplicates()
    if isinstance(allowed_ids, DataFrame):
        allowed = allowed_ids.select(F.col(allowed_ids.columns[0]).alias("account_id")).distinct()
        rows = rows.join(allowed, "account_id", "left_semi")
    elif allowed_ids:
        rows = rows.filter(F.col("account_id").isin([int(a) for a in allowed_ids]))
    rows = rows.dropDuplicates(["account_id", "id"])
    text = F.col("received_text")
    kind = (
        F.when(F.col("is_pdf"), "PDF")
        .when(text.startswith("http://") | text.startswith("https://"), "URL")
        .otherwise("TEXT")
    )
    accepted = F.when(F.col("is_pdf"), text.isNotNull() & (F.regexp_replace(text, r"\s", "") != "")).otherwise(
        text.isNotNull()
    )
    return rows.select("account_id", "id", kind.alias("kind"), F.coalesce(accepted, F.lit(False)).alias("accepted"),
                       "created_at")


def intake_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return intake_messages(read_table(spark, root, "messages"))


@F.pandas_udf(StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else html.unescape(t))


def page_text(markup: Column) -> Column:
    """Visible text lines of an HTML page, trimmed, blank lines dropped, joined by newlines."""
    s = F.regexp_replace(markup, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    s = F.regexp_replace(s, r"(?s)<!--.*?-->", "")
    s = F.regexp_replace(s, r"<[^>]+>", " ")
    s = F.when(s.contains("&"), _unescape(s)).otherwise(s)
    lines = F.transform(F.split(s, r"\r\n|\r|\n"), lambda ln: F.regexp_replace(ln, r"(?U)^\s+|\s+$", ""))
    return F.when(markup.isNotNull(), F.array_join(F.filter(lines, lambda ln: ln != ""), "\n"))


def pages_to_text(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))


def pages_to_text_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_to_text(read_table(spark, root, "pages"))


INTAKE_MESSAGES_SQL = """
SELECT account_id, id,
  CASE WHEN is_pdf THEN 'PDF'
       WHEN starts_with(received_text, 'http://') OR starts_with(received_text, 'https://') THEN 'URL'
       ELSE 'TEXT' END AS kind,
  coalesce(CASE WHEN is_pdf THEN received_text IS NOT NULL AND regexp_replace(received_text, '\\s', '', 'g') <> ''
                ELSE received_text IS NOT NULL END, FALSE) AS accepted,
  created_at
FROM (SELECT DISTINCT * FROM messages)
"""
