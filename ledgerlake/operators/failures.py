"""Dead-letter table of messages whose model calls failed.

A message stays here while it has failures and no successful stage-2 reply.
Its error class decides how often it may be retried and how long to wait:
daily-quota and rate-limit errors get 999 attempts (waiting 5,400 s, or the
hinted wait plus 15 s, else 60 s); other errors get 5 attempts with exponential
backoff capped at an hour. Everything is one aggregate per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

RATE_LIMIT_ATTEMPTS = 999
OTHER_ATTEMPTS = 5
DAILY_WAIT_S = 5400
RATE_WAIT_S = 60
HINT_MARGIN_S = 15
BACKOFF_BASE_S = 60
BACKOFF_CAP_S = 3600

_HINT = r"try again in\s*(?:(\d+)h)?(?:(\d+)m(?!s))?(?:(\d+(?:\.\d+)?)s)?"


def _hinted_wait(err: Column) -> Column:
    h = F.regexp_extract(err, _HINT, 1)
    m = F.regexp_extract(err, _HINT, 2)
    s = F.regexp_extract(err, _HINT, 3)
    found = err.rlike(_HINT) & ((h != "") | (m != "") | (s != ""))
    secs = (
        F.coalesce(h.try_cast("double"), F.lit(0.0)) * 3600
        + F.coalesce(m.try_cast("double"), F.lit(0.0)) * 60
        + F.coalesce(s.try_cast("double"), F.lit(0.0))
    )
    return F.when(found, F.floor(secs).cast("int") + HINT_MARGIN_S)


def failure_summary(replies: DataFrame) -> DataFrame:
    """Per message: distinct failed attempts, last error and whether a stage-2 reply succeeded."""
    failed = F.col("error").isNotNull()
    return replies.groupBy("account_id", "message_id").agg(
        F.count_distinct(F.when(failed, F.col("attempt"))).cast("int").alias("failures"),
        F.max_by(F.col("error"), F.when(failed, F.struct("attempt", "replied_at"))).alias("last_error"),
        F.bool_or((F.col("stage") == 2) & F.col("reply_text").isNotNull()).alias("_ok"),
    )


def classify_failures(summary: DataFrame) -> DataFrame:
    """Dead-letter rows from per-message failure summaries."""
    rows = summary.filter((F.col("failures") > 0) & ~F.coalesce(F.col("_ok"), F.lit(False)))
    low = F.lower(F.col("last_error"))
    klass = (
        F.when(low.contains("tokens per day") | low.contains("tpd"), "DAILY_LIMIT")
        .when(low.contains("429") | low.contains("rate limit"), "RATE_LIMIT")
        .otherwise("OTHER")
    )
    rows = rows.withColumn("error_class", klass)
    limit = F.when(F.col("error_class") == "OTHER", OTHER_ATTEMPTS).otherwise(RATE_LIMIT_ATTEMPTS)
    state = F.when(F.col("failures") >= limit, "DEAD").otherwise("RETRY")
    backoff = F.least(F.lit(BACKOFF_CAP_S), F.lit(BACKOFF_BASE_S) * F.pow(F.lit(2), F.col("failures") - 1)).cast("int")
    wait = (
        F.when(F.col("error_class") == "DAILY_LIMIT", F.lit(DAILY_WAIT_S))
        .when(F.col("error_class") == "RATE_LIMIT", F.coalesce(_hinted_wait(F.col("last_error")), F.lit(RATE_WAIT_S)))
        .otherwise(backoff)
    )
    return rows.select(
        "account_id", "message_id", "failures", "last_error", "error_class", state.alias("state"),
        F.when(state == "DEAD", F.lit(None)).otherwise(wait).cast("int").alias("retry_after_s"),
    )


def quarantine_failures(replies: DataFrame) -> DataFrame:
    return classify_failures(failure_summary(replies))


def quarantine_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_failures(read_table(spark, root, "model_replies"))


def append_dead_letters(dead_letters: DataFrame, path: str, run_id: str) -> None:
    """Append one run's dead-letter rows, tagged with the run, to the dead-letter table at ``path``.

    Rows keep their message id, so replayable ones can be joined back to messages.
    """
    dead_letters.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)


QUARANTINE_FAILURES_SQL = f"""
WITH s AS (
  SELECT account_id, message_id, CAST(count(DISTINCT attempt) FILTER (WHERE error IS NOT NULL) AS INT) AS failures,
    arg_max(error, (attempt, replied_at)) FILTER (WHERE error IS NOT NULL) AS last_error,
    bool_or(stage = 2 AND reply_text IS NOT NULL) AS ok
  FROM model_replies GROUP BY 1, 2),
c AS (
  SELECT *, CASE WHEN contains(lower(last_error), 'tokens per day') OR contains(lower(last_error), 'tpd') THEN 'DAILY_LIMIT'
    WHEN contains(lower(last_error), '429') OR contains(lower(last_error), 'rate limit') THEN 'RATE_LIMIT' ELSE 'OTHER' END AS error_class
  FROM s WHERE failures > 0 AND NOT coalesce(ok, FALSE)),
h AS (
  SELECT *, regexp_extract(last_error, '{_HINT.replace("(?!s)", "")}', ['h', 'm', 's']) AS hint,
    CASE WHEN failures >= CASE WHEN error_class = 'OTHER' THEN 5 ELSE 999 END THEN 'DEAD' ELSE 'RETRY' END AS state FROM c)
SELECT account_id, message_id, failures, last_error, error_class, state,
  CAST(CASE WHEN state = 'DEAD' THEN NULL
       WHEN error_class = 'DAILY_LIMIT' THEN 5400
       WHEN error_class = 'RATE_LIMIT' THEN coalesce(
         CASE WHEN hint.h <> '' OR hint.m <> '' OR hint.s <> '' THEN
           CAST(floor(coalesce(TRY_CAST(hint.h AS DOUBLE), 0) * 3600 + coalesce(TRY_CAST(hint.m AS DOUBLE), 0) * 60
             + coalesce(TRY_CAST(hint.s AS DOUBLE), 0)) AS INT) + 15 END, 60)
       ELSE least(3600, 60 * pow(2, failures - 1)) END AS INT) AS retry_after_s
FROM h
"""
