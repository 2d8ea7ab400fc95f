"""Card registry rules: exact lookup, fuzzy resolution, invoice cycles and upserts.

The registry grows with accounts (about two cards each), so it is joined on
(account_id, keys) like any other table; AQE broadcasts it only when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import invoice_due_date, invoice_due_date_sql
from ledgerlake.functions.text import strict_name
from ledgerlake.sources.tables import read_table


def _variant_key(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def card_lookup(credit_cards: DataFrame) -> DataFrame:
    """One registry row per (account, lower-cased bank, lower-cased variant): the lowest id."""
    keyed = credit_cards.select(
        "account_id",
        F.lower(F.col("bank")).alias("_bank"),
        _variant_key(F.col("variant")).alias("_variant"),
        F.struct(F.col("id").alias("card_id"), "closing_day", "due_day").alias("_card"),
    )
    return keyed.groupBy("account_id", "_bank", "_variant").agg(F.min("_card").alias("_card")).select(
        "account_id", "_bank", "_variant", "_card.card_id", "_card.closing_day", "_card.due_day"
    )


def attach_card_rules(transactions: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Add ``card_id``, ``closing_day`` and ``due_day`` of each transaction's registered card.

    Bank and variant match ignoring case, a NULL variant counting as ''. The
    result keeps every transaction column; unmatched rows get NULLs. Rows
    without a card never take part in the join: they would all hash to one key
    per account, and they cannot match anyway. A hot (account, card) key on the
    transaction side is left to AQE's skew-join split, since the registry side
    of each key is a single row.
    """
    carded = transactions.filter(F.col("card_bank").isNotNull())
    t = carded.withColumn("_bank", F.lower(F.col("card_bank"))).withColumn("_variant", _variant_key(F.col("card_variant")))
    joined = t.join(card_lookup(credit_cards), ["account_id", "_bank", "_variant"], "left").drop("_bank", "_variant")
    cardless = transactions.filter(F.col("card_bank").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("card_id"), F.lit(None).cast("int").alias("closing_day"),
        F.lit(None).cast("int").alias("due_day"),
    )
    return joined.unionByName(cardless)


def attach_card_rules_job(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions")
    return attach_card_rules(tx, read_table(spark, root, "credit_cards")).select(
        "account_id", "id", "card_id", "closing_day", "due_day"
    )


def assign_invoice_cycle(transactions: DataFrame, credit_cards: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Invoice due date of every card transaction (an unregistered card counts as 0/0)."""
    with_card = attach_card_rules(transactions.filter(F.col("card_bank").isNotNull()), credit_cards)
    c = F.coalesce(F.col("closing_day"), F.lit(0))
    u = F.coalesce(F.col("due_day"), F.lit(0))
    return with_card.select(
        "account_id", "id", c.alias("closing_day"), u.alias("due_day"),
        invoice_due_date(F.col(date_col), c, u).alias("invoice_due_date"),
    )


def assign_invoice_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_invoice_cycle(read_table(spark, root, "transactions"), read_table(spark, root, "credit_cards"))


# ---------------------------------------------------------------------------
# Fuzzy resolution
# ---------------------------------------------------------------------------

_DROP_WORDS = r"\b(cartao|credito|debito|de)\b"


def _search_key(c: Column) -> Column:
    """Strict form, lower-cased, without the words cartao/credito/debito/de, spaces collapsed."""
    s = F.regexp_replace(F.lower(strict_name(c)), _DROP_WORDS, " ")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def with_card(rows: DataFrame, credit_cards: DataFrame, bank_col: str = "card_bank",
              variant_col: str = "card_variant") -> DataFrame:
    """Add ``resolution`` and ``card_id``: whether a named card is one registered card of the account, several, or none.

    Candidates are the account's cards whose cleaned bank contains the cleaned
    search bank or is contained in it. The ``contains`` join runs on the
    distinct (account, search bank, search variant) keys only, an equi-join on
    account_id against about two cards each; the verdicts are then joined back
    to the rows by equality, so many rows naming one card cost one match.
    """
    rows = rows.withColumns({"_sb": _search_key(F.col(bank_col)), "_sv": _search_key(F.col(variant_col))})
    r = rows.select("account_id", "_sb", "_sv").distinct()
    cards = credit_cards.select(
        F.col("account_id").alias("_acct"), F.col("id").alias("_cid"),
        _search_key(F.col("bank")).alias("_cb"), _search_key(F.col("variant")).alias("_cv"),
    )
    cond = (F.col("account_id") == F.col("_acct")) & (
        F.col("_cb").contains(F.col("_sb")) | F.col("_sb").contains(F.col("_cb"))
    )
    cand = r.join(cards, cond, "left")
    exact = (F.col("_cb") == F.col("_sb")) & (F.col("_cv") == F.col("_sv"))
    single_ok = (F.col("_sv") == "") | (
        (F.col("_cv") != "") & (F.col("_cv").contains(F.col("_sv")) | F.col("_sv").contains(F.col("_cv")))
    )
    agg = cand.groupBy("account_id", "_sb", "_sv").agg(
        F.count("_cid").alias("_n"),
        F.min_by("_cid", F.col("_cid")).alias("_only"),
        F.max(F.when(F.col("_cid").isNotNull(), single_ok)).alias("_single_ok"),
        F.min(F.when(exact, F.col("_cid"))).alias("_exact"),
    )
    resolution = (
        F.when(F.col("_n") == 0, "UNKNOWN")
        .when(F.col("_n") == 1, F.when(F.col("_single_ok"), "RESOLVED").otherwise("UNKNOWN"))
        .when(F.col("_exact").isNotNull(), "RESOLVED")
        .otherwise("AMBIGUOUS")
    )
    card_id = (
        F.when((F.col("_n") == 1) & F.col("_single_ok"), F.col("_only"))
        .when((F.col("_n") > 1), F.col("_exact"))
    )
    verdicts = agg.select("account_id", "_sb", "_sv", resolution.alias("resolution"), card_id.alias("card_id"))
    return rows.join(verdicts, ["account_id", "_sb", "_sv"], "left").drop("_sb", "_sv")


def resolve_cards(receipts: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Verdict and card id per transaction (see :func:`with_card`)."""
    rows = receipts.select("account_id", "id", "card_bank", "card_variant")
    return with_card(rows, credit_cards).select("account_id", "id", "resolution", "card_id")


def pick_cards(answers: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """The registered card that each answer ("bank variant") names; answers that fit none or several are left out.

    ``answers`` has (account_id, message_id, card). A card of exactly that name
    wins; otherwise the only one whose name contains the answer.
    """
    cards = credit_cards.select(
        "account_id", F.col("id").alias("card_id"), _search_key(F.concat_ws(" ", "bank", "variant")).alias("_name"))
    named = answers.withColumn("_answer", _search_key(F.col("card"))).filter(F.col("_answer") != "")
    hits = named.join(cards, "account_id").filter(F.col("_name").contains(F.col("_answer")))
    exact = F.min(F.when(F.col("_name") == F.col("_answer"), F.col("card_id")))
    only = F.when(F.count("*") == 1, F.min("card_id"))
    return hits.groupBy("account_id", "message_id").agg(F.coalesce(exact, only).alias("card_id")).filter("card_id IS NOT NULL")


def resolve_cards_job(spark: SparkSession, root: str) -> DataFrame:
    tx = read_table(spark, root, "transactions").filter(F.col("card_bank").isNotNull())
    return resolve_cards(tx, read_table(spark, root, "credit_cards"))


# ---------------------------------------------------------------------------
# Registry upserts
# ---------------------------------------------------------------------------

def upsert_cards(credit_cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply card registration requests: update matched cards' days, insert the rest."""
    latest = Window.partitionBy("account_id", "_bank", "_variant").orderBy(
        F.col("created_at").desc(), F.col("action_id").desc()
    )
    req = updates.select(
        "account_id", "action_id", "bank", "variant", "closing_day", "due_day", "created_at",
        F.lower(F.col("bank")).alias("_bank"), _variant_key(F.col("variant")).alias("_variant"),
    )
    winners = req.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r")
    cards = credit_cards.select(
        "account_id", F.col("id").alias("card_id"), "bank", "variant", "closing_day", "due_day",
        F.lower(F.col("bank")).alias("_bank"), _variant_key(F.col("variant")).alias("_variant"),
    )
    w = winners.select(
        "account_id", "_bank", "_variant", F.col("closing_day").alias("_nc"), F.col("due_day").alias("_nd")
    )
    existing = cards.join(w, ["account_id", "_bank", "_variant"], "left").select(
        "account_id", "card_id", "bank", "variant",
        F.coalesce(F.col("_nc"), F.col("closing_day")).alias("closing_day"),
        F.coalesce(F.col("_nd"), F.col("due_day")).alias("due_day"),
        F.when(F.col("_nc").isNotNull(), "UPDATED").otherwise("KEPT").alias("source"),
    )
    new = winners.join(cards.select("account_id", "_bank", "_variant").distinct(), ["account_id", "_bank", "_variant"],
                       "left_anti").select(
        "account_id", F.lit(None).cast("bigint").alias("card_id"), "bank", "variant", "closing_day", "due_day",
        F.lit("NEW").alias("source"),
    )
    return existing.unionByName(new)


def upsert_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_cards(read_table(spark, root, "credit_cards"), read_table(spark, root, "card_updates"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

_LOOKUP = """
SELECT account_id, lower(bank) AS lb, lower(coalesce(variant, '')) AS lv, min(id) AS card_id,
  arg_min(closing_day, id) AS closing_day, arg_min(due_day, id) AS due_day
FROM credit_cards GROUP BY 1, 2, 3
"""

ATTACH_CARD_RULES_SQL = f"""
WITH k AS ({_LOOKUP})
SELECT t.account_id, t.id, k.card_id, k.closing_day, k.due_day
FROM transactions t LEFT JOIN k ON k.account_id = t.account_id AND k.lb = lower(t.card_bank)
  AND k.lv = lower(coalesce(t.card_variant, ''))
"""


def _assign_invoice_cycle_sql() -> str:
    due = invoice_due_date_sql("t.transaction_date", "coalesce(k.closing_day, 0)", "coalesce(k.due_day, 0)")
    return f"""
WITH k AS ({_LOOKUP})
SELECT t.account_id, t.id, coalesce(k.closing_day, 0) AS closing_day, coalesce(k.due_day, 0) AS due_day,
  {due} AS invoice_due_date
FROM transactions t LEFT JOIN k ON k.account_id = t.account_id AND k.lb = lower(t.card_bank)
  AND k.lv = lower(coalesce(t.card_variant, ''))
WHERE t.card_bank IS NOT NULL
"""


ASSIGN_INVOICE_CYCLE_SQL = _assign_invoice_cycle_sql()

UPSERT_CARDS_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, lower(bank) AS lb, lower(coalesce(variant, '')) AS lv,
    row_number() OVER (PARTITION BY account_id, lower(bank), lower(coalesce(variant, ''))
                       ORDER BY created_at DESC, action_id DESC) AS r FROM card_updates) WHERE r = 1),
c AS (SELECT *, lower(bank) AS lb, lower(coalesce(variant, '')) AS lv FROM credit_cards)
SELECT c.account_id, c.id AS card_id, c.bank, c.variant, coalesce(w.closing_day, c.closing_day) AS closing_day,
  coalesce(w.due_day, c.due_day) AS due_day, CASE WHEN w.closing_day IS NOT NULL THEN 'UPDATED' ELSE 'KEPT' END AS source
FROM c LEFT JOIN w ON w.account_id = c.account_id AND w.lb = c.lb AND w.lv = c.lv
UNION ALL
SELECT w.account_id, NULL, w.bank, w.variant, w.closing_day, w.due_day, 'NEW' FROM w
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.account_id = w.account_id AND c.lb = w.lb AND c.lv = w.lv)
"""


def _search_key_sql(expr: str) -> str:
    from ledgerlake.functions.text import strict_name_sql

    s = f"regexp_replace(lower({strict_name_sql(expr)}), '\\b(cartao|credito|debito|de)\\b', ' ', 'g')"
    return f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"


RESOLVE_CARDS_SQL = f"""
WITH k AS (SELECT account_id, id, {_search_key_sql('bank')} AS cb, {_search_key_sql('variant')} AS cv FROM credit_cards),
r AS (SELECT account_id, id, {_search_key_sql('card_bank')} AS sb, {_search_key_sql('card_variant')} AS sv
      FROM transactions WHERE card_bank IS NOT NULL),
c AS (SELECT r.account_id, r.id, k.id AS cid, k.cb, k.cv, r.sb, r.sv
      FROM r LEFT JOIN k ON k.account_id = r.account_id AND (contains(k.cb, r.sb) OR contains(r.sb, k.cb))),
g AS (SELECT account_id, id, count(cid) AS n, min(cid) AS only_id,
        bool_or(cid IS NOT NULL AND (sv = '' OR (cv <> '' AND (contains(cv, sv) OR contains(sv, cv))))) AS single_ok,
        min(cid) FILTER (WHERE cb = sb AND cv = sv) AS exact
      FROM c GROUP BY 1, 2)
SELECT account_id, id,
  CASE WHEN n = 0 THEN 'UNKNOWN' WHEN n = 1 THEN CASE WHEN single_ok THEN 'RESOLVED' ELSE 'UNKNOWN' END
       WHEN exact IS NOT NULL THEN 'RESOLVED' ELSE 'AMBIGUOUS' END AS resolution,
  CASE WHEN n = 1 AND single_ok THEN only_id WHEN n > 1 THEN exact END AS card_id
FROM g
"""
