"""Name cleaning and keyword rules as native column expressions.

Merchant, card and item names arrive in many spellings: case, accents, edge and
inner spaces. Two forms make them group together:

- *report* form keeps punctuation: fold accents to ASCII, trim, title-case;
- *strict* form is a key: it also drops punctuation and collapses spaces.

Accent folding follows Unicode NFKD and then drops what is not ASCII. PySpark
has no normalize function, so the decomposition table is built here from
``unicodedata`` once and applied with ``translate`` (one character to one) and a
short ``replace`` chain (one character to several, such as ligatures). The same
table renders DuckDB SQL so independent checks fold exactly alike.

Title case means: in each maximal run of letters the first letter is upper case
and the rest lower case; everything else is unchanged. Spark's ``initcap`` only
splits on spaces (``Coca-cola``), so runs are cased one by one.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols that stand for several letters are spelled out only in these ranges: Latin
# letters and ligatures, general punctuation, letter-like symbols and fractions. Each
# adds a step to the generated code; others, such as square unit signs, are dropped.
_SPELLED_OUT = [(0x00A0, 0x036F), (0x1E00, 0x1EFF), (0x2000, 0x215F), (0xFB00, 0xFB06)]
# All characters with an ASCII letter, digit or sign as their NFKD form lie below this one.
_FOLD_END = 0x20000


def _build_fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    one_from, one_to, many = [], [], []
    for cp in range(0x80, _FOLD_END):
        ch = chr(cp)
        if not unicodedata.decomposition(ch):
            continue
        ascii_form = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(ascii_form) == 1:
            one_from.append(ch)
            one_to.append(ascii_form)
        elif ascii_form and any(lo <= cp <= hi for lo, hi in _SPELLED_OUT):
            many.append((ch, ascii_form))
    return "".join(one_from), "".join(one_to), many


FOLD_FROM, FOLD_TO, FOLD_MULTI = _build_fold_tables()

_NON_ASCII = "[^\\x00-\\x7F]"


_MULTI_CHARS = "".join(ch for ch, _ in FOLD_MULTI)
_ASCII_LETTERS_AND_SPACE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz "


def fold_ascii(c: Column) -> Column:
    """NFKD-decompose and drop every non-ASCII character.

    A text of as many bytes as characters is ASCII already and stays as it is. The one-to-many chain only runs on the rare strings that need it; whether a
    string needs it is tested with ``translate`` (a character lookup), which is
    much cheaper than a regular expression over a large character class.
    """
    expanded = reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), FOLD_MULTI, c)
    needs = F.length(F.translate(c, _MULTI_CHARS, "")) < F.length(c)
    s = F.when(needs, expanded).otherwise(c)
    folded = F.regexp_replace(F.translate(s, FOLD_FROM, FOLD_TO), _NON_ASCII, "")
    return F.when(F.octet_length(c) == F.char_length(c), c).otherwise(folded)


def trim_ws(c: Column) -> Column:
    """Trim white space of any kind at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_runs(c: Column) -> Column:
    """Title-case each maximal run of ASCII letters; other characters unchanged.

    ``initcap`` capitalises only after a space, so a space is put after every
    non-letter, ``initcap`` runs, and exactly those spaces are removed again
    (each non-letter is followed by its own inserted space, so matching
    non-letter-plus-space pairs from the left removes only inserted ones). All
    three steps are code-generated; no per-row lambda is interpreted.
    """
    spaced = F.regexp_replace(c, "([^A-Za-z])", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), "([^A-Za-z]) ", "$1")
    letters_and_spaces = F.translate(c, _ASCII_LETTERS_AND_SPACE, "") == ""
    return F.when(letters_and_spaces, F.initcap(c)).otherwise(general)


def report_name(c: Column) -> Column:
    """Report form: NULL stays NULL; fold accents, trim, title-case; punctuation kept."""
    return title_runs(trim_ws(fold_ascii(c)))


def strict_name(c: Column) -> Column:
    """Strict key form: NULL or empty gives ''; punctuation dropped, spaces collapsed."""
    s = fold_ascii(trim_ws(F.coalesce(c, F.lit(""))))
    s = F.regexp_replace(s, r"[^A-Za-z0-9\s]", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return title_runs(trim_ws(s))


def contains_any(c: Column, words: list[str] | tuple[str, ...]) -> Column:
    """True when ``c`` (NULL read as '') contains one of ``words``."""
    s = F.coalesce(c, F.lit(""))
    return reduce(lambda acc, w: acc | s.contains(w), words[1:], s.contains(words[0]))


def lower_or_empty(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


# Benefit-wallet keyword rules the reports use (lower-case substring tests).
# Payment-method keywords; the statement rule uses the first seven of them.
BENEFIT_METHOD_WORDS = (
    "benefício", "beneficio", "pré-pago", "pre-pago", "vr", "va", "caju", "alelo", "sodexo", "ticket",
)
# Card-bank keywords of benefit wallets.
BENEFIT_BANK_WORDS = ("caju", "alelo", "sodexo", "ticket", "flash", "ifood benefícios", "pluxee")
STATEMENT_WALLET_WORDS = BENEFIT_METHOD_WORDS[:7]


def benefit_cash_rule(method: Column, bank: Column) -> Column:
    return contains_any(lower_or_empty(method), BENEFIT_METHOD_WORDS) | benefit_items_rule(bank)


def benefit_items_rule(bank: Column) -> Column:
    return contains_any(lower_or_empty(bank), BENEFIT_BANK_WORDS)


def benefit_statement_rule(method: Column, bank: Column, variant: Column) -> Column:
    joined = F.lower(F.concat_ws(" ", F.coalesce(method, F.lit("")), F.coalesce(bank, F.lit("")),
                                 F.coalesce(variant, F.lit(""))))
    return contains_any(joined, STATEMENT_WALLET_WORDS)


def is_credit(method: Column) -> Column:
    """Credit method: the lower-cased method contains 'crédito' or 'credito'."""
    return contains_any(lower_or_empty(method), ("crédito", "credito"))


# ---------------------------------------------------------------------------
# DuckDB renderings of the same rules, for independent SQL checks.
# ---------------------------------------------------------------------------

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold_ascii_sql(expr: str) -> str:
    out = expr
    for src, dst in FOLD_MULTI:
        out = f"replace({out}, {_sql_str(src)}, {_sql_str(dst)})"
    out = f"translate({out}, {_sql_str(FOLD_FROM)}, {_sql_str(FOLD_TO)})"
    return f"regexp_replace({out}, '[^\\x00-\\x7F]', '', 'g')"


def trim_ws_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def title_runs_sql(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '([A-Za-z]+|[^A-Za-z]+)', 1), "
        "lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def report_name_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE {title_runs_sql(trim_ws_sql(fold_ascii_sql(expr)))} END)"


def strict_name_sql(expr: str) -> str:
    s = fold_ascii_sql(trim_ws_sql(f"coalesce({expr}, '')"))
    s = f"regexp_replace({s}, '[^A-Za-z0-9\\s]', '', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return title_runs_sql(trim_ws_sql(s))


def contains_any_sql(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains(coalesce({expr}, ''), {_sql_str(w)})" for w in words) + ")"


def benefit_cash_rule_sql(method: str, bank: str) -> str:
    return (f"({contains_any_sql(f'lower({method})', BENEFIT_METHOD_WORDS)} OR "
            f"{contains_any_sql(f'lower({bank})', BENEFIT_BANK_WORDS)})")
