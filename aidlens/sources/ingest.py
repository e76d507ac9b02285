"""Typing of the raw fact tables, with a quarantine for rows that cannot be typed.

Each raw row is classified once: ``reason`` is NULL for a valid row, else the first
failed check. Valid rows become typed facts; rejected rows keep their original text
in the quarantine. Both come from the same projection, so a job can write them in
one pass over the input and the two outputs always partition the input exactly.

Rules (payments):

- missing-value tokens are NULL in every text column;
- ``date``: the payment day is NULL or is not ``yyyy-M-d`` naming a real day;
- ``amount``: ``montant`` is present and is not a plain decimal number (or does not
  fit ``decimal(18,2)``);
- ``count``: ``nombre`` is present and is not a plain decimal number.

Snapshots use the same number rules; their date may be NULL but, when present,
must be a padded ``yyyy-MM-dd`` day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.calendar import anchored_monday, iso_week
from aidlens.functions.text import is_plain_number, null_tokens, parse_day, to_cents

PAYMENT_FACT_COLUMNS = (
    "id_ligne",
    "paid_on",
    "week",
    "period",
    "reg",
    "dep",
    "sector",
    "code_naf",
    "amount",
    "n_payments",
    "recu_le",
)
PAYMENT_RAW_COLUMNS = (
    "id_ligne",
    "date_paiement",
    "reg",
    "dep",
    "code_section",
    "code_naf",
    "montant",
    "nombre",
    "recu_le",
)
SNAPSHOT_FACT_COLUMNS = (
    "programme",
    "office",
    "period",
    "reg",
    "dep",
    "sector",
    "amount",
    "n_files",
    "published",
)
SNAPSHOT_QUARANTINE_COLUMNS = (
    "programme",
    "office",
    "date",
    "reg",
    "dep",
    "section_naf",
    "montant",
    "nombre",
    "published",
)


def _number_reason(text: Column, typed: Column, reason: str) -> Column:
    return F.when(text.isNotNull() & (~is_plain_number(text) | typed.isNull()), F.lit(reason))


def classify_payments(raw: DataFrame, anchor_year: int = 2020) -> DataFrame:
    """Raw payment lines with their typed columns (prefixed ``t_``) and a ``reason`` (NULL = valid).

    Missing-value tokens are mapped once into helper columns (prefixed ``c_``),
    which the parsing steps then refer to; this keeps the expressions small for
    the analyzer and lets each value be cleaned once per row.
    """
    cleaned = raw.select(
        "*",
        null_tokens("date_paiement").alias("c_day"),
        null_tokens("montant").alias("c_amount"),
        null_tokens("nombre").alias("c_count"),
    )
    typed = cleaned.select(
        "*",
        parse_day(F.col("c_day")).alias("t_paid_on"),
        to_cents(F.col("c_amount")).alias("t_amount"),
        F.col("c_count").try_cast("double").alias("t_n_payments"),
    )
    reason = F.coalesce(
        F.when(F.col("t_paid_on").isNull(), F.lit("date")),
        _number_reason(F.col("c_amount"), F.col("t_amount"), "amount"),
        _number_reason(F.col("c_count"), F.col("t_n_payments"), "count"),
    )
    week = iso_week(F.col("t_paid_on"))
    return typed.select(
        "*", reason.alias("reason"), week.alias("t_week"), anchored_monday(week, anchor_year).alias("t_period")
    ).drop("c_day", "c_amount", "c_count")


def payment_facts(classified: DataFrame) -> DataFrame:
    """Valid rows of ``classify_payments`` as typed payment facts."""
    return classified.where(F.col("reason").isNull()).select(
        "id_ligne",
        F.col("t_paid_on").alias("paid_on"),
        F.col("t_week").alias("week"),
        F.col("t_period").alias("period"),
        null_tokens("reg").alias("reg"),
        null_tokens("dep").alias("dep"),
        null_tokens("code_section").alias("sector"),
        null_tokens("code_naf").alias("code_naf"),
        F.col("t_amount").alias("amount"),
        F.col("t_n_payments").alias("n_payments"),
        "recu_le",
    )


def payment_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected rows of ``classify_payments``: original text and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*PAYMENT_RAW_COLUMNS, "reason")


def valid_payments(raw: DataFrame, anchor_year: int = 2020) -> DataFrame:
    """Typed payment facts straight from raw lines (rejected lines left out)."""
    return payment_facts(classify_payments(raw, anchor_year))


def classify_snapshots(raw: DataFrame) -> DataFrame:
    """Raw snapshot rows (``read_snapshot_feeds``) with typed columns and a ``reason``."""
    cleaned = raw.select(
        "*",
        null_tokens("date").alias("c_day"),
        null_tokens("montant").alias("c_amount"),
        null_tokens("nombre").alias("c_count"),
    )
    typed = cleaned.select(
        "*",
        parse_day(F.col("c_day"), padded=True).alias("t_period"),
        to_cents(F.col("c_amount")).alias("t_amount"),
        F.col("c_count").try_cast("double").alias("t_n_files"),
    )
    reason = F.coalesce(
        F.when(F.col("c_day").isNotNull() & F.col("t_period").isNull(), F.lit("date")),
        _number_reason(F.col("c_amount"), F.col("t_amount"), "amount"),
        _number_reason(F.col("c_count"), F.col("t_n_files"), "count"),
    )
    return typed.select("*", reason.alias("reason")).drop("c_day", "c_amount", "c_count")


def snapshot_facts(classified: DataFrame) -> DataFrame:
    """Valid rows of ``classify_snapshots`` as typed snapshot facts."""
    return classified.where(F.col("reason").isNull()).select(
        "programme",
        "office",
        F.col("t_period").alias("period"),
        null_tokens("reg").alias("reg"),
        null_tokens("dep").alias("dep"),
        null_tokens("section_naf").alias("sector"),
        F.col("t_amount").alias("amount"),
        F.col("t_n_files").alias("n_files"),
        F.col("publie_le").alias("published"),
    )


def snapshot_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected rows of ``classify_snapshots``: original text and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "programme",
        "office",
        "date",
        "reg",
        "dep",
        "section_naf",
        "montant",
        "nombre",
        F.col("publie_le").alias("published"),
        "reason",
    )


def valid_snapshots(raw: DataFrame) -> DataFrame:
    """Typed snapshot facts straight from the raw feeds (rejected rows left out)."""
    return snapshot_facts(classify_snapshots(raw))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typing rules, used by the tests as an
# independent statement of what the typed tables hold. Each constant is a list
# of common table expressions over the raw tables registered under their names.


def _sql_token_list() -> str:
    from aidlens.functions.text import MISSING_TOKENS

    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _sql_clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_sql_token_list()}) THEN NULL ELSE {col} END"


_SQL_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"

# CTEs: payments_classified (raw columns + typed + reason) and payments (valid typed facts).
PAYMENT_FACTS_SQL = f"""
payments_text AS (
  SELECT *, {_sql_clean('date_paiement')} AS c_day, {_sql_clean('montant')} AS c_amount,
         {_sql_clean('nombre')} AS c_count
  FROM fds_payments
),
payments_classified AS (
  SELECT *,
    CASE WHEN c_paid_on IS NULL THEN 'date'
         WHEN c_amount IS NOT NULL AND (NOT regexp_full_match(c_amount, {_SQL_NUMBER}) OR c_money IS NULL) THEN 'amount'
         WHEN c_count IS NOT NULL AND NOT regexp_full_match(c_count, {_SQL_NUMBER}) THEN 'count'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(c_day, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
           THEN CAST(try_strptime(c_day, '%Y-%m-%d') AS DATE) END AS c_paid_on,
      TRY_CAST(c_amount AS DECIMAL(18,2)) AS c_money
    FROM payments_text
  )
),
payments AS (
  SELECT id_ligne, c_paid_on AS paid_on, CAST(weekofyear(c_paid_on) AS INTEGER) AS week,
         DATE '2019-12-30' + CAST(7 * (weekofyear(c_paid_on) - 1) AS INTEGER) AS period,
         {_sql_clean('reg')} AS reg, {_sql_clean('dep')} AS dep, {_sql_clean('code_section')} AS sector,
         {_sql_clean('code_naf')} AS code_naf, c_money AS amount, CAST(c_count AS DOUBLE) AS n_payments, recu_le
  FROM payments_classified WHERE reason IS NULL
)"""

_SNAPSHOT_UNION = " UNION ALL ".join(
    f"SELECT '{prog}' AS programme, {office} AS office, date, reg, dep, section_naf, montant, nombre, publie_le FROM {table}"
    for prog, table, office in (
        ("loans", "pge_snapshots", "id_etablissement"),
        ("deferrals", "report_snapshots", "id_service"),
        ("grants", "cpsti_snapshots", "id_caisse"),
    )
)

# CTEs: snapshots_classified (raw + typed + reason) and snapshots (valid typed facts).
SNAPSHOT_FACTS_SQL = f"""
snapshots_text AS (
  SELECT *, {_sql_clean('date')} AS c_day, {_sql_clean('montant')} AS c_amount, {_sql_clean('nombre')} AS c_count
  FROM ({_SNAPSHOT_UNION})
),
snapshots_classified AS (
  SELECT *,
    CASE WHEN c_day IS NOT NULL AND c_period IS NULL THEN 'date'
         WHEN c_amount IS NOT NULL AND (NOT regexp_full_match(c_amount, {_SQL_NUMBER}) OR c_money IS NULL) THEN 'amount'
         WHEN c_count IS NOT NULL AND NOT regexp_full_match(c_count, {_SQL_NUMBER}) THEN 'count'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(c_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN CAST(try_strptime(c_day, '%Y-%m-%d') AS DATE) END AS c_period,
      TRY_CAST(c_amount AS DECIMAL(18,2)) AS c_money
    FROM snapshots_text
  )
),
snapshots AS (
  SELECT programme, office, c_period AS period, {_sql_clean('reg')} AS reg, {_sql_clean('dep')} AS dep,
         {_sql_clean('section_naf')} AS sector, c_money AS amount, CAST(c_count AS DOUBLE) AS n_files,
         publie_le AS published
  FROM snapshots_classified WHERE reason IS NULL
)"""

PAYMENTS_INGEST_SQL = f"WITH {PAYMENT_FACTS_SQL} SELECT * FROM payments"

PAYMENTS_QUARANTINE_SQL = f"""WITH {PAYMENT_FACTS_SQL}
SELECT id_ligne, date_paiement, reg, dep, code_section, code_naf, montant, nombre, recu_le, reason
FROM payments_classified WHERE reason IS NOT NULL"""

SNAPSHOT_INGEST_SQL = f"WITH {SNAPSHOT_FACTS_SQL} SELECT * FROM snapshots"

SNAPSHOT_QUARANTINE_SQL = f"""WITH {SNAPSHOT_FACTS_SQL}
SELECT programme, office, date, reg, dep, section_naf, montant, nombre, publie_le AS published, reason
FROM snapshots_classified WHERE reason IS NOT NULL"""
