"""Quarantined payment lines loaded after all, where another usual notation makes them readable.

Payments are loaded day by day (``aidlens.plans.incremental``), with the lines that can't be typed
set aside. A replay reads these once for each load of a day, rewrites amounts like ``1 500,00``
and days like ``31/05/2020`` or ``20200531`` in the plain notation, and types them again by the
rules of every other line. What it makes of a day, recovered lines and lines that stay rejected,
is written together and takes the place of the day's quarantine with one log entry. So a stop at
any point leaves each line in exactly one place, and another run moves nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.text import plain_day_text, plain_number_text
from aidlens.plans.incremental import DayTable, derive_days, incremental_payments
from aidlens.plans.load import stage_payments, stored_payment_facts, stored_payment_quarantine
from aidlens.session import job_folder
from aidlens.sources import ingest
from aidlens.sources.ingest import PAYMENT_FACTS_SQL

REWRITTEN = {"date_paiement": plain_day_text, "montant": plain_number_text}


def read_again(stored: DataFrame, anchor_year: int = 2020) -> DataFrame:
    """The rejected rows of ``stored`` typed once more, in the stored layout; those still unreadable keep their text."""
    rejected = stored_payment_quarantine(stored).drop("reason").withColumn("_delivered", F.struct(*REWRITTEN))
    plain = rejected.withColumns({name: rewrite(F.col(name)) for name, rewrite in REWRITTEN.items()})
    typed = ingest.classify_payments(plain, anchor_year)
    return stage_payments(typed.withColumns({name: F.col(f"_delivered.{name}") for name in REWRITTEN}))


class ReplayedPayments:
    """Stored payment facts and their quarantine after the replay of ``tables_dir``'s loads."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.loaded = DayTable(spark, job_folder(spark, tables_dir, "payments_incremental"))
        self.replayed = DayTable(spark, job_folder(spark, tables_dir, "payments_replayed"), by_day=False)
        self.schema = incremental_payments(spark, tables_dir, self.loaded.folder).schema

    def replay(self, before_log: Callable[[list[str]], None] | None = None) -> None:
        """Read the quarantine of the days that were loaded since the last replay."""
        derive_days(self.loaded, self.schema, self.replayed, read_again, "recu_le", before_log)

    def recovered(self) -> DataFrame:
        return stored_payment_facts(self.replayed.read(self.schema))

    def facts(self) -> DataFrame:
        """All payment facts: typed at once, or recovered."""
        return stored_payment_facts(self.loaded.read(self.schema)).unionByName(self.recovered())

    def quarantine(self) -> DataFrame:
        """The lines that stay unreadable, and those of days not replayed yet."""
        done = {day: state for day, state, _ in self.replayed.log()}
        waiting = {day: version for day, version in self.loaded.current().items() if done.get(day) != version}
        stay = stored_payment_quarantine(self.replayed.read(self.schema))
        return stay.unionByName(stored_payment_quarantine(self.loaded.read(self.schema, waiting)))


def payments_quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load quarantined payment lines that are readable in another usual notation; return the recovered facts."""
    payments = ReplayedPayments(spark, tables_dir)
    payments.replay()
    return payments.recovered()


_SQL_SPACED = r"'-?([0-9]+|[0-9]{1,3}([ \x{00a0}\x{202f}][0-9]{3})+)(,[0-9]{1,2})?'"

PAYMENTS_QUARANTINE_REPLAY_SQL = rf"""WITH {PAYMENT_FACTS_SQL},
again AS (
  SELECT *,
    COALESCE(c_paid_on,
      CASE WHEN regexp_full_match(c_day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(c_day, '%d/%m/%Y') AS DATE)
           WHEN regexp_full_match(c_day, '[0-9]{{8}}') THEN CAST(try_strptime(c_day, '%Y%m%d') AS DATE) END) AS d,
    CASE WHEN regexp_full_match(c_amount, '-?[0-9]+(\.[0-9]+)?') THEN c_money
         WHEN regexp_full_match(c_amount, {_SQL_SPACED})
         THEN TRY_CAST(replace(regexp_replace(c_amount, '[ \x{{00a0}}\x{{202f}}]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS m
  FROM payments_classified WHERE reason IS NOT NULL
)
SELECT id_ligne, d AS paid_on, CAST(weekofyear(d) AS INTEGER) AS week,
       DATE '2019-12-30' + CAST(7 * (weekofyear(d) - 1) AS INTEGER) AS period,
       nullif_reg.reg, nullif_reg.dep, nullif_reg.sector, nullif_reg.code_naf, m AS amount,
       CAST(c_count AS DOUBLE) AS n_payments, recu_le
FROM again, LATERAL (SELECT {{reg}} AS reg, {{dep}} AS dep, {{sector}} AS sector, {{code_naf}} AS code_naf) AS nullif_reg
WHERE d IS NOT NULL AND (c_amount IS NULL OR m IS NOT NULL)
  AND (c_count IS NULL OR regexp_full_match(c_count, '-?[0-9]+(\.[0-9]+)?'))""".replace(
    "{reg}", ingest._sql_clean("again.reg")
).replace("{dep}", ingest._sql_clean("again.dep")).replace("{sector}", ingest._sql_clean("again.code_section")).replace(
    "{code_naf}", ingest._sql_clean("again.code_naf")
)
