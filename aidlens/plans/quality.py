"""Data-quality checks on the raw extracts and the typed facts.

They answer the questions a data team asks before trusting a chart: which raw
values are missing-value tokens, which facts point to territories or sectors the
reference tables lack, which codes carry two labels, and which lines were
delivered twice. Each check aggregates the facts first and only then joins the
(small, fixed) reference tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.functions.text import MISSING_TOKENS
from aidlens.plans.payments import all_programme_facts
from aidlens.sources.catalog import Catalog
from aidlens.sources.dimensions import department_codes, region_codes
from aidlens.sources.ingest import PAYMENT_FACTS_SQL, SNAPSHOT_FACTS_SQL
from aidlens.sources.raw import FACT_TEXT_COLUMNS, RAW_SCHEMAS


def _sum0(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def token_profile(raw: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, token, n_rows) for real NULLs (token NULL) and exact missing-value tokens.

    The text columns are unpivoted into (column, value) rows, only NULLs and
    tokens are kept (a map-side filter), and the survivors are counted with a
    partially aggregated group-by.
    """
    long = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns]))
    )
    hits = long.where(F.col("token").isNull() | F.col("token").isin(*MISSING_TOKENS))
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "column_name", "token", "n_rows"
    )


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real NULLs and missing-value tokens in every raw text column of the four fact tables."""
    cat = Catalog(spark, tables_dir)
    parts = [token_profile(cat.raw(t), t, cols) for t, cols in FACT_TEXT_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_territory_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts whose department code is NULL or missing from the geography, per programme and code."""
    cat = Catalog(spark, tables_dir)
    per_dep = all_programme_facts(cat).groupBy("programme", "dep").agg(
        F.count(F.lit(1)).alias("n_rows"), _sum0("amount").cast("double").alias("amount")
    )
    # A NULL code never matches, so it stays an orphan.
    return per_dep.join(department_codes(cat.departments()), "dep", "left_anti").select(
        "programme", "dep", "n_rows", "amount"
    )


def unlabelled_sector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector codes used by valid facts that have no non-NULL label in the sector table."""
    cat = Catalog(spark, tables_dir)
    per_sector = (
        all_programme_facts(cat)
        .where(F.col("sector").isNotNull())
        .groupBy("programme", "sector")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labelled = cat.sectors().where(F.col("sector_label").isNotNull()).select("sector").distinct()
    return per_sector.join(labelled, "sector", "left_anti").select("programme", "sector", "n_rows")


def _conflicts(df: DataFrame, code: str, label: str, count_name: str) -> DataFrame:
    pairs = df.groupBy(code, label).agg(F.count(F.lit(1)).alias(count_name))
    n_labels = F.count(F.lit(1)).over(Window.partitionBy(code))
    return pairs.withColumn("_n", n_labels).where(F.col("_n") >= 2).drop("_n")


def sector_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector codes of the classification with two or more labels (a NULL label counts)."""
    naf = Catalog(spark, tables_dir).raw("naf_sectors")
    pairs = naf.select(F.col("code_section").alias("sector"), F.col("libelle_section").alias("sector_label"))
    return _conflicts(pairs, "sector", "sector_label", "n_activities")


def department_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department codes given with two or more labels in the department file."""
    deps = Catalog(spark, tables_dir).departments().select("dep", "libelle")
    return _conflicts(deps, "dep", "libelle", "n_rows")


def territory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: payments by the facts' own region code against the sum over its departments.

    One pass: facts are summed per (reg, dep), each sum is counted under its
    region code and under its department code, summed per (kind, code), then
    joined to a small map that sends a region code and each member department
    code to their region.
    """
    cat = Catalog(spark, tables_dir)
    fine = cat.payments().groupBy("reg", "dep").agg(F.sum("amount").alias("amount"))
    routed = fine.select(
        "amount",
        F.inline(
            F.array(
                F.struct(F.lit("reg").alias("kind"), F.col("reg").alias("code")),
                F.struct(F.lit("dep").alias("kind"), F.col("dep").alias("code")),
            )
        ),
    )
    sums = routed.where(F.col("code").isNotNull()).groupBy("kind", "code").agg(_sum0("amount").alias("amount"))
    members = cat.geography().select("dep", "reg").distinct()
    regs = region_codes(cat.departments())
    to_region = regs.select(F.lit("reg").alias("kind"), F.col("reg").alias("code"), "reg").unionByName(
        members.select(F.lit("dep").alias("kind"), F.col("dep").alias("code"), "reg")
    )
    per_reg = (
        to_region.join(sums, ["kind", "code"], "left")
        .groupBy("reg")
        .agg(
            _sum0(F.when(F.col("kind") == "reg", F.col("amount"))).alias("own"),
            _sum0(F.when(F.col("kind") == "dep", F.col("amount"))).alias("by_deps"),
        )
    )
    return per_reg.select(
        "reg",
        F.col("own").cast("double").alias("amount_own_reg"),
        F.col("by_deps").cast("double").alias("amount_by_departments"),
        (F.col("own") - F.col("by_deps")).cast("double").alias("difference"),
    )


def inconsistent_region_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment facts whose region code differs from the geography's region of their department."""
    cat = Catalog(spark, tables_dir)
    per_pair = (
        cat.payments()
        .where(F.col("reg").isNotNull() & F.col("dep").isNotNull())
        .groupBy("dep", "reg")
        .agg(F.count(F.lit(1)).alias("n_rows"), _sum0("amount").alias("amount"))
    )
    geo = cat.departments().select("dep", F.col("reg").alias("geo_reg")).distinct()
    return (
        per_pair.join(geo, "dep")
        .where(F.col("reg") != F.col("geo_reg"))
        .select("dep", "reg", "geo_reg", "n_rows", F.col("amount").cast("double").alias("amount"))
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each raw feed that load as facts or are set aside, per reason.

    One row per (programme, outcome) with outcome ``valid`` or the quarantine
    reason (``date``, ``amount``, ``count``), and its share of the feed's rows:
    the figure to watch after each delivery.
    """
    cat = Catalog(spark, tables_dir)
    pay = cat.classified_payments().select(F.lit("payments").alias("programme"), "reason")
    snap = cat.classified_snapshots().select("programme", "reason")
    counts = (
        pay.unionByName(snap)
        .groupBy("programme", F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # One row per (programme, outcome): a handful of rows per programme.
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("programme"))
    return counts.withColumn("share", share)


def _row_fingerprints(columns: list[str]) -> tuple[Column, Column]:
    """Two independent hashes of a whole row; a NULL mask is hashed too, so NULLs in different places differ."""
    mask = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)), F.lit(0)
    )
    cols = [mask, *[F.col(c) for c in columns]]
    return F.xxhash64(*cols), F.hash(*cols)


def redelivered_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lines delivered more than once, and whether all copies agree in every column.

    Copies are compared by two independent hashes of the whole row (96 bits)
    rather than by shipping whole rows through the shuffle: the aggregate per line
    id carries a count and four numbers.
    """
    raw = Catalog(spark, tables_dir).raw("fds_payments")
    columns = [n.strip().split(" ")[0] for n in RAW_SCHEMAS["fds_payments"].split(",")]
    h1, h2 = _row_fingerprints(columns)
    per_id = raw.groupBy("id_ligne").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(h1).alias("a1"),
        F.max(h1).alias("b1"),
        F.min(h2).alias("a2"),
        F.max(h2).alias("b2"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "id_ligne", "copies", ((F.col("a1") == F.col("b1")) & (F.col("a2") == F.col("b2"))).alias("identical")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.


def _profile_sql() -> str:
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = []
    for table, cols in FACT_TEXT_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS token FROM {table} "
                f"WHERE {c} IS NULL OR {c} IN ({toks})"
            )
    return "SELECT table_name, column_name, token, COUNT(*) AS n_rows FROM (" + " UNION ALL ".join(parts) + ") GROUP BY 1, 2, 3"


NULL_TOKEN_PROFILE_SQL = _profile_sql()

_ALL = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL},
facts AS (SELECT 'payments' AS programme, dep, sector, amount FROM payments
          UNION ALL SELECT programme, dep, sector, amount FROM snapshots)"""

ORPHAN_TERRITORY_CODES_SQL = f"""{_ALL}
SELECT programme, dep, COUNT(*) AS n_rows, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS amount FROM facts
WHERE dep IS NULL OR dep NOT IN (SELECT dep FROM geo_departments) GROUP BY 1, 2"""

UNLABELLED_SECTOR_CODES_SQL = f"""{_ALL}
SELECT programme, sector, COUNT(*) AS n_rows FROM facts
WHERE sector IS NOT NULL
  AND sector NOT IN (SELECT code_section FROM naf_sectors WHERE libelle_section IS NOT NULL)
GROUP BY 1, 2"""

SECTOR_LABEL_CONFLICTS_SQL = """
WITH p AS (SELECT code_section AS sector, libelle_section AS sector_label, COUNT(*) AS n_activities
           FROM naf_sectors GROUP BY 1, 2)
SELECT * FROM p WHERE sector IN (SELECT sector FROM p GROUP BY 1 HAVING COUNT(*) >= 2)"""

DEPARTMENT_LABEL_CONFLICTS_SQL = """
WITH p AS (SELECT dep, libelle, COUNT(*) AS n_rows FROM geo_departments GROUP BY 1, 2)
SELECT * FROM p WHERE dep IN (SELECT dep FROM p GROUP BY 1 HAVING COUNT(*) >= 2)"""

TERRITORY_RECONCILIATION_SQL = f"""WITH {PAYMENT_FACTS_SQL},
regs AS (SELECT DISTINCT reg FROM geo_departments),
members AS (SELECT DISTINCT dep, reg FROM geo_departments),
own AS (SELECT reg, SUM(amount) AS a FROM payments GROUP BY 1),
per_dep AS (SELECT dep, SUM(amount) AS a FROM payments GROUP BY 1),
via AS (SELECT m.reg, SUM(p.a) AS a FROM members m JOIN per_dep p ON m.dep = p.dep GROUP BY 1)
SELECT r.reg, CAST(COALESCE(o.a, 0) AS DOUBLE) AS amount_own_reg, CAST(COALESCE(v.a, 0) AS DOUBLE) AS amount_by_departments,
       CAST(COALESCE(o.a, 0) - COALESCE(v.a, 0) AS DOUBLE) AS difference
FROM regs r LEFT JOIN own o ON r.reg = o.reg LEFT JOIN via v ON r.reg = v.reg"""

INCONSISTENT_REGION_CODES_SQL = f"""WITH {PAYMENT_FACTS_SQL},
g AS (SELECT DISTINCT dep, reg AS geo_reg FROM geo_departments)
SELECT p.dep, p.reg, g.geo_reg, COUNT(*) AS n_rows, CAST(COALESCE(SUM(p.amount), 0) AS DOUBLE) AS amount
FROM payments p JOIN g ON p.dep = g.dep
WHERE p.reg IS NOT NULL AND p.reg <> g.geo_reg GROUP BY 1, 2, 3"""

REDELIVERED_PAYMENT_LINES_SQL = """
WITH g AS (SELECT id_ligne, date_paiement, reg, dep, code_section, code_naf, montant, nombre, recu_le, COUNT(*) AS c
           FROM fds_payments GROUP BY ALL)
SELECT id_ligne, SUM(c) AS copies, COUNT(*) = 1 AS identical FROM g GROUP BY id_ligne HAVING SUM(c) > 1"""

QUARANTINE_SUMMARY_SQL = f"""WITH {PAYMENT_FACTS_SQL}, {SNAPSHOT_FACTS_SQL},
c AS (SELECT 'payments' AS programme, COALESCE(reason, 'valid') AS outcome FROM payments_classified
      UNION ALL SELECT programme, COALESCE(reason, 'valid') FROM snapshots_classified),
n AS (SELECT programme, outcome, COUNT(*) AS n_rows FROM c GROUP BY 1, 2)
SELECT programme, outcome, n_rows, n_rows * 1.0 / SUM(n_rows) OVER (PARTITION BY programme) AS share FROM n"""
