"""Ledger jobs over insurance postings: netting, balances, load totals, sampling.

``postings`` holds one full extract per load date (``dat_ref_carga``, text
``yyyy-MM-dd``).  The valid-movements job keeps the latest load, drops accounts
in the excluded range and removes postings that belong to a zero-sum group.

Scale notes
-----------
* The latest load is found from the distinct load values (a handful of rows)
  and applied as a literal ``IN`` filter, so the scan reads one partition of a
  table partitioned by load date and the predicate appears in ``PushedFilters``.
* Zero-sum groups come from a partial/final decimal aggregate (map-side combine,
  so a hot policy does not land whole in one task), then a left anti join on the
  contract keys.  Adaptive execution broadcasts the group keys when they turn
  out small and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.filters import latest_partition
from tessera.operators.sampling import sample_rows
from tessera.sources.tables import read_table

#: The five keys that identify a contract (proposal, policy, certificate,
#: instalment, insured).
CONTRACT_KEYS = ["nr_prop", "nr_apol", "nr_cerf_segr", "nr_parc_prop", "cd_segd"]
ACCOUNT = "nr_cnta_cntb"
AMOUNT = "vl_lanc_cntb"
LOAD_DATE = "dat_ref_carga"
#: Accounts in this inclusive range are never valid movements.
EXCLUDED_ACCOUNTS = (700000, 799999)


def load_date(c: Column | str = LOAD_DATE) -> Column:
    """The load date of a posting, parsed from its ``yyyy-MM-dd`` text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "yyyy-MM-dd")


def account_is_candidate(c: Column | str = ACCOUNT,
                         excluded: tuple[int, int] = EXCLUDED_ACCOUNTS) -> Column:
    """True when the account, ignoring surrounding spaces, is an integer outside ``excluded``."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    is_integer = col.rlike(r"^[+-]?[0-9]+$")
    value = col.try_cast("decimal(38,0)")
    inside = F.coalesce(value.between(excluded[0], excluded[1]), F.lit(False))
    return F.coalesce(is_integer & ~inside, F.lit(False))


def ledger_candidates(postings: DataFrame,
                      excluded: tuple[int, int] = EXCLUDED_ACCOUNTS) -> DataFrame:
    """Postings of the latest load whose account is a number outside ``excluded``."""
    latest = latest_partition(postings, LOAD_DATE, parse=load_date)
    return latest.where(account_is_candidate(ACCOUNT, excluded))


def zero_sum_groups(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Distinct ``group_keys`` tuples whose amounts sum to exactly zero."""
    return (candidates.groupBy(*group_keys)
            .agg(F.sum(AMOUNT).alias("_total"))
            .where(F.col("_total") == 0)
            .drop("_total"))


def valid_movements(postings: DataFrame, match_account: bool = False,
                    excluded: tuple[int, int] = EXCLUDED_ACCOUNTS) -> DataFrame:
    """Latest-load postings minus the contracts (or account groups) that net to zero.

    A zero group is an (account as stored, five contract keys) tuple whose
    candidate amounts sum to 0.  By default a zero group removes every
    candidate of the same contract, other accounts included; with
    ``match_account`` only the zero group's own rows go.  Equality is plain SQL
    equality, so a row with a NULL key never matches and is always kept.
    """
    candidates = ledger_candidates(postings, excluded)
    group_keys = [ACCOUNT, *CONTRACT_KEYS]
    match_keys = group_keys if match_account else CONTRACT_KEYS
    zero = zero_sum_groups(candidates, group_keys).select(*match_keys).distinct()
    return candidates.join(zero, on=match_keys, how="left_anti").select(*postings.columns)


def policy_load_totals(postings: DataFrame) -> DataFrame:
    """Per (policy, load date): postings, distinct proposals, total, debits and credits.

    This is the ledger's skewed aggregate (one group policy carries a large
    share of rows).  Sums and counts combine map-side; the distinct proposal
    count is planned by Spark as a two-level aggregate keyed by
    (policy, load, proposal), which spreads a hot policy over many tasks.
    """
    amount = F.col(AMOUNT)
    zero = F.lit(0).cast("decimal(17,2)")
    return (postings.groupBy("nr_apol", LOAD_DATE)
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count_distinct("nr_prop").alias("n_contracts"),
                 F.sum(amount).cast("decimal(27,2)").alias("total"),
                 F.coalesce(F.sum(F.when(amount > 0, amount)), zero)
                  .cast("decimal(27,2)").alias("debit_total"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)), zero)
                  .cast("decimal(27,2)").alias("credit_total")))


def sample_postings(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` postings without replacement, reproducible from ``seed``.

    A row's draw key is a seeded hash of where it is stored (file name and row
    index inside the file), so copies of a row are drawn independently and the
    draw does not depend on how the files are split into tasks.
    """
    postings = read_table(spark, root, "postings")
    identity = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return sample_rows(postings, n, seed, identity)


def ledger_account_balances(valid: DataFrame) -> DataFrame:
    """Balance, posting count and distinct complete-contract count per stored account.

    ``COUNT(DISTINCT k1, ..., k5)`` skips tuples with a NULL member, which is
    exactly the "complete contract" rule.
    """
    return (valid.groupBy(ACCOUNT)
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count_distinct(*[F.col(k) for k in CONTRACT_KEYS]).alias("n_contracts"),
                 F.sum(AMOUNT).cast("decimal(27,2)").alias("balance")))


def run_valid_movements(spark: SparkSession, root: str, target: str | None = None,
                        match_account: bool = False) -> DataFrame:
    """Compute valid movements from ``root`` and, if ``target`` is given, replace it."""
    result = valid_movements(read_table(spark, root, "postings"), match_account)
    if target is None:
        return result
    from tessera.sinks.files import replace_path
    return replace_path(result, target)




#: Columns that identify a posting across full extracts (load date and update time excluded).
POSTING_IDENTITY = ["nr_prop", "nr_parc_prop", "nr_apol", "nr_cerf_segr", "cd_segd", "nr_sequ_movi",
                    "cd_prod_segd", "cd_subp_segd", "dt_oper_cntb", "dt_gera_cntb", "cd_even_cntb",
                    "cd_idef_oper", "nr_cnta_cntb", "tp_cntb", "vl_lanc_cntb", "tx_info_extt_ha"]


def load_changes(postings: DataFrame) -> DataFrame:
    """Per load: postings, and how many were added or removed against the previous load.

    Each extract is a full copy, so the difference between consecutive loads is
    a multiset difference on the posting identity.  Identical postings are
    counted per (identity, load) first (map-side), then grouped once by
    identity into a small load -> count map (bounded by the number of loads);
    walking the calendar of loads (a short literal list) gives each identity's
    additions and removals per load, which are summed per load.  One shuffle
    of the data, no join.
    """
    counted = (postings.withColumn("_load", load_date())
               .groupBy(*POSTING_IDENTITY, "_load").agg(F.count(F.lit(1)).alias("_n")))
    loads = sorted(r[0] for r in counted.select("_load").distinct().collect() if r[0] is not None)
    spark = postings.sparkSession
    schema = ("load_date date, previous_load date, n_postings bigint, n_added bigint, "
              "n_removed bigint")
    if not loads:
        return spark.createDataFrame([], schema)
    calendar = F.array(*[F.lit(d) for d in loads])
    per_identity = counted.where(F.col("_load").isNotNull()).groupBy(*POSTING_IDENTITY).agg(
        F.map_from_entries(F.collect_list(F.struct("_load", "_n"))).alias("_m"))
    zero = F.lit(0).cast("bigint")

    def at(i):
        return F.coalesce(F.try_element_at(F.col("_m"), F.get(calendar, i)), zero)

    def step(i):
        now = at(i)
        before = F.when(i > 0, at(i - 1)).otherwise(zero)
        return F.struct(F.get(calendar, i).alias("load_date"), now.alias("n"),
                        F.greatest(now - before, zero).alias("added"),
                        F.greatest(before - now, zero).alias("removed"))

    steps = F.transform(F.sequence(F.lit(0), F.lit(len(loads) - 1)), step)
    walked = per_identity.select(F.inline(steps)).where(
        (F.col("n") > 0) | (F.col("added") > 0) | (F.col("removed") > 0))
    totals = walked.groupBy("load_date").agg(F.sum("n").alias("n_postings"),
                                             F.sum("added").alias("n_added"),
                                             F.sum("removed").alias("n_removed"))
    previous = {loads[i]: loads[i - 1] for i in range(1, len(loads))}
    prev_map = F.create_map(*[F.lit(x) for kv in previous.items() for x in kv]) if previous else None
    prev_col = F.try_element_at(prev_map, F.col("load_date")) if prev_map is not None else F.lit(None).cast("date")
    return totals.select("load_date", prev_col.cast("date").alias("previous_load"),
                         F.col("n_postings").cast("bigint"), F.col("n_added").cast("bigint"),
                         F.col("n_removed").cast("bigint"))


def posting_required_fields(postings: DataFrame) -> DataFrame:
    """NULL counts of the ledger's contract keys and account, OK/NOK per column."""
    from tessera.operators.quality import null_counts
    return null_counts(postings, [*CONTRACT_KEYS, ACCOUNT])

# Jobs over a data folder ``root`` holding the ``postings`` table.

def query_valid_movements(spark: SparkSession, root: str) -> DataFrame:
    """Valid movements of the latest load, stored as a table of the shared folder."""
    from tessera.session import scratch_path
    return run_valid_movements(spark, root, scratch_path(spark, "valid-movements"))


def query_valid_movements_account_match(spark: SparkSession, root: str) -> DataFrame:
    """Valid movements where netting removes only the zero-sum account groups."""
    return valid_movements(read_table(spark, root, "postings"), match_account=True)


def query_ledger_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per-account balance over the valid movements of the latest load."""
    return ledger_account_balances(run_valid_movements(spark, root))


def query_policy_load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posting count and amounts per policy and load date across all loads."""
    return policy_load_totals(read_table(spark, root, "postings"))


def query_ledger_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Postings added and removed between consecutive full extracts."""
    return load_changes(read_table(spark, root, "postings"))


def query_posting_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the contract keys and the account in all loads."""
    return posting_required_fields(read_table(spark, root, "postings"))


def query_sample_postings(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of 1000 postings."""
    return sample_postings(spark, root, n=1000, seed=42)

# Expected-result SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return; the tests compare the Spark results with it.

_CANDIDATES_SQL = """
WITH latest AS (SELECT max(TRY_CAST(dat_ref_carga AS DATE)) AS d FROM postings),
cand AS (
  SELECT p.* FROM postings p, latest
  WHERE TRY_CAST(p.dat_ref_carga AS DATE) = latest.d
    AND regexp_matches(trim(p.nr_cnta_cntb), '^[+-]?[0-9]+$')
    AND NOT coalesce(TRY_CAST(trim(p.nr_cnta_cntb) AS DECIMAL(38,0))
                     BETWEEN 700000 AND 799999, false)
),
zero AS (
  SELECT nr_cnta_cntb, nr_prop, nr_apol, nr_cerf_segr, nr_parc_prop, cd_segd
  FROM cand
  GROUP BY nr_cnta_cntb, nr_prop, nr_apol, nr_cerf_segr, nr_parc_prop, cd_segd
  HAVING sum(vl_lanc_cntb) = 0
)"""

VALID_MOVEMENTS_SQL = _CANDIDATES_SQL + """
SELECT c.* FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM zero z
  WHERE z.nr_prop = c.nr_prop AND z.nr_apol = c.nr_apol AND z.nr_cerf_segr = c.nr_cerf_segr
    AND z.nr_parc_prop = c.nr_parc_prop AND z.cd_segd = c.cd_segd)
"""

VALID_MOVEMENTS_ACCOUNT_MATCH_SQL = _CANDIDATES_SQL + """
SELECT c.* FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM zero z
  WHERE z.nr_cnta_cntb = c.nr_cnta_cntb
    AND z.nr_prop = c.nr_prop AND z.nr_apol = c.nr_apol AND z.nr_cerf_segr = c.nr_cerf_segr
    AND z.nr_parc_prop = c.nr_parc_prop AND z.cd_segd = c.cd_segd)
"""

LEDGER_ACCOUNT_BALANCES_SQL = _CANDIDATES_SQL + """,
valid AS (
  SELECT c.* FROM cand c
  WHERE NOT EXISTS (
    SELECT 1 FROM zero z
    WHERE z.nr_prop = c.nr_prop AND z.nr_apol = c.nr_apol AND z.nr_cerf_segr = c.nr_cerf_segr
      AND z.nr_parc_prop = c.nr_parc_prop AND z.cd_segd = c.cd_segd))
SELECT nr_cnta_cntb,
       count(*)::BIGINT AS n_postings,
       count(DISTINCT CASE WHEN nr_prop IS NOT NULL AND nr_apol IS NOT NULL
                            AND nr_cerf_segr IS NOT NULL AND nr_parc_prop IS NOT NULL
                            AND cd_segd IS NOT NULL
                           THEN (nr_prop, nr_apol, nr_cerf_segr, nr_parc_prop, cd_segd) END
       )::BIGINT AS n_contracts,
       CAST(sum(vl_lanc_cntb) AS DECIMAL(27,2)) AS balance
FROM valid GROUP BY nr_cnta_cntb
"""

POLICY_LOAD_TOTALS_SQL = """
SELECT nr_apol, dat_ref_carga,
       count(*)::BIGINT AS n_postings,
       count(DISTINCT nr_prop)::BIGINT AS n_contracts,
       CAST(sum(vl_lanc_cntb) AS DECIMAL(27,2)) AS total,
       CAST(coalesce(sum(CASE WHEN vl_lanc_cntb > 0 THEN vl_lanc_cntb END), 0) AS DECIMAL(27,2)) AS debit_total,
       CAST(coalesce(sum(CASE WHEN vl_lanc_cntb < 0 THEN vl_lanc_cntb END), 0) AS DECIMAL(27,2)) AS credit_total
FROM postings GROUP BY nr_apol, dat_ref_carga
"""

LEDGER_LOAD_CHANGES_SQL = """
WITH c AS (SELECT nr_prop, nr_parc_prop, nr_apol, nr_cerf_segr, cd_segd, nr_sequ_movi, cd_prod_segd, cd_subp_segd, dt_oper_cntb, dt_gera_cntb, cd_even_cntb, cd_idef_oper, nr_cnta_cntb, tp_cntb, vl_lanc_cntb, tx_info_extt_ha, TRY_CAST(dat_ref_carga AS DATE) AS l, count(*) AS n
           FROM postings GROUP BY ALL),
cal AS (SELECT l, lead(l) OVER (ORDER BY l) AS nxt, lag(l) OVER (ORDER BY l) AS prv
        FROM (SELECT DISTINCT l FROM c)),
p AS (SELECT nr_prop, nr_parc_prop, nr_apol, nr_cerf_segr, cd_segd, nr_sequ_movi, cd_prod_segd, cd_subp_segd, dt_oper_cntb, dt_gera_cntb, cd_even_cntb, cd_idef_oper, nr_cnta_cntb, tp_cntb, vl_lanc_cntb, tx_info_extt_ha, cal.nxt AS l, c.n AS prev FROM c JOIN cal USING (l) WHERE cal.nxt IS NOT NULL),
j AS (SELECT coalesce(c.l, p.l) AS l, coalesce(c.n, 0) AS n, coalesce(p.prev, 0) AS prev
      FROM c FULL OUTER JOIN p ON c.nr_prop IS NOT DISTINCT FROM p.nr_prop AND c.nr_parc_prop IS NOT DISTINCT FROM p.nr_parc_prop AND c.nr_apol IS NOT DISTINCT FROM p.nr_apol AND c.nr_cerf_segr IS NOT DISTINCT FROM p.nr_cerf_segr AND c.cd_segd IS NOT DISTINCT FROM p.cd_segd AND c.nr_sequ_movi IS NOT DISTINCT FROM p.nr_sequ_movi AND c.cd_prod_segd IS NOT DISTINCT FROM p.cd_prod_segd AND c.cd_subp_segd IS NOT DISTINCT FROM p.cd_subp_segd AND c.dt_oper_cntb IS NOT DISTINCT FROM p.dt_oper_cntb AND c.dt_gera_cntb IS NOT DISTINCT FROM p.dt_gera_cntb AND c.cd_even_cntb IS NOT DISTINCT FROM p.cd_even_cntb AND c.cd_idef_oper IS NOT DISTINCT FROM p.cd_idef_oper AND c.nr_cnta_cntb IS NOT DISTINCT FROM p.nr_cnta_cntb AND c.tp_cntb IS NOT DISTINCT FROM p.tp_cntb AND c.vl_lanc_cntb IS NOT DISTINCT FROM p.vl_lanc_cntb AND c.tx_info_extt_ha IS NOT DISTINCT FROM p.tx_info_extt_ha
        AND c.l IS NOT DISTINCT FROM p.l)
SELECT j.l AS load_date, cal.prv AS previous_load, sum(n)::BIGINT AS n_postings,
       sum(greatest(n - prev, 0))::BIGINT AS n_added, sum(greatest(prev - n, 0))::BIGINT AS n_removed
FROM j JOIN cal ON cal.l = j.l GROUP BY j.l, cal.prv
"""

POSTING_REQUIRED_FIELDS_SQL = """
SELECT column_name, n_null, CASE WHEN n_null = 0 THEN 'OK' ELSE 'NOK' END AS status FROM (
SELECT 'nr_prop' AS column_name, count(*) FILTER (WHERE nr_prop IS NULL)::BIGINT AS n_null FROM postings
  UNION ALL SELECT 'nr_apol' AS column_name, count(*) FILTER (WHERE nr_apol IS NULL)::BIGINT AS n_null FROM postings
  UNION ALL SELECT 'nr_cerf_segr' AS column_name, count(*) FILTER (WHERE nr_cerf_segr IS NULL)::BIGINT AS n_null FROM postings
  UNION ALL SELECT 'nr_parc_prop' AS column_name, count(*) FILTER (WHERE nr_parc_prop IS NULL)::BIGINT AS n_null FROM postings
  UNION ALL SELECT 'cd_segd' AS column_name, count(*) FILTER (WHERE cd_segd IS NULL)::BIGINT AS n_null FROM postings
  UNION ALL SELECT 'nr_cnta_cntb' AS column_name, count(*) FILTER (WHERE nr_cnta_cntb IS NULL)::BIGINT AS n_null FROM postings)
"""
