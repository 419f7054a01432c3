"""Declared ingestion of landed feeds: parse, gate on required keys, load, audit.

A feed's rows are loaded only if none of its parsed lines has a NULL required
key; otherwise the target is left untouched.  Every run appends one audit row
per landed file (OK, or NOK with the reason), also when a load fails.

Scale notes: the per-file gate of every feed is computed in one pass over the
landed lines (one aggregate keyed by file name, with one conditional count per
feed layout).  That per-file status table is checkpointed and the lines of
passing files are selected with a semi join; only the set of target tables
with a passing file reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import local_time
from tessera.operators.sets import ragged_union
from tessera.sinks.files import append_path, replace_path
from tessera.sources.feeds import (
    INVOICES, PAYMENTS, REGISTRY, FeedSpec, any_required_null, clean_line, convert, data_lines,
    feed_name, gated, line_fields, parse_feed, parse_fields)
from tessera.sources.tables import read_table

PROCESS = "ingest_feed"


def registry_target(registry: Mapping[str, FeedSpec] = REGISTRY) -> Column:
    """The target table that a landed file's name selects, NULL when unregistered."""
    return F.coalesce(*[F.when(s.selects(), s.table) for s in registry.values()])


def feed_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: feed name, target table, data-line and empty-line counts."""
    text = clean_line("line")
    body = F.col("line_no") > 1
    return (lines.groupBy("file_name")
            .agg(F.count_if(body & (text != "")).alias("n_data_lines"),
                 F.count_if(body & (text == "")).alias("n_empty_lines"))
            .select("file_name", feed_name("file_name").alias("feed"),
                    registry_target().alias("target"),
                    "n_data_lines", "n_empty_lines"))


def _per_file_counts(lines: DataFrame, registry: Mapping[str, FeedSpec]) -> DataFrame:
    """One row per landed file with, per feed layout, the NULL count of each required key."""
    text = clean_line("line")
    is_data = (F.col("line_no") > 1) & (text != "")
    aggs = [F.count_if(is_data).alias("_n_lines")]
    for spec in registry.values():
        by_name = dict(zip(spec.columns, parse_fields(line_fields(lines), spec)))
        for key in spec.required:
            null_key = by_name[key].isNull()
            aggs.append(F.count_if(is_data & spec.selects() & null_key)
                        .alias(f"{spec.feed}|{key}"))
    return lines.groupBy("file_name").agg(*aggs)


def feed_null_gate(lines: DataFrame, registry: Mapping[str, FeedSpec] = REGISTRY) -> DataFrame:
    """Per registered landed file and required key: NULL count after conversion, OK/NOK."""
    counts = _per_file_counts(lines, registry)
    rows = []
    for spec in registry.values():
        for key in spec.required:
            rows.append(F.struct(spec.selects().alias("_mine"), F.lit(key).alias("column_name"),
                                 F.col(f"`{spec.feed}|{key}`").alias("n_null")))
    exploded = counts.select("file_name", F.inline(F.array(*rows)))
    return (exploded.where("_mine")
            .select("file_name", "column_name", F.col("n_null").cast("bigint"),
                    F.when(F.col("n_null") == 0, "OK").otherwise("NOK").alias("status")))


def file_status(lines: DataFrame, registry: Mapping[str, FeedSpec] = REGISTRY) -> DataFrame:
    """Per landed file: target table, OK/NOK and a message (the audit outcome)."""
    gate = feed_null_gate(lines, registry)
    failures = gate.groupBy("file_name").agg(
        F.sum("n_null").alias("_nulls"),
        F.concat_ws(", ", F.sort_array(F.collect_list(
            F.when(F.col("n_null") > 0, F.col("column_name"))))).alias("_keys"))
    files = lines.select("file_name").distinct()
    target = registry_target(registry)
    joined = files.join(failures, "file_name", "left")
    status = (F.when(target.isNull(), F.lit("NOK"))
              .when(F.col("_nulls") > 0, F.lit("NOK")).otherwise(F.lit("OK")))
    msg = (F.when(target.isNull(), F.lit("file name not in the feed registry"))
           .when(F.col("_nulls") > 0, F.concat(F.lit("required keys NULL: "), F.col("_keys")))
           .otherwise(F.lit("loaded")))
    return joined.select("file_name", target.alias("tabela"), status.alias("status"),
                         msg.alias("msg"))


def local_now(run_at: _dt.datetime | None = None) -> Column:
    """The run time (default: now) in the audit log's fixed UTC-3 local time."""
    ts = F.lit(run_at).cast("timestamp") if run_at else F.current_timestamp()
    return local_time(ts)


def audit_rows(lines: DataFrame, run_at: _dt.datetime | None = None,
               registry: Mapping[str, FeedSpec] = REGISTRY) -> DataFrame:
    """Audit-log rows of an ingestion run over ``lines``, one per landed file."""
    return file_status(lines, registry).select(
        local_now(run_at).alias("data_processamento"), F.lit(PROCESS).alias("processo"),
        "file_name", "tabela", "status", "msg")


def run_ingestion(lines: DataFrame, warehouse: str, audit_path: str,
                  run_at: _dt.datetime | None = None, partition: str | None = None,
                  registry: Mapping[str, FeedSpec] = REGISTRY) -> DataFrame:
    """Load every landed file whose gate passes into ``warehouse/<table>``; audit every file.

    ``registry`` says which files are feeds, by name.  Files are independent: a file whose gate fails is not loaded and does not
    stop the others.  A target whose feed has no passing file is untouched.
    The per-file outcomes are computed once and checkpointed (one row per
    file); the lines of passing files are selected with a semi join on them,
    and only the set of target tables with a passing file reaches the driver.
    The audit rows are appended after the loads, also when none passed or a load raised;
    the error is raised again afterwards.

    With ``partition`` (such as ``batch=7``) the rows go to that sub-folder of
    each target and of the audit log, replacing only it: incremental runs add
    their files, and re-running the same partition gives the same result.
    """
    from tessera.operators.quality import NOK
    from tessera.session import cut_lineage
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    audit = cut_lineage(audit_rows(lines, run_at, registry))
    passing = audit.where(F.col("status") == "OK").select("file_name", "tabela")
    tables = {r.tabela for r in passing.select("tabela").distinct().collect()}

    def load(spec: FeedSpec) -> None:
        files = passing.where(F.col("tabela") == spec.table).select("file_name")
        rows = parse_feed(lines.join(files, "file_name", "left_semi"), spec)
        target = f"{warehouse.rstrip('/')}/{spec.table}"
        replace_path(rows, f"{target}/{partition}" if partition else target)

    # the targets are independent: write them concurrently (Spark runs jobs from several threads)
    from concurrent.futures import ThreadPoolExecutor
    specs = [spec for spec in registry.values() if spec.table in tables]
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(specs)))) as pool:
        runs = {spec.table: pool.submit(load, spec) for spec in specs}
    failed = {table: error for table, run in runs.items() if (error := run.exception())}
    if failed:
        lost = F.col("tabela").isin(*failed)
        audit = audit.withColumns({
            "status": F.when(lost, F.lit(NOK)).otherwise(F.col("status")),
            "msg": F.when(lost, F.lit("load failed")).otherwise(F.col("msg"))})
    if partition:
        replace_path(audit, f"{audit_path.rstrip('/')}/{partition}")
    else:
        append_path(audit, audit_path)
    for error in failed.values():
        raise error
    return audit


def run_feed_load(lines: DataFrame, spec: FeedSpec, target: str, audit_path: str,
                  run_at: _dt.datetime | None = None) -> bool:
    """Load one feed: gate over all its landed files, replace ``target`` only if it passes.

    The audit rows of the feed's files are appended in every case (OK when the
    load happened, NOK with the NULL keys when the gate stopped it).  Returns
    whether the target was replaced.  Only the gate's one number reaches the
    driver.
    """
    from tessera.operators.quality import NOK
    from tessera.session import cut_lineage
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    mine = lines.where(spec.selects())
    parsed = parse_feed(mine, spec)
    failures = parsed.where(any_required_null(spec)).count()
    audit = cut_lineage(audit_rows(mine, run_at, {spec.feed: spec}))
    if failures == 0:
        replace_path(parsed, target)
    else:
        audit = audit.withColumns({
            "status": F.lit(NOK),
            "msg": F.concat(F.lit("feed not loaded: "), F.lit(str(failures)),
                            F.lit(" lines with a NULL required key"))})
    append_path(audit, audit_path)
    return failures == 0


def ingest(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows a load of ``spec``'s feed writes: all parsed lines, or none if the gate fails."""
    return gated(parse_feed(lines, spec), spec)


def invoice_payment_summary(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice line: payment count and total, first payment date and outstanding amount.

    Payments are aggregated per invoice code first (map-side combine), so a
    code with very many payments is never gathered in one task.
    """
    paid = payments.where(F.col("cod_fatura_ccred_so").isNotNull()).groupBy(
        "cod_fatura_ccred_so").agg(F.count(F.lit(1)).alias("n_payments"),
                                   F.sum("val_pagto").alias("total_paid"),
                                   F.min("dat_dia_pagto").alias("first_payment"))
    inv = invoices.where(F.col("cod_fatura_ccred_so").isNotNull())
    joined = inv.join(paid, "cod_fatura_ccred_so", "left")
    total = F.coalesce(F.col("total_paid"), F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")
    return joined.select(
        "cod_fatura_ccred_so", "sk_cliente", "num_conta_cartao_credito", "dat_vencto_fatura_ccred",
        "val_sld_atual_fatura",
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
        total.alias("total_paid"), "first_payment",
        (F.col("val_sld_atual_fatura") - total).cast("decimal(25,2)").alias("outstanding"))


#: Longest delay in days of each class of overdue invoices.
OVERDUE = {"not due": 0, "001-030": 30, "031-060": 60, "061-090": 90, "091-180": 180}


def invoice_aging(summary: DataFrame, as_of: str = "2020-01-01") -> DataFrame:
    """Open invoices by how long they are overdue at ``as_of``: number, customers, amount and share.

    ``summary`` comes from :func:`invoice_payment_summary`; a line that landed twice counts once.
    """
    days = F.datediff(F.lit(as_of).cast("date"), F.col("dat_vencto_fatura_ccred"))
    bucket = F.when(days.isNull(), "no date")
    for label, longest in OVERDUE.items():
        bucket = bucket.when(days <= longest, label)
    aged = (summary.distinct().where("outstanding > 0").groupBy(bucket.otherwise("181+").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_invoices"), F.count_distinct("sk_cliente").alias("n_customers"),
        F.sum("outstanding").alias("outstanding")))
    total = F.sum("outstanding").over(Window.partitionBy(F.lit(0)))  # over the buckets, seven at most
    return aged.withColumn("share", F.col("outstanding").cast("double") / total.cast("double"))


def payments_without_invoice(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment invoice codes matching no landed invoice, with line count and total paid."""
    per_code = payments.where(F.col("cod_fatura_ccred_so").isNotNull()).groupBy(
        "cod_fatura_ccred_so").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("val_pagto"), F.lit(0)).cast("decimal(24,2)").alias("total_paid"))
    known = invoices.select("cod_fatura_ccred_so").where(F.col("cod_fatura_ccred_so").isNotNull())
    return per_code.join(known.distinct(), "cod_fatura_ccred_so", "left_anti")


def conversion_errors(lines: DataFrame, registry: Mapping[str, FeedSpec] = REGISTRY) -> DataFrame:
    """Landed values that their declared type cannot hold: (file_name, line_no, column_name, value).

    Every line is split once; only the fields that fail become rows.
    """
    def failures(spec: FeedSpec) -> Column:
        parts = F.col("_fields")
        checks = []
        for i, field in enumerate(spec.fields):
            value = F.get(parts, i)
            if field.kind != "text":
                checks.append(F.when((value != "") & convert(value, field).isNull(), F.struct(
                    F.lit(field.name.lower()).alias("column_name"), value.alias("value"))))
        return F.array_compact(F.array(*checks))

    failed = F.coalesce(*[F.when(spec.selects(), failures(spec)) for spec in registry.values()])
    return data_lines(lines).select("file_name", "line_no", F.inline(failed))


def customer_credit_position(lines: DataFrame) -> DataFrame:
    """Per customer of the card, invoice, payment or loan feeds: what they hold, owe and have paid.

    The feeds are stacked and combined by customer in one grouping with partial sums.
    Insurance tickets carry a tax number only; they are counted per number first and reach
    a customer through the distinct numbers on the customer's other lines.
    """
    holders, invoices, payments, insurance, loans = (
        parse_feed(lines, REGISTRY[f"feed_{name}.txt"])
        for name in ("cardholders", "invoices", "payments", "insurance", "loans"))
    stacked = ragged_union(
        holders.select("sk_cliente", "num_cpf", F.col("num_conta_cartao_credito").alias("card")),
        invoices.select("sk_cliente", "num_cpf", F.col("cod_fatura_ccred_so").alias("invoice"),
                        F.struct("dat_vencto_fatura_ccred", "val_sld_atual_fatura").alias("balance")),
        payments.select("sk_cliente", "num_cpf", "val_pagto"),
        loans.select("sk_cliente", "val_emprestimo")).where("sk_cliente is not null")
    tickets = (insurance.where("cpf is not null and dt_cancelamento is null")
               .groupBy(F.col("cpf").alias("num_cpf")).agg(F.count("*").alias("n")))
    insured = (stacked.select("sk_cliente", "num_cpf").distinct().join(tickets, "num_cpf")
               .groupBy("sk_cliente").agg(F.sum("n").alias("n_insurances")))
    money = "decimal(24,2)"
    return (stacked.groupBy("sk_cliente").agg(
                F.count_distinct("card").alias("n_cards"), F.count_distinct("invoice").alias("n_invoices"),
                F.max("balance")["val_sld_atual_fatura"].alias("current_balance"),
                F.coalesce(F.sum("val_pagto"), F.lit(0)).cast(money).alias("total_paid"),
                F.coalesce(F.sum("val_emprestimo"), F.lit(0)).cast(money).alias("total_loans"))
            .join(insured, "sk_cliente", "left").fillna(0, ["n_insurances"]))


# Jobs over a data folder ------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def load_feed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Load one landed feed into a fresh table of the shared folder; the stored rows."""
    return load_lines(_lines(spark, root), spec)


def load_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Load the lines of one feed into a fresh table of the shared folder; the stored rows.

    No rows when a required key is NULL: the gate then leaves the table untouched.
    """
    from tessera.session import scratch_path
    spark = lines.sparkSession
    target = scratch_path(spark, spec.table)
    if run_feed_load(lines, spec, target, scratch_path(spark, "audit-log")):
        return spark.read.parquet(target)
    return parse_feed(lines, spec).limit(0)


def query_ingest_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines a load writes: all parsed lines, or none when a required key is NULL."""
    return load_feed(spark, root, INVOICES)


def query_ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment lines a load writes, behind the required-key gate."""
    return load_feed(spark, root, PAYMENTS)


def query_ingest_cardholders(spark: SparkSession, root: str) -> DataFrame:
    """Card-holder lines a load writes, behind the required-key gate."""
    return load_feed(spark, root, REGISTRY["feed_cardholders.txt"])


def query_ingest_insurance(spark: SparkSession, root: str) -> DataFrame:
    """Insurance-ticket lines a load writes, behind the required-key gate."""
    return load_feed(spark, root, REGISTRY["feed_insurance.txt"])


def query_ingest_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan lines a load writes, behind the required-key gate."""
    return load_feed(spark, root, REGISTRY["feed_loans.txt"])


def cardholder_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Card accounts landed more than once: (sk_cliente, num_conta_cartao_credito, n)."""
    from tessera.operators.quality import duplicate_keys
    holders = parse_feed(lines, REGISTRY["feed_cardholders.txt"])
    return duplicate_keys(holders, ["sk_cliente", "num_conta_cartao_credito"])


def query_cardholder_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Card accounts landed on more than one card-holder line."""
    return cardholder_duplicate_keys(_lines(spark, root))


def query_feed_null_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per registered landed file and required key: NULL count after conversion."""
    return feed_null_gate(_lines(spark, root))


def query_feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with their feed name, target table and line counts."""
    return feed_file_inventory(_lines(spark, root))


def query_feed_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion into a fresh folder under the shared checkpoint folder; return the audit."""
    from tessera.session import scratch_path
    base = scratch_path(spark, "feed-ingestion")
    audit = run_ingestion(_lines(spark, root), f"{base}/tables", f"{base}/audit_log")
    return spark.read.parquet(f"{base}/audit_log").select(*audit.columns)


def query_feed_conversion_errors(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed values that did not convert, stored as a quarantine table."""
    from tessera.session import scratch_path
    return replace_path(conversion_errors(_lines(spark, root)), scratch_path(spark, "quarantine"))


def query_customer_credit_position(spark: SparkSession, root: str) -> DataFrame:
    """What every credit customer holds, owes and has paid."""
    return customer_credit_position(_lines(spark, root))


def query_invoice_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice line: payments, total paid, first payment and outstanding amount."""
    lines = _lines(spark, root)
    return invoice_payment_summary(parse_feed(lines, INVOICES), parse_feed(lines, PAYMENTS))


def query_invoice_aging(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid card invoices by how long they are overdue."""
    return invoice_aging(query_invoice_payment_summary(spark, root))


def query_payments_without_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Payment invoice codes that match no landed invoice."""
    lines = _lines(spark, root)
    return payments_without_invoice(parse_feed(lines, INVOICES), parse_feed(lines, PAYMENTS))


def query_ragged_feed_union(spark: SparkSession, root: str) -> DataFrame:
    """Invoice and payment lines stacked by column name."""
    lines = _lines(spark, root)
    return ragged_union(parse_feed(lines, INVOICES), parse_feed(lines, PAYMENTS))


# Expected-result SQL (DuckDB) -------------------------------------------------------

def _sql_value(i: int, f) -> str:
    v = f"nullif(string_split(t, ';')[{i + 1}], '')"
    if f.delete:
        v = f"replace({v}, '{f.delete}', '')"
    if f.kind == "text":
        return v
    if f.kind == "bigint":
        return f"CASE WHEN regexp_matches({v}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({v}) AS BIGINT) END"
    if f.kind == "date":
        shape, fmt = (("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "%d/%m/%Y") if f.date_format == "dd/MM/yyyy"
                      else ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"))
        return f"CASE WHEN regexp_matches({v}, '{shape}') THEN CAST(TRY_STRPTIME({v}, '{fmt}') AS DATE) END"
    return (f"CASE WHEN regexp_matches({v}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
            f"THEN TRY_CAST(trim({v}) AS {f.kind.upper()}) END")


def _parsed_sql(spec: FeedSpec, with_file: bool = False) -> str:
    cols = ",\n  ".join(f"{_sql_value(i, f)} AS {f.name}" for i, f in enumerate(spec.fields))
    extra = "file_name,\n  " if with_file else ""
    return f"""(SELECT {extra}{cols} FROM (
  SELECT file_name, regexp_replace(line, '\\r$', '') AS t FROM feed_lines
  WHERE line_no > 1 AND string_split(file_name, '/')[-1] = '{spec.feed}') WHERE t <> '')"""


def _ingest_sql(spec: FeedSpec) -> str:
    null_any = " OR ".join(f"{k} IS NULL" for k in spec.required)
    return f"""WITH p AS {_parsed_sql(spec)}
SELECT * FROM p WHERE (SELECT count(*) FROM p WHERE {null_any}) = 0"""


INGEST_INVOICES_SQL = _ingest_sql(INVOICES)
INGEST_PAYMENTS_SQL = _ingest_sql(PAYMENTS)
INGEST_CARDHOLDERS_SQL = _ingest_sql(REGISTRY["feed_cardholders.txt"])
INGEST_INSURANCE_SQL = _ingest_sql(REGISTRY["feed_insurance.txt"])
INGEST_LOANS_SQL = _ingest_sql(REGISTRY["feed_loans.txt"])

FEED_FILE_INVENTORY_SQL = """
SELECT file_name, string_split(file_name, '/')[-1] AS feed,
       CASE string_split(file_name, '/')[-1]
         WHEN 'feed_cardholders.txt' THEN 'cardholders' WHEN 'feed_invoices.txt' THEN 'invoices'
         WHEN 'feed_payments.txt' THEN 'invoice_payments' WHEN 'feed_insurance.txt' THEN 'insurance_tickets'
         WHEN 'feed_loans.txt' THEN 'loans' END AS target,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')::BIGINT AS n_data_lines,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') = '')::BIGINT AS n_empty_lines
FROM feed_lines GROUP BY file_name
"""

FEED_NULL_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT files.f AS file_name, '{key}' AS column_name, "
    f"count(*) FILTER (WHERE p.file_name IS NOT NULL AND p.{key} IS NULL)::BIGINT AS n_null, "
    f"CASE WHEN count(*) FILTER (WHERE p.file_name IS NOT NULL AND p.{key} IS NULL) = 0 "
    f"THEN 'OK' ELSE 'NOK' END AS status "
    f"FROM (SELECT DISTINCT file_name AS f FROM feed_lines "
    f"WHERE string_split(file_name, '/')[-1] = '{spec.feed}') files "
    f"LEFT JOIN {_parsed_sql(spec, True)} p ON p.file_name = files.f GROUP BY files.f"
    for spec in REGISTRY.values() for key in spec.required)

INVOICE_PAYMENT_SUMMARY_SQL = f"""
WITH i AS {_parsed_sql(INVOICES)}, p AS {_parsed_sql(PAYMENTS)},
agg AS (SELECT cod_fatura_ccred_so, count(*) AS n, sum(val_pagto) AS s, min(dat_dia_pagto) AS f
        FROM p WHERE cod_fatura_ccred_so IS NOT NULL GROUP BY 1)
SELECT i.cod_fatura_ccred_so, i.sk_cliente, i.num_conta_cartao_credito, i.dat_vencto_fatura_ccred,
       i.val_sld_atual_fatura, coalesce(agg.n, 0)::BIGINT AS n_payments,
       CAST(coalesce(agg.s, 0) AS DECIMAL(24,2)) AS total_paid, agg.f AS first_payment,
       CAST(i.val_sld_atual_fatura - coalesce(agg.s, 0) AS DECIMAL(25,2)) AS outstanding
FROM i LEFT JOIN agg ON agg.cod_fatura_ccred_so = i.cod_fatura_ccred_so
WHERE i.cod_fatura_ccred_so IS NOT NULL
"""

INVOICE_AGING_SQL = f"""
WITH summary AS ({INVOICE_PAYMENT_SUMMARY_SQL}),
aged AS (SELECT DISTINCT *, DATE '2020-01-01' - dat_vencto_fatura_ccred AS days FROM summary WHERE outstanding > 0)
SELECT CASE WHEN days IS NULL THEN 'no date' WHEN days <= 0 THEN 'not due' WHEN days <= 30 THEN '001-030'
            WHEN days <= 60 THEN '031-060' WHEN days <= 90 THEN '061-090' WHEN days <= 180 THEN '091-180'
            ELSE '181+' END AS bucket,
       count(*)::BIGINT AS n_invoices, count(DISTINCT sk_cliente)::BIGINT AS n_customers,
       CAST(sum(outstanding) AS DECIMAL(35,2)) AS outstanding,
       CAST(sum(outstanding) AS DOUBLE) / (SELECT CAST(sum(outstanding) AS DOUBLE) FROM aged) AS share
FROM aged GROUP BY 1
"""

PAYMENTS_WITHOUT_INVOICE_SQL = f"""
WITH i AS {_parsed_sql(INVOICES)}, p AS {_parsed_sql(PAYMENTS)}
SELECT cod_fatura_ccred_so, count(*)::BIGINT AS n_lines,
       CAST(coalesce(sum(val_pagto), 0) AS DECIMAL(24,2)) AS total_paid
FROM p WHERE cod_fatura_ccred_so IS NOT NULL
  AND cod_fatura_ccred_so NOT IN (SELECT cod_fatura_ccred_so FROM i WHERE cod_fatura_ccred_so IS NOT NULL)
GROUP BY 1
"""

RAGGED_FEED_UNION_SQL = f"""
WITH i AS {_parsed_sql(INVOICES)}, p AS {_parsed_sql(PAYMENTS)}
SELECT *, NULL::DATE AS dat_dia_pagto, NULL::DECIMAL(14,2) AS val_pagto,
       NULL::VARCHAR AS sk_produto_cartao_credito FROM i
UNION ALL
SELECT sk_cliente, num_cpf, NULL::BIGINT, cod_fatura_ccred_so, num_conta_cartao_credito, NULL::DATE,
       NULL::DECIMAL(15,2), NULL::DECIMAL(15,2), NULL::DECIMAL(15,2), NULL::BIGINT, NULL::BIGINT,
       dat_dia_pagto, val_pagto, sk_produto_cartao_credito FROM p
"""

CARDHOLDER_DUPLICATE_KEYS_SQL = f"""
WITH h AS {_parsed_sql(REGISTRY["feed_cardholders.txt"])}
SELECT sk_cliente, num_conta_cartao_credito, count(*)::BIGINT AS n FROM h
WHERE sk_cliente IS NOT NULL AND num_conta_cartao_credito IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_HOLDERS, _TICKETS, _LOANS = (_parsed_sql(REGISTRY[f"feed_{n}.txt"]) for n in ("cardholders", "insurance", "loans"))

CUSTOMER_CREDIT_POSITION_SQL = f"""
WITH h AS {_HOLDERS}, i AS {_parsed_sql(INVOICES)}, p AS {_parsed_sql(PAYMENTS)}, t AS {_TICKETS}, l AS {_LOANS},
c AS (SELECT sk_cliente, num_cpf FROM h UNION SELECT sk_cliente, num_cpf FROM i
      UNION SELECT sk_cliente, num_cpf FROM p UNION SELECT sk_cliente, NULL FROM l)
SELECT sk_cliente,
  (SELECT count(DISTINCT num_conta_cartao_credito) FROM h WHERE h.sk_cliente = k.sk_cliente) AS n_cards,
  (SELECT count(DISTINCT cod_fatura_ccred_so) FROM i WHERE i.sk_cliente = k.sk_cliente) AS n_invoices,
  b.val_sld_atual_fatura AS current_balance,
  CAST(coalesce((SELECT sum(val_pagto) FROM p WHERE p.sk_cliente = k.sk_cliente), 0) AS DECIMAL(24,2)) AS total_paid,
  CAST(coalesce((SELECT sum(val_emprestimo) FROM l WHERE l.sk_cliente = k.sk_cliente), 0) AS DECIMAL(24,2)) AS total_loans,
  (SELECT count(*) FROM t JOIN c ON t.cpf = c.num_cpf
   WHERE t.dt_cancelamento IS NULL AND c.sk_cliente = k.sk_cliente) AS n_insurances
FROM (SELECT DISTINCT sk_cliente FROM c WHERE sk_cliente IS NOT NULL) k
LEFT JOIN (SELECT sk_cliente, val_sld_atual_fatura FROM i QUALIFY row_number() OVER (
  PARTITION BY sk_cliente ORDER BY dat_vencto_fatura_ccred DESC NULLS LAST, val_sld_atual_fatura DESC NULLS LAST) = 1) b
  USING (sk_cliente)
"""


def _errors_sql(spec: FeedSpec) -> str:
    checks = ", ".join(
        f"CASE WHEN string_split(t, ';')[{i + 1}] <> '' AND {_sql_value(i, f)} IS NULL "
        f"THEN struct_pack(c := '{f.name}', v := string_split(t, ';')[{i + 1}]) END"
        for i, f in enumerate(spec.fields) if f.kind != "text")
    return f"""SELECT file_name, line_no, e.c AS column_name, e.v AS value FROM (
  SELECT file_name, line_no, unnest([{checks}]) AS e FROM (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM feed_lines
    WHERE line_no > 1 AND string_split(file_name, '/')[-1] = '{spec.feed}') WHERE t <> '')
WHERE e IS NOT NULL"""


FEED_CONVERSION_ERRORS_SQL = "\nUNION ALL\n".join(map(_errors_sql, REGISTRY.values()))
