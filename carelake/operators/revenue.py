"""Revenue cycle: service revenue, payer mix, DRG margins, receivables aging, trends and claim denials.

Money stays decimal end to end (sums of ``decimal(12,2)`` are ``decimal(22,2)``);
rates are rounded exactly from the decimal sums.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.common import (
    DEFAULT_AS_OF,
    as_date,
    date_lit,
    elapsed_days,
    fold_status,
    is_discharged,
    month_start,
    pct,
    rdiv,
)
from carelake.functions.sqltext import sql_elapsed_days, sql_fold, sql_pct, sql_rdiv
from carelake.sources.tables import Tables, once

OPEN_EXCLUDED = ("Paid", "Written Off")


def _billing(billing: DataFrame, *cols: str) -> DataFrame:
    return once(billing, "billing", *cols)


def _money_aggs():
    """The shared money sums of an invoice group."""
    return [
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("gross_amount").alias("gross_revenue"),
        F.sum(F.col("insurance_adjustment") + F.col("contractual_adjustment")).alias("total_adjustments"),
        F.sum("insurance_paid").alias("insurance_collected"),
        F.sum("patient_paid").alias("patient_collected"),
        F.sum("amount_due").alias("outstanding_ar"),
        F.sum(F.col("insurance_paid") + F.col("patient_paid")).alias("collected"),
        F.count_if(F.coalesce(F.col("bad_debt_flag"), F.lit(False))).alias("bad_debt_count"),
        F.sum(F.when(F.coalesce(F.col("bad_debt_flag"), F.lit(False)), F.col("amount_due"))).alias("bad_debt_amount"),
    ]


MONEY_COLS = ["gross_amount", "insurance_adjustment", "contractual_adjustment", "insurance_paid", "patient_paid",
              "amount_due", "bad_debt_flag"]


def revenue_by_service(billing: DataFrame, hospitals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date revenue, adjustments, collections, receivables and bad debt by hospital and service."""
    day = as_date(as_of)
    b = _billing(billing, "hospital_id", "service_type", "service_date", *MONEY_COLS).where(
        (F.col("service_date") >= F.lit(_dt.date(day.year, 1, 1))) & (F.col("service_date") <= F.lit(day))
    )
    per = b.groupBy("hospital_id", "service_type").agg(*_money_aggs())
    sums = ["gross_revenue", "total_adjustments", "insurance_collected", "patient_collected", "outstanding_ar",
            "collected", "bad_debt_amount"]
    g = per.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id").groupBy(
        "hospital_name", "service_type").agg(
        F.sum("invoice_count").cast("bigint").alias("invoice_count"), F.sum("bad_debt_count").cast("bigint").alias(
            "bad_debt_count"), *[F.sum(c).alias(c) for c in sums])
    return g.select(
        "hospital_name", "service_type", "invoice_count",
        F.col("gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
        F.col("total_adjustments").cast("decimal(23,2)").alias("total_adjustments"),
        F.col("insurance_collected").cast("decimal(22,2)").alias("insurance_collected"),
        F.col("patient_collected").cast("decimal(22,2)").alias("patient_collected"),
        F.col("outstanding_ar").cast("decimal(22,2)").alias("outstanding_ar"),
        pct("collected", "gross_revenue").alias("collection_rate_pct"),
        "bad_debt_count",
        F.col("bad_debt_amount").cast("decimal(22,2)").alias("bad_debt_amount"),
    )


REVENUE_BY_SERVICE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing WHERE service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
g AS (
  SELECT h.hospital_name, b.service_type, COUNT(*) AS invoice_count, SUM(gross_amount) AS gross_revenue,
         SUM(insurance_adjustment + contractual_adjustment) AS total_adjustments,
         SUM(insurance_paid) AS insurance_collected, SUM(patient_paid) AS patient_collected,
         SUM(amount_due) AS outstanding_ar, SUM(insurance_paid + patient_paid) AS collected,
         COUNT(*) FILTER (WHERE bad_debt_flag) AS bad_debt_count,
         SUM(amount_due) FILTER (WHERE bad_debt_flag) AS bad_debt_amount
  FROM b JOIN hospitals h ON b.hospital_id = h.hospital_id GROUP BY 1, 2
)
SELECT hospital_name, service_type, CAST(invoice_count AS BIGINT) AS invoice_count, gross_revenue, total_adjustments,
       insurance_collected, patient_collected, outstanding_ar, {sql_pct('collected', 'gross_revenue')} AS collection_rate_pct,
       CAST(bad_debt_count AS BIGINT) AS bad_debt_count, bad_debt_amount
FROM g
"""


def _days_open(as_of):
    return F.datediff(date_lit(as_of), F.col("billing_date"))


def _is_open():
    return ~F.col("payment_status").isin(*OPEN_EXCLUDED)


def payer_mix(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue by payment method: invoices, gross, share, mean invoice, collection rate, days outstanding."""
    b = _billing(billing, "payment_method", "payment_status", "billing_date", "gross_amount", "insurance_paid",
                 "patient_paid")
    days = F.when(_is_open(), _days_open(as_of))
    g = b.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("gross_amount").alias("gross_revenue"),
        F.count("gross_amount").alias("gross_n"),
        F.sum(F.col("insurance_paid") + F.col("patient_paid")).alias("collected"),
        F.sum(days).alias("days_sum"), F.count(days).alias("days_n"),
    )
    total = F.sum("gross_revenue").over(Window.partitionBy())
    return g.select(
        "payment_method", "invoice_count", "gross_revenue",
        pct(F.col("gross_revenue"), total).alias("revenue_share_pct"),
        rdiv("gross_revenue", "gross_n", 2).alias("avg_invoice_amount"),
        pct("collected", "gross_revenue").alias("collection_rate_pct"),
        rdiv("days_sum", "days_n", 1).alias("avg_days_outstanding"),
    )


PAYER_MIX_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing),
g AS (
  SELECT payment_method, COUNT(*) AS n, SUM(gross_amount) AS gross, COUNT(gross_amount) AS gn,
         SUM(insurance_paid + patient_paid) AS col,
         SUM(DATE '2024-12-31' - billing_date) FILTER (WHERE payment_status NOT IN ('Paid', 'Written Off')) AS ds,
         COUNT(billing_date) FILTER (WHERE payment_status NOT IN ('Paid', 'Written Off')) AS dn
  FROM b GROUP BY 1
)
SELECT payment_method, CAST(n AS BIGINT) AS invoice_count, gross AS gross_revenue,
       {sql_pct('gross', 'SUM(gross) OVER ()')} AS revenue_share_pct, {sql_rdiv('gross', 'gn', 2)} AS avg_invoice_amount,
       {sql_pct('col', 'gross')} AS collection_rate_pct, {sql_rdiv('ds', 'dn', 1)} AS avg_days_outstanding
FROM g
"""


def drg_profitability(admissions: DataFrame, min_n: int = 50, k: int = 25) -> DataFrame:
    """Most profitable DRGs among discharged stays with a cost."""
    a = once(admissions, "admissions", "drg_code", "drg_description", "discharge_status", "actual_cost",
             "insurance_approved_cost", "admit_date", "discharge_date").withColumn(
        "discharge_status", fold_status("discharge_status"))
    a = a.where(is_discharged("discharge_status") & (F.col("actual_cost") > 0))
    appr, cost = F.col("insurance_approved_cost"), F.col("actual_cost")
    los = elapsed_days("admit_date", "discharge_date")
    g = a.groupBy("drg_code", "drg_description").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum(cost).alias("cost_sum"), F.count(cost).alias("cost_n"),
        F.sum(appr).alias("appr_sum"), F.count(appr).alias("appr_n"),
        F.sum(F.when(appr.isNotNull(), appr - cost)).alias("margin_sum"),
        F.avg(F.when(appr.isNotNull() & (appr != 0), ((appr - cost) / appr).cast("double"))).alias("margin_ratio"),
        F.sum(los).alias("los_sum"), F.count(los).alias("los_n"),
    ).where(F.col("admissions") >= min_n)
    out = g.select(
        "drg_code", "drg_description", "admissions",
        rdiv("cost_sum", "cost_n", 2).alias("avg_actual_cost"),
        rdiv("appr_sum", "appr_n", 2).alias("avg_approved_revenue"),
        rdiv("margin_sum", "appr_n", 2).alias("avg_margin"),
        F.round(F.col("margin_ratio") * 100, 2).alias("margin_pct"),
        rdiv("los_sum", "los_n", 1).alias("avg_los"),
        F.when(F.col("los_sum") != 0, rdiv(F.col("cost_sum") * F.col("los_n"), F.col("cost_n") * F.col("los_sum"), 2))
        .alias("cost_per_day"),
    )
    return out.orderBy(F.col("avg_margin").desc_nulls_last(), F.col("drg_code").asc_nulls_last(),
                       F.col("drg_description").asc_nulls_last()).limit(k)


AR_BUCKETS = [(1, "0-30 days"), (2, "31-60 days"), (3, "61-90 days"), (4, "91-120 days"), (5, "120+ days")]


def ar_aging(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Receivables of open invoices with a balance, bucketed by days since billing."""
    b = _billing(billing, "payment_status", "amount_due", "billing_date").where(
        ~F.col("payment_status").isin("Paid", "Written Off", "Charity Care") & (F.col("amount_due") > 0)
    )
    days = _days_open(as_of)
    order = F.when(days <= 30, 1).when(days <= 60, 2).when(days <= 90, 3).when(days <= 120, 4).otherwise(5)
    g = b.groupBy(order.alias("bucket_order")).agg(F.count(F.lit(1)).alias("invoice_count"),
                                                    F.sum("amount_due").alias("total_ar"))
    labels = F.element_at(F.array(*[F.lit(lbl) for _, lbl in AR_BUCKETS]), F.col("bucket_order"))
    return g.select(F.col("bucket_order").cast("int"), labels.alias("ar_bucket"), "invoice_count", "total_ar",
                    pct(F.col("total_ar"), F.sum("total_ar").over(Window.partitionBy())).alias("pct_of_total_ar"))


AR_AGING_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing WHERE payment_status NOT IN ('Paid', 'Written Off', 'Charity Care') AND amount_due > 0),
g AS (SELECT CASE WHEN DATE '2024-12-31' - billing_date <= 30 THEN 1 WHEN DATE '2024-12-31' - billing_date <= 60 THEN 2
                  WHEN DATE '2024-12-31' - billing_date <= 90 THEN 3 WHEN DATE '2024-12-31' - billing_date <= 120 THEN 4
                  ELSE 5 END AS o, COUNT(*) AS n, SUM(amount_due) AS ar FROM b GROUP BY 1)
SELECT CAST(o AS INTEGER) AS bucket_order,
       CASE o WHEN 1 THEN '0-30 days' WHEN 2 THEN '31-60 days' WHEN 3 THEN '61-90 days' WHEN 4 THEN '91-120 days'
              ELSE '120+ days' END AS ar_bucket,
       CAST(n AS BIGINT) AS invoice_count, ar AS total_ar, {sql_pct('ar', 'SUM(ar) OVER ()')} AS pct_of_total_ar
FROM g
"""


def revenue_trend(billing: DataFrame) -> DataFrame:
    """Monthly gross and collected revenue with month-over-month change and growth over 12 rows back."""
    b = _billing(billing, "service_date", "gross_amount", "insurance_paid", "patient_paid")
    g = b.groupBy(month_start("service_date").alias("service_month")).agg(
        F.sum("gross_amount").alias("gross_revenue"),
        F.sum(F.col("insurance_paid") + F.col("patient_paid")).alias("collected_revenue"),
    )
    w = Window.orderBy("service_month")
    prev, back12 = F.lag("gross_revenue").over(w), F.lag("gross_revenue", 12).over(w)
    return g.select(
        "service_month", "gross_revenue", "collected_revenue",
        pct("collected_revenue", "gross_revenue").alias("collection_rate_pct"),
        (F.col("gross_revenue") - prev).cast("decimal(23,2)").alias("mom_change"),
        pct(F.col("gross_revenue") - back12, back12).alias("yoy_growth_pct"),
    )


REVENUE_TREND_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('month', service_date) AS DATE) AS m, SUM(gross_amount) AS gross,
                  SUM(insurance_paid + patient_paid) AS col FROM (SELECT DISTINCT * FROM billing) GROUP BY 1),
l AS (SELECT *, LAG(gross) OVER (ORDER BY m) AS p1, LAG(gross, 12) OVER (ORDER BY m) AS p12 FROM g)
SELECT m AS service_month, gross AS gross_revenue, col AS collected_revenue, {sql_pct('col', 'gross')} AS collection_rate_pct,
       gross - p1 AS mom_change, {sql_pct('gross - p12', 'p12')} AS yoy_growth_pct
FROM l
"""


def _claims(claims: DataFrame, *cols: str) -> DataFrame:
    return once(claims, "insurance_claims", *cols)


def claim_denials(claims: DataFrame, min_n: int = 10, k: int = 30) -> DataFrame:
    """Denials by insurer and denial code: counts, rate, denied amount and amount recovered on appeal."""
    c = _claims(claims, "insurance_provider", "denial_code", "claim_status", "denied_amount", "approved_amount",
                "appeal_flag", "appeal_outcome")
    recovered = F.when(F.coalesce(F.col("appeal_flag"), F.lit(False)) & (F.col("appeal_outcome") == "Approved"),
                       F.col("approved_amount"))
    g = c.groupBy("insurance_provider", "denial_code").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_status") == "Denied").alias("denied_claims"),
        F.sum("denied_amount").alias("total_denied_amount"),
        F.coalesce(F.sum(recovered), F.lit(0).cast("decimal(22,2)")).alias("recovered_via_appeal"),
        F.count("denial_code").alias("denial_code_occurrences"),
    ).where(F.col("total_claims") >= min_n)
    out = g.select("insurance_provider", "denial_code", "total_claims", "denied_claims",
                   pct("denied_claims", "total_claims").alias("denial_rate_pct"), "total_denied_amount",
                   F.col("recovered_via_appeal").cast("decimal(22,2)").alias("recovered_via_appeal"),
                   "denial_code_occurrences")
    return out.orderBy(F.col("total_denied_amount").desc_nulls_last(), F.col("insurance_provider").asc_nulls_last(),
                       F.col("denial_code").asc_nulls_last()).limit(k)


CLAIM_DENIALS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM insurance_claims),
g AS (SELECT insurance_provider, denial_code, COUNT(*) AS n, COUNT(*) FILTER (WHERE claim_status = 'Denied') AS d,
             SUM(denied_amount) AS da,
             COALESCE(SUM(approved_amount) FILTER (WHERE appeal_flag AND appeal_outcome = 'Approved'), 0) AS rec,
             COUNT(denial_code) AS occ
      FROM c GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT insurance_provider, denial_code, CAST(n AS BIGINT) AS total_claims, CAST(d AS BIGINT) AS denied_claims,
       {sql_pct('d', 'n')} AS denial_rate_pct, da AS total_denied_amount, CAST(rec AS DECIMAL(22,2)) AS recovered_via_appeal,
       CAST(occ AS BIGINT) AS denial_code_occurrences
FROM g ORDER BY da DESC NULLS LAST, insurance_provider NULLS LAST, denial_code NULLS LAST LIMIT 30
"""


def revenue_cycle_kpis(billing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue-cycle KPIs per billing month and hospital."""
    b = _billing(billing, "billing_date", "hospital_id", "payment_status", *MONEY_COLS)
    days = F.when(_is_open(), _days_open(as_of))
    g = b.groupBy(month_start("billing_date").alias("bill_month"), "hospital_id").agg(
        *_money_aggs(), F.sum(days).alias("days_sum"), F.count(days).alias("days_n"))
    net = (F.col("gross_revenue") - F.col("total_adjustments")).cast("decimal(24,2)")
    return g.select(
        "bill_month", "hospital_id", "gross_revenue",
        F.col("total_adjustments").alias("adjustments"),
        net.alias("net_revenue"),
        "collected",
        pct(F.col("collected"), net).alias("collection_rate_pct"),
        "outstanding_ar",
        rdiv(F.col("outstanding_ar") * 30, F.col("gross_revenue"), 1).alias("days_in_ar"),
        "invoice_count",
        F.col("bad_debt_amount").alias("bad_debt"),
        pct("bad_debt_amount", "gross_revenue").alias("bad_debt_rate_pct"),
        rdiv("days_sum", "days_n", 1).alias("avg_days_outstanding"),
    )


REVENUE_CYCLE_KPIS_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', billing_date) AS DATE) AS bill_month, hospital_id, SUM(gross_amount) AS gross,
         SUM(insurance_adjustment + contractual_adjustment) AS adj, SUM(insurance_paid + patient_paid) AS col,
         SUM(amount_due) AS ar, COUNT(*) AS n, SUM(amount_due) FILTER (WHERE bad_debt_flag) AS bd,
         SUM(DATE '2024-12-31' - billing_date) FILTER (WHERE payment_status NOT IN ('Paid', 'Written Off')) AS ds,
         COUNT(billing_date) FILTER (WHERE payment_status NOT IN ('Paid', 'Written Off')) AS dn
  FROM (SELECT DISTINCT * FROM billing) GROUP BY 1, 2
)
SELECT bill_month, hospital_id, gross AS gross_revenue, adj AS adjustments, gross - adj AS net_revenue, col AS collected,
       {sql_pct('col', 'gross - adj')} AS collection_rate_pct, ar AS outstanding_ar, {sql_rdiv('ar * 30', 'gross', 1)} AS days_in_ar,
       CAST(n AS BIGINT) AS invoice_count, bd AS bad_debt, {sql_pct('bd', 'gross')} AS bad_debt_rate_pct,
       {sql_rdiv('ds', 'dn', 1)} AS avg_days_outstanding
FROM g
"""


def monthly_collections(billing: DataFrame) -> DataFrame:
    """Monthly gross, payments, bad debt and collection rate, overall ('ALL') and per payment method."""
    b = _billing(billing, "billing_date", "payment_method", "gross_amount", "insurance_paid", "patient_paid",
                 "amount_due", "bad_debt_flag")
    per = b.groupBy(month_start("billing_date").alias("billing_month"), "payment_method").agg(
        F.sum("gross_amount").alias("gross_revenue"), F.sum("insurance_paid").alias("insurance_paid"),
        F.sum("patient_paid").alias("patient_paid"),
        F.sum(F.when(F.coalesce(F.col("bad_debt_flag"), F.lit(False)), F.col("amount_due"))).alias("bad_debt"),
    )
    month = per.groupBy("billing_month").agg(
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ["gross_revenue", "insurance_paid", "patient_paid", "bad_debt"]]
    ).select("billing_month", F.lit("ALL").alias("payment_method"), "gross_revenue", "insurance_paid", "patient_paid",
             "bad_debt")
    rows = month.unionByName(per)
    month_gross = F.sum(F.when(F.col("payment_method") == "ALL", F.col("gross_revenue"))).over(
        Window.partitionBy("billing_month"))
    collected = (F.col("insurance_paid") + F.col("patient_paid")).cast("decimal(23,2)")
    return rows.select(
        "billing_month", "payment_method", "gross_revenue", "insurance_paid", "patient_paid",
        collected.alias("total_collected"), "bad_debt",
        rdiv(collected, F.greatest(F.col("gross_revenue"), F.lit(1)), 1, 100).alias("collection_rate_pct"),
        F.try_divide(F.col("gross_revenue").cast("double") * 100.0, month_gross.cast("double")).alias("gross_share_pct"),
    )


def denial_summary(claims: DataFrame, top_reasons: int = 8) -> DataFrame:
    """Denial rate overall and by insurer, and the most frequent denial reasons."""
    c = _claims(claims, "insurance_provider", "claim_status", "denial_reason")
    denied = F.count_if(F.col("claim_status") == "Denied")
    overall = c.agg(F.count(F.lit(1)).alias("claims"), denied.alias("denials")).select(
        F.lit("overall").alias("section"), F.lit("all").alias("group_value"), "claims", "denials")
    insurer = c.groupBy("insurance_provider").agg(F.count(F.lit(1)).alias("claims"), denied.alias("denials")).select(
        F.lit("insurer").alias("section"), F.col("insurance_provider").alias("group_value"), "claims", "denials")
    rated = overall.unionByName(insurer).select("*", rdiv("denials", "claims", 1, 100).alias("denial_rate_pct"))
    reasons = (
        c.where(F.col("claim_status").isin("Denied", "Partially Approved") & F.col("denial_reason").isNotNull())
        .groupBy("denial_reason").agg(F.count(F.lit(1)).alias("claims"))
        .orderBy(F.col("claims").desc(), F.col("denial_reason")).limit(top_reasons)
        .select(F.lit("reason").alias("section"), F.col("denial_reason").alias("group_value"), "claims",
                F.lit(None).cast("bigint").alias("denials"), F.lit(None).cast("double").alias("denial_rate_pct"))
    )
    return rated.unionByName(reasons)


DENIAL_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM insurance_claims),
r AS (SELECT 'overall' AS section, 'all' AS group_value, COUNT(*) AS n, COUNT(*) FILTER (WHERE claim_status = 'Denied') AS d FROM c
      UNION ALL
      SELECT 'insurer', insurance_provider, COUNT(*), COUNT(*) FILTER (WHERE claim_status = 'Denied') FROM c GROUP BY 2),
t AS (SELECT 'reason' AS section, denial_reason AS group_value, COUNT(*) AS n FROM c
      WHERE claim_status IN ('Denied', 'Partially Approved') AND denial_reason IS NOT NULL
      GROUP BY 2 ORDER BY n DESC, group_value LIMIT 8)
SELECT section, group_value, CAST(n AS BIGINT) AS claims, CAST(d AS BIGINT) AS denials, {sql_rdiv('d', 'n', 1, 100)} AS denial_rate_pct FROM r
UNION ALL SELECT section, group_value, CAST(n AS BIGINT), NULL, NULL FROM t
"""


def financial_kpis(billing: DataFrame, claims: DataFrame) -> DataFrame:
    """Headline finance KPIs in one row; the claim rates are scalar subqueries over the claims table."""
    b = _billing(billing, "gross_amount", "insurance_adjustment", "insurance_paid", "patient_paid")
    c = _claims(claims, "claim_status")
    approval = c.agg(F.try_divide(F.count_if(F.col("claim_status").isin("Approved", "Paid")) * 100.0,
                                  F.count(F.lit(1)))).scalar()
    denial = c.agg(F.try_divide(F.count_if(F.col("claim_status").isin("Denied", "Partially Approved")) * 100.0,
                                F.count(F.lit(1)))).scalar()
    g = b.agg(F.sum("gross_amount").alias("gross_revenue"), F.sum("insurance_adjustment").alias("adj"),
              F.sum("insurance_paid").alias("ip"), F.sum("patient_paid").alias("pp"))
    net = (F.col("gross_revenue") - F.coalesce(F.col("adj"), F.lit(0))).cast("decimal(23,2)")
    paid = (F.coalesce(F.col("ip"), F.lit(0)) + F.coalesce(F.col("pp"), F.lit(0))).cast("decimal(23,2)")
    return g.select(
        "gross_revenue", net.alias("net_revenue"), paid.alias("paid"),
        F.try_divide(paid.cast("double") * 100.0, F.greatest(net, F.lit(1)).cast("double")).alias("collection_rate_pct"),
        approval.alias("approval_rate_pct"), denial.alias("denial_rate_pct"),
    )


# ---------------------------------------------------------------- jobs

def run_revenue_by_service(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_service(t.billing, t.hospitals)


def run_payer_mix(spark: SparkSession, root: str) -> DataFrame:
    return payer_mix(Tables(spark, root).billing)


def run_drg_profitability(spark: SparkSession, root: str) -> DataFrame:
    return drg_profitability(Tables(spark, root).admissions)


def run_ar_aging(spark: SparkSession, root: str) -> DataFrame:
    return ar_aging(Tables(spark, root).billing)


def run_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return revenue_trend(Tables(spark, root).billing)


def run_claim_denials(spark: SparkSession, root: str) -> DataFrame:
    return claim_denials(Tables(spark, root).insurance_claims)


def run_revenue_cycle_kpis(spark: SparkSession, root: str) -> DataFrame:
    return revenue_cycle_kpis(Tables(spark, root).billing)


def run_monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    return monthly_collections(Tables(spark, root).billing)


def run_denial_summary(spark: SparkSession, root: str) -> DataFrame:
    return denial_summary(Tables(spark, root).insurance_claims)


def run_financial_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return financial_kpis(t.billing, t.insurance_claims)


MONTHLY_COLLECTIONS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing),
m AS (SELECT CAST(date_trunc('month', billing_date) AS DATE) AS mo, payment_method, SUM(gross_amount) AS g,
             SUM(insurance_paid) AS ip, SUM(patient_paid) AS pp, SUM(amount_due) FILTER (WHERE bad_debt_flag) AS bd
      FROM b GROUP BY 1, 2),
a AS (SELECT mo, 'ALL' AS payment_method, SUM(g) AS g, SUM(ip) AS ip, SUM(pp) AS pp, SUM(bd) AS bd FROM m GROUP BY 1),
u AS (SELECT * FROM a UNION ALL SELECT * FROM m)
SELECT mo AS billing_month, u.payment_method, CAST(g AS DECIMAL(22,2)) AS gross_revenue, CAST(ip AS DECIMAL(22,2)) AS insurance_paid,
       CAST(pp AS DECIMAL(22,2)) AS patient_paid, CAST(ip + pp AS DECIMAL(23,2)) AS total_collected,
       CAST(bd AS DECIMAL(22,2)) AS bad_debt, {sql_rdiv('ip + pp', 'GREATEST(g, 1)', 1, 100)} AS collection_rate_pct,
       CAST(g AS DOUBLE) * 100.0 / CAST(SUM(CASE WHEN u.payment_method = 'ALL' THEN g END) OVER (PARTITION BY mo) AS DOUBLE)
       AS gross_share_pct
FROM u
"""

FINANCIAL_KPIS_SQL = """
WITH b AS (SELECT SUM(gross_amount) AS g, SUM(insurance_adjustment) AS adj, SUM(insurance_paid) AS ip, SUM(patient_paid) AS pp
           FROM (SELECT DISTINCT * FROM billing)),
c AS (SELECT COUNT(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) * 100.0 / COUNT(*) AS ap,
             COUNT(*) FILTER (WHERE claim_status IN ('Denied', 'Partially Approved')) * 100.0 / COUNT(*) AS dn
      FROM (SELECT DISTINCT * FROM insurance_claims))
SELECT g AS gross_revenue, CAST(g - COALESCE(adj, 0) AS DECIMAL(23,2)) AS net_revenue,
       CAST(COALESCE(ip, 0) + COALESCE(pp, 0) AS DECIMAL(23,2)) AS paid,
       CAST(COALESCE(ip, 0) + COALESCE(pp, 0) AS DOUBLE) * 100.0 / CAST(GREATEST(g - COALESCE(adj, 0), 1) AS DOUBLE)
       AS collection_rate_pct, ap AS approval_rate_pct, dn AS denial_rate_pct
FROM b, c
"""


# ---------------------------------------------------------------- claims against payments

def claim_payments(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """What insurers paid on the invoices of each claim beside the approved amount, also where one side is missing."""
    paid = once(billing, "billing", "claim_id", "insurance_paid").where("claim_id is not null").groupBy("claim_id").agg(
        F.count("*").alias("invoices"), F.sum("insurance_paid").alias("insurer_paid"))
    known = once(claims, "insurance_claims", "approved_amount").withColumn("known", F.lit(True))
    both = known.join(paid, "claim_id", "full").select(
        "claim_id", "approved_amount", F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("insurer_paid", F.lit(0).cast("decimal(22,2)")).alias("insurer_paid"), "known")
    gap = F.col("difference")
    outcome = (F.when(F.col("known").isNull(), "NO_CLAIM").when(F.col("invoices") == 0, "NO_INVOICE").when(gap.isNull(), "UNDECIDED")
               .when(gap == 0, "MATCHED").when(gap < 0, "UNDERPAID").otherwise("OVERPAID"))
    return both.withColumn("difference", F.col("insurer_paid") - F.col("approved_amount")).select(
        "claim_id", "approved_amount", "invoices", "insurer_paid", "difference", outcome.alias("outcome"))


def run_claim_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return claim_payments(t.insurance_claims, t.billing)


CLAIM_PAYMENT_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT * FROM insurance_claims), b AS (SELECT DISTINCT * FROM billing WHERE claim_id IS NOT NULL),
ids AS (SELECT claim_id FROM c UNION SELECT claim_id FROM b),
r AS (
  SELECT claim_id, (SELECT MAX(approved_amount) FROM c WHERE c.claim_id = ids.claim_id) AS approved_amount,
         (SELECT COUNT(*) FROM b WHERE b.claim_id = ids.claim_id) AS invoices,
         COALESCE((SELECT SUM(insurance_paid) FROM b WHERE b.claim_id = ids.claim_id), 0) AS insurer_paid FROM ids)
SELECT *, insurer_paid - approved_amount AS difference,
       CASE WHEN claim_id NOT IN (SELECT claim_id FROM c) THEN 'NO_CLAIM' WHEN invoices = 0 THEN 'NO_INVOICE'
            WHEN approved_amount IS NULL THEN 'UNDECIDED' WHEN insurer_paid = approved_amount THEN 'MATCHED'
            WHEN insurer_paid < approved_amount THEN 'UNDERPAID' ELSE 'OVERPAID' END AS outcome
FROM r
"""
