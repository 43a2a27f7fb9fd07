"""Reports over the card transaction feed.

Every stored row counts, repeated deliveries included; group values are compared exactly
as stored (case and trailing spaces matter) and NULL is a group of its own. Shares are
``100 x group measure / grand total`` rounded half up to 2 decimals, with the grand total
taken from the aggregated groups (see ``operators.shares``). Hours, days and months are
UTC calendar parts of ``transaction_date`` regardless of the session time zone.

Top-k reports rank on the unrounded measure with a unique tie-breaker (the group value,
NULL last) and plan as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import cards as K
from loanlens.functions import loans as L
from loanlens.operators.pages import all_pages, write_pages
from loanlens.operators.shares import share_of_total
from loanlens.operators.topk import ranked_top
from loanlens.plans.registry import named_query
from loanlens.sources import storage
from loanlens.sources.tables import CARDS, read_table

C = F.col
R = L.round_half_up


def _shares(df: DataFrame, key: str, extra: list | None = None) -> DataFrame:
    """Per ``key``: rows, spend and any extra aggregates, with spend and volume shares."""
    grouped = df.groupBy(key).agg(F.count("*").alias("transactions"),
                                  F.sum("amount").alias("total_spend"), *(extra or []))
    return grouped.select("*", share_of_total("total_spend").alias("spend_share"),
                          share_of_total("transactions").alias("volume_share"))


def _top(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    return ranked_top(df, k, [F.desc_nulls_last(measure), F.asc_nulls_last(key)])


@named_query(CARDS, group="network_comparison", chart="Pie")
def card_type_shares(txns: DataFrame) -> DataFrame:
    """Spend share and usage share of each card type."""
    return _shares(txns, "card_type").select("card_type", "transactions", "spend_share",
                                             "volume_share")


CARD_TYPE_SHARES_SQL = """
SELECT card_type, count(*) AS transactions,
  round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share,
  round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS volume_share
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="network_comparison", chart="Bar")
def channel_kpis(txns: DataFrame) -> DataFrame:
    """Per channel: volume, spend share, usage share, average ticket and success rate."""
    extra = [R(F.avg("amount"), 2).alias("avg_ticket"),
             R(L.pct(L.count_where(C("transaction_status") == "Success"), F.count("*")), 2)
             .alias("success_rate")]
    return _shares(txns, "channel", extra).select("channel", "transactions", "spend_share",
                                                  "volume_share", "avg_ticket", "success_rate")


CHANNEL_KPIS_SQL = """
SELECT channel, count(*) AS transactions,
  round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share,
  round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS volume_share,
  round(avg(amount), 2) AS avg_ticket,
  round(100.0 * count(*) FILTER (WHERE transaction_status = 'Success') / count(*), 2) AS success_rate
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="customer_profile", chart="Pie")
def segment_shares(txns: DataFrame) -> DataFrame:
    """Per customer segment: spend share, transaction share and average amount."""
    return _shares(txns, "customer_segment", [F.avg("amount").alias("avg_amount")]).select(
        "customer_segment", "transactions", "spend_share", C("volume_share").alias("txn_share"),
        "avg_amount")


SEGMENT_SHARES_SQL = """
SELECT customer_segment, count(*) AS transactions,
  round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share,
  round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS txn_share,
  avg(amount) AS avg_amount
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="merchant_spend", chart="Bar")
def merchant_category_kpis(txns: DataFrame) -> DataFrame:
    """Per merchant category code: volume, spend, shares and average ticket."""
    return _shares(txns, "merchant_category_code", [R(F.avg("amount"), 2).alias("avg_ticket")]).select(
        "merchant_category_code", "transactions", "total_spend", "spend_share",
        C("volume_share").alias("txn_share"), "avg_ticket")


MERCHANT_CATEGORY_KPIS_SQL = """
SELECT merchant_category_code, count(*) AS transactions, sum(amount) AS total_spend,
  round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share,
  round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS txn_share,
  round(avg(amount), 2) AS avg_ticket
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="network_comparison", chart="Bar")
def top_categories_by_spend(txns: DataFrame) -> DataFrame:
    """The eight merchant categories with the largest spend share."""
    grouped = txns.groupBy("merchant_category_code").agg(F.sum("amount").alias("total_spend"))
    shared = grouped.select("*", share_of_total("total_spend").alias("spend_share"))
    return _top(shared, "merchant_category_code", "total_spend", 8).select(
        "rank", "merchant_category_code", "spend_share")


TOP_CATEGORIES_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, merchant_category_code NULLS LAST) AS INTEGER) AS rank,
  merchant_category_code, round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share
FROM card_txns GROUP BY merchant_category_code
ORDER BY rank LIMIT 8
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def age_group_avg_ticket(txns: DataFrame) -> DataFrame:
    """Average transaction amount per customer age group."""
    return txns.groupBy("customer_age_group").agg(F.count("*").alias("transactions"),
                                                  R(F.avg("amount"), 2).alias("avg_ticket"))


AGE_GROUP_AVG_TICKET_SQL = """
SELECT customer_age_group, count(*) AS transactions, round(avg(amount), 2) AS avg_ticket
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="customer_profile", chart="Pie")
def gender_txn_share(txns: DataFrame) -> DataFrame:
    """Share of transactions per customer gender value."""
    grouped = txns.groupBy("customer_gender").agg(F.count("*").alias("transactions"))
    return grouped.select("customer_gender", share_of_total("transactions").alias("txn_share"))


GENDER_TXN_SHARE_SQL = """
SELECT customer_gender, round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS txn_share
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def top_cities_by_customers(txns: DataFrame) -> DataFrame:
    """The seven customer cities holding the largest share of distinct customers.

    The base is the distinct customer count of the whole table (a customer seen in two
    cities counts once there). GROUPING SETS ((city), ()) yields the per-city counts and
    the overall count in one scan; a window over those aggregated rows attaches the
    overall count to each city.
    """
    both = txns.groupingSets([[C("customer_city")], []], C("customer_city")).agg(
        F.grouping_id().alias("g"), F.count_distinct("customer_id").alias("customers"))
    overall = F.max(F.when(C("g") == 1, C("customers"))).over(Window.partitionBy())
    per_city = both.select("*", overall.alias("all_customers")).where(C("g") == 0)
    top = _top(per_city, "customer_city", "customers", 7)
    return top.select("rank", "customer_city", "customers",
                      R(L.pct(C("customers"), C("all_customers")), 2).alias("customer_base"))


TOP_CITIES_BY_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, customer_city NULLS LAST) AS INTEGER) AS rank,
  customer_city, count(DISTINCT customer_id) AS customers,
  round(100.0 * count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM card_txns), 2) AS customer_base
FROM card_txns GROUP BY customer_city
ORDER BY rank LIMIT 7
"""


@named_query(CARDS, group="merchant_spend", chart="Bar")
def city_spend_share(txns: DataFrame) -> DataFrame:
    """The seven customer cities with the largest spend share."""
    grouped = txns.groupBy("customer_city").agg(F.sum("amount").alias("total_spend"))
    shared = grouped.select("*", share_of_total("total_spend").alias("spend_share"))
    return _top(shared, "customer_city", "total_spend", 7).select("rank", "customer_city",
                                                                  "spend_share")


CITY_SPEND_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, customer_city NULLS LAST) AS INTEGER) AS rank,
  customer_city, round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share
FROM card_txns GROUP BY customer_city
ORDER BY rank LIMIT 7
"""


@named_query(CARDS, group="merchant_spend", chart="Bar")
def merchant_city_spend(txns: DataFrame) -> DataFrame:
    """Total amount per merchant city."""
    return txns.groupBy("merchant_city").agg(F.sum("amount").alias("total_amount"))


MERCHANT_CITY_SPEND_SQL = """
SELECT merchant_city, sum(amount) AS total_amount FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def channel_recent_activity(txns: DataFrame, as_of=None) -> DataFrame:
    """Transactions per channel from midnight UTC 30 days before ``as_of`` (default today)
    onward; the six busiest channels."""
    since = F.date_sub(K.as_of_date(as_of), 30)
    recent = txns.where(K.at_or_after_utc_day(txns, "transaction_date", since))
    grouped = recent.groupBy("channel").agg(F.count("*").alias("recent_transactions"))
    return _top(grouped, "channel", "recent_transactions", 6).select("rank", "channel",
                                                                     "recent_transactions")


CHANNEL_RECENT_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, channel NULLS LAST) AS INTEGER) AS rank,
  channel, count(*) AS recent_transactions
FROM card_txns WHERE transaction_date >= CAST(current_date - INTERVAL 30 DAY AS DATE)::TIMESTAMP AT TIME ZONE 'UTC'
GROUP BY channel ORDER BY rank LIMIT 6
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def segment_churn_rate(txns: DataFrame, as_of=None) -> DataFrame:
    """Share of customers per segment with no transaction in the 90 days before ``as_of``.

    Two grouped aggregates: the latest UTC day per (customer, segment), then the churned
    share per segment.
    """
    as_of_day = K.as_of_date(as_of)
    # The latest instant per pair, converted to its UTC day once per pair (the day is a
    # monotonic function of the instant, so the latest day is the day of the latest instant).
    last = txns.groupBy("customer_id", "customer_segment").agg(
        F.max("transaction_date").alias("transaction_date"))
    per_segment = last.groupBy("customer_segment").agg(
        F.count("*").alias("customers"),
        R(L.pct(L.count_where(F.datediff(as_of_day, K.utc_date(last, "transaction_date")) > 90),
                F.count("*")), 2).alias("churn_rate"))
    return _top(per_segment, "customer_segment", "churn_rate", 7).select(
        "rank", "customer_segment", "customers", "churn_rate")


SEGMENT_CHURN_RATE_SQL = """
WITH last AS (SELECT customer_id, customer_segment, max(CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS last_day
              FROM card_txns GROUP BY 1, 2),
seg AS (SELECT customer_segment, count(*) AS customers,
          round(100.0 * count(*) FILTER (WHERE last_day < current_date - INTERVAL 90 DAY) / count(*), 2) AS churn_rate
        FROM last GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, customer_segment NULLS LAST) AS INTEGER) AS rank,
  customer_segment, customers, churn_rate
FROM seg ORDER BY churn_rate DESC NULLS LAST, customer_segment NULLS LAST LIMIT 7
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def peak_hour_by_category(txns: DataFrame) -> DataFrame:
    """For the six busiest merchant categories, the UTC hour with most transactions (ties
    to the lowest hour)."""
    hourly = txns.groupBy("merchant_category_code",
                          K.utc_hour(txns, "transaction_date").alias("hour")).agg(
        F.count("*").alias("n"))
    per_code = hourly.groupBy("merchant_category_code").agg(
        F.sum("n").alias("transactions"),
        F.max_by("hour", F.struct(C("n"), -C("hour"))).alias("peak_hour"))
    return _top(per_code, "merchant_category_code", "transactions", 6).select(
        "rank", "merchant_category_code", "transactions", "peak_hour")


PEAK_HOUR_BY_CATEGORY_SQL = """
WITH h AS (SELECT merchant_category_code, CAST(hour(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
           FROM card_txns GROUP BY 1, 2),
c AS (SELECT merchant_category_code, sum(n) AS transactions,
        max_by(hour, n * 100 - hour) AS peak_hour FROM h GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, merchant_category_code NULLS LAST) AS INTEGER) AS rank,
  merchant_category_code, CAST(transactions AS BIGINT) AS transactions, peak_hour
FROM c ORDER BY transactions DESC, merchant_category_code NULLS LAST LIMIT 6
"""


@named_query(CARDS, group="merchant_spend", chart="Bar")
def top_merchants_by_spend(txns: DataFrame) -> DataFrame:
    """The ten merchants with the largest total spend (names compared exactly)."""
    grouped = txns.groupBy("merchant_name").agg(F.sum("amount").alias("total_spend"))
    return _top(grouped, "merchant_name", "total_spend", 10).select("rank", "merchant_name",
                                                                    "total_spend")


TOP_MERCHANTS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, merchant_name NULLS LAST) AS INTEGER) AS rank,
  merchant_name, sum(amount) AS total_spend
FROM card_txns GROUP BY merchant_name ORDER BY rank LIMIT 10
"""


@named_query(CARDS, group="merchant_spend", chart="Bar")
def top_merchants_by_volume(txns: DataFrame) -> DataFrame:
    """The ten merchants with the most transactions (names compared exactly)."""
    grouped = txns.groupBy("merchant_name").agg(F.count("*").alias("transactions"))
    return _top(grouped, "merchant_name", "transactions", 10).select("rank", "merchant_name",
                                                                     "transactions")


TOP_MERCHANTS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant_name NULLS LAST) AS INTEGER) AS rank,
  merchant_name, count(*) AS transactions
FROM card_txns GROUP BY merchant_name ORDER BY rank LIMIT 10
"""


@named_query(CARDS, group="transaction_trend", chart="Line")
def monthly_card_trend(txns: DataFrame) -> DataFrame:
    """Per UTC calendar month: transactions, spend and spend in millions."""
    monthly = txns.groupBy(K.utc_month(txns, "transaction_date").alias("month")).agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total_spend"))
    return monthly.select("month", K.month_label(C("month")).alias("month_label"), "transactions",
                          "total_spend", R(C("total_spend") / F.lit(1000000.0), 2).alias("spend_millions"))


MONTHLY_CARD_TREND_SQL = """
SELECT CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) AS month,
  strftime(CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE), '%b %Y') AS month_label,
  count(*) AS transactions, sum(amount) AS total_spend, round(sum(amount) / 1000000, 2) AS spend_millions
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="transaction_trend", chart="Bar")
def hourly_pattern(txns: DataFrame) -> DataFrame:
    """Transactions per UTC hour of day."""
    return txns.groupBy(K.utc_hour(txns, "transaction_date").alias("hour")).agg(
        F.count("*").alias("transactions"))


HOURLY_PATTERN_SQL = """
SELECT CAST(hour(transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS transactions FROM card_txns GROUP BY 1
"""


def _plain_decimal(x: F.Column) -> F.Column:
    """A number rounded to 2 decimals as plain text, dropping a second decimal zero:
    12.50 -> '12.5', 12.00 -> '12.0', 12.34 -> '12.34'."""
    text = F.round(x, 2).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"(\.[0-9])0$", "$1")


@named_query(CARDS, group="transaction", chart="Table")
def card_headline_metrics(txns: DataFrame) -> DataFrame:
    """Three headline figures as metric/value text rows: total transactions, total spend in
    millions and average ticket."""
    totals = txns.agg(
        F.count("*").cast("string").alias("Total Transactions"),
        F.concat(_plain_decimal(F.sum("amount") / F.lit(1000000.0)), F.lit(" M")).alias("Total Spend"),
        _plain_decimal(F.avg("amount")).alias("Avg Ticket Size"),
    )
    return totals.unpivot([], ["Total Transactions", "Total Spend", "Avg Ticket Size"],
                          "metric", "value")


CARD_HEADLINE_METRICS_SQL = r"""
SELECT 'Total Transactions' AS metric, CAST(count(*) AS VARCHAR) AS value FROM card_txns
UNION ALL
SELECT 'Total Spend', regexp_replace(CAST(CAST(round(sum(amount) / 1000000, 2) AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9])0$', '\1') || ' M'
FROM card_txns
UNION ALL
SELECT 'Avg Ticket Size', regexp_replace(CAST(CAST(round(avg(amount), 2) AS DECIMAL(38, 2)) AS VARCHAR), '(\.[0-9])0$', '\1')
FROM card_txns
"""


@named_query(CARDS, group="transaction", chart="Pie")
def status_distribution(txns: DataFrame) -> DataFrame:
    """Share of transactions per status."""
    grouped = txns.groupBy("transaction_status").agg(F.count("*").alias("transactions"))
    return grouped.select("*", share_of_total("transactions").alias("share"))


STATUS_DISTRIBUTION_SQL = """
SELECT transaction_status, count(*) AS transactions,
  round(100.0 * count(*) / (SELECT count(*) FROM card_txns), 2) AS share
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="network_comparison", chart="Bar")
def network_kpis(txns: DataFrame) -> DataFrame:
    """Per card network: transactions, total spend and spend share."""
    return _shares(txns, "card_network").select("card_network", "transactions", "total_spend",
                                                "spend_share")


NETWORK_KPIS_SQL = """
SELECT card_network, count(*) AS transactions, sum(amount) AS total_spend,
  round(100.0 * sum(amount) / (SELECT sum(amount) FROM card_txns), 2) AS spend_share
FROM card_txns GROUP BY 1
"""


@named_query(CARDS, group="transaction_trend", chart="Table")
def last_month_activity(txns: DataFrame, as_of=None) -> DataFrame:
    """Successful transactions in the calendar month before ``as_of`` and all transactions
    since one month before it.

    Both windows start on or after the first day of the previous month, so one pushed-down
    bound limits the scan; the two counts are taken in the same pass.
    """
    day = K.as_of_date(as_of)
    month_start = F.trunc(day, "MM")
    prev_start = F.add_months(month_start, -1)
    one_month_back = F.add_months(day, -1)
    ts = "transaction_date"
    window = txns.where(K.at_or_after_utc_day(txns, ts, prev_start))
    in_prev_month = ~K.at_or_after_utc_day(txns, ts, month_start)
    return window.agg(
        L.count_where((C("transaction_status") == "Success") & in_prev_month).alias("successful_prev_month"),
        L.count_where(K.at_or_after_utc_day(txns, ts, one_month_back)).alias("since_one_month"),
    )


LAST_MONTH_ACTIVITY_SQL = """
SELECT count(*) FILTER (WHERE transaction_status = 'Success'
         AND CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) = CAST(date_trunc('month', current_date - INTERVAL 1 MONTH) AS DATE)) AS successful_prev_month,
  count(*) FILTER (WHERE transaction_date >= CAST(current_date - INTERVAL 1 MONTH AS DATE)::TIMESTAMP AT TIME ZONE 'UTC') AS since_one_month
FROM card_txns
"""


@named_query(CARDS, group="customer_profile", chart="Bar")
def approx_customers_by_city(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per customer city, with exact row counts.

    A HyperLogLog sketch (Apache DataSketches, 2^lg_k buckets; lg_k=14 gives about 0.8%
    standard error) is built per city and merged map-side. Small cities keep a sparse
    sketch, large ones at most 2^lg_k half-bytes, so a city holding a third of all rows
    costs no more memory or shuffle than a small one.
    """
    return txns.groupBy("customer_city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers"),
        F.count("*").alias("transactions"))


@named_query(CARDS, group="merchant_spend", chart="Box")
def approx_amount_quantiles_by_category(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the amount per merchant category.

    ``percentile_approx`` keeps a bounded-size summary per category (rank error about
    1/accuracy of the row count), merged map-side like any other aggregate.
    """
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (txns.where(C("amount").isNotNull()).groupBy("merchant_category_code")
            .agg(F.count("*").alias("transactions"), q.alias("q"))
            .select("merchant_category_code", "transactions", C("q")[0].alias("p50"),
                    C("q")[1].alias("p95")))


def card_txn_pages(spark: SparkSession, root: str) -> DataFrame:
    """The full transaction list, newest first, with the position and page of each transaction. Later
    pages are read from the stored list with ``operators.pages.read_page``."""
    path = storage.new_folder(spark, "card_txn_pages", root)
    rows = (read_table(spark, root, CARDS).select("transaction_id", "transaction_date", "amount")
            .dropDuplicates(["transaction_id"]))
    write_pages(rows, [F.desc("transaction_date"), F.asc("transaction_id")], path)
    return all_pages(spark, path)


CARD_TXN_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY transaction_date DESC, transaction_id) AS position,
  (row_number() OVER (ORDER BY transaction_date DESC, transaction_id) - 1) // 100 + 1 AS page, transaction_id, transaction_date, amount
FROM (SELECT DISTINCT transaction_id, transaction_date, amount FROM card_txns)
"""
