"""Price, deal size and revenue analysis by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_label, month_start, month_range
from leadloom.functions.numbers import exact_product, percent, safe_divide
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require
from leadloom.sales.deals import cycle_days, with_product_key, filter_won_deals
from leadloom.schemas import MONEY_TOTAL


def price_cycle_correlation(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Return a single row correlating list price with mean days to close, using one point per product and price."""
    won_deals = with_product_key(filter_won_deals(deals, "engage_date", "close_date"))
    avg_cycles = won_deals.groupBy("product_key").agg(F.avg(cycle_days()).alias("days"))
    prices = with_product_key(
        require(products, "sales_price").select("product", "sales_price").distinct()
    )
    price = F.col("sales_price").cast("double")
    days = F.col("days")
    # Floating-point error can give a constant column a tiny nonzero variance, so compare min and max instead.
    price_varies = F.min(price) < F.max(price)
    days_vary = F.min(days) < F.max(days)
    covariance = F.covar_pop(price, days)
    correlation = safe_divide(covariance, F.stddev_pop(price) * F.stddev_pop(days))
    return avg_cycles.join(prices, "product_key").agg(
        F.count("*").alias("n_products"),
        F.when(price_varies & days_vary, correlation).alias("correlation"),
        F.when(price_varies, safe_divide(covariance, F.var_pop(price)) * 1000).alias(
            "days_per_1000_dollars"
        ),
    )


def price_realization(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Compare won revenue with revenue at the highest list price, per agent and product, to detect discounting."""
    priced_products = with_product_key(products.where(F.col("sales_price") > 0))
    list_prices = priced_products.groupBy("product_key").agg(
        F.max("sales_price").alias("list_price")
    )
    sales = lookup_join(
        with_product_key(filter_won_deals(deals, "close_value")),
        list_prices,
        ["product_key"],
        "inner",
    )
    totals = sales.groupBy("sales_agent", "product_key", "list_price").agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("close_value") < F.col("list_price")).alias("below_list"),
        F.sum("close_value").alias("revenue"),
    )
    list_revenue = exact_product(F.col("list_price"), F.col("deals"))
    return totals.withColumn("realization_pct", percent(F.col("revenue"), list_revenue))


def revenue_growth_split(deals: DataFrame) -> DataFrame:
    """Decompose each product's month-over-month change in won revenue into volume and deal size effects.

    Months with no wins between a product's first and last win are zero-filled. Both effects are null in the
    first month and in any month that follows a zero-filled one.
    """
    monthly_sales = (
        with_product_key(
            filter_won_deals(deals, "product", "close_date", "close_value")
        )
        .groupBy("product_key", month_start("close_date").alias("sold_in"))
        .agg(F.count("*").alias("deals"), F.sum("close_value").alias("revenue"))
    )
    window = Window.partitionBy("product_key")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("sold_in").over(window.orderBy("sold_in")), -1), "sold_in"
    )
    has_sales = F.col("month") == F.col("sold_in")
    gap_filled = (
        monthly_sales.withColumn("last_covered", fill_end_month)
        .withColumn("month", F.explode(month_range("sold_in", "last_covered")))
        .withColumns(
            {
                name: F.when(has_sales, F.col(name)).otherwise(0)
                for name in ("deals", "revenue")
            }
        )
    )
    count, revenue = F.col("deals"), F.col("revenue")
    prev_count, prev_revenue = (
        F.lag(measure).over(window.orderBy("month")) for measure in (count, revenue)
    )
    value_effect_numerator = exact_product(revenue, prev_count) - exact_product(
        prev_revenue, count
    )
    return gap_filled.select(
        "product_key",
        month_label("month").alias("close_month"),
        "deals",
        "revenue",
        (revenue - prev_revenue).cast(MONEY_TOTAL).alias("revenue_change"),
        safe_divide(exact_product(prev_revenue, count - prev_count), prev_count).alias(
            "volume_effect"
        ),
        safe_divide(value_effect_numerator, prev_count).alias("value_effect"),
    )
