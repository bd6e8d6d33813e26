"""New product launch performance and brand cannibalization analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exists,
    explode,
    floor,
    lit,
    median,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.ratios import percent
from tillroll.operators.joins import fits_broadcast, lookup, spread
from tillroll.operators.sales import PRODUCT_LABELS
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, product_lines
from tillroll.session import create_small_df
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

LAUNCH_DAYS = 28

Pairs = Sequence[Sequence[str]] | Sequence[str] | DataFrame | None

_PAIR_KEY = ["new_product_id", "incumbent_id"]


def new_products(mart: Mart) -> DataFrame:
    return mart.products.filter(col("is_new_product"))


def established_products(mart: Mart) -> DataFrame:
    return mart.products.filter(~col("is_new_product").eqNullSafe(True))


def days_after_launch() -> Column:
    return datediff("transaction_date", "launch_date")


def _since_first_launch(launches: DataFrame, days_before: int = 0) -> Column:
    """Build a date filter that is pushed down to the scan to skip history before the earliest launch window."""
    return (
        col("transaction_date")
        >= launches.agg(date_sub(F.min("launch_date"), days_before)).scalar()
    )


def _new_product_lines(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return product_lines(mart, scope).filter(col("is_new_product"))


def new_product_summary(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Summarize sales, buyers and selling stores for each new product with lines in scope, highest sales first."""
    totals = (
        _new_product_lines(mart, scope)
        .groupBy("product_id")
        .agg(
            M.sales().alias("sales_amount"),
            M.units().alias("quantity"),
            M.buyers().alias("unique_customers"),
            M.stores().alias("selling_stores"),
        )
    )
    summary = mart.products.select(*PRODUCT_LABELS, "launch_date").join(
        totals, "product_id"
    )
    return summary.orderBy(desc("sales_amount"), "product_id")


def new_product_daily(mart: Mart, as_of: date) -> DataFrame:
    """Compute daily sales metrics for each new product, with the number of days since launch."""
    metrics = {
        "daily_transactions": M.rows(),
        "daily_quantity": M.units(),
        "daily_sales": M.sales(),
        "daily_unique_buyers": M.buyers(),
        "daily_selling_stores": M.stores(),
    }
    by_product_date = _new_product_lines(mart).groupBy("product_id", "transaction_date")
    daily_metrics = by_product_date.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return daily_metrics.join(mart.products, "product_id").select(
        *PRODUCT_LABELS,
        "category_medium",
        "unit_price",
        "cost_price",
        "launch_date",
        datediff(lit(as_of), "launch_date").alias("days_since_launch"),
        "transaction_date",
        days_after_launch().alias("days_after_launch"),
        *metrics,
    )


def launch_penetration(mart: Mart) -> DataFrame:
    """Count first-time buyers per new product and week since launch, with their cumulative share of all customers."""
    first_purchases = (
        _new_product_lines(mart)
        .filter(_since_first_launch(new_products(mart)) & (days_after_launch() >= 0))
        .groupBy("product_id", "customer_id")
        .agg(floor(F.min(days_after_launch()) / 7).cast("int").alias("launch_week"))
        .join(mart.customers, "customer_id", "left_semi")
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("launch_week")
    return (
        first_purchases.groupBy("product_id", "launch_week")
        .agg(M.rows().alias("first_time_buyers"))
        .withColumn(
            "cumulative_buyers", F.sum("first_time_buyers").over(cumulative_window)
        )
        .withColumn(
            "penetration_pct",
            percent("cumulative_buyers", mart.customers.agg(M.rows()).scalar()),
        )
    )


def brand_extensions(mart: Mart) -> DataFrame:
    """Pair new and established products of the same brand and small category as ``(new_product_id, incumbent_id)``."""
    join_keys = ["brand_name", "category_small"]
    launches = new_products(mart).select(
        col("product_id").alias("new_product_id"), *join_keys
    )
    incumbents = established_products(mart).select(
        col("product_id").alias("incumbent_id"), *join_keys
    )
    return launches.join(incumbents, join_keys).drop(*join_keys)


def category_competitors(mart: Mart) -> DataFrame:
    """Pair each product with every other product in its small category, using the `brand_extensions` schema."""
    product_categories = mart.products.select("category_small", "product_id")
    pairs = product_categories.toDF("shelf", "new_product_id").join(
        product_categories.toDF("shelf", "incumbent_id"), "shelf"
    )
    return pairs.filter(col("new_product_id") != col("incumbent_id")).drop("shelf")


def normalize_pairs(mart: Mart, pairs: Pairs) -> DataFrame | None:
    """Convert a product ID pair, a list of pairs or a two-column DataFrame to the `brand_extensions` schema."""
    if pairs is None:
        return None
    if not isinstance(pairs, DataFrame):
        pair_list = [pairs] if pairs and isinstance(pairs[0], str) else pairs
        records = [dict(zip(_PAIR_KEY, pair, strict=True)) for pair in pair_list]
        pairs = create_small_df(
            mart.spark, records, "new_product_id string, incumbent_id string"
        )
    return pairs.toDF(*_PAIR_KEY).distinct()


def _lines_for_pairs(mart: Mart, pairs: DataFrame) -> DataFrame:
    """Return the sales lines for the products in ``pairs``.

    Joining through the product master gives Spark an upper bound on the number of products.
    """
    product_ids = pairs.select(explode(array(*_PAIR_KEY)).alias("product_id"))
    return mart.lines.join(
        mart.products.join(product_ids, "product_id", "left_semi"),
        "product_id",
        "left_semi",
    )


def _with_launch_date(mart: Mart, pairs: DataFrame) -> DataFrame:
    """Add the new product's ``launch_date`` to each pair, dropping pairs without one."""
    launches = mart.products.select(
        col("product_id").alias("new_product_id"), "launch_date"
    ).dropna()
    return pairs.join(launches, "new_product_id")


def lines_near_launches(
    mart: Mart, product_launches: DataFrame, days: int
) -> DataFrame:
    """Return the sales lines within the launch window of each known product in ``product_launches``.

    ``product_launches`` has columns ``product_id`` and ``launch_date``. Each window runs from ``days`` before the
    product's earliest launch date to ``days`` after its latest (exclusive). The overall date bounds are pushed down to
    the scan, so analyzing a single launch reads only a few weeks of history.
    """
    date_ranges = product_launches.join(
        mart.products, "product_id", "left_semi"
    ).groupBy("product_id")
    date_ranges = checkpoint(
        date_ranges.agg(
            date_sub(F.min("launch_date"), days).alias("first_day"),
            date_add(F.max("launch_date"), days - 1).alias("last_day"),
        )
    )
    transaction_date = col("transaction_date")
    scan_bounds = date_ranges.agg(F.min("first_day"), F.max("last_day")).first()
    candidate_lines = lookup(
        mart.lines.filter(transaction_date.between(*scan_bounds)),
        date_ranges,
        "product_id",
    )
    return candidate_lines.filter(
        transaction_date.between(col("first_day"), col("last_day"))
    ).select(mart.lines.columns)


def _distinct_product_launches(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        explode(array(*_PAIR_KEY)).alias("product_id"), "launch_date"
    ).distinct()


def cannibalization(
    mart: Mart, pairs: DataFrame | None = None, days: int = LAUNCH_DAYS
) -> DataFrame:
    """Compare each incumbent's sales in the ``days`` before and after a new product's launch.

    ``pairs`` defaults to `brand_extensions`. The comparison is descriptive and does not establish causation.
    """
    pairs = checkpoint(
        _with_launch_date(mart, brand_extensions(mart) if pairs is None else pairs)
    )
    return _sales_around_launch(
        pairs,
        _lines_for_pairs(mart, pairs).filter(_since_first_launch(pairs, days)),
        days,
    )


def _sales_around_launch(pairs: DataFrame, lines: DataFrame, days: int) -> DataFrame:
    daily_sales = lines.groupBy("product_id", "transaction_date").agg(
        M.sales().alias("sales")
    )
    product_launches = _distinct_product_launches(pairs)

    def sum_sales_in_window(start_offset: int) -> Column:
        return F.sum(
            when(
                days_after_launch().between(start_offset, start_offset + days - 1),
                col("sales"),
            )
        )

    window_sales = checkpoint(
        spread(daily_sales, "product_id")
        .join(product_launches, "product_id")
        .groupBy(product_launches.columns)
        .agg(sum_sales_in_window(-days), sum_sales_in_window(0))
    )
    incumbent_sales = window_sales.toDF(
        "incumbent_id", "launch_date", "sales_before", "sales_after"
    )
    new_product_sales = window_sales.toDF(
        "new_product_id", "launch_date", "early_sales", "new_product_sales"
    )
    sales_change = col("sales_after") - col("sales_before")
    return (
        pairs.join(incumbent_sales, ["incumbent_id", "launch_date"], "left")
        .join(new_product_sales, ["new_product_id", "launch_date"], "left")
        .fillna(0)
        .select(
            *_PAIR_KEY,
            "launch_date",
            "sales_before",
            "sales_after",
            sales_change.alias("sales_change"),
            percent(sales_change, "sales_before").alias("change_pct"),
            "new_product_sales",
        )
    )


def buyer_overlap(mart: Mart, pairs: DataFrame | None = None) -> DataFrame:
    """Count the known customers per pair who bought only the new product, only the incumbent, or both.

    ``pairs`` defaults to `brand_extensions`. To limit fan-out, buyers are counted per product, and a customer-pair row
    is generated only if the customer bought both products.
    """
    pairs = brand_extensions(mart) if pairs is None else pairs
    purchases = (
        _lines_for_pairs(mart, pairs).select("customer_id", "product_id").distinct()
    )
    customer_products = checkpoint(
        spread(purchases, "customer_id")
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("bought"))
        .join(mart.customers, "customer_id", "left_semi")
    )
    buyer_counts = (
        customer_products.select(explode("bought").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    competitors = pairs.groupBy("new_product_id").agg(
        collect_set("incumbent_id").alias("rivals")
    )
    overlap_counts = (
        customer_products.withColumn("new_product_id", explode("bought"))
        .join(
            broadcast(competitors) if fits_broadcast(pairs) else competitors,
            "new_product_id",
        )
        .withColumn("incumbent_id", explode(array_intersect("bought", "rivals")))
        .groupBy(_PAIR_KEY)
        .agg(M.rows().alias("both_buyers"))
    )
    new_only = col("new_buyers") - col("both_buyers")
    return (
        pairs.join(
            buyer_counts.toDF("new_product_id", "new_buyers"), "new_product_id", "left"
        )
        .join(
            buyer_counts.toDF("incumbent_id", "incumbent_buyers"),
            "incumbent_id",
            "left",
        )
        .join(overlap_counts, _PAIR_KEY, "left")
        .fillna(0)
        .select(
            *_PAIR_KEY,
            new_only.alias("new_only"),
            (col("incumbent_buyers") - col("both_buyers")).alias("incumbent_only"),
            "both_buyers",
            percent(new_only, "new_buyers").alias("new_only_pct"),
        )
    )


def _switched_buyers(
    mart: Mart, pairs: DataFrame, lines: DataFrame, days: int
) -> DataFrame:
    """Count the known customers per pair who bought the incumbent before launch and only the new product after it."""
    adopters = (
        lines.join(mart.products.select("product_id", "launch_date"), "product_id")
        .filter(days_after_launch().between(0, days - 1))
        .select("customer_id", col("product_id").alias("new_product_id"))
        .distinct()
        .join(mart.customers, "customer_id", "left_semi")
    )
    by_customer_product = lines.groupBy(
        "customer_id", col("product_id").alias("incumbent_id")
    )
    purchase_history = by_customer_product.agg(
        collect_set("transaction_date").alias("bought_on")
    )

    def has_purchase_in_window(start_offset: int) -> Column:
        return exists(
            "bought_on",
            lambda day: datediff(day, "launch_date").between(
                start_offset, start_offset + days - 1
            ),
        )

    adopter_pairs = spread(adopters, "customer_id", "new_product_id").join(
        pairs, "new_product_id"
    )
    adopter_history = adopter_pairs.join(
        purchase_history, ["customer_id", "incumbent_id"]
    )
    return (
        adopter_history.filter(
            has_purchase_in_window(-days) & ~has_purchase_in_window(0)
        )
        .groupBy(_PAIR_KEY)
        .agg(M.rows().alias("switched"))
    )


def compare_pairs(
    mart: Mart, pairs: DataFrame | None = None, days: int = LAUNCH_DAYS
) -> DataFrame:
    """Compare each product with its competitor on buyer overlap, sales in the ``days`` around launch, and switching.

    ``pairs`` defaults to `category_competitors`. Launch metrics are null for products without a launch date. Only
    buyer overlap needs the full history; the other metrics use `lines_near_launches`.
    """
    pairs = checkpoint(category_competitors(mart) if pairs is None else pairs)
    launch_pairs = _with_launch_date(mart, pairs)
    lines = lines_near_launches(mart, _distinct_product_launches(launch_pairs), days)
    return (
        buyer_overlap(mart, pairs)
        .join(_sales_around_launch(launch_pairs, lines, days), _PAIR_KEY, "left")
        .join(_switched_buyers(mart, launch_pairs, lines, days), _PAIR_KEY, "left")
        .select(
            col("new_product_id").alias("product_id"),
            col("incumbent_id").alias("rival_id"),
            "both_buyers",
            col("new_only").alias("product_only"),
            col("incumbent_only").alias("rival_only"),
            "launch_date",
            col("sales_before").alias("rival_sales_before"),
            col("sales_after").alias("rival_sales_after"),
            col("new_product_sales").alias("product_sales_after"),
            when(col("launch_date").isNotNull(), M.zero_if_null("switched")).alias(
                "switched_buyers"
            ),
        )
    )


def launch_scorecard(mart: Mart, as_of: date, days: int = LAUNCH_DAYS) -> DataFrame:
    """Label each launched new product ``keep`` or ``review`` based on its first ``days`` on sale.

    A product is labeled ``keep`` if it meets or exceeds the median across all launches on at least two of sales,
    repeat rate and selling stores.
    """
    in_launch_period = _since_first_launch(
        new_products(mart)
    ) & days_after_launch().between(0, days - 1)
    lines = _new_product_lines(mart).filter(in_launch_period)
    sales_metrics = lines.groupBy("product_id").agg(
        M.sales().alias("launch_sales"), M.stores().alias("selling_stores")
    )
    buyer_metrics = (
        lines.groupBy("product_id", "customer_id")
        .agg((F.min("basket_id") != F.max("basket_id")).alias("came_back"))
        .groupBy("product_id")
        .agg(
            M.rows().alias("buyers"),
            (count_if("came_back") / M.rows()).alias("repeat_rate"),
        )
    )
    scorecards = checkpoint(
        new_products(mart)
        .filter(col("launch_date") <= as_of)
        .join(sales_metrics, "product_id", "left")
        .join(buyer_metrics, "product_id", "left")
        .select(
            "product_id",
            "launch_date",
            "launch_sales",
            "buyers",
            "repeat_rate",
            "selling_stores",
        )
        .fillna(0)
    )
    criteria = ["launch_sales", "repeat_rate", "selling_stores"]
    medians = scorecards.agg(*(median(name).alias(name) for name in criteria)).first()
    num_criteria_met = sum(
        (col(name) >= lit(medians[name])).cast("int") for name in criteria
    )
    return scorecards.withColumn(
        "verdict", when(num_criteria_met >= 2, "keep").otherwise("review")
    )
