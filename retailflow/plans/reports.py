"""Dashboard and exploratory jobs over silver, the marts and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import approx, explore, marts, quality, reports
from retailflow.plans.gold import ml_features
from retailflow.plans.silver import sales, silver


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue, transactions, mean order value, units and customers."""
    return reports.executive_kpis(sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best items by revenue and by units."""
    return reports.top_products(marts.product_performance(sales(spark, data_dir)), 10)


def dimension_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's, location's and category's share of revenue and orders."""
    s = sales(spark, data_dir)
    return reports.dimension_share(
        {
            "payment_method": marts.payment_analysis(s),
            "location": marts.location_analysis(s),
            "category": marts.category_analysis(s),
        },
        {"payment_method": "total_transactions", "location": "total_orders", "category": "total_orders"},
    )


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value with and without a discount, usage and unknown rates."""
    return reports.discount_impact(silver(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending customers."""
    return reports.top_customers(marts.customer_analysis(sales(spark, data_dir)), 10)


def spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per equal-width band of total spend."""
    return reports.spend_distribution(marts.customer_analysis(sales(spark, data_dir)), 10)


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of orders placed."""
    return reports.purchase_frequency(marts.customer_analysis(sales(spark, data_dir)))


def item_copurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items the same customers buy, and how much more often than by chance."""
    return reports.item_copurchases(silver(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by recency, frequency and spend, to tell loyal, lapsed and high-value customers apart."""
    return reports.customer_rfm_scores(marts.customer_analysis(sales(spark, data_dir)))


def duplicate_feature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose date occurs more than once (empty for a valid table)."""
    return quality.duplicate_keys(ml_features(spark, data_dir), "date").select("date", "daily_revenue", "occurrences")


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days outside the 1.5 x IQR fences of daily revenue."""
    return explore.iqr_outliers(ml_features(spark, data_dir), "daily_revenue", 1.5)


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins of daily revenue and the two lag features."""
    return explore.revenue_histogram(ml_features(spark, data_dir))


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, extremes and deviation of daily revenue."""
    return explore.revenue_stats(ml_features(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue per day of the week."""
    return explore.weekday_profile(ml_features(spark, data_dir))


def weekend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday mean daily revenue."""
    return explore.weekend_lift(ml_features(spark, data_dir))


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of daily revenue overall and by weekend flag."""
    return explore.box_stats(ml_features(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue per calendar month with the best and slowest month."""
    return explore.month_profile(ml_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of revenue, calendar and lag features."""
    return explore.correlation_matrix(ml_features(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's correlation with daily revenue, strongest first."""
    return explore.target_correlations(explore.correlation_matrix(ml_features(spark, data_dir)))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct customers per day, with exact revenue."""
    return approx.approx_daily_customers(silver(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quantiles of transaction value."""
    return approx.approx_spend_quantiles(silver(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct customers per item, with exact row counts."""
    return approx.approx_item_reach(silver(spark, data_dir))


def _category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from retailflow.plans.gold import category_daily_features

    return category_daily_features(spark, data_dir)


def category_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, mean, median, extremes and deviation of daily revenue for every category series."""
    return explore.revenue_stats(_category_features(spark, data_dir), keys=["category"])


def category_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's mean daily revenue per calendar month, with its best and slowest month."""
    return explore.month_profile(_category_features(spark, data_dir), keys=["category"])


def category_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose category revenue lies more than 1.5 interquartile ranges outside that
    category's own quartiles."""
    return explore.iqr_outliers(_category_features(spark, data_dir), "daily_revenue", 1.5, keys=["category"])


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months, and what they spend."""
    return reports.customer_retention(silver(spark, data_dir))
