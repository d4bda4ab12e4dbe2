"""Named report entry points, each run against an export or the live tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.reports import (
    audience,
    behaviour,
    lake_quality,
    load_history,
    metrics,
    navigation,
    products,
    reconciliation,
    sketches,
    topic_health,
)
from cartlake.sources.day_table import DayTable
from cartlake.sources.lake import DEFAULT_VIEW
from cartlake.sources.scratch import unique_scratch_path
from cartlake.sources.tables import TableSource, resolve_tables


def daily_active_users(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count distinct users per day.

    A user who visits several categories appears in several states, so the id sets are merged rather than their counts summed.
    """
    return metrics.daily_active_users(resolve_tables(spark, data).states())


def daily_funnel(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return views, carts, purchases and conversion rates per day.

    A rate that deviates from its baseline is an early sign of a broken page or lost events.
    """
    return metrics.daily_funnel(resolve_tables(spark, data).states())


def category_revenue(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return revenue, purchases, buyers and average order value per day and category.

    Shows which categories drive revenue, and whether through more buyers or higher order values.
    """
    return metrics.category_revenue(resolve_tables(spark, data).states())


def weekly_category_rollup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return weekly metrics per category, with subtotals and a grand total.

    Users and buyers are distinct counts, so a subtotal can be smaller than the sum of its rows.
    """
    return metrics.weekly_category_rollup(resolve_tables(spark, data).states())


def category_revenue_trend(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return daily revenue per category with week-over-week change and running totals.

    Comparing with the same weekday avoids mistaking weekly seasonality for growth.
    """
    return metrics.category_revenue_trend(resolve_tables(spark, data).states())


def raw_vs_aggregate_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check that each day's aggregate counters sum to its warehouse row count.

    This is the cheapest validation of the metrics: it detects missing or duplicate states and unknown event types.
    """
    source = resolve_tables(spark, data)
    return reconciliation.raw_vs_aggregate_check(source.warehouse(), source.states())


def raw_vs_aggregate_all_days(spark: SparkSession, data: TableSource) -> DataFrame:
    """Run `raw_vs_aggregate_check`, including days that are missing from one of the tables.

    This happens when a load fails between writing the two tables.
    """
    source = resolve_tables(spark, data)
    return reconciliation.raw_vs_aggregate_check(
        source.warehouse(), source.states(), strict=True
    )


def amplification_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check that amplification scales each lake day's rows, users, funnel counts and revenue, and changes nothing else.

    If it passes, conversion rates and average order value in the warehouse match those in the lake.
    """
    return reconciliation.amplification_check(resolve_tables(spark, data).lake())


def rejected_row_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Summarize the rows that each day's load rejects, by reason.

    Quantifies the impact of bad data: purchases in these rows are excluded from revenue.
    """
    return reconciliation.rejected_row_summary(resolve_tables(spark, data).lake())


def aggregate_strict_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Reconcile every measure in the aggregate states with the warehouse rows.

    Detects errors that daily totals hide, such as incorrect revenue or missing users.
    """
    source = resolve_tables(spark, data)
    return reconciliation.aggregate_strict_check(source.warehouse(), source.states())


def stale_day_report(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report which warehouse days are out of sync with the lake.

    Distinguishes late events, missed loads and duplicate inserts to show which days to reload.
    """
    source = resolve_tables(spark, data)
    return reconciliation.stale_day_report(
        source.lake(), source.warehouse(), source.multipliers()
    )


def event_mix_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure each day's deviation from the expected event type distribution and average order value.

    Counts can still reconcile when a producer has stopped sending one event type.
    """
    return reconciliation.event_mix_check(resolve_tables(spark, data).warehouse())


def warehouse_insert_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report when each warehouse day was inserted and how many rows were duplicated by retries.

    Explains why a day has more rows in the warehouse than in the lake.
    """
    return load_history.insert_history(resolve_tables(spark, data).warehouse())


def repeated_event_impact(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure how much duplicate event ids inflate each day's funnel counts and revenue.

    Loads count every row; this shows whether deduplicating first would change the results.
    """
    return load_history.repeated_event_impact(resolve_tables(spark, data).warehouse())


def lake_daily_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Register the lake's date partitions as a SQL view, validate the schema and count events per day.

    A sanity check after ingestion: shows whether the expected days exist and how many events have no date.
    """
    resolve_tables(spark, data).register_lake(DEFAULT_VIEW)
    return lake_quality.daily_counts(spark, DEFAULT_VIEW)


def lake_type_share(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the distribution of lake events by type.

    Reveals a split far from 70/20/10, or a new spelling of a type, before it fails a load.
    """
    return lake_quality.type_share(resolve_tables(spark, data).lake())


def lake_duplicate_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the event ids that appear more than once in the lake.

    Restarting ingestion must not increase this count.
    """
    return lake_quality.duplicate_check(resolve_tables(spark, data).lake())


def duplicate_event_causes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Classify each duplicate event id by cause.

    Replays are caused by ingestion; resends and conflicts are caused by the producer.
    """
    return lake_quality.duplicate_event_causes(resolve_tables(spark, data).lake())


def lake_offset_gaps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find the offset ranges missing from the lake.

    Short gaps are dropped messages; a long gap is an outage and should be replayed within the topic's retention period.
    """
    return lake_quality.offset_gaps(resolve_tables(spark, data).lake())


def lake_quality_profile(spark: SparkSession, data: TableSource) -> DataFrame:
    """Profile missing and out-of-domain values in the lake per day.

    Shows when a producer started writing nulls or unknown values.
    """
    return lake_quality.quality_profile(resolve_tables(spark, data).lake())


def hourly_traffic_anomalies(spark: SparkSession, data: TableSource) -> DataFrame:
    """Detect spikes and dips in hourly traffic.

    A dip usually indicates an outage, and a spike a campaign or a bot; both distort the daily metrics.
    """
    return lake_quality.hourly_traffic_anomalies(resolve_tables(spark, data).lake())


def topic_lake_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count ingested, pending, dropped and lost messages per partition.

    Only lost messages need action, and they can be recovered only within the topic's retention period.
    """
    source = resolve_tables(spark, data)
    return topic_health.topic_lake_audit(source.topic().read(), source.lake())


def key_partition_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find message keys that appear in more than one partition.

    Order is guaranteed within a partition only, so these users' events may be read out of order.
    """
    return topic_health.key_partition_check(resolve_tables(spark, data).topic().read())


def topic_partition_load(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the daily distribution of messages across partitions.

    Shows whether adding partitions would help or a single hot key would still cause skew.
    """
    return topic_health.partition_load(resolve_tables(spark, data).topic().read())


def payload_field_drift(spark: SparkSession, data: TableSource) -> DataFrame:
    """Detect schema drift in the JSON fields and types that producers send.

    Ingestion silently ignores new fields and nulls values of the wrong type; this report exposes both.
    """
    return topic_health.payload_field_drift(resolve_tables(spark, data).topic().read())


def arrival_lateness(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure the delay between event time and arrival at the broker.

    Counts the late events that a load run just after midnight would miss.
    """
    return topic_health.arrival_lateness(resolve_tables(spark, data).topic().read())


def day_completeness(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the share of each day's events that had arrived by each subsequent midnight.

    Shows how long daily metrics keep changing, which determines the lookback window for reloads.
    """
    return topic_health.day_completeness(resolve_tables(spark, data).topic().read())


def rolling_active_users(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count daily, weekly and monthly active users.

    Their ratio measures stickiness, distinguishing a small loyal audience from a large transient one.
    """
    return audience.rolling_active_users(resolve_tables(spark, data).states())


def category_audience_overlap(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure user overlap between categories.

    Shows where promoting one category would reach the visitors of another.
    """
    return audience.category_audience_overlap(resolve_tables(spark, data).states())


def new_and_returning_users(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count new, retained, returned and lapsed users per day.

    A stable daily user count can hide high churn.
    """
    return audience.new_and_returning_users(resolve_tables(spark, data).lake())


def weekly_cohort_retention(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return retention and revenue by weekly cohort.

    Shows whether newer cohorts stay longer and spend more than earlier ones.
    """
    return audience.weekly_cohort_retention(resolve_tables(spark, data).lake())


def buyer_rfm_scores(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer.

    Identifies top customers and high-value customers who have churned.
    """
    return audience.buyer_rfm_scores(resolve_tables(spark, data).warehouse())


def top_products_by_category(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the five best-selling products per day and category.

    These are the products to feature and to keep in stock.
    """
    return products.top_products_by_category(resolve_tables(spark, data).warehouse())


def product_revenue_classes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    Class A contains the top products that account for 80% of revenue.
    """
    return products.product_revenue_classes(resolve_tables(spark, data).warehouse())


def check_percentiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return purchase price quartiles and outliers per category.

    A single incorrect price can skew the average order value; the trimmed mean shows by how much.
    """
    return products.check_percentiles(resolve_tables(spark, data).warehouse())


def product_funnel(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the conversion funnel for each product.

    Identifies products that get views but do not convert.
    """
    return products.product_funnel(resolve_tables(spark, data).lake())


def product_price_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the price history of each product.

    The shop has no price list, so events are the only source of prices.
    """
    return products.product_price_history(resolve_tables(spark, data).warehouse())


def products_bought_together(spark: SparkSession, data: TableSource) -> DataFrame:
    """For each product, return the five other products that its buyers purchased most often.

    Lift distinguishes a real association from general popularity.
    """
    return products.products_bought_together(resolve_tables(spark, data).lake())


def frequent_product_sets(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find frequent itemsets among the products that users chose.

    These are candidates for bundles.
    """
    return products.frequent_product_sets(resolve_tables(spark, data).lake())


def daily_session_metrics(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return sessions, bounces and session length per day.

    Event counts alone cannot distinguish many short sessions from a few long ones.
    """
    return behaviour.daily_session_metrics(resolve_tables(spark, data).lake())


def ordered_user_funnel(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count users who view, add to cart and purchase, in that order.

    Unlike the event-level funnel, it is not skewed by a single highly active account.
    """
    return behaviour.ordered_user_funnel(resolve_tables(spark, data).lake())


def abandoned_carts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find carts that did not convert to a purchase within a day.

    Intended for cart reminders; also shows the organic purchases made later.
    """
    return behaviour.abandoned_carts(resolve_tables(spark, data).lake())


def purchase_last_view(spark: SparkSession, data: TableSource) -> DataFrame:
    """Summarize the views that preceded each purchase.

    Shows how often and for how long users browse before buying.
    """
    return behaviour.purchase_last_view(resolve_tables(spark, data).lake())


def event_transitions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return user transitions from each category and event type to the next.

    Exits show the steps at which users drop off.
    """
    return behaviour.event_transitions(resolve_tables(spark, data).lake())


def user_burst_rates(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each user's peak event rates.

    Implausibly high rates indicate bots or shared accounts, which distort the metrics.
    """
    return behaviour.user_burst_rates(resolve_tables(spark, data).lake())


def product_navigation_rank(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute PageRank over the product navigation graph.

    A central product drives traffic to other products, even if its own sales are low.
    """
    return navigation.product_navigation_rank(resolve_tables(spark, data).lake())


def related_product_groups(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find groups of products that are browsed together.

    Shows which products users treat as related, regardless of category.
    """
    return navigation.related_product_groups(resolve_tables(spark, data).lake())


def purchase_reach_probability(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the probability that viewing a product leads to a purchase.

    A product is also credited with purchases of the products that users navigate to afterwards.
    """
    return navigation.purchase_reach_probability(resolve_tables(spark, data).lake())


def approx_daily_users(spark: SparkSession, data: TableSource) -> DataFrame:
    """Store sketches of the lake's users per day and category, and estimate users and buyers from them.

    Sketches have a fixed size regardless of cardinality and can be merged across loads.
    """
    sketch_table = DayTable(
        spark, unique_scratch_path(spark, "sketches"), sketches.SKETCH_STATES
    )
    sketch_table.append(
        sketches.build_sketch_states(resolve_tables(spark, data).lake())
    )
    return sketches.approx_daily_users(sketch_table.read())


def approx_rolling_users(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate distinct users per category over rolling 7-day and 30-day windows.

    Merging 30 small sketches is far cheaper than running an exact 30-day distinct count for every day.
    """
    return sketches.approx_rolling_users(
        sketches.build_sketch_states(resolve_tables(spark, data).lake())
    )


def approx_next_day_retention(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate how many of each day's users return the next day.

    Intersects two small sketches per day instead of joining on user id.
    """
    return sketches.approx_next_day_retention(resolve_tables(spark, data).states())


def approx_price_quantiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return approximate price quantiles per day and event type.

    A shift between days or event types suggests that prices were corrupted upstream.
    """
    return sketches.approx_price_quantiles(resolve_tables(spark, data).warehouse())


def approx_heavy_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find users and products that account for at least 1% of lake rows.

    These are the keys that would skew a join or a window.
    """
    return sketches.approx_heavy_keys(resolve_tables(spark, data).lake())
