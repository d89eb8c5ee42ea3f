"""Customer activity reports. A customer is active if they have an order in the lookback window.

Orders are first aggregated to one row per customer and day or month, so window partition sizes
are bounded by the date range rather than by a single customer's order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.features.customers import history_aggregates, mean_gap
from orderlake.features.orders import counted_orders
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import total
from orderlake.functions.dates import (
    in_window,
    month_number,
    month_of,
    window_exit_date,
    window_start,
)
from orderlake.operators.joins import union_by_name
from orderlake.operators.modelling import build_calendar
from orderlake.sources.silver import Silver

STATES = ("inactive", "occasional", "regular")


def daily_active_customers(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return exact counts of active customers and buyers for each calendar day.

    Each order date starts an activity interval that ends when the order leaves the lookback window
    or the customer orders again. A customer's intervals do not overlap, so the active count is a
    running sum of +1 start and -1 end events. An interval emits another start event on each
    January 1 it covers, which allows the running sum to be partitioned by year.
    """
    order_date = F.col("order_date")
    next_order_date = F.lead(order_date).over(
        Window.partitionBy("customer_id").orderBy(order_date)
    )
    intervals = (
        counted_orders(silver.orders, spec)
        .select("customer_id", order_date)
        .distinct()
        .select(
            order_date.alias("start"),
            F.least(next_order_date, window_exit_date(order_date, spec.months)).alias(
                "end"
            ),
        )
    )
    years = F.sequence(F.year("start"), F.year("end"))
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    deltas = union_by_name(
        [
            intervals.withColumn("year", F.explode(years)).select(
                F.greatest("start", year_start).alias("calendar_date"),
                F.lit(1).alias("change"),
                (F.col("start") >= year_start).alias("bought"),
            ),
            intervals.select(
                F.col("end").alias("calendar_date"), F.lit(-1).alias("change")
            ),
        ]
    )
    daily_deltas = deltas.groupBy("calendar_date").agg(
        F.sum("change").alias("change"), F.count_if("bought").alias("buyer_count")
    )
    ytd_window = Window.partitionBy(F.year("calendar_date")).orderBy("calendar_date")
    return (
        build_calendar(silver.orders, "calendar_date")
        .join(daily_deltas, "calendar_date", "left")
        .fillna(0)
        .select(
            "calendar_date",
            F.sum("change").over(ytd_window).alias("active_count"),
            "buyer_count",
        )
    )


def customer_lifecycle(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    month_offset = F.col("months_later")
    last_order_date = F.col("last_day")
    month = F.add_months("bought_in", month_offset)
    first_month = F.min("bought_in").over(Window.partitionBy("customer_id"))
    monthly_states = (
        counted_orders(silver.orders, spec)
        .groupBy("customer_id", month_of("order_date").alias("bought_in"))
        .agg(F.max("order_date").alias("last_day"))
        .withColumn("first_month", first_month)
        # An order affects every month through the one in which its customer would lapse.
        .withColumn("months_later", F.explode(F.lit(list(range(spec.months + 2)))))
        .groupBy("customer_id", month.alias("order_month"))
        .agg(
            F.bool_or(in_window(last_order_date, F.last_day(month), spec.months)).alias(
                "is_active"
            ),
            F.bool_or(
                in_window(last_order_date, F.date_sub(month, 1), spec.months)
            ).alias("was_active"),
            F.bool_or(month == F.col("first_month")).alias("is_new"),
        )
    )
    is_active, was_active, is_new = map(F.col, ("is_active", "was_active", "is_new"))
    monthly_counts = monthly_states.groupBy("order_month").agg(
        F.count_if(is_active).alias("active_count"),
        F.count_if(is_new).alias("new_count"),
        F.count_if(is_active & was_active).alias("retained_count"),
        F.count_if(is_active & ~was_active & ~is_new).alias("reactivated_count"),
        F.count_if(was_active & ~is_active).alias("lapsed_count"),
    )
    months = (
        build_calendar(silver.orders)
        .select(month_of("date").alias("order_month"))
        .distinct()
    )
    return months.join(monthly_counts, "order_month", "left").fillna(0)


def cohort_retention(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute monthly retention and net sales for each first-order-month cohort."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _get_customer_history(silver, spec)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.sum("order_net_amount").alias("net_sales"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            _months_between("cohort_month", "order_month").alias("months_since"),
        )
        .agg(F.count("*").alias("buyer_count"), total("net_sales").alias("net_sales"))
    )
    cohort_spine = (
        cohort_activity.where(F.col("months_since") == 0)
        .withColumn("age", _months_between("cohort_month", spec.anchor(silver)))
        .select(
            "cohort_month",
            F.explode(F.sequence(F.lit(0), "age")).alias("months_since"),
            F.col("buyer_count").alias("cohort_size"),
        )
    )
    return (
        cohort_spine.join(cohort_activity, ["cohort_month", "months_since"], "left")
        .fillna(0)
        .withColumn("retention", F.col("buyer_count") / F.col("cohort_size"))
        .select(*cohort_spine.columns, "buyer_count", "retention", "net_sales")
    )


def overdue_customers(
    silver: Silver, factor: float = 2, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return customers with no order for more than ``factor`` times their mean order interval."""
    mean_interval = F.col("dias_promedio_entre_pedidos")
    return (
        _get_customer_history(silver, spec)
        .groupBy("customer_id")
        .agg(*history_aggregates("order_date"))
        .select(
            "customer_id",
            F.col("last_date").alias("last_order_date"),
            F.datediff(spec.anchor(silver), "last_date").alias("recencia_dias"),
            mean_gap().alias("dias_promedio_entre_pedidos"),
        )
        .where((mean_interval > 0) & (F.col("recencia_dias") > factor * mean_interval))
        .withColumn(
            "expected_date",
            F.date_add("last_order_date", F.ceil(mean_interval).cast("int")),
        )
    )


def replenishment_due(
    silver: Silver,
    lead_days: int = 7,
    min_days: int = 3,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the products each customer is expected to reorder within ``lead_days``.

    A product qualifies if it was bought on at least ``min_days`` distinct dates, most recently
    within the lookback window. The forecast uses the mean interval and quantity over those dates.
    """
    group_keys = ["customer_id", "product_id"]
    anchor = spec.anchor(silver)
    due_date = F.date_add("last_date", F.ceil(mean_gap()).cast("int"))
    return (
        silver.sales(
            *group_keys, "order_date", "qty_units", where=spec.in_dated_history()
        )
        .dropna()
        .groupBy(*group_keys, "order_date")
        .agg(F.sum("qty_units").alias("units"))
        .groupBy(group_keys)
        .agg(*history_aggregates("order_date"), F.avg("units").alias("usual_units"))
        .where(F.col("dated_orders") >= min_days)
        .where(in_window(F.col("last_date"), anchor, spec.months))
        .where(due_date <= F.date_add(anchor, lead_days))
        .select(*group_keys, "last_date", due_date.alias("due_date"), "usual_units")
        .withColumnRenamed("last_date", "last_bought")
    )


def activity_projection(
    silver: Silver, quarters: int = 8, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Project quarterly counts of existing customers by activity state using a Markov chain.

    A customer is inactive with no orders in the lookback window, occasional with one or two, and
    regular with more. Transition probabilities are estimated from the last quarter. A state that
    had no customers a quarter ago is treated as absorbing.
    """
    order_date = F.col("order_date")
    anchor = F.col("anchor")
    cutoff = window_start(anchor, spec.months)

    def get_state_as_of(end_date: Column) -> Column:
        order_count = F.count_if(in_window(order_date, end_date, spec.months))
        return F.when(order_count == 0, 0).when(order_count <= 2, 1).otherwise(2)

    customer_states = (
        _get_customer_history(silver, spec)
        .withColumn("anchor", spec.anchor(silver))
        .groupBy("customer_id")
        .agg(
            F.when(F.bool_or(order_date <= cutoff), get_state_as_of(cutoff)).alias(
                "then"
            ),
            get_state_as_of(anchor).alias("now"),
        )
    )
    states = range(len(STATES))
    previous_state = F.col("then")
    current_state = F.col("now")

    def get_transition_prob(source: int, target: int) -> Column:
        transition_count = F.count_if(
            (previous_state == source) & (current_state == target)
        )
        default_prob = F.lit(float(source == target))
        return F.coalesce(
            F.try_divide(transition_count, F.count_if(previous_state == source)),
            default_prob,
        )

    markov_chain = customer_states.agg(
        F.array(
            *(F.count_if(current_state == state).cast("double") for state in states)
        ).alias("today"),
        F.array(
            *(F.array(*(get_transition_prob(s, t) for s in states)) for t in states)
        ).alias("inflows"),
    )

    def apply_transition(counts: Column, _: Column) -> Column:
        return F.transform(
            "inflows", lambda probs: sum(counts[s] * probs[s] for s in states)
        )

    projected_counts = F.aggregate(
        F.array_repeat(F.lit(0), F.col("quarter")), "today", apply_transition
    )
    return (
        markov_chain.withColumn("quarter", F.explode(F.lit(list(range(quarters + 1)))))
        .select(
            "quarter",
            F.posexplode(projected_counts).alias("index", "expected_customers"),
        )
        .select(
            "quarter",
            F.get(F.lit(list(STATES)), "index").alias("state"),
            "expected_customers",
        )
    )


def _get_customer_history(silver: Silver, spec: FeatureSpec) -> DataFrame:
    return spec.dated_history(silver.orders).dropna(subset=["customer_id"])


def _months_between(start: Column | str, end: Column | str) -> Column:
    return month_number(end) - month_number(start)
