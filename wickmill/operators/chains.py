"""Match each order to the option chain as of its timestamp, and to that chain's nearest contracts.

Both lookups, by time and by price, use a window over the union of orders and reference rows. This
avoids joining each order to every snapshot of its symbol or every contract in its chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from wickmill.functions.numeric import finite_or_null, is_true, is_finite
from wickmill.operators.options import SNAPSHOT_KEY
from wickmill.sources.scratch import materialize

OPTION_TYPES = ("call", "put")
_OPTION_TYPE_KEY = [*SNAPSHOT_KEY, "type"]
_EXPIRATION_KEY = [*_OPTION_TYPE_KEY, "expiration_date"]


def with_as_of_snapshot(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each order to the latest snapshot of its ``symbol`` at or before ``ts``.

    Snapshot columns are null if there is no match. Timestamps are compared within each symbol and
    day, falling back to the latest snapshot from an earlier day.
    """
    day_key = ["symbol", "day"]
    snapshot = col("known")
    other_cols = [name for name in snapshots.columns if name != "snapshot_ts"]
    snapshot_events = snapshots.select(
        col("underlying_symbol").alias("symbol"),
        col("snapshot_ts").alias("ts"),
        struct("snapshot_ts", *other_cols).alias("known"),
    )
    events = orders.unionByName(snapshot_events, allowMissingColumns=True)
    events = events.withColumn("day", col("ts").cast("date"))
    prior_days_window = Window.partitionBy("symbol").orderBy("day")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_snapshots = events.groupBy(day_key).agg(F.max(snapshot).alias("known"))
    daily_snapshots = daily_snapshots.select(
        *day_key, F.max(snapshot).over(prior_days_window).alias("inherited")
    )
    same_day_snapshot = F.max(snapshot).over(Window.partitionBy(day_key).orderBy("ts"))
    return (
        events.join(daily_snapshots, day_key)
        .withColumn("latest", coalesce(same_day_snapshot, "inherited"))
        .where(snapshot.isNull())
        .select(*orders.columns, "latest.*")
    )


def find_nearest_contracts(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the id and price of the nearest call and put in each order's snapshot, if any.

    Tradable contracts are ranked by earliest expiration after the order date, then by the distance
    from strike to ``entry_price``. Ties are broken by lower strike, then by lower id.
    """
    contract_struct = struct(
        "strike_price", "id", finite_or_null(col("close_price")).alias("price")
    )
    strikes = materialize(
        contracts.where(col("tradable") & is_finite("strike_price"))
        .where(col("type").isin(*OPTION_TYPES))
        .groupBy(*_EXPIRATION_KEY, "strike_price")
        .agg(F.min(contract_struct).alias("contract"))
    )
    expiries = strikes.groupBy(_OPTION_TYPE_KEY).agg(
        collect_set("expiration_date").alias("expiries")
    )
    future_expiries = F.filter(
        "expiries", lambda expiry: expiry > col("ts").cast("date")
    )
    order_lookups = materialize(
        orders.where(is_finite("entry_price"))
        .join(expiries, SNAPSHOT_KEY)
        .select(
            "order_id",
            *_OPTION_TYPE_KEY,
            array_min(future_expiries).alias("expiration_date"),
            "entry_price",
        )
        .where(isnotnull("expiration_date"))
    )
    nearest_strikes = _find_nearest_strikes(
        order_lookups.drop("order_id").distinct(), strikes
    )
    pivot_exprs = (
        F.max(when(col("type") == option_type, col("contract")[field])).alias(
            f"{option_type}_{field}"
        )
        for option_type in OPTION_TYPES
        for field in ("id", "price")
    )
    return (
        order_lookups.join(nearest_strikes, [*_EXPIRATION_KEY, "entry_price"])
        .groupBy("order_id")
        .agg(*pivot_exprs)
    )


def _find_nearest_strikes(prices: DataFrame, strikes: DataFrame) -> DataFrame:
    """Return the ``contract`` with the nearest strike for each expiration key and entry price."""

    def strike_distance(contract_col: str) -> Column:
        return F.abs(col(contract_col)["strike_price"] - col("entry_price"))

    expiry_window = Window.partitionBy(_EXPIRATION_KEY)
    level = col("level")
    asc_window = expiry_window.orderBy(level)
    desc_window = expiry_window.orderBy(level.desc())
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_contract = when(
        isnotnull("contract"), F.max("contract").over(preceding_window)
    )
    prices_with_neighbours = materialize(
        prices.unionByName(strikes, allowMissingColumns=True)
        .withColumn("level", coalesce("entry_price", "strike_price"))
        .withColumn("under", previous_contract)
        .withColumn("under", F.max("under").over(asc_window))
        .withColumn("below", F.max("contract").over(asc_window))
        .withColumn("above", F.min("contract").over(desc_window))
        .where(isnull("contract"))
    )
    # Floating-point rounding can make several lower strikes tie on distance. Those rare prices
    # fall back to a join against every strike of their expiration.
    is_tied = is_true(strike_distance("under") == strike_distance("below"))
    neighbours = explode(array_compact(array("below", "above"))).alias("contract")
    candidates = prices_with_neighbours.where(~is_tied).select(
        *prices.columns, neighbours
    )
    tie_candidates = (
        prices_with_neighbours.where(is_tied)
        .select(prices.columns)
        .join(strikes, _EXPIRATION_KEY)
        .select(candidates.columns)
    )
    nearest_contract = min_by(
        "contract", struct(strike_distance("contract"), "contract")
    ).alias("contract")
    return (
        candidates.union(tie_candidates).groupBy(prices.columns).agg(nearest_contract)
    )
