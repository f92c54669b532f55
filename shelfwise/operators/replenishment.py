"""Purchase orders and dated goods receipts: supplier delivery, stock planning and the age of stock.

Receipts are first collapsed to one row per booking, then summed to the key of the
other side, so no join multiplies rows: orders meet one delivery day each, ledger weeks one booked
total, and series one quantity on order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_if, money

SERIES = ["store_id", "product_id"]
#: Standard deviations that cover 95 % of a normal distribution from below.
SERVICE_LEVEL_95 = 1.645


def bookings(receipts: DataFrame) -> DataFrame:
    """Receipts without re-sent copies."""
    return receipts.distinct()


def deliveries(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Purchase orders with `delivered_on`: the day of the last receipt of at least one unit, or NULL."""
    last = (bookings(receipts).where((F.col("units_received") > 0) & F.col("po_id").isNotNull())
            .groupBy("po_id").agg(F.max("received_on").alias("delivered_on")))
    return orders.join(last, "po_id", "left")


def last_receipt(receipts: DataFrame) -> DataFrame:
    """One row: the latest day on which anything was received, up to which deliveries are known."""
    return F.broadcast(receipts.agg(F.max("received_on").alias("known_until")))


def lead_days() -> Column:
    return F.datediff("delivered_on", "ordered_on")


def supplier_delivery_performance(orders: DataFrame, receipts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Measured lead time and reliability of every supplier.

    An order is due once its promised day is no later than the latest receipt.  A due order that was
    never delivered counts as late.  Suppliers without orders have counts of 0 and NULL ratios.
    """
    due = F.col("promised_on") <= F.col("known_until")
    on_time = F.coalesce(F.col("delivered_on") <= F.col("promised_on"), F.lit(False))
    measured = deliveries(orders, receipts).crossJoin(last_receipt(receipts)).groupBy("supplier_id").agg(
        F.count("*").alias("orders"),
        F.count("delivered_on").alias("delivered_orders"),
        count_if(due).alias("due_orders"),
        F.avg(lead_days()).alias("measured_lead_time_days"),
        F.avg(F.when(due, on_time.cast("int"))).alias("measured_reliability"),
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (suppliers.select("supplier_id", "supplier_name").join(measured, "supplier_id", "left")
            .select("supplier_id", "supplier_name", count("orders"), count("delivered_orders"), count("due_orders"),
                    "measured_lead_time_days", "measured_reliability"))


def recover_missing_receipts(clean: DataFrame, receipts: DataFrame) -> DataFrame:
    """The clean ledger's weekly receipts, with unknown ones filled from dated bookings.

    A week that neither source knows stays NULL, and a known ledger value is never changed.  Ledger weeks start
    on Mondays, so a booking's Monday is its join key.
    """
    booked = (bookings(receipts).groupBy(*SERIES, F.trunc("received_on", "week").alias("week_start"))
              .agg(F.sum("units_received").alias("booked_units")))
    raw, units = F.col("units_received_raw"), F.col("booked_units")
    status = (F.when(raw.isNull() & units.isNotNull(), "recovered").when(raw.isNull(), "unknown")
              .when(raw == F.coalesce(units, F.lit(0)), "agrees").otherwise("differs"))
    return clean.select(*SERIES, "week_start", "units_received_raw").join(booked, [*SERIES, "week_start"], "left").select(
        *SERIES, "week_start", "units_received_raw", "booked_units",
        F.coalesce(raw, units).alias("units_received_clean"), status.alias("receipt_status"))


def units_on_order(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per series the units still to come from orders promised for after the latest receipt.

    Partial receipts reduce an order, and an over-delivered order counts as 0, never as less.
    """
    received = (bookings(receipts).where(F.col("po_id").isNotNull())
                .groupBy("po_id").agg(F.sum("units_received").alias("received")))
    to_come = F.greatest(F.col("units_ordered") - F.coalesce(F.col("received"), F.lit(0)), F.lit(0))
    return (orders.crossJoin(last_receipt(receipts)).where(F.col("promised_on") > F.col("known_until"))
            .join(received, "po_id", "left").groupBy(*SERIES).agg(F.sum(to_come).alias("on_order_units")))


def replenishment_plan(recent: DataFrame, snapshot: DataFrame, products: DataFrame, suppliers: DataFrame,
                       orders: DataFrame, receipts: DataFrame, weeks: int = 4) -> DataFrame:
    """Units to buy for every series with recent demand, 0 where nothing is needed.

    The order lifts stock and open orders to the reorder point plus one week's demand.  `recent` averages
    `weeks` weeks, so weeks * average is whole, and the quantity is rounded up in whole numbers.
    """
    stock = snapshot.select(*SERIES, F.col("closing_stock").alias("current_stock"), "safety_stock")
    supply = products.select("product_id", "supplier_id", "unit_cost").join(
        suppliers.select("supplier_id", F.col("avg_lead_time_days").alias("lead_time_days")), "supplier_id", "left")
    rows = (recent.join(stock, SERIES, "left").join(supply, "product_id", "left")
            .join(units_on_order(orders, receipts), SERIES, "left")
            .withColumn("on_order_units", F.coalesce("on_order_units", F.lit(0))))
    average, lead = F.col("average_weekly_demand"), F.col("lead_time_days")
    parts = F.lit(7 * weeks)
    demand = F.round(average * weeks).cast("bigint") * (lead + 7)  # until the next plan's order arrives, in 1 / parts units
    whole = F.call_function("div", demand + F.pmod(-demand, parts), parts)
    order = F.greatest(whole + F.col("safety_stock") - F.col("current_stock") - F.col("on_order_units"), F.lit(0))
    needed = rows.withColumn("order_units", F.when(whole.isNotNull(), order))
    return needed.select(
        *SERIES, "supplier_id", "current_stock", "on_order_units", "average_weekly_demand", "lead_time_days", "safety_stock",
        (average * lead / 7 + F.col("safety_stock")).alias("reorder_point"), "order_units",
        money(F.col("order_units") * F.col("unit_cost")).alias("order_cost"))


def optimize_safety_stock(clean: DataFrame, snapshot: DataFrame, products: DataFrame, orders: DataFrame,
                          receipts: DataFrame, service: float = SERVICE_LEVEL_95) -> DataFrame:
    """Safety stock per series from the spread of its demand and of its supplier's lead times.

    The variance of the demand during a lead time is L * s ** 2 + d ** 2 * v ** 2, with mean d and
    deviation s of weekly demand, and mean L and deviation v of the lead time in weeks.  Fewer than two weeks or
    delivered orders, or a negative L, give no proposal.
    """
    units = F.col("units_sold") + F.col("lost_sales_units")
    demand = clean.groupBy(*SERIES).agg(F.avg(units).alias("d"), F.stddev_samp(units).alias("s"))
    lead = deliveries(orders, receipts).groupBy("supplier_id").agg(
        F.avg(lead_days() / 7).alias("L"), F.stddev_samp(lead_days() / 7).alias("v"))
    proposed = F.when(F.col("L") >= 0, service * F.sqrt(
        F.col("L") * F.col("s") * F.col("s") + F.col("d") * F.col("d") * F.col("v") * F.col("v")))
    current = F.col("current_safety_stock")
    return (demand.join(products.select("product_id", "supplier_id"), "product_id", "left").join(lead, "supplier_id", "left")
            .join(snapshot.select(*SERIES, F.col("safety_stock").alias("current_safety_stock")), SERIES, "left")
            .withColumn("proposed_safety_stock", proposed)
            .select(*SERIES, "supplier_id", "current_safety_stock", "proposed_safety_stock",
                    (F.col("proposed_safety_stock") - current).alias("change")))


def stock_ageing(snapshot: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """The latest stock of each series by the day it was received, oldest stock leaving first.

    The receipts of a day form a layer, and layers are taken from the newest back until they make up the stock.
    Stock beyond all receipts has no day and no age.  A window holds one series' receipt days.
    """
    stock = snapshot.where(F.col("closing_stock") > 0).select(*SERIES, "closing_stock", F.date_add("week_start", 6).alias("as_of"))
    layers = (bookings(receipts).where(F.col("units_received") > 0)
              .groupBy(*SERIES, "received_on").agg(F.sum("units_received").alias("units")))
    newer = Window.partitionBy(*SERIES).orderBy(F.col("received_on").desc()).rowsBetween(Window.unboundedPreceding, -1)
    taken = (stock.join(layers, SERIES).where(F.col("received_on") <= F.col("as_of"))
             .withColumn("rest", F.col("closing_stock") - F.coalesce(F.sum("units").over(newer), F.lit(0)))
             .where(F.col("rest") > 0).withColumn("units_left", F.least("units", "rest")))
    explained = taken.groupBy(*SERIES).agg(F.sum("units_left").alias("explained"))
    older = (stock.join(explained, SERIES, "left")
             .withColumn("units_left", F.col("closing_stock") - F.coalesce("explained", F.lit(0))).where("units_left > 0")
             .select(*SERIES, F.lit(None).cast("date").alias("received_on"), "as_of", "units_left"))
    return (taken.select(*SERIES, "received_on", "as_of", "units_left").union(older)
            .join(products.select("product_id", "unit_cost"), "product_id", "left")
            .select(*SERIES, "received_on", F.datediff("as_of", "received_on").alias("age_days"), "units_left",
                    money(F.col("units_left") * F.col("unit_cost")).alias("stock_value")))


def plan_store_transfers(alerts: DataFrame, cover_weeks: int = 8) -> DataFrame:
    """Units of a product to move from stores with too much to stores about to run short.

    Surpluses and shortages of a product are laid end to end on two lines, largest first.  The units that lie at the same
    place on both lines move together, so each stretch between two ends is one transfer.  A window holds one
    product's stores, whose number does not grow with the data.
    """
    stock, average = F.col("current_stock"), F.col("average_weekly_demand")
    surplus = F.when(F.col("risk_status") == "OVERSTOCK", F.greatest(F.floor(stock - cover_weeks * average), F.lit(0))).otherwise(0)
    shortage = F.greatest(F.ceil(F.col("forecast_demand") + F.col("safety_stock") - stock), F.lit(0))

    def line(units: Column, side: str) -> DataFrame:
        queue = Window.partitionBy("product_id").orderBy(F.col("units").desc(), "store_id")
        rows = alerts.select("product_id", "store_id", units.cast("bigint").alias("units")).where("units > 0")
        return rows.select(
            "product_id", F.lit(side).alias("side"), "store_id",
            (F.sum("units").over(queue.rowsBetween(Window.unboundedPreceding, 0)) - F.col("units")).alias("place"), "units")

    ends = line(surplus, "from").union(line(shortage, "to"))
    store = lambda side: F.max(F.when(F.col("side") == side, F.col("store_id")))
    total = lambda side: F.sum(F.when(F.col("side") == side, F.col("units")))
    starts = ends.groupBy("product_id", "place").agg(
        store("from").alias("giver"), store("to").alias("taker"), total("from").alias("surplus"), total("to").alias("shortage"))
    product = Window.partitionBy("product_id")
    along = product.orderBy("place")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    moved = F.least(F.sum("surplus").over(product), F.sum("shortage").over(product))
    return (starts.select(
        "product_id", F.last("giver", ignorenulls=True).over(so_far).alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(so_far).alias("to_store_id"), "place",
        F.lead("place").over(along).alias("next"), F.sum("surplus").over(product).alias("surplus"),
        F.sum("shortage").over(product).alias("shortage"), moved.alias("moved"))
        .where(F.col("surplus").isNotNull() & F.col("shortage").isNotNull() & (F.col("place") < F.col("moved")))
        .select("product_id", "from_store_id", "to_store_id",
                (F.least(F.coalesce("next", "moved"), F.col("moved")) - F.col("place")).alias("units")))
