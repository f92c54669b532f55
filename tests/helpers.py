"""A made-up grocery chain whose ledger is simulated week by week, for tests on small tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from shelfwise import schemas
from shelfwise.sources.tables import Tables

D = Decimal
SPRING = dt.date(2021, 3, 1)  # a Monday

STORES = [("HARBOUR", "Harbour Market", "Coast", "Flagship"), ("HILL", "Hill Corner", "Inland", "Express"),
          ("MILLS", "Old Mills", "Inland", "Outlet")]
SUPPLIERS = [("FARM", "Farm Union", "Fruit & Veg", 3, 0.88), ("OVEN", "Oven Brothers", "Bread", 2, 0.97)]
PRODUCTS = [("KALE", "Kale, bunch", "Fruit & Veg", D("0.55"), D("1.25"), "FARM"),
            ("PEAR", "Pears, loose", "Fruit & Veg", D("0.35"), D("0.80"), "FARM"),
            ("RYE", "Rye loaf", "Bread", D("1.20"), D("3.00"), "OVEN")]


def simulated_ledger(weeks: int, start: dt.date = SPRING, seed: int = 1) -> list[dict[str, str]]:
    """Raw ledger rows of every store and product.  A week opens with the last closing stock plus what came in."""
    rng, rows = random.Random(seed), []
    for store, *_ in STORES:
        for product, _, category, _, _, supplier in PRODUCTS:
            closing = 0
            for week in range(weeks):
                received = rng.randrange(10, 40)
                opening = closing + received
                spoiled = rng.randrange(3)
                wanted = rng.randrange(45)
                sold = min(wanted, opening - spoiled)
                closing = opening - spoiled - sold
                counts = dict(opening_stock=opening, units_received=received, spoilage_units=spoiled, units_sold=sold,
                              closing_stock=closing, stockout_flag=int(wanted > sold), lost_sales_units=wanted - sold,
                              reorder_point=20, safety_stock=8)
                rows.append(dict(store_id=store, product_id=product, category=category, supplier_id=supplier,
                                 week_start=str(start + dt.timedelta(weeks=week)), **{k: str(v) for k, v in counts.items()}))
    return rows


def chain(spark, ledger: list[dict], order_lines=()) -> Tables:
    return Tables(
        stores=spark.createDataFrame(STORES, schemas.STORES),
        suppliers=spark.createDataFrame(SUPPLIERS, schemas.SUPPLIERS),
        products=spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        ledger=spark.createDataFrame([tuple(r[c] for c in schemas.LEDGER_COLUMNS) for r in ledger], schemas.RAW_LEDGER),
        order_lines=spark.createDataFrame(list(order_lines), schemas.ORDER_LINES),
    )


def order_line(number: int, day: dt.date, units: int, store: str = "HILL", product: str = "RYE", price: Decimal | None = None):
    """A valid order line at the catalogue price, unless another price is given."""
    catalogue = next(p[4] for p in PRODUCTS if p[0] == product)
    price = catalogue if price is None else price
    return (f"ORD{number:011d}", day, day - dt.timedelta(days=day.weekday()), store, product, units, catalogue, price,
            price * units, 1, dt.datetime(2021, 12, 1))
