"""Revenue and demand reports. Unknown ids and negative values are kept, and joins never fan out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    isnotnull,
    isnull,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from quaystar.functions.dates import month_number, month_start
from quaystar.functions.measures import (
    MONEY_SUM_TYPE,
    WIDE_MONEY_TYPE,
    ratio,
    stock_flows,
    sum_if,
)
from quaystar.model import LATE, ON_TIME
from quaystar.operators.joins import join_dimension, global_aggregate, union_all
from quaystar.operators.ordering import rank_globally, top_n_per_group


def warehouse_countries(warehouses: DataFrame) -> DataFrame:
    """Return one `pays` per warehouse, taking the minimum if duplicate rows conflict."""
    return warehouses.groupBy("id_entrepot").agg(F.min("pays").alias("pays"))


def revenue_rollup(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Roll up orders, units, revenue and distinct products by month, country and category.

    `level` is a grouping bitmask that distinguishes subtotal nulls from unknown values: 4 if month
    is rolled up, 2 for country and 1 for category. Each product has one category, so exact distinct
    counts are additive across categories and only month and country need a product-level rollup.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", "quantite", "ca")]
    categories = products.groupBy("id_produit").agg(
        F.min("categorie").alias("categorie")
    )
    sales = (
        join_dimension(orders, warehouse_countries(warehouses), ["id_entrepot"])
        .groupBy("id_produit", month_start("date_commande").alias("month"), "pays")
        .agg(count("*").alias("orders"), *_units_and_revenue())
    )
    grouping_sets = (["month", "pays"], ["month"], ["pays"], [])
    product_keys = ["id_produit", "categorie"]
    rollup_keys = ["level", "month", "pays"]
    category_totals = (
        sales.join(categories, "id_produit", "left")
        .groupingSets(
            [[*product_keys, *keys] for keys in grouping_sets],
            *product_keys,
            "month",
            "pays",
        )
        .agg((grouping("month") * 4 + grouping("pays") * 2).alias("level"), *sum_exprs)
        .groupBy(*rollup_keys, "categorie")
        .agg(*sum_exprs, count("*").alias("products"))
    )
    return (
        category_totals.groupingSets(
            [[*rollup_keys, "categorie"], rollup_keys], *rollup_keys, "categorie"
        )
        .agg(
            grouping("categorie").alias("all"),
            *sum_exprs,
            F.sum("products").alias("products"),
        )
        .withColumns(
            {"level": col("level") + col("all"), "ca": col("ca").cast(MONEY_SUM_TYPE)}
        )
        .drop("all")
    )


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per warehouse with prior-month, prior-year and year-to-date values.

    A comparison month with no orders yields null rather than falling back to an earlier month.
    """
    month_window = Window.partitionBy("id_entrepot").orderBy(month_number("month"))
    ytd_window = Window.partitionBy("id_entrepot", F.year("month")).orderBy("month")

    def lag_revenue(months: int) -> Column:
        return F.max("ca").over(month_window.rangeBetween(-months, -months))

    return (
        orders.groupBy("id_entrepot", month_start("date_commande").alias("month"))
        .agg(F.sum("prix_total").alias("ca"))
        .withColumns(
            {"ca_previous_month": lag_revenue(1), "ca_previous_year": lag_revenue(12)}
        )
        .withColumn("ca_year_to_date", F.sum("ca").over(ytd_window))
        .withColumn("year_ratio", ratio(col("ca"), col("ca_previous_year")))
    )


def price_volume_bridge(
    orders: DataFrame, before: int = 2023, after: int = 2024
) -> DataFrame:
    """Decompose each product's revenue change between two years into three additive effects.

    For products with positive units in both years, `volume_effect` is the change at the old average
    price and `price_effect` is the remainder. All other products have only a `range_effect`.
    """
    order_year = F.year("date_commande")
    period_years = {"before": before, "after": after}
    sum_exprs = [
        sum_if(order_year == year, source_col).alias(f"{name}_{period}")
        for name, source_col in (("quantite", "quantite"), ("ca", "prix_total"))
        for period, year in period_years.items()
    ]
    old_units, new_units, old_revenue, new_revenue = (
        col(f"{name}_{period}")
        for name in ("quantite", "ca")
        for period in period_years
    )
    # Decimal division already rounds, so round half up from the integer remainder in cents to
    # avoid double rounding.
    numerator = F.abs(old_revenue * 100).cast("decimal(30,0)") * new_units
    remainder = numerator % old_units
    rounded_cents = (numerator - remainder) / old_units + (
        2 * remainder >= old_units
    ).cast("int")
    revenue_at_old_price = when(
        (old_units > 0) & (new_units > 0),
        (when(old_revenue < 0, -rounded_cents).otherwise(rounded_cents) / 100).cast(
            "decimal(37,2)"
        ),
    )
    effects = {
        "volume_effect": revenue_at_old_price - old_revenue,
        "price_effect": new_revenue - revenue_at_old_price,
        "range_effect": when(isnull(revenue_at_old_price), new_revenue - old_revenue),
    }
    return (
        orders.filter(order_year.isin(before, after))
        .groupBy("id_produit")
        .agg(*sum_exprs)
        .withColumns(
            {
                name: zeroifnull(expr).cast(WIDE_MONEY_TYPE)
                for name, expr in effects.items()
            }
        )
    )


def top_products(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue per warehouse and year, with their revenue `share`."""
    group_keys = ["id_entrepot", "year"]
    orders = orders.withColumn("year", F.year("date_commande"))
    sales = orders.groupBy(*group_keys, "id_produit").agg(*_units_and_revenue())
    totals = orders.groupBy(*group_keys).agg(F.sum("prix_total").alias("total"))
    top_sales = top_n_per_group(
        sales, group_keys, [desc("ca"), "id_produit"], n, "position"
    )
    share = ratio(col("ca"), col("total")).alias("share")
    return top_sales.join(totals, group_keys).select(
        *group_keys, "position", "id_produit", "ca", "quantite", share
    )


def abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    A product is 'A' if the cumulative revenue share of higher-ranked products is below `a_percent`,
    'B' if it is below `b_percent`, and 'C' otherwise.
    """
    revenue = orders.groupBy("id_produit").agg(F.sum("prix_total").alias("ca"))
    ranked = rank_globally(
        revenue.filter(col("ca") > 0),
        [desc("ca"), "id_produit"],
        {"cumulative_ca": "ca"},
    )
    preceding_revenue_x100 = (col("cumulative_ca") - col("ca")) * 100
    total = col("total")
    abc_class = when(preceding_revenue_x100 < total * a_percent, "A").when(
        preceding_revenue_x100 < total * b_percent, "B"
    )
    return ranked.withColumn("total", global_aggregate(ranked, F.sum("ca"))).select(
        "id_produit",
        "ca",
        "position",
        col("cumulative_ca").cast(WIDE_MONEY_TYPE),
        abc_class.otherwise("C").alias("abc_class"),
    )


def rolling_demand(orders: DataFrame) -> DataFrame:
    """Compute units ordered per product and day, with rolling 7- and 28-calendar-day totals."""
    day_window = Window.partitionBy("id_produit").orderBy("day_number")
    rolling_sums = {
        f"quantite_{days}d": F.sum("quantite").over(
            day_window.rangeBetween(1 - days, 0)
        )
        for days in (7, 28)
    }
    gap_days = col("day_number") - lag("day_number").over(day_window)
    return (
        orders.groupBy("id_produit", "date_commande")
        .agg(F.sum("quantite").alias("quantite"))
        .withColumn("day_number", unix_date("date_commande"))
        .withColumns({**rolling_sums, "days_since_previous": gap_days})
        .drop("day_number")
    )


def product_month_scorecard(
    orders: DataFrame, deliveries: DataFrame, movements: DataFrame
) -> DataFrame:
    """Summarise units ordered, delivered, received and shipped per product and month.

    The three sources are unioned and aggregated once to avoid join fan-out.
    """

    def select_with_month(df: DataFrame, date_col: str, *extra_cols: str) -> DataFrame:
        return df.select(
            "id_produit", month_start(date_col).alias("month"), "quantite", *extra_cols
        )

    activity = union_all(
        [
            select_with_month(orders, "date_commande", "prix_total"),
            select_with_month(deliveries, "date_livraison", "statut_livraison"),
            select_with_month(movements, "date_mouvement", "type_mouvement"),
        ]
    )
    return (
        activity.groupBy("id_produit", "month")
        .agg(
            sum_if(isnotnull("prix_total"), "quantite").alias("ordered"),
            zeroifnull(F.sum("prix_total")).alias("ca"),
            sum_if(col("statut_livraison").isin(ON_TIME, LATE), "quantite").alias(
                "delivered"
            ),
            *stock_flows(),
        )
        .withColumn("shipped_minus_delivered", col("shipped") - col("delivered"))
    )


def _units_and_revenue() -> list[Column]:
    return [F.sum("quantite").alias("quantite"), F.sum("prix_total").alias("ca")]
