"""Incrementally maintain the orders fact totals from overlapping and late-arriving batches."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from quaystar.functions.dates import is_in_dates, month_start
from quaystar.functions.measures import MONEY_SUM_TYPE
from quaystar.model import LOAD_NUMBER, ORDERS
from quaystar.operators.cleaning import with_load_date
from quaystar.operators.joins import union_all
from quaystar.plans.facts import product_sales, with_sales_totals
from quaystar.runtime import materialize
from quaystar.sinks.store import Store

SUMS_TABLE = "order_sums"


@dataclass(frozen=True)
class OrderTotals:
    """Maintains `stg_commandes` and its running sums by product and warehouse.

    The staging table is partitioned by month and load number. The sums record the last applied
    load number as a high-water mark and are replaced atomically. A load staged just before an
    interruption is therefore applied exactly once, by the next call.
    """

    store: Store

    def add(self, orders: DataFrame, load_date: date | None = None) -> None:
        """Stage new rows from the cleaned `orders`, and update the running sums."""
        self.stage_unseen(orders, load_date)
        self.update_sums()

    def stage_unseen(self, orders: DataFrame, load_date: date | None = None) -> None:
        """Stage new orders, deduplicating only against stored orders from the batch's dates."""
        new_orders = orders.select(*ORDERS.columns)
        last_load = self._last_staged()
        if last_load:
            new_orders = materialize(new_orders)
            dates = new_orders.agg(collect_set("date_commande")).first()[0]
            new_orders = new_orders.join(
                self.staged_on(dates), list(ORDERS.columns), "left_anti"
            )
        partition_cols = {
            "month": month_start("date_commande"),
            LOAD_NUMBER: lit(last_load + 1),
        }
        partitioned_df = (
            with_load_date(new_orders, load_date)
            .withColumns(partition_cols)
            .hint("rebalance", "month")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "date_commande"
        )
        self.store.replace_partitions(ORDERS.table, sorted_df, *partition_cols)

    def staged_on(self, dates: Collection[date]) -> DataFrame:
        """Return the staged orders for `dates`, pruning all other month partitions."""
        months = {day.replace(day=1) for day in dates}
        staged_df = self.store.read(ORDERS.table)
        return staged_df.filter(
            is_in_dates("month", months) & is_in_dates("date_commande", dates)
        )

    def update_sums(self) -> None:
        """Add pending staged loads to the sums, without reading loads already applied."""
        existing_dfs, last_applied_load = [], 0
        if self.store.exists(SUMS_TABLE):
            existing_dfs.append(self.store.read(SUMS_TABLE))
            last_applied_load = existing_dfs[0].agg(F.max(LOAD_NUMBER)).first()[0] or 0
            if last_applied_load == self._last_staged():
                return
        pending_df = self.store.read(ORDERS.table).filter(
            col(LOAD_NUMBER) > last_applied_load
        )
        sums = (
            union_all([*existing_dfs, pending_df.withColumn("orders", lit(1))])
            .groupBy("id_produit", "id_entrepot")
            .agg(
                F.sum("orders").alias("orders"),
                F.sum("quantite").alias("quantite"),
                F.sum("prix_total").cast(MONEY_SUM_TYPE).alias("prix_total"),
                F.max(LOAD_NUMBER).alias(LOAD_NUMBER),
            )
        )
        self.store.replace(SUMS_TABLE, sums)

    def read(self, products: DataFrame, warehouses: DataFrame) -> DataFrame:
        """Return per-product totals that match a full build of the orders fact table.

        Duplicate dimension ids are accounted for only at read time, so the stored sums remain
        valid when the dimensions change.
        """
        sales = materialize(
            product_sales(self.store.read(SUMS_TABLE), products, warehouses)
        )
        product_totals = sales.select(
            "id_produit", "quantite_vendu_par_produit", "ca_produit"
        )
        return with_sales_totals(product_totals, sales)

    def _last_staged(self) -> int:
        return max(
            map(int, self.store.partition_values(ORDERS.table, LOAD_NUMBER)), default=0
        )
