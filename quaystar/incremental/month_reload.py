"""Load `stg_mouvements` partitioned by month, so corrections rewrite only the affected months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quaystar.functions.dates import month_start
from quaystar.model import LOAD_DATE, MOVEMENTS
from quaystar.operators.cleaning import with_load_date
from quaystar.sinks.store import Store


def reload_months(
    store: Store, movements: DataFrame, load_date: date | None = None
) -> None:
    """Overwrite only the month partitions present in the cleaned `movements`."""
    df = with_load_date(movements, load_date).withColumn(
        "month", month_start("date_mouvement")
    )
    store.replace_partitions(MOVEMENTS.table, df.hint("rebalance", "month"), "month")


def summarize_loaded_months(store: Store) -> DataFrame:
    """Return the row count, total quantity and latest load date for each stored month."""
    return (
        store.read(MOVEMENTS.table)
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            F.sum("quantite").alias("quantite"),
            F.max(LOAD_DATE).alias(LOAD_DATE),
        )
    )
