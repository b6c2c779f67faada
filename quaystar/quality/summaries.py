"""Summary metrics of published tables, for reconciliation across loads and targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
)

from quaystar.functions.measures import WIDE_MONEY_TYPE, sum_if
from quaystar.functions.quoting import identifier
from quaystar.model import LOAD_DATE
from quaystar.operators.joins import union_all
from quaystar.plans.refresh import EXPORTED_TABLES, STORED_TABLES
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.store import Store

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    "dim_produit": "prix_unitaire",
    "dim_entrepot": "capacite_max",
    "stg_commandes": "quantite",
    "stg_livrasion": "quantite",
    "stg_mouvements": "quantite",
    "fact_commandes": "quantite_vendu_par_produit",
    "fact_livraison": "délai_livraison",
    "fact_mouvement": "Stock_théorique_par_produit",
}
# For these types, value equality matches string equality, so distinct counts need no string cast.
EXACT_TYPES = (BooleanType, DateType, DecimalType, IntegralType)


def control_totals(store: Store, export: ExportTarget) -> DataFrame:
    """Return `row_count`, `control_total` and `oldest_load` per target and table.

    `oldest_load` is null for tables without a load date column.
    """

    def summarize_table(target_name: str, table: str, df: DataFrame) -> DataFrame:
        total = F.sum(col(CONTROL_COLUMNS[table]).cast(WIDE_MONEY_TYPE))
        oldest_load = (
            F.min(LOAD_DATE) if LOAD_DATE in df.columns else lit(None).cast("date")
        )
        return df.agg(
            lit(target_name).alias("target"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(total).alias("control_total"),
            oldest_load.alias("oldest_load"),
        )

    store_totals = [
        summarize_table("store", table, store.read(table)) for table in STORED_TABLES
    ]
    export_totals = [
        summarize_table("export", table, export.read(table))
        for table in EXPORTED_TABLES
    ]
    return union_all(store_totals + export_totals)


def export_profile(export: ExportTarget) -> DataFrame:
    """Return the position and exact row, null and distinct counts per exported table and column."""
    return union_all(
        profile_table(export.read(table)).select(lit(table).alias("table_name"), "*")
        for table in EXPORTED_TABLES
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return the position and row, null and distinct counts for each column of a stored table.

    Each column is read and aggregated separately, which amounts to one scan in a columnar format.
    """

    def profile_column(position: int, field: StructField) -> DataFrame:
        column = col(identifier(field.name))
        if not isinstance(field.dataType, EXACT_TYPES):
            column = column.cast("string")
        value_counts = df.groupBy(column.alias("cell")).agg(count("*").alias("copies"))
        return value_counts.agg(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            zeroifnull(F.sum("copies")).alias("row_count"),
            zeroifnull(sum_if(isnull("cell"), "copies")).alias("null_count"),
            count("cell").alias("distinct_count"),
        )

    return union_all(
        profile_column(position, field) for position, field in enumerate(df.schema, 1)
    )
