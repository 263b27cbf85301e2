"""What became of the lines of given orders on the way from bronze to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans.audits import line_outcome
from strata.plans.gold import ProcGold
from strata.plans.loads import load_bronze
from strata.sources.extracts import read_extract
from strata.sources.warehouse import Warehouse
from strata.sources.workspace import new_work_dir, stored


def trace_orders(lines: DataFrame, products: DataFrame, customers: DataFrame, orders: list[str]) -> DataFrame:
    """One row per bronze sales line of ``orders``, repeats kept.

    ``lines`` is the bronze table, which a load stores so that orders are found
    without reading much of it; ``products`` and ``customers`` are the proc
    dimensions.  The rules and joins that a refresh applies to all lines are
    applied here to the few lines found: ``outcome`` is ``kept`` or the reason why silver
    drops the line, ``silver_sales`` its repaired amount, ``gold_rows`` the fact
    rows it leads to, and ``product_found`` and ``customer_found`` tell whether
    these have surrogate keys.  The last four are empty or 0 for dropped lines.
    """
    found = stored(lines.where(F.col("sls_ord_num").isin(orders)).withColumn("outcome", line_outcome()), "traced-lines")

    def matches(dimension: DataFrame, key: str, column: str) -> DataFrame:
        wanted = found.select(F.col(column).alias(key)).distinct()
        return dimension.join(wanted, key, "left_semi").groupBy(F.col(key).alias(column)).agg(F.count("*").alias(f"n_{column}"))

    kept = F.col("outcome") == "kept"
    n_products, n_customers = (F.coalesce(f"n_{c}", F.lit(0)) for c in ("sls_prd_key", "sls_cust_id"))
    return (
        found.join(matches(products, "product_number", "sls_prd_key"), "sls_prd_key", "left")
        .join(matches(customers, "customer_id", "sls_cust_id"), "sls_cust_id", "left")
        .select("sls_ord_num", "sls_prd_key", F.col("sls_sales").alias("raw_sales"), "outcome",
                F.when(kept, C.repaired_amount("sls_sales", "sls_quantity", "sls_price")).alias("silver_sales"),
                F.when(kept, F.greatest(n_products, F.lit(1)) * F.greatest(n_customers, F.lit(1)))
                .otherwise(0).cast("long").alias("gold_rows"),
                F.when(kept, n_products > 0).alias("product_found"), F.when(kept, n_customers > 0).alias("customer_found")))


def latest_orders(lines: DataFrame) -> list[str]:
    """The highest order number, and the highest one with a line that silver drops."""
    dropped = F.when(line_outcome() != "kept", F.col("sls_ord_num"))
    return sorted({o for o in lines.agg(F.max("sls_ord_num"), F.max(dropped)).first() if o is not None})


def trace_orders_job(spark: SparkSession, folder: str, orders: list[str] | None = None) -> DataFrame:
    """Trace ``orders``, by default the latest ones, through a warehouse loaded from ``folder``."""
    wh = Warehouse(spark, new_work_dir(spark, "traces"))
    load_bronze(spark, wh, folder, reader=lambda session, _, table: read_extract(session, folder, table))
    _, bronze = wh.read_layer("bronze")
    model = ProcGold(ProcGold.build_silver(bronze), dense=False)
    lines = bronze["crm_sales_details"]
    return trace_orders(lines, model.dim_products, model.dim_customers, latest_orders(lines) if orders is None else orders)
