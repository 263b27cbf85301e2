"""Analyses of customers, products and deliveries over cleansed sales lines and the proc gold model.

Each one reduces the lines to one row per key and date (or month) first;
windows then run over calendar dates or months, never over sales lines.
"""

from __future__ import annotations

from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.registry import same_values
from strata.plans import silver as S
from strata.plans.gold import ProcGold, fact_sales_lookup
from strata.sources.extracts import read_extract
from strata.sources.warehouse import Warehouse, new_run_id
from strata.sources.workspace import new_work_dir, stored

DASHBOARD_EXTRACT = "dashboard_sales"
CUSTOMER_ATTRIBUTES = ("country", "gender", "marital_status", "birth_date")
PRODUCT_ATTRIBUTES = ("product_number", "product_name", "category", "subcategory", "product_line")
DASHBOARD_COLUMNS = ("order_number", "customer_id", "order_date", "shipping_date", "due_date", *CUSTOMER_ATTRIBUTES,
                     *PRODUCT_ATTRIBUTES, "sales_amount", "quantity", "price")
DRILLDOWN_KEYS = ["period_level", "product_level", "country_level", "period", "category", "subcategory", "country"]
BASKET = 200  # products of an order paired by one task
TREND_MONTHS = 36
FORECAST_MONTHS = 3


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Sales of customers grouped by the month of their first order, in that and every later month."""
    monthly = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.to_date(F.trunc("order_date", "month")).alias("order_month"))
        .agg(F.sum("sales_amount").alias("s"))
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    )
    cohorts = monthly.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("s").cast("bigint").alias("total_sales"))
    first = F.when(F.col("cohort_month") == F.col("order_month"), F.col("active_customers"))
    months = F.months_between("order_month", "cohort_month").cast("int")
    return cohorts.select(
        "cohort_month", "order_month", months.alias("months_since_first"),
        F.max(first).over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers", "total_sales")


def category_margin(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Gross margin per order year and category, by the product version in force on each order date.

    Of versions that start on one day the one with the highest id counts.
    Lines without a version, a quantity or a cost are told as uncosted sales.
    """
    amount, quantity = F.coalesce("sls_sales", F.lit(0)), F.col("sls_quantity")
    lines = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(amount).alias("sales"), F.sum(F.coalesce(quantity, F.lit(0))).alias("units"),
        F.sum(F.when(quantity.isNull(), amount).otherwise(0)).alias("unmeasured"))
    starts = (
        versions.where(F.col("prd_start_dt").isNotNull())
        .groupBy("sls_prd_key", "prd_start_dt").agg(F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("v"))
        .withColumn("next", F.lead("prd_start_dt").over(Window.partitionBy("sls_prd_key").orderBy("prd_start_dt")))
    )
    ln, st, day = lines.alias("l"), starts.alias("s"), F.col("l.sls_order_dt")
    in_force = ((F.col("l.sls_prd_key") == F.col("s.sls_prd_key")) & (F.col("s.prd_start_dt") <= day)
                & (F.col("s.next").isNull() | (day < F.col("s.next"))))
    cost = F.coalesce("v.prd_cost", F.lit(0))
    return (
        ln.join(st, in_force, "left")
        .groupBy(F.year(day).alias("order_year"), F.col("v.cat_id").alias("category_id"))
        .agg(F.sum("sales").cast("bigint").alias("total_sales"),
             F.sum(F.col("units") * cost).cast("bigint").alias("total_cost"),
             F.sum(F.when(cost == 0, F.col("sales")).otherwise(F.col("unmeasured"))).cast("bigint")
             .alias("uncosted_sales"))
        .select("order_year", "category_id", "total_sales", "total_cost",
                (F.col("total_sales") - F.col("total_cost")).alias("gross_margin"), "uncosted_sales")
    )


def _pairs_of_baskets(baskets: DataFrame) -> DataFrame:
    """Pairs of the products in each basket; equal baskets are counted first and expanded once."""
    products = F.sort_array(F.collect_list("product")).alias("products")
    counted = baskets.repartition("order").groupBy("order").agg(products).groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    return (
        counted.select("products", "orders", F.posexplode("products").alias("i", "product_a"))
        .select("product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b"), "orders"))


def _pairs_of_large_baskets(baskets: DataFrame, most: int) -> DataFrame:
    """Pairs of the products in baskets of ``size`` products, formed block by block and so by many tasks."""
    block = F.pmod(F.xxhash64("product"), F.ceil(F.col("size") / most)).alias("block")
    blocks = baskets.groupBy("order", block).agg(F.collect_list("product").alias("products"))
    a, b = (blocks.select("order", F.col("block").alias(f"block_{s}"), F.col("products").alias(f"products_{s}")) for s in "ab")
    x, y = F.col("x"), F.col("y")
    return (
        a.join(b, "order").where("block_a <= block_b").repartition("order", "block_a", "block_b")
        .select("block_a", "block_b", "products_b", F.explode("products_a").alias("x"))
        .select("block_a", "block_b", "x", F.explode("products_b").alias("y"))
        .where((F.col("block_a") != F.col("block_b")) | (x < y))
        .select(F.least(x, y).alias("product_a"), F.greatest(x, y).alias("product_b"), F.lit(1).cast("long").alias("orders")))


def products_bought_together(sales: DataFrame, most: int = BASKET) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    An order with more than ``most`` products, such as one number used for many
    sales, is cut into blocks, so that no task holds it whole.  The orders are counted
    while the large ones are sought.  Each product's count is stored: pairs outnumber
    products by far, and need no shuffle to join a table known to be small.
    """
    items = stored(sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct(), "order-products")
    sizes = items.groupBy("order").agg(F.count(F.lit(1)).alias("size"))
    seen = Observation()
    large = stored(sizes.observe(seen, F.count(F.lit(1)).alias("orders")).where(F.col("size") > most), "large-orders")
    pairs = _pairs_of_baskets(items.join(large, "order", "left_anti")).unionByName(
        _pairs_of_large_baskets(items.join(large, "order"), most)
    ).groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    single = stored(items.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "product-orders")
    a, b = (single.select(F.col("product").alias(f"product_{s}"), F.col("n").alias(f"orders_{s}")) for s in "ab")
    lift = F.col("orders_together").cast("double") * F.lit(seen.get["orders"]) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def late_lines(loads: DataFrame) -> DataFrame:
    """Sales lines loaded after lines of later order dates, with how many days late they were."""
    lines = loads.select(
        "sls_ord_num", "sls_prd_key", C.date_from_yyyymmdd("sls_order_dt").alias("order_date"),
        F.col("sls_load_dt").alias("load_date"),
    ).where(F.col("order_date").isNotNull() & F.col("load_date").isNotNull())
    # One row per load date: the window is as long as the calendar.
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = lines.groupBy("load_date").agg(F.max("order_date").alias("latest")).select(
        "load_date", F.max("latest").over(earlier).alias("latest_order_date"))
    return (
        lines.join(seen, "load_date").where(F.col("order_date") < F.col("latest_order_date"))
        .select("sls_ord_num", "sls_prd_key", "order_date", "load_date", "latest_order_date",
                F.datediff("latest_order_date", "order_date").alias("days_late"))
    )


def category_forecast(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per category for the next ``FORECAST_MONTHS``, and the same forecast for the last ones.

    A straight line is fitted by least squares to the ``TREND_MONTHS`` months
    before the forecast ones (fewer if sales began later); months without sales
    count as 0, and so does a forecast below 0.  A point on such a line is a
    weighted sum of the months it is fitted to, so every monthly total adds its
    share to each forecast and one small aggregate yields them all.
    """
    month = F.to_date(F.trunc("order_date", "month"))
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_key", month.alias("sold")).agg(F.sum("sales_amount").alias("sales"))
        .join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", "sold").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    last, first = monthly.agg(F.max("sold")).scalar(), monthly.agg(F.min("sold")).scalar()
    shares = monthly.select(
        "category", "sales", last.alias("last"),
        F.months_between("sold", last).cast("int").alias("at"),
        F.months_between(first, last).cast("int").alias("start"),
        F.explode(F.sequence(F.lit(1 - FORECAST_MONTHS), F.lit(FORECAST_MONTHS))).alias("target"),
    )
    until = F.when(F.col("target") > 0, 0).otherwise(-FORECAST_MONTHS)
    n = F.least(F.lit(TREND_MONTHS), until - F.col("start") + 1)
    middle = until - (n - 1) / 2
    spread = F.greatest(F.lit(1), n * (n * n - 1) / 12)
    weight = 1 / F.greatest(n, F.lit(1)) + (F.col("at") - middle) * (F.col("target") - middle) / spread
    fitted = F.col("at").between(until - n + 1, until)
    here = F.when(F.col("at") == F.col("target"), F.col("sales")).otherwise(0)
    return (
        shares.groupBy("category", "last", "target")
        .agg(F.sum(here).cast("bigint").alias("actual"),
             F.sum(F.when(fitted, F.col("sales") * weight).otherwise(0.0)).alias("forecast"))
        .select("category", F.to_date(F.add_months("last", F.col("target"))).alias("month"),
                F.when(F.col("target") > 0, "future").otherwise("test").alias("kind"),
                F.when(F.col("target") <= 0, F.col("actual")).alias("actual_sales"),
                F.greatest(F.lit(0.0), "forecast").alias("forecast_sales"))
    )


def dashboard_lines(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of a published sales fact with the attributes of its customer and product."""
    cu, p = customers.select("customer_key", *CUSTOMER_ATTRIBUTES), products.select("product_key", *PRODUCT_ATTRIBUTES)
    return fact.join(cu, "customer_key", "left").join(p, "product_key", "left").select(*DASHBOARD_COLUMNS)


def new_dashboard_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The same from silver ``sales``: attributes come with the keys, so lines are joined to each dimension once."""
    return fact_sales_lookup(sales, products, customers, product_columns=PRODUCT_ATTRIBUTES,
                             customer_columns=CUSTOMER_ATTRIBUTES).select(*DASHBOARD_COLUMNS)


def _drilldown_groups(masks: list[int]) -> Column:
    """The groups that a row belongs to, one at each combination of levels, with what each of ``masks`` leaves of its code."""
    none = F.lit(None)
    periods = [("all", none.cast("date")), *[(p, F.to_date(F.trunc("order_date", p))) for p in ("year", "quarter", "month")]]
    products = [("all", none, none), ("category", F.col("category"), none),
                ("subcategory", F.col("category"), F.col("subcategory"))]
    levels = product(periods, products, (("all", none), ("country", F.col("country"))))
    return F.array(*[
        F.struct(F.lit(period_level).alias("period_level"), F.lit(product_level).alias("product_level"),
                 F.lit(country_level).alias("country_level"), period.alias("period"),
                 category.cast("string").alias("category"), subcategory.cast("string").alias("subcategory"),
                 country.cast("string").alias("country"), F.col("code").bitwiseAND(F.lit(mask)).alias("code"))
        for ((period_level, period), (product_level, category, subcategory), (country_level, country)), mask in zip(levels, masks)])


def _with_codes(finest: DataFrame) -> tuple[DataFrame, list[int]]:
    """``finest`` groups with a ``code`` each, and the 24 masks that turn it into the codes of the groups around it.

    A code holds year, quarter and month, category, subcategory and country side by
    side, each from 1 (NULL has a number too), so a part that a mask clears means "all".
    """
    # These windows hold one row per month, subcategory and country, never sales lines.
    number = lambda *columns: F.dense_rank().over(Window.orderBy(*columns)).cast("long")
    texts = {"_category": ("category",), "_subcategory": ("category", "subcategory"), "_country": ("country",)}
    numbered = stored(finest.withColumns({name: number(*columns) for name, columns in texts.items()}), "drilldown-groups")
    most = numbered.agg(*[F.max(name) for name in texts]).head()
    widths = {"_year": 14, "_quarter": 3, "_month": 2} | {name: (n or 0).bit_length() for name, n in zip(texts, most)}
    if sum(widths.values()) > 63:
        raise ValueError("too many different categories, subcategories and countries for a drill-down")
    month = F.month("order_date")
    parts = {"_year": F.coalesce(F.year("order_date"), F.lit((1 << 14) - 1)), "_quarter": F.coalesce(F.quarter("order_date"), F.lit(7)),
             "_month": F.coalesce((month - 1) % 3 + 1, F.lit(3))} | {name: F.col(name) for name in texts}
    code, masks, left = F.lit(0).cast("long"), {}, sum(widths.values())
    for name, width in widths.items():
        left -= width
        code = code.bitwiseOR(F.shiftleft(parts[name].cast("long"), left))
        masks[name] = ((1 << width) - 1) << left
    grown = lambda *names: accumulate((masks[name] for name in names), initial=0)
    levels = product(grown("_year", "_quarter", "_month"), grown("_category", "_subcategory"), grown("_country"))
    return numbered.withColumn("code", code).drop(*texts), [sum(level) for level in levels]


def sales_drilldown(lines: DataFrame) -> DataFrame:
    """Sales, quantity, orders and customers of ``lines`` at every level of date, product and country.

    Lines are first reduced to their finest groups (a month, subcategory and country);
    only those are spread over the levels.  Orders and customers don't add up, so each
    is counted once per group: the finest groups of one order or customer are brought
    together as numbers, which tell the groups around them without being stored for each.
    """
    finest = ["order_date", "category", "subcategory", "country"]
    lines = stored(lines.select("order_number", "customer_id", "sales_amount", "quantity", F.to_date(F.trunc("order_date", "month")).alias(
        "order_date"), *finest[1:]), "drilldown-lines")
    totals, masks = _with_codes(lines.groupBy(*finest).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity")))
    whole = lambda name: F.sum(name).cast("bigint")
    groups = totals.select("sales", "quantity", F.inline(_drilldown_groups(masks))).groupBy(*DRILLDOWN_KEYS, "code").agg(
        whole("sales").alias("total_sales"), whole("quantity").alias("total_quantity"))
    codes = totals.select("code", *finest)
    around = lambda code: F.transform(F.array(*map(F.lit, masks)), lambda mask: code.bitwiseAND(mask))
    for name, key in (("orders", "order_number"), ("customers", "customer_id")):
        seen = lines.where(F.col(key).isNotNull()).alias("l").join(codes.alias("c"), same_values("l", "c", finest)).select(key, "code")
        together = seen.distinct().repartition(key).groupBy(key).agg(F.collect_list("code").alias("codes"))
        counts = together.select(F.explode(F.array_distinct(F.flatten(F.transform("codes", around)))).alias("code")).groupBy("code").agg(
            F.count(F.lit(1)).alias(name))
        groups = groups.join(counts, "code", "left")
    return groups.select(*DRILLDOWN_KEYS, "total_sales", "total_quantity", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("orders", "customers")])


def publish_extract(wh: Warehouse, layer: str, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the only, current table of ``layer``; readers see the earlier one until it is complete."""
    run_id = new_run_id()
    count = wh.write_table(layer, run_id, table, rows)
    wh.publish(layer, run_id, [{"name": table, "kind": "TABLE", "stored": True, "row_count": count}], "proc")
    return wh.read_table(layer, table)


def publish_dashboard_extract(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Write ``lines`` as the current extract for dashboards."""
    return publish_extract(wh, "extracts", DASHBOARD_EXTRACT, lines)


# --------------------------------------------------------------------------
# jobs over a folder of extracts
# --------------------------------------------------------------------------

def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cohorts by month of first order, over the proc fact."""
    return customer_cohorts(ProcGold.from_extracts(spark, folder, dense=False).fact_sales)


def category_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per order year and product category."""
    return category_margin(S.sales_proc(read_extract(spark, folder, "crm_sales_details")),
                           S.product_versions(read_extract(spark, folder, "crm_prd_info")))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, over cleansed sales lines."""
    return products_bought_together(S.sales_proc(read_extract(spark, folder, "crm_sales_details")))


def category_sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales forecast per product category, with a test on the latest months."""
    g = ProcGold.from_extracts(spark, folder, dense=False)
    return category_forecast(g.fact_sales, g.dim_products)


def late_line_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late sales lines, from the log of nightly loads."""
    return late_lines(spark.read.parquet(f"{folder}/crm_sales_loads.parquet"))


def dashboard_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flat sales extract for dashboards, as written."""
    g = ProcGold.from_extracts(spark, folder, dense=False)
    lines = new_dashboard_lines(g.silver_sales, g.dim_customers, g.dim_products)
    return publish_dashboard_extract(Warehouse(spark, new_work_dir(spark, "dashboard")), lines)


def sales_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    """The drill-down table for dashboards, as written."""
    g = ProcGold.from_extracts(spark, folder, dense=False)
    lines = new_dashboard_lines(g.silver_sales, g.dim_customers, g.dim_products)
    return publish_extract(Warehouse(spark, new_work_dir(spark, "drilldown")), "drilldown", "sales_drilldown",
                           sales_drilldown(lines))
