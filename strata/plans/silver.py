"""Silver layer: cleansed, typed and conformed copies of the six extracts.

Each transform takes a bronze DataFrame and returns its silver form as one
projection (plus a filter or a per-key reduction where the profile needs
one), so Catalyst keeps it in a single scan with pushed-down filters.  Each
``silver_*`` job takes ``(spark, folder)``: it reads the extracts in
``folder`` and returns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.cleansing import drop_null_keys
from strata.operators.dedup import drop_exact_duplicates, latest_per_key
from strata.operators.versions import with_rebuilt_end
from strata.sources.extracts import read_extract

# Birth dates after this day are treated as unknown in the proc profile.
BIRTH_DATE_CUTOFF = "2025-03-02"

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
SALES_KEY_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]


# --------------------------------------------------------------------------
# proc profile
# --------------------------------------------------------------------------

def customers_proc(cust: DataFrame) -> DataFrame:
    """Latest row per customer id, names trimmed, marital status and gender decoded."""
    latest = latest_per_key(
        drop_null_keys(cust, ["cst_id"]), ["cst_id"], "cst_create_date",
        tie_break=CUSTOMER_COLUMNS[1:-1])
    return cleansed_customers(latest)


def cleansed_customers(cust: DataFrame) -> DataFrame:
    """Every row, names trimmed, marital status and gender decoded."""
    return cust.select(
        "cst_id", "cst_key",
        C.trimmed("cst_firstname").alias("cst_firstname"),
        C.trimmed("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def product_versions(prd: DataFrame) -> DataFrame:
    """Key split by position, cost defaulted, line decoded; the full key and exported end date stay."""
    return prd.select(
        "prd_id", "prd_key",
        C.category_of_key("prd_key").alias("cat_id"),
        C.sales_key_of_key("prd_key").alias("sls_prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINES).alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
    )


def products_proc(prd: DataFrame) -> DataFrame:
    """Cleansed product versions with end dates rebuilt per full key."""
    return with_rebuilt_end(product_versions(prd), "prd_key", "prd_start_dt", "prd_end_dt",
                            tie_break=["prd_id"]).drop("prd_key")


def valid_sales_line() -> F.Column:
    """The proc validity test on raw values (a NULL comparison is not true)."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    q, p = F.col("sls_quantity"), F.col("sls_price")
    some_date_missing = o.isNull() | s.isNull() | d.isNull()
    consistent = (o <= s) & (o <= d) & (q != 0) & (F.coalesce(p, F.lit(0)) != 0)
    return some_date_missing | consistent


def sales_proc_columns() -> list[F.Column]:
    """Date parsing and measure repair, every rule reading the raw columns."""
    return [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.date_from_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        C.date_from_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        C.date_from_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        C.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.abs(F.col("sls_quantity")).alias("sls_quantity"),
        C.repaired_price("sls_price", "sls_sales", "sls_quantity").alias("sls_price"),
    ]


def sales_proc(sales: DataFrame, filter_invalid: bool = True) -> DataFrame:
    """Drop invalid lines (unless ``filter_invalid`` is off), parse dates, repair measures."""
    kept = sales.where(valid_sales_line()) if filter_invalid else sales
    return kept.select(*sales_proc_columns())


def demographics_proc(demo: DataFrame) -> DataFrame:
    """``NAS`` prefix stripped, future birth dates nulled, gender decoded."""
    return demo.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", BIRTH_DATE_CUTOFF).alias("bdate"),
        C.decode("gen", C.GENDER_CODES_AND_WORDS).alias("gen"),
    )


def locations_proc(loc: DataFrame) -> DataFrame:
    """Hyphens removed from ids, country spellings conformed (NULL -> Unknown)."""
    return loc.select(
        C.remove_char("cid", "-").alias("cid"),
        C.normalize_country("cntry", null_label=C.UNKNOWN).alias("cntry"),
    )


def categories_copy(cat: DataFrame) -> DataFrame:
    """The category lookup unchanged."""
    return cat.select("id", "cat", "subcat", "maintenance")


# --------------------------------------------------------------------------
# star profile (input: raw bronze as landed from CSV, or the typed extracts;
# values already typed are used as they are)
# --------------------------------------------------------------------------

def customers_star(cust: DataFrame) -> DataFrame:
    """Typed and trimmed, gender decoded, a conformed key added; no deduplication."""
    gender = C.decode("cst_gndr", C.GENDER_CODES, default=C.unknown_if_blank("cst_gndr"))
    return cust.select(
        C.as_integer(cust, "cst_id").alias("cst_id"),
        C.trimmed("cst_key").alias("cst_key"),
        C.trimmed("cst_firstname").alias("cst_firstname"),
        C.trimmed("cst_lastname").alias("cst_lastname"),
        C.trimmed("cst_marital_status").alias("cst_marital_status"),
        gender.alias("cst_gndr"),
        C.as_date(cust, "cst_create_date").alias("cst_create_date"),
        C.trimmed("cst_key").alias("cust_key_std"),
    )


def products_star(prd: DataFrame) -> DataFrame:
    """Typed and trimmed; category id and sales key from hyphen parts of the raw key."""
    return prd.select(
        C.as_integer(prd, "prd_id").alias("prd_id"),
        C.trimmed("prd_key").alias("prd_key"),
        C.trimmed("prd_nm").alias("prd_nm"),
        C.as_money(prd, "prd_cost").alias("prd_cost"),
        C.trimmed("prd_line").alias("prd_line"),
        C.as_date(prd, "prd_start_dt").alias("prd_start_dt"),
        C.as_date(prd, "prd_end_dt").alias("prd_end_dt"),
        C.category_of_key_split("prd_key").alias("category_id"),
        C.sales_key_of_key_split("prd_key").alias("prd_sls_key"),
    )


def sales_star(sales: DataFrame) -> DataFrame:
    """Keys trimmed, dates parsed, money as decimals; nothing repaired or dropped."""
    return sales.select(
        C.trimmed("sls_ord_num").alias("sls_ord_num"),
        C.trimmed("sls_prd_key").alias("sls_prd_key"),
        C.as_integer(sales, "sls_cust_id").alias("sls_cust_id"),
        C.date_from_yyyymmdd("sls_order_dt").alias("order_date"),
        C.date_from_yyyymmdd("sls_ship_dt").alias("ship_date"),
        C.date_from_yyyymmdd("sls_due_dt").alias("due_date"),
        C.as_money(sales, "sls_sales").alias("sls_sales"),
        C.as_integer(sales, "sls_quantity", "int").alias("sls_quantity"),
        C.as_money(sales, "sls_price").alias("sls_price"),
    )


def demographics_star(demo: DataFrame) -> DataFrame:
    """Raw id kept, conformed key added, birth date parsed, blank gender Unknown."""
    return demo.select(
        F.col("cid").alias("raw_cid"),
        C.conform_customer_id("cid").alias("cust_key_std"),
        C.as_date(demo, "bdate").alias("bdate"),
        C.unknown_if_blank("gen").alias("gen"),
    )


def locations_star(loc: DataFrame) -> DataFrame:
    """Raw id kept, conformed key added, country only trimmed."""
    return loc.select(
        F.col("cid").alias("raw_cid"),
        C.remove_char(C.trimmed("cid"), "-").alias("cust_key_std"),
        C.trimmed("cntry").alias("cntry"),
    )


def categories_star(cat: DataFrame) -> DataFrame:
    """All four columns trimmed."""
    return cat.select(*[C.trimmed(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])


# --------------------------------------------------------------------------
# kpi profile
# --------------------------------------------------------------------------

def customers_kpi(cust: DataFrame) -> DataFrame:
    """Ids required, names trimmed, codes decoded (words accepted), exact duplicates removed."""
    mapped = drop_null_keys(cust, ["cst_id"]).select(
        "cst_id", "cst_key",
        C.trimmed("cst_firstname").alias("cst_firstname"),
        C.trimmed("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.GENDER_CODES_AND_WORDS).alias("cst_gndr"),
        "cst_create_date",
    )
    return drop_exact_duplicates(mapped)


def products_kpi(prd: DataFrame) -> DataFrame:
    """Cost defaulted to 0, product line trimmed; the full key kept."""
    return prd.select(
        "prd_id", "prd_key", "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.trimmed("prd_line").alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
    )


def sales_kpi(sales: DataFrame) -> DataFrame:
    """Eight-character dates parsed, measures made non-negative; every line kept."""
    return sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.date_from_eight_chars("sls_order_dt").alias("sls_order_dt"),
        C.date_from_eight_chars("sls_ship_dt").alias("sls_ship_dt"),
        C.date_from_eight_chars("sls_due_dt").alias("sls_due_dt"),
        F.abs(F.coalesce(F.col("sls_sales"), F.lit(0))).alias("sls_sales"),
        F.abs(F.coalesce(F.col("sls_quantity"), F.lit(0))).alias("sls_quantity"),
        F.abs(F.col("sls_price")).alias("sls_price"),
    )


def demographics_kpi(demo: DataFrame) -> DataFrame:
    """Id as is, birth date as text, gender decoded by its first letter."""
    return demo.select(
        "cid",
        C.date_text("bdate").alias("bdate"),
        C.decode_by_prefix("gen", {"M": "Male", "F": "Female"}).alias("gen"),
    )


def locations_kpi(loc: DataFrame) -> DataFrame:
    """Id as is, country spellings conformed, NULL kept."""
    return loc.select("cid", C.normalize_country("cntry", null_label=None).alias("cntry"))


# --------------------------------------------------------------------------
# jobs over a folder of extracts
# --------------------------------------------------------------------------

def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_extract(spark, folder, table)


def silver_customers_proc(spark: SparkSession, folder: str) -> DataFrame:
    """Clean CRM customers, one latest row per id (proc profile)."""
    return customers_proc(read_extract(spark, folder, "crm_cust_info"))


def silver_products_proc(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions with split keys and rebuilt end dates (proc profile)."""
    return products_proc(read_extract(spark, folder, "crm_prd_info"))


def silver_sales_proc(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales lines with parsed dates and repaired measures (proc profile)."""
    return sales_proc(read_extract(spark, folder, "crm_sales_details"))


def silver_sales_proc_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line parsed and repaired, the validity filter switched off."""
    return sales_proc(read_extract(spark, folder, "crm_sales_details"), filter_invalid=False)


def silver_demographics_proc(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics with conformed ids and decoded gender (proc profile)."""
    return demographics_proc(read_extract(spark, folder, "erp_cust_az12"))


def silver_locations_proc(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations with conformed ids and countries (proc profile)."""
    return locations_proc(read_extract(spark, folder, "erp_loc_a101"))


def silver_categories_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The product category lookup, unchanged."""
    return categories_copy(read_extract(spark, folder, "erp_px_cat_g1v2"))


def silver_customers_star(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed CRM customers with a join key (star profile)."""
    return customers_star(_raw(spark, folder, "crm_cust_info"))


def silver_products_star(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed product versions with split keys (star profile)."""
    return products_star(_raw(spark, folder, "crm_prd_info"))


def silver_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines with parsed dates, unrepaired (star profile)."""
    return sales_star(_raw(spark, folder, "crm_sales_details"))


def silver_demographics_star(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics with raw and conformed ids (star profile)."""
    return demographics_star(_raw(spark, folder, "erp_cust_az12"))


def silver_locations_star(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations with raw and conformed ids (star profile)."""
    return locations_star(_raw(spark, folder, "erp_loc_a101"))


def silver_categories_star(spark: SparkSession, folder: str) -> DataFrame:
    """The category lookup, trimmed (star profile)."""
    return categories_star(_raw(spark, folder, "erp_px_cat_g1v2"))


def silver_customers_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customers, decoded and without exact duplicates (kpi profile)."""
    return customers_kpi(read_extract(spark, folder, "crm_cust_info"))


def silver_products_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions with defaulted cost (kpi profile)."""
    return products_kpi(read_extract(spark, folder, "crm_prd_info"))


def silver_sales_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with parsed dates and non-negative measures (kpi profile)."""
    return sales_kpi(read_extract(spark, folder, "crm_sales_details"))


def silver_demographics_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics with text birth dates (kpi profile)."""
    return demographics_kpi(read_extract(spark, folder, "erp_cust_az12"))


def silver_locations_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations with conformed countries (kpi profile)."""
    return locations_kpi(read_extract(spark, folder, "erp_loc_a101"))
