"""Declared schemas of the raw (bronze) warehouse sources and the other feeds.

Raw sources are read by position and typed with these schemas; a value that does not
fit its declared type fails the load instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Bronze: six CRM and ERP source tables, columns in source order.
BRONZE_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, "
        "sls_ship_dt bigint, sls_due_dt bigint, sls_sales bigint, sls_quantity bigint, sls_price bigint"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# Load order of the bronze and silver layers.
WAREHOUSE_SOURCES: tuple[str, ...] = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

SILVER_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales bigint, sls_quantity bigint, sls_price bigint, dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz",
}

# Regional sales feed behind the dashboard, with its header names as they appear in the file.
SALES_FEED_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("Region", "region", "string"),
    ("Country", "country", "string"),
    ("Item Type", "item_type", "string"),
    ("Sales Channel", "sales_channel", "string"),
    ("Order Priority", "order_priority", "string"),
    ("Order Date", "order_date", "date"),
    ("Order ID", "order_id", "bigint"),
    ("Ship Date", "ship_date", "date"),
    ("Units Sold", "units_sold", "bigint"),
    ("Total Revenue", "total_revenue", "double"),
    ("Total Cost", "total_cost", "double"),
)

# Match documents: one element per row, each holding an array of records.
MATCH_RESULTS_SCHEMA = (
    "seq bigint, matchSummary array<struct<team1:string, team2:string, winner:string, margin:string, "
    "ground:string, matchDate:string, scorecard:string>>"
)
BATTING_SCHEMA = (
    "seq bigint, battingSummary array<struct<match:string, teamInnings:string, battingPos:string, "
    "batsmanName:string, runs:string, balls:string, `4s`:string, `6s`:string, SR:string, dismissal:string>>"
)
BOWLING_SCHEMA = (
    "seq bigint, bowlingSummary array<struct<match:string, bowlingTeam:string, bowlerName:string, "
    "overs:string, maiden:string, runs:string, wickets:string, economy:string, `0s`:string, `4s`:string, "
    "`6s`:string, wides:string, noBalls:string>>"
)
PLAYER_SCHEMA = (
    "name string, team string, battingStyle string, bowlingStyle string, playingRole string, description string"
)

# Weekly card activity and card holder feeds (typed after header normalisation).
CARD_ACTIVITY_SCHEMA = (
    "client_num bigint, card_category string, annual_fees int, activation_30_days int, "
    "customer_acq_cost int, week_start_date date, week_num string, qtr string, current_year int, "
    "credit_limit decimal(18,2), total_revolving_bal int, total_trans_amt int, total_trans_ct int, "
    "avg_utilization_ratio decimal(6,3), use_chip string, exp_type string, interest_earned decimal(18,2), "
    "delinquent_acc int"
)
CARD_HOLDER_SCHEMA = (
    "client_num bigint, customer_age int, gender string, dependent_count int, education_level string, "
    "marital_status string, state_cd string, zipcode string, car_owner string, house_owner string, "
    "personal_loan string, contact string, customer_job string, income int, cust_satisfaction_score int"
)


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
