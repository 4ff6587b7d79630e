"""Column layouts of the warehouse layers.

The source system delivers 30 text fields per record.  The stage keeps them as
text next to the extract time and the requested month; the fact holds the
cleaned, typed form.  Column names are English snake_case throughout.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 30 source fields in the order the ERP delivers them, as stored in the stage.
SOURCE_FIELDS = [
    "annex_id", "counterparty", "counterparty_id", "contract", "contract_id",
    "annex_no", "contract_month", "ship_month", "variant", "drawing",
    "kit_name", "cab_drawing", "division", "ordered_qty", "currency",
    "price", "discount_pct", "net_price", "shipped_qty", "completion_pct",
    "cost_amount", "revenue", "invoice_no", "country", "country_code",
    "pps_date", "fx_rate", "invoice_date", "waybill_no", "loose_parts_amount",
]

# The ERP API's own field names, in the same order as SOURCE_FIELDS.
API_FIELDS = [
    "ApplicationID", "Counterparty", "CounterpartyID", "Treaty", "TreatyID",
    "ApplicationNo", "ApplicationContractingMonth", "ShipmentMonth", "Equipment", "KitDrawingNumber",
    "KitName", "DrawingNumberPF", "Division", "NumberOfKitsInTheApplication", "Currency",
    "KitPrice", "Discount", "DiscountedPackagePrice", "ShippedWithinTheSpecifiedPeriod", "Completed",
    "TheAmountOfRealtionInPurchasePrices", "Revenue", "Invoice", "Country", "CountryKode",
    "PPSDate", "Course", "NumberOfRealization", "NumberRealization", "TheAmountOfRealPlacer",
]

STAGE_COLUMNS = ["extracted_at", "load_date", *SOURCE_FIELDS]

STAGE_SCHEMA = StructType(
    [StructField("extracted_at", TimestampNTZType()), StructField("load_date", DateType())]
    + [StructField(c, StringType()) for c in SOURCE_FIELDS]
)

MONEY = DecimalType(11, 3)
PERCENT = DecimalType(6, 3)
LEGACY_MONEY = DecimalType(13, 3)

FACT_SCHEMA = StructType([
    StructField("period", DateType()),
    StructField("annex_id", StringType()),
    StructField("counterparty_source_id", StringType()),
    StructField("counterparty", StringType()),
    StructField("contract", StringType()),
    StructField("contract_id", StringType()),
    StructField("annex_no", StringType()),
    StructField("contract_month", DateType()),
    StructField("ship_month", DateType()),
    StructField("variant", StringType()),
    StructField("drawing", StringType()),
    StructField("kit_name", StringType()),
    StructField("cab_drawing", StringType()),
    StructField("division", StringType()),
    StructField("ordered_qty", LongType()),
    StructField("currency", StringType()),
    StructField("price", MONEY),
    StructField("discount_pct", PERCENT),
    StructField("net_price", MONEY),
    StructField("shipped_qty", LongType()),
    StructField("completion_pct", MONEY),
    StructField("cost_amount", MONEY),
    StructField("revenue", MONEY),
    StructField("invoice_no", StringType()),
    StructField("country", StringType()),
    StructField("country_code", StringType()),
    StructField("direction", StringType()),
    StructField("fx_rate", StringType()),
    StructField("invoice_date", DateType()),
    StructField("waybill_no", StringType()),
    StructField("loose_parts_amount", StringType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The combined history adds the feed a row came from and drops loose parts.
COMBINED_COLUMNS = ["source"] + [c for c in FACT_COLUMNS if c != "loose_parts_amount"]

LEGACY_FACT_COLUMNS = [
    "period", "counterparty", "contract", "annex_no", "ship_month", "variant", "drawing",
    "kit_name", "cab_drawing", "ordered_qty", "currency", "price", "discount_pct", "net_price",
    "shipped_qty", "completion_pct", "cost_amount", "revenue", "invoice_no", "fx_rate",
    "invoice_date", "waybill_no", "waybill_date", "loose_parts_amount",
]

SALES_KEY = ["division", "counterparty", "drawing", "variant", "direction"]
SALES_MART_COLUMNS = ["month", *SALES_KEY, "units", "units_py", "units_ytd", "units_pytd"]

CLASSIFIED_MART_COLUMNS = [
    "month", "direction", "division", "manufacturer", "product_class", "product", "code65",
    "units", "turnover", "turnover_ex_vat", "refund_ex_vat", "units_py", "turnover_py",
    "turnover_ex_vat_py", "refund_ex_vat_py", "units_ytd", "units_pytd", "market_group", "plant",
]

PLAN_KEY = ["direction", "manufacturer", "payment_kind", "product_kind"]
LIVE_MEASURES = [
    "opening_backlog", "plan", "plan_w1", "plan_w2", "plan_w3", "plan_w4", "issued_actual",
    "closing_backlog", "next_month_shipments", "prev_month_shipments",
]
FROZEN_MEASURES = ["frozen_plan", "frozen_w1", "frozen_w2", "frozen_w3", "frozen_w4"]
CONTRACTING_COLUMNS = [
    "period", "direction", "dealer", "manufacturer", "city", "payment_kind", "product_kind",
    *LIVE_MEASURES, *FROZEN_MEASURES, "frozen_on",
]

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_name", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("check_result", BooleanType()),
])
