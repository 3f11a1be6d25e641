"""Schema definitions for the input CSV files and tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

MONEY = DecimalType(10, 2)
DISCOUNT = DecimalType(5, 2)

LOCATION_COLUMNS = ("city", "state", "country", "continent")
REGION_COLUMNS = ("city", "state", "country")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _without_length_limits(file_schema: StructType) -> StructType:
    """Replace VARCHAR types with STRING. Length limits are validated when a file is loaded."""
    return _schema(
        **{
            f.name: StringType() if isinstance(f.dataType, VarcharType) else f.dataType
            for f in file_schema
        }
    )


# CSV schemas, with fields in file order and a maximum character length for each string column.
SALES_FILE = _schema(
    row_id=LongType(),
    order_id=VarcharType(100),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=VarcharType(100),
    customer_segment=VarcharType(150),
    city=VarcharType(100),
    state=VarcharType(100),
    country=VarcharType(100),
    continent=VarcharType(150),
    product_id=VarcharType(150),
    category=VarcharType(100),
    sub_category=VarcharType(100),
    product_name=VarcharType(255),
    quantity=IntegerType(),
    unit_price=MONEY,
    discount_perc=DISCOUNT,
    unit_manufacturing_cost=MONEY,
    unit_shipping_cost=MONEY,
    order_priority=VarcharType(50),
)
RAW_SALES_FILE = _schema(
    row_id=LongType(),
    order_id=VarcharType(50),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=VarcharType(100),
    customer_segment=VarcharType(100),
    city=VarcharType(100),
    state=VarcharType(100),
    country=VarcharType(100),
    continent=VarcharType(100),
    product_id=VarcharType(50),
    category=VarcharType(100),
    sub_category=VarcharType(100),
    product_name=VarcharType(255),
    quantity=IntegerType(),
    unit_price=MONEY,
    discount_pct=DISCOUNT,
    unit_manufacturing_cost=MONEY,
    unit_shipping_cost=MONEY,
    order_priority=VarcharType(50),
)
RETURNS_FILE = _schema(returned=VarcharType(10), order_id=VarcharType(100))

# In SALES, discount_perc is a percentage (12.50 = 12.5%); in RAW_SALES, discount_pct is a fraction (0.25 = 25%).
SALES = _without_length_limits(SALES_FILE)
RAW_SALES = _without_length_limits(RAW_SALES_FILE)
RETURNS = _without_length_limits(RETURNS_FILE)
FEED = StructType([*_schema(feed_id=LongType(), sent_at=TimestampType()), *SALES])
CSV_LINES = _schema(file_name=StringType(), line_no=LongType(), line_text=StringType())

TRANSACTION = _schema(
    transaction_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    order_priority=StringType(),
    customer_segment=StringType(),
    location_id=LongType(),
    product_id=StringType(),
    quantity=IntegerType(),
    discount_perc=DISCOUNT,
    unit_shipping_cost=MONEY,
)
PRODUCT = _schema(
    product_id=StringType(),
    product_name=StringType(),
    sub_category_id=LongType(),
    unit_price=MONEY,
    unit_manufacturing_cost=MONEY,
)
LOCATION = _schema(
    location_id=LongType(), **dict.fromkeys(LOCATION_COLUMNS, StringType())
)
SUB_CATEGORY = _schema(
    sub_category_id=LongType(), sub_category=StringType(), category_id=LongType()
)
CATEGORY = _schema(category_id=LongType(), category=StringType())

TABLES = {
    "staged_sales": SALES,
    "raw_sales": RAW_SALES,
    "order_returns": RETURNS,
    "sales_feed": FEED,
    "sales_csv": CSV_LINES,
    "raw_sales_csv": CSV_LINES,
    "returns_csv": CSV_LINES,
    "wh_transaction": TRANSACTION,
    "wh_product": PRODUCT,
    "wh_location": LOCATION,
    "wh_sub_category": SUB_CATEGORY,
    "wh_category": CATEGORY,
}
