"""Column groups and schemas for the library's input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLUMN = "house_price"
LISTING_KEY = "listing_id"

RAW_TEXT_COLUMNS = (
    "house_description",
    "house_price",
    "property_type",
    "gross_area",
    "net_area",
    "room_count",
    "bathroom_count",
    "heating",
    "floor_number",
    "total_floors",
    "building_age",
    "house_location",
    "usage_status",
    "deed_status",
    "exchange",
    "credit_eligible",
    "furnished",
    "house_url",
)

# Low-cardinality raw columns. CODED_COLUMNS adds further small-integer and categorical columns.
CHOICE_COLUMNS = (
    "heating",
    "property_type",
    "bathroom_count",
    "floor_number",
    "building_age",
    "furnished",
    "deed_status",
)
CODED_COLUMNS = (*CHOICE_COLUMNS, "room_count", "total_floors", "credit_eligible")

TYPED_COLUMNS = {
    "house_description": StringType(),
    "house_price": LongType(),
    "property_type": StringType(),
    "gross_area": IntegerType(),
    "net_area": IntegerType(),
    "room_count": IntegerType(),
    "living_room_count": IntegerType(),
    "bathroom_count": IntegerType(),
    "heating": StringType(),
    "floor_number": IntegerType(),
    "total_floors": IntegerType(),
    "building_age": IntegerType(),
    "province": StringType(),
    "district": StringType(),
    "neighborhood": StringType(),
    "usage_status": StringType(),
    "deed_status": StringType(),
    "exchange": StringType(),
    "credit_eligible": StringType(),
    "furnished": StringType(),
    "house_url": StringType(),
}

# Listings that differ only in description and URL are treated as duplicates of the same home.
AD_TEXT_COLUMNS = ("house_description", "house_url")
HOME_KEY_COLUMNS = tuple(name for name in TYPED_COLUMNS if name not in AD_TEXT_COLUMNS)

PLACE_COLUMNS = ("province", "district", "neighborhood")

NUMERIC_FEATURES = (
    "gross_area",
    "net_area",
    "room_count",
    "living_room_count",
    "bathroom_count",
    "floor_number",
    "total_floors",
    "building_age",
)
MEASURES = (PRICE_COLUMN, *NUMERIC_FEATURES)

CATEGORY_FEATURES = ("heating", *PLACE_COLUMNS, "furnished")
CATEGORY_COLUMNS = (
    *CATEGORY_FEATURES,
    "property_type",
    "usage_status",
    "deed_status",
    "exchange",
    "credit_eligible",
)

REQUEST_NUMERIC_FEATURES = (
    "net_area",
    "room_count",
    "living_room_count",
    "bathroom_count",
    "building_age",
    "floor_number",
    "total_floors",
)
# Numeric features that price requests do not include.
UNSUPPLIED_NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in REQUEST_NUMERIC_FEATURES
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "raw_listings": _build_schema(
        row_id=LongType(),
        **dict.fromkeys(RAW_TEXT_COLUMNS, StringType()),
        scraped_at=TimestampType(),
    ),
    "listing_exports": _build_schema(
        file_id=LongType(), file_name=StringType(), csv_text=StringType()
    ),
    "value_rules": _build_schema(
        rule_id=LongType(),
        field_name=StringType(),
        raw_value=StringType(),
        new_value=StringType(),
    ),
    "listings": _build_schema(listing_id=LongType(), **TYPED_COLUMNS),
    "price_requests": _build_schema(
        request_id=LongType(),
        requested_at=TimestampType(),
        **dict.fromkeys(REQUEST_NUMERIC_FEATURES, IntegerType()),
        **dict.fromkeys(CATEGORY_FEATURES, StringType()),
    ),
    "predictions": _build_schema(
        listing_id=LongType(),
        model_name=StringType(),
        split_name=StringType(),
        repeat_no=IntegerType(),
        fold_no=IntegerType(),
        actual_price=LongType(),
        predicted_price=DoubleType(),
    ),
    "saved_models": _build_schema(
        model_id=LongType(),
        folder_name=StringType(),
        artifacts=ArrayType(StringType()),
        model_name=StringType(),
        params=StringType(),
        intercept=DoubleType(),
        performance=_build_schema(
            test_r2=DoubleType(), test_tpr2=DoubleType(), test_rmse=DoubleType()
        ),
    ),
    "model_features": _build_schema(
        model_id=LongType(),
        feature_no=IntegerType(),
        feature=StringType(),
        effect=DoubleType(),
        center=DoubleType(),
        spread=DoubleType(),
    ),
}
