"""Schemas of the business, review and member data and of landed lines."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BUSINESS_COLUMNS = ("business_id", "full_address", "categories")
REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")
MEMBER_COLUMNS = ("user_id", "name", "url")

BUSINESS = StructType([StructField(c, StringType()) for c in BUSINESS_COLUMNS])
REVIEW = StructType(
    [StructField(c, StringType()) for c in REVIEW_COLUMNS[:3]]
    + [StructField("stars", DoubleType())]
)
MEMBER = StructType([StructField(c, StringType()) for c in MEMBER_COLUMNS])

# One row per text line of a landed file.
LANDED_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)
LANDED_COLUMNS = ("line_id", "source_file", "line_no", "landed_at")
