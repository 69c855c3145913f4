"""Declared schemas of the three raw inputs.

Batch reads take the schema from the Parquet footer; streams and CSV reads
declare it up front so nothing is inferred.
"""

from pyspark.sql import types as T

BASKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

_LISTING_STRINGS_1 = ["name", "description", "host_is_superhost", "cancellation_policy", "instant_bookable"]
_LISTING_DOUBLES_1 = ["host_total_listings_count"]
_LISTING_STRINGS_2 = ["neighbourhood"]
_LISTING_DOUBLES_2 = ["latitude", "longitude"]
_LISTING_STRINGS_3 = ["property_type", "room_type"]
_LISTING_DOUBLES_3 = ["accommodates", "bathrooms", "bedrooms", "beds"]
_LISTING_STRINGS_4 = ["bed_type"]
_LISTING_DOUBLES_4 = [
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "price",
    "bathrooms_na",
    "bedrooms_na",
    "beds_na",
    "review_scores_rating_na",
    "review_scores_value_na",
]


def _fields(names, dtype):
    return [T.StructField(n, dtype) for n in names]


LISTINGS = T.StructType(
    [T.StructField("listing_id", T.LongType()), T.StructField("scraped_at", T.TimestampType()), T.StructField("host_id", T.LongType())]
    + _fields(_LISTING_STRINGS_1, T.StringType())
    + _fields(_LISTING_DOUBLES_1, T.DoubleType())
    + _fields(_LISTING_STRINGS_2, T.StringType())
    + _fields(_LISTING_DOUBLES_2, T.DoubleType())
    + _fields(_LISTING_STRINGS_3, T.StringType())
    + _fields(_LISTING_DOUBLES_3, T.DoubleType())
    + _fields(_LISTING_STRINGS_4, T.StringType())
    + _fields(_LISTING_DOUBLES_4, T.DoubleType())
)

MEASUREMENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The typed record a measurement CSV line holds, in column order.
MEASUREMENT_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
MEASUREMENT_RECORD = T.StructType(
    _fields(MEASUREMENT_FEATURES, T.DoubleType()) + [T.StructField("class", T.StringType())]
)

# Listing columns that carry a missing-value flag named <column>_na.
FLAGGED_LISTING_COLUMNS = ["bathrooms", "bedrooms", "beds", "review_scores_rating", "review_scores_value"]
