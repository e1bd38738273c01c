"""Schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

# One ad inside a search page's ``results`` array.  Only the fields the
# engine uses are declared; others are skipped by the JSON reader.  ``id``
# is declared as text so JSON numbers arrive as their digits.
AD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("location", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("created", T.StringType()),
        T.StructField("redirect_url", T.StringType()),
    ]
)

# A search page body.
PAGE_BODY_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(AD_SCHEMA))])

# A search page body whose ads also declare ``salary_min``.  It is read as
# text so any JSON value arrives (numbers as their digits).
SALARY_BODY_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.StructType([*AD_SCHEMA.fields, T.StructField("salary_min", T.StringType())]))),
    ]
)

STAGED_FIELDS = ["id", "title", "company", "location", "created", "redirect_url"]

STAGED_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in STAGED_FIELDS])

# A search page body whose ads declare an id and ``salary_min`` as a number; a
# salary written as text does not fit and is read as NULL.
PAY_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("salary_min", T.DoubleType())])),
        )
    ]
)

# A search page body whose ads declare an id, their company and the board's place
# hierarchy; its elements keep their JSON type, as only texts name a place.
AREA_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
                        T.StructField("location", T.StructType([T.StructField("area", T.ArrayType(T.VariantType()))])),
                    ]
                )
            ),
        )
    ]
)

POSTINGS_COLUMNS = ["ad_id", "source", "title", "company", "location", "url", "posted_at", "created_at"]

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("posted_at", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CLEANED_EXTRA_COLUMNS = ["city_raw", "province_raw", "city", "province", "geo_level", "month"]
