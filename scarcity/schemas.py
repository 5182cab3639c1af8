"""Fixed schemas of the tables. Nothing is ever inferred."""

from pyspark.sql import types as T

HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_scraped", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("triggered_at", T.DateType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_scraped", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# One line of the snapshot CSV archive, as written and read back.
SNAPSHOT_CSV = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_scraped", T.DateType()),
    T.StructField("source", T.StringType()),
])

ALERT_ROWS = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("triggered_at", T.DateType()),
])

# Columns of the history a loaded batch must fill; id and created_at are insert defaults.
HISTORY_REQUIRED = ("product_name", "date_scraped")
