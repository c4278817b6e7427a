"""Column lists and types shared by the operators."""

# The sixteen fields of one brewery record as the paged source serves it.
RECORD_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
]
# Fields that later runs of the source added, in its order.
LATER_FIELDS = ["tags", "seats", "owner"]
NUMERIC_FIELDS = ("longitude", "latitude")

# Fields that must be present and not blank for a record to be valid.
REQUIRED_FIELDS = ["id", "name", "city", "state", "country"]

# Landing metadata carried by the bronze record table after the record fields.
FEED_LANDING_COLUMNS = ["updated_at", "ingest_date", "batch_id", "page", "pos", "landed_at"]
FEED_COLUMNS = RECORD_FIELDS + FEED_LANDING_COLUMNS

# Latest-wins order for the bronze record table, most significant first.
FEED_ORDER = ["ingest_date", "updated_at", "landed_at", "batch_id", "page", "pos"]

# The place of a row in its landing: rows that agree in it are copies of one row.
FEED_IDENTITY = ["batch_id", "page", "pos"]

# Attributes whose change starts a new version of a brewery.
TRACKED_FIELDS = [
    "name", "brewery_type", "address_1", "city", "state", "country",
    "postal_code", "phone", "website_url",
]

# Text columns of the bronze record table, in table order.
FEED_TEXT_COLUMNS = [c for c in RECORD_FIELDS if c not in NUMERIC_FIELDS]

PARTITION_COLUMN = "location_partition"
GOLD_DIMENSIONS = ["brewery_type", "state", "country"]

