"""Fixed vocabulary of the import: statuses, rule texts, message texts and schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Publishing statuses a film may hold, in the order the catalogue declares them.
STATUSES = ("unpublished", "published", "archived")

# Import validation rules: (rule_order, message text), checked in this order.
IMPORT_RULES = (
    (1, "Title cannot be blank"),
    (2, "Description cannot be blank"),
    (3, "Rating cannot be blank"),
    (4, "Rating must be between 1 and 5"),
)
ERROR_PREFIX = "Error with entry #"

# Refusal message for a request body that is not one JSON value.
INVALID_JSON_MESSAGE = "Entries contains invalid JSON"

# Sender address and text templates of the change notification.
SENDER = "from@example.com"
SUBJECT_SUFFIX = " updated"
BODY_SUFFIX = " has been updated!"

# Words accepted for the three-valued `published` flag after trimming and lower-casing.
TRUE_WORDS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_WORDS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

# Default number of entries per batch, the unit of atomicity of an import.
BATCH_SIZE = 10000

RATING_MIN = 1
RATING_MAX = 5

FIELDS = ("title", "description", "rating", "published", "subscriber_emails")
ROW_FIELDS = ("title", "description", "rating", "publishing_status", "subscriber_emails")

FILM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("publishing_status", T.StringType()),
        T.StructField("subscriber_emails", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)
FILM_COLUMNS = [f.name for f in FILM_SCHEMA.fields]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

ENTRY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.StringType(), False),
        T.StructField("entry_index", T.LongType(), False),
        T.StructField("element", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

IMPORT_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("import_id", T.StringType(), False),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("batch_size", T.IntegerType(), False),
    ]
)

NOTIFICATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("movie_id", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

FILM_EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType(), False),
        T.StructField("film_id", T.StringType()),
        T.StructField("edited_at", T.TimestampNTZType(), False),
        T.StructField("editor", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("published", T.BooleanType()),
        T.StructField("subscriber_emails", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "films": FILM_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "entry_lines": ENTRY_LINE_SCHEMA,
    "import_runs": IMPORT_RUN_SCHEMA,
    "notification_log": NOTIFICATION_LOG_SCHEMA,
    "film_edits": FILM_EDIT_SCHEMA,
}
