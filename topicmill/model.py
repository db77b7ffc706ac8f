"""Names, column lists and defaults shared by all jobs."""

MAIN_TOPIC = "my-topic"
SIGNUP_TOPIC = "signups"
LEGACY_TOPIC = "legacy-users"
DEFAULT_TABLE = "users"
DEFAULT_GROUP = "default-consumer-group"

USER_FIELDS = ("email", "firstName", "lastName")
SIGNUP_FIELDS = (*USER_FIELDS, "phone", "locale")
USER_SCHEMA = "email STRING, firstName STRING, lastName STRING"

# Schema of Spark's Kafka source.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
REQUEST_SCHEMA = (
    "request_id BIGINT, topic STRING, record_key STRING, record_value STRING"
)
REGISTRY_SCHEMA = "subject STRING, version INT, schema_id BIGINT, schema_json STRING"
COMMIT_SCHEMA = "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"

PARTITION_KEY = ("topic", "partition")
MESSAGE_ID = (*PARTITION_KEY, "offset")
# Total ordering of a topic's messages, independent of processing time.
EVENT_ORDER = ("timestamp", "partition", "offset")

TARGET_FILE_BYTES = 512 * 1024 * 1024


def small_file_threshold(target_bytes: int) -> int:
    """Return the size below which a file is a compaction candidate: 75% of the target."""
    return target_bytes * 3 // 4
