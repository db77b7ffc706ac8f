import json

from tests.builders import (
    KEY_ID,
    PHONE_ID,
    SCHEMAS,
    SWAPPED_ID,
    USER_ID,
    make_message,
    make_messages_df,
)
from topicmill.sources.registry import CHANGE_LOG_TOPIC, Registry, SchemaVersion


def _make_schema_change(subject, version, schema_id=None, **flags):
    key = {"keytype": "SCHEMA", "subject": subject, "version": version, "magic": 1}
    return key, schema_id and {"id": schema_id, "schema": SCHEMAS[schema_id], **flags}


def test_from_change_log_excludes_deleted_versions(spark):
    changes = [
        ({"keytype": "NOOP", "magic": 0}, None),
        ({"keytype": "CONFIG", "subject": "t-value"}, {"compatibilityLevel": "NONE"}),
        _make_schema_change("t-key", 1, KEY_ID),
        _make_schema_change("t-value", 1, SWAPPED_ID, deleted=False),
        _make_schema_change("t-value", 2, USER_ID, deleted=False),
        _make_schema_change("t-value", 3, PHONE_ID, deleted=False),
        _make_schema_change("t-value", 3, PHONE_ID, deleted=True),
        _make_schema_change("t-value", 1),
    ]
    change_log = [
        make_message(
            offset, value and json.dumps(value).encode(), topic=CHANGE_LOG_TOPIC
        )._replace(key=json.dumps(key).encode())
        for offset, (key, value) in enumerate(changes)
    ]
    registry = Registry.from_change_log(make_messages_df(spark, *reversed(change_log)))
    active_version = SchemaVersion("t-value", 2, USER_ID, SCHEMAS[USER_ID])
    assert registry.value("t") == registry.oldest_value("t") == active_version
    assert registry.ids() == [USER_ID, KEY_ID]
