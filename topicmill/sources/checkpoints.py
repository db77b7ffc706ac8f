"""Bind a streaming checkpoint to its destination and topics.

A destination skips batch IDs it has already written, and a checkpoint skips input it has already
processed. A mismatched pair causes silent data loss, so both store the same token.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from topicmill.errors import CheckpointMismatch
from topicmill.sources.files import Folder

_TOKEN_FILE = "_stream_token.json"
_TOPICS_FILE = "_topics.json"


def bind_to_destination(
    spark: SparkSession, checkpoint: str, destination: Folder
) -> None:
    """Bind checkpoint and destination on first use; raise ``CheckpointMismatch`` on a mismatch."""
    checkpoint_dir = Folder(spark, checkpoint)
    checkpoint_token = checkpoint_dir.read(_TOKEN_FILE)
    destination_token = destination.read(_TOKEN_FILE)
    if destination_token is None:
        if checkpoint_dir.names("offsets"):
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} has progress that {destination.path} does not hold: "
                "what it wrote to is gone or was made anew"
            )
        checkpoint_dir.write_once(_TOKEN_FILE, {"token": uuid.uuid4().hex})
        checkpoint_token = checkpoint_dir.read(_TOKEN_FILE)
        destination.write_once(_TOKEN_FILE, checkpoint_token)
        destination_token = destination.read(_TOKEN_FILE)
    if checkpoint_token != destination_token:
        raise CheckpointMismatch(
            f"{destination.path} is already streamed into from another checkpoint than {checkpoint}"
        )


def bind_to_topics(spark: SparkSession, checkpoint: str, topics: Sequence[str]) -> None:
    """Record the topics on first use; raise ``CheckpointMismatch`` if they later change.

    The file source tracks progress by file, regardless of which topics were read. A different
    topic would therefore resume partway through and miss its earlier messages.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    checkpoint_dir.write_once(_TOPICS_FILE, {"topics": list(topics)})
    bound_topics = checkpoint_dir.read(_TOPICS_FILE)["topics"]
    if bound_topics != list(topics):
        raise CheckpointMismatch(
            f"checkpoint {checkpoint} follows {bound_topics}, not {list(topics)}"
        )
