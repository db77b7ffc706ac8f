"""Avro decoding with Spark's ``spark-avro`` package, on clusters where it is available.

The library's own expressions need no extra jar, but only decode the string fields of flat records.
For any other schema, ingestion uses the package if it is on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.avro.functions import from_avro

from topicmill.errors import UnsupportedSchema
from topicmill.functions.avro_schema import AvroSchema
from topicmill.functions.frames import strip_header


def should_use_connector(spark: SparkSession, schema_json: str) -> bool:
    """Return whether the schema has non-string fields and ``spark-avro`` is available."""
    try:
        only_strings = all(
            field.is_text for field in AvroSchema.parse(schema_json).fields
        )
    except UnsupportedSchema:
        only_strings = False
    return not only_strings and is_loaded(spark)


def is_loaded(spark: SparkSession) -> bool:
    """Check the JVM classpath for ``spark-avro``, since its Python wrappers import without it."""
    utils = getattr(spark._jvm, "org.apache.spark.util.Utils")
    return utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def decode(messages: DataFrame, schema_json: str) -> DataFrame:
    """Strip the header from ``value`` and decode it into ``record``; fields are null on failure."""
    record = from_avro(strip_header("value"), schema_json, {"mode": "PERMISSIVE"})
    return messages.withColumn("record", record)
