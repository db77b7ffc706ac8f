"""User reports and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.model import MAIN_TOPIC, SIGNUP_TOPIC
from topicmill.operators import reconciliation, user_reports
from topicmill.operators.decoding import decode_records_with_address
from topicmill.operators.history import name_history
from topicmill.operators.identities import link_identities
from topicmill.plans.workspace import Workspace
from topicmill.sources.inputs import Inputs
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming import current_state
from topicmill.streaming.enrichment import enrich_from_signups


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored users in a deterministic order."""
    return user_reports.first_rows(Inputs(spark, data_dir).users())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each column in the user table."""
    return user_reports.profile(Inputs(spark, data_dir).users())


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and email addresses per domain."""
    return user_reports.domain_counts(Inputs(spark, data_dir).users())


def conflicting_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses stored with more than one name."""
    return user_reports.name_conflicts(Inputs(spark, data_dir).users())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with more send requests than messages delivered to their topic."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.messages().read()
    return reconciliation.find_undelivered_records(
        inputs.requests(), messages, inputs.registry()
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that rebuilding the user table from the main topic would add or drop."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.messages().read(MAIN_TOPIC)
    schema = inputs.registry().value(MAIN_TOPIC).schema
    return reconciliation.diff_topic_and_table(messages, schema, inputs.users())


def user_change_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each email's name history from the main topic, with validity periods."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.table("name_history")
    records = decode_records_with_address(
        workspace.messages().read(MAIN_TOPIC), workspace.registry()
    )
    table.overwrite(name_history(records))
    return table.read()


def link_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email addresses into connected components linked by shared message keys."""
    inputs = Inputs(spark, data_dir)
    records = decode_records_with_address(
        inputs.messages().read(), inputs.registry(), ["email"]
    )
    return link_identities(records)


def upsert_users_by_email(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep one current row per email, seeded from stored users and upserted from the main topic."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("current_users")
    current_state.seed_current_users(table, workspace.users())
    messages = workspace.messages().stream(MAIN_TOPIC)
    current_state.upsert_users(messages, workspace.registry(), table).awaitTermination()
    return table.read()


def latest_record_per_key(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest record for each key in the main topic, excluding deleted keys."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("current_keys")
    messages = workspace.messages().stream(MAIN_TOPIC)
    current_state.track_keys(messages, workspace.registry(), table).awaitTermination()
    return table.read()


def stream_new_users(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the main topic and return the email addresses not yet in the user table."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("new_users")
    messages = workspace.messages().stream(MAIN_TOPIC)
    current_state.track_new_users(
        messages, workspace.registry(), workspace.users, table
    ).awaitTermination()
    return table.read()


def stream_enrich_users(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich each main topic record with the user's signup phone and locale as of its timestamp."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("enriched_users")
    messages = workspace.messages().stream(MAIN_TOPIC)
    signups = workspace.messages().read(SIGNUP_TOPIC)
    enrich_from_signups(
        messages, signups, workspace.registry(), table
    ).awaitTermination()
    return table.read()
