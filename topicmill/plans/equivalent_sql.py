"""Independent reference queries for the jobs, in DuckDB SQL over views of the input tables.

``sql/<job>.sql`` holds a job's query. It may reference the relations in ``sql/shared``, which are
prepended as common table expressions (CTEs). The queries are written for clarity, not speed.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
# Listed in dependency order: each relation may reference only earlier ones.
_SHARED_RELATIONS = (
    "schema_fields",
    "value_versions",
    "field_walk",
    "decodings",
    "latest_records",
    "named_records",
    "addressed_records",
    "addressed_users",
    "json_documents",
    "json_members",
    "checked_requests",
)


def list_jobs_with_sql() -> list[str]:
    """List the jobs that have an exact SQL equivalent."""
    file_names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def equivalent_sql(job: str) -> str:
    """Return the complete reference query for a job."""
    return with_shared_relations((_SQL_FOLDER / f"{job}.sql").read_text())


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations that the statement depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(
                0,
                f"{name} AS (\n{(_SQL_FOLDER / 'shared' / f'{name}.sql').read_text()})",
            )
    if not ctes:
        return statement
    return f"WITH RECURSIVE {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
