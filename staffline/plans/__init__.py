"""The jobs users run: staging, marts, checks, reports, dashboard metrics,
statistics, the attrition-risk model, pay scenarios, ingestion and refresh.

Next to each job module sit ``<query>.sql`` files: DuckDB SQL that states
what a deterministic job returns, over the input tables registered as views
under their own names. Tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

# Placeholders that reference SQL may use for shared building blocks.
_FRAGMENTS = {
    "/*STAGED_EMPLOYEES*/": "staged_employees",
    "/*DASHBOARD_VIEW*/": "dashboard_view",
    "/*TYPED_EXTRACT*/": "typed_extract",
    "/*INGESTED_EXTRACT*/": "extract_ingest",
    "/*QUALITY_GATE*/": "quality_gate",
    "/*ATTRITION_MART*/": "attrition_mart",
    "/*MERGED_ROSTER*/": "roster_upsert",
}
# Fragments that are building blocks only, not jobs of their own.
_FRAGMENT_ONLY = {"dashboard_view", "typed_extract"}


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, with fragments expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for marker, fragment in _FRAGMENTS.items():
        if marker in text:
            inner = reference_sql(fragment).strip().rstrip(";")
            text = text.replace(marker, f"({inner})")
    return text


def reference_sql_names() -> list[str]:
    """Jobs that ship reference SQL (fragments excluded)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            stem = entry.name[:-4]
            if stem not in _FRAGMENT_ONLY:
                names.append(stem)
    return sorted(names)
