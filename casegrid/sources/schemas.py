"""Declared schemas of the operational sources and of the warehouse tables.

Times are ``timestamp_ntz`` (no zone, microseconds); ids and counts are
64-bit integers. Schemas are DDL strings so they can be handed to
``DataFrameReader.schema`` directly.
"""

from __future__ import annotations

AUDIT = "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"

SOURCE_SCHEMAS: dict[str, str] = {
    "complaints": "id string, user_id bigint, description string, address string, "
                  "type string, status string, total_likes bigint, " + AUDIT,
    "complaint_processes": "id bigint, complaint_id string, admin_id bigint, status string, "
                           "message string, " + AUDIT,
    "users": "id bigint, name string, email string, telephone_number string, " + AUDIT,
    "admins": "id bigint, name string, email string, telephone_number string, "
              "is_super_admin boolean, " + AUDIT,
    "news": "id bigint, admin_id bigint, category_id bigint, title string, "
            "total_likes bigint, " + AUDIT,
    "categories": "id bigint, name string",
    "complaint_feed": "lsn bigint, op string, commit_ts timestamp_ntz, arrived_at timestamp_ntz, "
                      "id string, user_id bigint, description string, address string, "
                      "type string, status string, total_likes bigint, " + AUDIT,
    "reply_requests": "request_id bigint, complaint_id string, channel string, "
                      "requested_at timestamp_ntz",
    "complaint_versions": "version_id bigint, complaint_id string, recorded_at timestamp_ntz, "
                          "user_id bigint, type string, status string, deleted_at timestamp_ntz",
    "news_like_counts": "reading_id bigint, news_id bigint, counted_at timestamp_ntz, total_likes bigint",
}

# The six tables of the operational database that the daily run extracts.
OPERATIONAL_TABLES = ["complaints", "complaint_processes", "users", "admins", "news", "categories"]

WAREHOUSE_SCHEMAS: dict[str, str] = {
    "complaint_facts": "user_id bigint, complaint_id string, complaint_process_id bigint, "
                       "admin_id bigint, total_complaints bigint, sum_verification bigint, "
                       "sum_onprogress bigint, sum_resolved bigint, sum_rejected bigint, "
                       "sum_deleted bigint, sum_public bigint, sum_private bigint, "
                       "process_time double, user_rejected_complaints bigint, "
                       "user_resolved_complaints bigint, last_complaints string, "
                       "updated_at timestamp_ntz",
    "news_facts": "admin_id bigint, news_id bigint, least_followed_category string, "
                  "least_followed_category_likes bigint, most_followed_category string, "
                  "most_followed_category_likes bigint, last_created_news timestamp_ntz, "
                  "updated_at timestamp_ntz",
    "dim_complaints": "id string, description string, address string, type string, "
                      "total_likes bigint, " + AUDIT + ", updated_date date",
    "dim_users": "id bigint, name string, email string, telephone_number bigint, "
                 + AUDIT + ", updated_date date",
    "dim_admins": "id bigint, name string, email string, telephone_number bigint, "
                  "is_super_admin boolean, " + AUDIT + ", updated_date date",
    "dim_complaint_processes": "id bigint, complaint_id string, status string, message string, "
                               + AUDIT + ", updated_date date",
    "dim_news": "id bigint, category string, title string, total_likes bigint, "
                + AUDIT + ", updated_date date",
}

FACT_TABLES = ["complaint_facts", "news_facts"]
DIMENSION_TABLES = ["dim_complaints", "dim_users", "dim_admins",
                    "dim_complaint_processes", "dim_news"]

# Columns a load refuses to accept NULL in.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "complaint_facts": ["updated_at"],
    "news_facts": ["updated_at"],
    **{name: ["created_at", "updated_at"] for name in DIMENSION_TABLES},
}

# Staged CSV file stem of each warehouse table: <stem>_<YYYY-MM-DD>.csv
STAGED_NAMES: dict[str, str] = {
    "complaint_facts": "complaint_facts",
    "news_facts": "news_facts",
    "dim_complaints": "complaints",
    "dim_users": "users",
    "dim_admins": "admins",
    "dim_complaint_processes": "complaint_processes",
    "dim_news": "news",
}

PARTITION_COLUMN = "updated_date"


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


def staged_schema(table: str) -> str:
    """Schema of a staged CSV: facts lack updated_at, dimensions updated_date."""
    drop = "updated_at" if table in FACT_TABLES else PARTITION_COLUMN
    parts = [p.strip() for p in WAREHOUSE_SCHEMAS[table].split(",")]
    return ", ".join(p for p in parts if p.split(" ")[0] != drop)
