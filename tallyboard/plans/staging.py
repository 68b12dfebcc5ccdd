"""Staging: rename and type each raw table.

Each spec lists (raw column, staged column, type). Staging filters nothing and
keeps repeated rows; it only renames camelCase source names to snake_case,
casts text to its type and adds ``_loaded_at``, the load instant of the run.
Columns not listed are dropped; a listed column missing from the raw table is
an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.casts import cast_to

S, TS, D, B = "string", "timestamp", "date", "boolean"

SPECS: dict[str, list[tuple[str, str, str]]] = {
    "stg_users": [
        ("id", "user_id", S),
        ("authUserId", "auth_user_id", S),
        ("fullName", "full_name", S),
        ("email", "email", S),
        ("role", "role", S),
        ("orgName", "org_name", S),
        ("jobTitle", "job_title", S),
        ("linkedinUrl", "linkedin_profile_url", S),
        ("birthday", "birthday", D),
        ("createdAt", "created_at", TS),
        ("updatedAt", "updated_at", TS),
    ],
    "stg_boards": [
        ("id", "board_id", S),
        ("managerId", "manager_id", S),
        ("name", "name", S),
        ("description", "description", S),
        ("inviteCode", "invite_code", S),
        ("inviteCodeExpiresAt", "invite_code_expires_at", TS),
        ("reviewDate", "review_date", S),
        ("createdAt", "created_at", TS),
        ("updatedAt", "updated_at", TS),
    ],
    "stg_memberships": [
        ("id", "membership_id", S),
        ("boardId", "board_id", S),
        ("userId", "user_id", S),
        ("joinedAt", "joined_at", TS),
    ],
    "stg_entries": [
        ("id", "entry_id", S),
        ("boardId", "board_id", S),
        ("employeeId", "employee_id", S),
        ("createdByUserId", "created_by_user_id", S),
        ("visibility", "visibility", S),
        ("category", "category", S),
        ("title", "title", S),
        ("description", "description", S),
        ("entryDate", "entry_date", D),
        ("status", "status", S),
        ("certificationUrl", "certification_url", S),
        ("goalTag", "goal_tag", S),
        ("managerNote", "manager_note", S),
        ("createdAt", "created_at", TS),
        ("updatedAt", "updated_at", TS),
    ],
    "stg_subscriptions": [
        ("id", "subscription_id", S),
        ("user_id", "user_id", S),
        ("dodo_customer_id", "dodo_customer_id", S),
        ("dodo_subscription_id", "dodo_subscription_id", S),
        ("plan", "plan", S),
        ("billing_cycle", "billing_cycle", S),
        ("status", "status", S),
        ("current_period_end", "current_period_end", TS),
        ("is_complimentary", "is_complimentary", B),
        ("created_at", "created_at", TS),
        ("updated_at", "updated_at", TS),
    ],
    "stg_announcements": [
        ("id", "announcement_id", S),
        ("boardId", "board_id", S),
        ("createdByUserId", "created_by_user_id", S),
        ("title", "title", S),
        ("message", "message", S),
        ("createdAt", "created_at", TS),
        ("updatedAt", "updated_at", TS),
    ],
    "stg_announcement_reactions": [
        ("id", "reaction_id", S),
        ("announcementId", "announcement_id", S),
        ("userId", "user_id", S),
        ("reaction", "reaction", S),
        ("createdAt", "created_at", TS),
    ],
    "stg_support_requests": [
        ("id", "support_request_id", S),
        ("userId", "user_id", S),
        ("type", "request_type", S),
        ("message", "message", S),
        ("createdAt", "created_at", TS),
    ],
    "stg_usage_events": [
        ("id", "usage_event_id", S),
        ("user_id", "user_id", S),
        ("feature", "feature", S),
        ("created_at", "created_at", TS),
    ],
}

# Raw source table behind each staging model.
SOURCE_OF = {
    "stg_users": "users",
    "stg_boards": "boards",
    "stg_memberships": "memberships",
    "stg_entries": "entries",
    "stg_subscriptions": "subscriptions",
    "stg_announcements": "announcements",
    "stg_announcement_reactions": "announcement_reactions",
    "stg_support_requests": "support_requests",
    "stg_usage_events": "usage_events",
}

LOADED_AT = "_loaded_at"


def stage(raw: DataFrame, model: str, loaded_at: Column | None = None, with_load_stamp: bool = True) -> DataFrame:
    """Project a raw table through the spec of ``model``.

    The load stamp is taken from a ``_loaded_at`` column the landing step wrote,
    else from ``loaded_at``, else from the query's current instant (one value
    for every row of the query).
    """
    spec = SPECS[model]
    missing = [src for src, _, _ in spec if src not in raw.columns]
    if missing:
        raise ValueError(f"{model}: raw table lacks columns {missing}")
    cols = [cast_to(F.col(f"`{src}`"), kind).alias(dst) for src, dst, kind in spec]
    if with_load_stamp:
        if LOADED_AT in raw.columns:
            stamp = F.col(LOADED_AT).cast("timestamp")
        elif loaded_at is not None:
            stamp = loaded_at.cast("timestamp")
        else:
            stamp = F.current_timestamp()
        cols.append(stamp.alias(LOADED_AT))
    return raw.select(*cols)


def staging_sql(model: str, relation: str, stamped: bool) -> str:
    """The same projection as SQL over ``relation``, for a lasting view; ``stamped`` raw rows carry their load instant."""
    columns = [f"CAST(`{src}` AS {kind}) AS `{dst}`" for src, dst, kind in SPECS[model]]
    stamp = f"CAST({LOADED_AT} AS timestamp)" if stamped else "current_timestamp()"
    return f"SELECT {', '.join(columns)}, {stamp} AS {LOADED_AT} FROM {relation}"


def staged_columns(model: str) -> list[str]:
    """Staged column names of ``model`` without the load stamp."""
    return [dst for _, dst, _ in SPECS[model]]
