"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from ballotmap.functions.columns import (
    channel_group,
    decimal_round,
    mentions,
    name_key,
    pct_round,
    share_label,
)

__all__ = ["channel_group", "decimal_round", "mentions", "name_key", "pct_round", "share_label"]
