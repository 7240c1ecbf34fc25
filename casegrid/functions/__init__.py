"""Column expressions used across the warehouse. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from casegrid.functions.dates import calendar_days, day_end, day_start, on_day, to_day
from casegrid.functions.ids import COMPLAINT_ID_PREFIX, ensure_prefix
from casegrid.functions.labels import (
    CLOSING_STATUSES, STATUS_LABELS, TYPE_LABELS, canonical_label, label_in, label_is,
)
from casegrid.functions.phones import (
    phone_has_prefix, phone_invalid_reason, phone_is_integer, phone_outcome, phone_value,
)
from casegrid.functions.text import empty_to_null, markdown_quote, render_prompt, reply_json

__all__ = [
    "COMPLAINT_ID_PREFIX", "CLOSING_STATUSES", "STATUS_LABELS", "TYPE_LABELS",
    "calendar_days", "canonical_label", "day_end", "day_start", "empty_to_null",
    "ensure_prefix", "label_in", "label_is", "markdown_quote", "on_day",
    "phone_has_prefix", "phone_invalid_reason", "phone_is_integer", "phone_outcome",
    "phone_value", "render_prompt", "reply_json", "to_day",
]
