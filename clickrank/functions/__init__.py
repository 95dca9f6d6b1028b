"""Column expressions shared by the sources, operators and sinks."""

from clickrank.functions.jsonfields import (
    is_json_object, json_field_type, loose_long_field, strict_long_field, text_field,
)
from clickrank.functions.timefmt import (
    epoch_ms_to_timestamp, iso_utc_from_ms, bound_to_timestamp, bucket_start_ms,
    as_of_literal, to_epoch_ms,
)
from clickrank.functions.scoring import weighted_score, DEFAULT_CLICK_WEIGHT, DEFAULT_ORDER_WEIGHT
from clickrank.functions.encode import to_json_keep_nulls

__all__ = [
    "is_json_object", "json_field_type", "loose_long_field", "strict_long_field",
    "text_field", "epoch_ms_to_timestamp", "iso_utc_from_ms",
    "bound_to_timestamp", "bucket_start_ms", "as_of_literal", "to_epoch_ms",
    "weighted_score", "DEFAULT_CLICK_WEIGHT", "DEFAULT_ORDER_WEIGHT",
    "to_json_keep_nulls",
]
