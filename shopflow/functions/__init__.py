"""Column expressions used across the library; none needs a Python UDF."""

from .clock import (duration_ms, format_millis, label_hour, label_slot_no, local_ms,
                    order_time_slot, parse_order_time, slot_label, slot_label_of,
                    slot_parts, to_timestamp_ms, window_end_ms, window_start_ms)
from .money import (MONEY, MONEY_SUM, STORED_NUMBER, in_ten_thousands, integral,
                    line_total, money, money_text, stored_number, truncated)
from .packing import json_number, pack_values, unpack_point

__all__ = [
    "MONEY", "MONEY_SUM", "STORED_NUMBER", "duration_ms", "format_millis",
    "in_ten_thousands", "integral", "json_number", "label_hour", "label_slot_no",
    "line_total", "local_ms", "money", "money_text", "order_time_slot",
    "pack_values", "parse_order_time", "slot_label", "slot_label_of", "slot_parts",
    "stored_number", "to_timestamp_ms", "truncated", "unpack_point",
    "window_end_ms", "window_start_ms",
]
