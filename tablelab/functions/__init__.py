"""Column expressions: units, text, dates, arrays and maps."""

from tablelab.functions.collections import (
    list_concat,
    list_slice,
    list_unique,
    map_key_list,
    map_of,
    map_put,
)
from tablelab.functions.scalar import (
    DOLLARS_TO_PESOS,
    FEET_TO_METRES,
    MILES_TO_KM,
    PI_ROUNDED,
    col_of,
    convert_units,
    fill_template,
    folded_key,
    hour_of,
    is_palindrome,
    month_of,
    parity,
    radius,
    strip_ws,
    struct_field,
    text_slice,
    upper_key,
    value_text,
    year_of,
)

__all__ = [
    "DOLLARS_TO_PESOS",
    "FEET_TO_METRES",
    "MILES_TO_KM",
    "PI_ROUNDED",
    "col_of",
    "convert_units",
    "fill_template",
    "folded_key",
    "hour_of",
    "is_palindrome",
    "list_concat",
    "list_slice",
    "list_unique",
    "map_key_list",
    "map_of",
    "map_put",
    "month_of",
    "parity",
    "radius",
    "strip_ws",
    "struct_field",
    "text_slice",
    "upper_key",
    "value_text",
    "year_of",
]
