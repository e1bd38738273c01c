"""Column expressions shared by the operators."""

from postlake.functions.geo import geo_level, in_region, region_pattern, split_location
from postlake.functions.parse import invalid_date, ntz_literal, parse_int64, parse_offset_date
from postlake.functions.text import fold_variant, strip_text, trim_field

__all__ = [
    "fold_variant",
    "geo_level",
    "in_region",
    "invalid_date",
    "ntz_literal",
    "parse_int64",
    "parse_offset_date",
    "region_pattern",
    "split_location",
    "strip_text",
    "trim_field",
]
