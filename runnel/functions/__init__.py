"""Column expressions shared by the jobs: text cleaning, number and date rules, JSON members.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from runnel.functions.text import WHITESPACE, lower_trimmed, split_ws, strip_ws
from runnel.functions.numbers import finite_number, int64_text, truncated_long
from runnel.functions.variant import json_member_long, json_member_kind

__all__ = [
    "WHITESPACE",
    "lower_trimmed",
    "split_ws",
    "strip_ws",
    "finite_number",
    "int64_text",
    "truncated_long",
    "json_member_long",
    "json_member_kind",
]
