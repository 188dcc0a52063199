"""Column expressions shared by the jobs."""

from rotolake.functions.expressions import (
    age_years, ascii_fold, cast_id_text, collapse_outfield, format_percent,
    if_else, in_list, round_half_even, safe_divide, source_label, template_column,
)
