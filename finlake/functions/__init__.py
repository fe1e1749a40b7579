"""Column -> Column expressions used by the decoders and the analytics."""

from finlake.functions.dates import (
    date_key,
    date_key_to_date,
    date_to_epoch,
    epoch_to_date,
    format_date_key,
    iso_to_date,
    lookback_range,
    month_label,
    month_period_label,
    month_window,
    period_days,
    quarter_label,
    quarter_period_label,
    register_format_date_key,
)
from finlake.functions.ids import cik10, cik_prefix, filing_url, pad_cik, strip_cik_prefix
from finlake.functions.text import html_cell_text, normalize_column_name, normalize_columns

__all__ = [
    "cik10",
    "cik_prefix",
    "date_key",
    "date_key_to_date",
    "date_to_epoch",
    "epoch_to_date",
    "filing_url",
    "format_date_key",
    "html_cell_text",
    "iso_to_date",
    "lookback_range",
    "month_label",
    "month_period_label",
    "month_window",
    "normalize_column_name",
    "normalize_columns",
    "pad_cik",
    "period_days",
    "quarter_label",
    "quarter_period_label",
    "register_format_date_key",
    "strip_cik_prefix",
]
