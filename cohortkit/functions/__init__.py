"""Reusable column expressions."""

from cohortkit.functions.columns import (OPEN_END, band_recode, begins_with, code,
                                         first_of_december, first_of_month, flag, flag_or_null,
                                         in_codes, last_of_month, quarter_end, recode, schema_of,
                                         text_key)

__all__ = ["OPEN_END", "band_recode", "begins_with", "code", "first_of_december", "first_of_month", "flag",
           "flag_or_null", "in_codes", "last_of_month", "quarter_end", "recode", "schema_of",
           "text_key"]
