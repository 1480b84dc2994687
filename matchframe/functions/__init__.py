"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from .dates import completed_years, ddmmyyyy, hours_between, at_midnight
from .text import camel_case_phrase, title_interest_prefix, recode_interest

__all__ = [
    "completed_years",
    "ddmmyyyy",
    "hours_between",
    "at_midnight",
    "camel_case_phrase",
    "title_interest_prefix",
    "recode_interest",
]
