"""Validation and normalization of the cross-source join keys: phone number and national ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    octet_length,
    regexp_replace,
    right,
    when,
)

from dialbook.config import Campaign
from dialbook.functions.text import matches


def valid_phone(column: str, campaign: Campaign) -> Column:
    """Check whether a phone number is eligible for reports, based only on its byte length."""
    return octet_length(column) == campaign.phone_length


def usable_phone(column: str, campaign: Campaign) -> Column:
    """Check whether a phone is a usable key: all digits, correct length and not the placeholder."""
    has_valid_format = matches(column, f"[0-9]{{{campaign.phone_length}}}")
    return has_valid_format & (col(column) != campaign.filler_phone)


def is_valid_national_id(column: str, campaign: Campaign) -> Column:
    """Check whether a national ID is a usable key: neither empty nor the placeholder."""
    return ~col(column).isin("", campaign.filler_national_id)


def repaired_phone(column: str, campaign: Campaign) -> Column:
    """Strip non-digits and the dialing prefix; return null if too short or the placeholder."""
    digits = right(regexp_replace(column, "[^0-9]", ""), lit(campaign.phone_length))
    is_valid = (length(digits) == campaign.phone_length) & (
        digits != campaign.filler_phone
    )
    return when(is_valid, digits)
