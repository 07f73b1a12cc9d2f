"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Calls and sales can arrive up to three weeks late and must still be counted, so no job uses a
watermark. Unbounded state is kept in tables partitioned by day or month instead of the state
store, and each micro-batch reads only the affected partitions.

Each job is a class. ``start`` takes streaming DataFrames, from :func:`arriving_files` or any other
source, and ``result`` reads the output committed so far.
"""

from dialbook.streaming.contacts import ContactFunnel, LongEffectiveContacts
from dialbook.streaming.dialing import DialerIngest, DialRateWindows, RedialBursts
from dialbook.streaming.runner import StreamJob, arriving_files
from dialbook.streaming.sales import SaleConfirmation, SalesAttribution

__all__ = [
    "ContactFunnel",
    "DialRateWindows",
    "DialerIngest",
    "LongEffectiveContacts",
    "RedialBursts",
    "SaleConfirmation",
    "SalesAttribution",
    "StreamJob",
    "arriving_files",
]
