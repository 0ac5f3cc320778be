"""What a report file name says: company, quarter, and whether it is a portfolio snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standalone and unit reports are ``<Company_Name>_Q<n>_<yyyy>.pdf``; the company part is
# greedy, so ``Quorvane_Holdings_U3_Q1_2024.pdf`` gives ``Quorvane Holdings U3``.
REPORT_NAME = r"\A(.+)_(Q[1-4]_[0-9]{4})\.pdf\z"

# A snapshot file carries no single company.
SNAPSHOT_COMPANY = "Portfolio Snapshot"


def file_company(name: Column) -> Column:
    company = F.translate(F.regexp_extract(name, REPORT_NAME, 1), "_", " ")
    return F.when(name.rlike(REPORT_NAME) & (company != SNAPSHOT_COMPANY), company)


def file_period(name: Column) -> Column:
    return F.when(name.rlike(REPORT_NAME), F.translate(F.regexp_extract(name, REPORT_NAME, 2), "_", " "))


def default_period(name: Column) -> Column:
    """Quarter used for table columns before any quarter heading: the file's, else 'unknown'."""
    return F.coalesce(file_period(name), F.lit("unknown"))


def source_type(name: Column) -> Column:
    """'snapshot' for names starting, ignoring case, with portfolio?snapshot; else 'standalone'."""
    return F.when(name.ilike("portfolio_snapshot%"), "snapshot").otherwise("standalone")


def doc_period(name: Column) -> Column:
    """First ``Q<n>_20yy`` anywhere in the name, as ``Q<n> 20yy``; '' when there is none."""
    return F.translate(F.regexp_extract(name, r"(Q[1-4]_20[0-9][0-9])", 1), "_", " ")
