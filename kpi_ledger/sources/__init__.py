"""Inputs and outputs: declared-schema table reads, seeds, report files, CSV exports."""
