"""Runnable jobs and reports: each reads the service's tables from a folder and
returns (or writes) the result of one operator composition."""
