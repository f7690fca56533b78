"""Numbered versions of stored tables, each complete or not there.

A version is a folder of its own, written in full before an empty marker file is put into it.
Readers take the highest version that has its marker, so they never see one half written, on
object stores too, where renaming a folder is not one step. A job that stopped leaves a folder
without a marker behind, which nobody reads. One job at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from orderlens.sources.tables import file_system

MARKER = "_complete"


def latest_version(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version under ``store``; None without one."""
    fs, path = file_system(spark, store)
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()), reverse=True)
    for name in names:
        number = name.split("-")[0]
        folder = f"{store.rstrip('/')}/{name}"
        if number.isdigit() and fs.exists(file_system(spark, f"{folder}/{MARKER}")[1]):
            return int(number), folder
    return None


def new_version(store: str, number: int) -> str:
    """A folder for version ``number`` that no earlier attempt has written to."""
    return f"{store.rstrip('/')}/{number:010d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Let readers see the version in ``folder``."""
    fs, path = file_system(spark, f"{folder}/{MARKER}")
    fs.create(path, False).close()
