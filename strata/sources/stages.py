"""Reusable stages: create-table-as-select that survives stops and reruns.

A stage lives at ``<root>/<name>/<fingerprint>/``.  Each write goes to a fresh
``attempt-*`` folder; only after the write has finished is a ``_FINISHED``
marker created inside it, and one that a stop cut short counts as absent.  A rerun therefore reuses a stage only
when its inputs and settings hash to the same fingerprint and a finished marker
exists; a half-written attempt is never read, and a changed input simply lands
in another fingerprint folder.  Nothing is ever deleted, so two runs cannot
destroy each other's output.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from strata.sources import fs

MARKER = "_FINISHED"


def fingerprint(*parts: Any) -> str:
    """A short, stable digest of JSON-serialisable parts."""
    blob = json.dumps(parts, sort_keys=True, default=str).encode("utf-8")
    return hashlib.sha256(blob).hexdigest()[:24]


class StageStore:
    """Finished-or-absent stages under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.built: list[str] = []
        self.reused: list[str] = []

    def base(self, name: str, fp: str) -> str:
        return f"{self.root}/{name}/{fp}"

    def finished_path(self, name: str, fp: str) -> str | None:
        """The finished attempt folder of a stage, or None."""
        done = self.info(name, fp)
        return None if done is None else f"{self.base(name, fp)}/{done['attempt']}"

    def build_path(self, name: str, fp: str, build: Callable[[str], dict | None],
                   info: dict | None = None) -> str:
        """Reuse the finished attempt, or call ``build(folder)`` and then mark it finished.

        A dict returned by ``build`` is stored in the marker (for example metrics).
        """
        done = self.finished_path(name, fp)
        if done is not None:
            self.reused.append(name)
            return done
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        folder = f"{self.base(name, fp)}/{attempt}"
        extra = build(folder) or {}
        payload = json.dumps({"attempt": attempt, "stage": name, "fingerprint": fp, **(info or {}), **extra})
        fs.write_text(self.spark, f"{folder}/{MARKER}", payload)
        self.built.append(name)
        return folder

    def table(self, name: str, fp: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """A Parquet stage: reuse it when finished, else compute, write and read back."""
        def write(folder: str) -> None:
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(folder)

        return self.spark.read.parquet(self.build_path(name, fp, write))

    def info(self, name: str, fp: str) -> dict | None:
        """What the marker of a finished attempt says, or None if there is none."""
        for attempt in fs.list_children(self.spark, self.base(name, fp)):
            marker = fs.read_text(self.spark, f"{self.base(name, fp)}/{attempt}/{MARKER}")
            try:
                return json.loads(marker or "")
            except json.JSONDecodeError:
                continue
        return None
