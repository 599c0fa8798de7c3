"""Where a deployment keeps its tables.

One root folder (shared storage on a cluster) holds the ratings table, the
published snapshot, the recommendation history, the evaluation log, the saved
model, quarantined lines, stream checkpoints and, for local runs, the
embedded reporting database. Jobs take a ``Store`` so that the writer and
every reader share one configured path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marquee.session import new_run_dir
from marquee.sources.jdbc import JdbcTarget, embedded_derby


@dataclass(frozen=True)
class Store:
    root: str
    reporting: JdbcTarget

    @property
    def ratings(self) -> str:
        return f"{self.root}/ratings"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/recommendations"

    @property
    def rec_history(self) -> str:
        return f"{self.root}/rec_history"

    @property
    def evaluation_log(self) -> str:
        return f"{self.root}/evaluation_log"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def inbox(self) -> str:
        return f"{self.root}/inbox"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def open_store(root: str, reporting: JdbcTarget | None = None) -> Store:
    """A store at ``root``; the reporting database defaults to embedded Derby there."""
    return Store(root.rstrip("/"), reporting or embedded_derby(f"{root.rstrip('/')}/reporting"))


def new_store(spark: SparkSession, label: str = "store") -> Store:
    """A fresh store under the session's shared folder."""
    return open_store(new_run_dir(spark, label))
