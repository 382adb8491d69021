"""Lake layout: where bronze, silver, gold, quarantine and checkpoints live."""

from __future__ import annotations

from dataclasses import dataclass


def join_path(root: str, *parts: str) -> str:
    """Join path segments with single slashes; refuse parent-directory segments."""
    pieces = [root.rstrip("/")]
    for part in parts:
        for segment in part.split("/"):
            if segment == "..":
                raise ValueError(f"path segment '..' is not allowed: {part!r}")
        cleaned = part.strip("/")
        if cleaned:
            pieces.append(cleaned)
    return "/".join(pieces)


@dataclass(frozen=True)
class Lake:
    """One lake, addressed by a root URI (local path, hdfs://, s3a://, ...).

    Every domain keeps its tables under ``<layer>/<domain>/<table>``. Streaming sinks
    and their checkpoints are derived from the same spec so they can never be paired
    wrongly.
    """

    root: str
    domain: str = "retail"

    def bronze_root(self) -> str:
        return join_path(self.root, "bronze")

    def bronze(self, table: str) -> str:
        return join_path(self.root, "bronze", self.domain, table)

    def silver(self, table: str) -> str:
        return join_path(self.root, "silver", self.domain, table)

    def gold(self, table: str) -> str:
        return join_path(self.root, "gold", self.domain, table)

    def quarantine(self, layer: str, table: str) -> str:
        return join_path(self.root, layer, self.domain, "_quarantine", table)

    def checkpoint(self, name: str) -> str:
        return join_path(self.root, "_checkpoints", self.domain, name)

    def warehouse(self) -> str:
        return join_path(self.root, "warehouse")

    def topic(self, name: str) -> str:
        return join_path(self.root, "topics", name)
