"""Table storage and file sources."""

from strata.sources.store import Commit, Staged, TableNotFound, TableStore

__all__ = ["Commit", "Staged", "TableNotFound", "TableStore"]
