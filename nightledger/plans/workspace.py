"""Folder layout for job outputs."""

from dataclasses import dataclass, fields, replace
from typing import Self


@dataclass(frozen=True)
class Workspace:
    """Output folders for one job deployment, on a single file system accessible to Spark."""

    bronze: str
    rejects: str
    later_deliveries: str
    silver: str
    quarantine: str
    withdrawn: str
    changes: str
    gold: str
    logs: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default layout, with a subfolder of ``root`` named after each field."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))

    def for_delivery(self, delivery: int) -> Self:
        """Return a copy that uses the bronze and rejects folders of an incremental delivery."""
        folder = f"{self.later_deliveries}/{delivery:06d}"
        return replace(self, bronze=f"{folder}/bronze", rejects=f"{folder}/rejects")

    @property
    def summary_file(self) -> str:
        """Path to the run summary, a JSON array with one entry per run."""
        return f"{self.logs}/run_summary.json"

    @property
    def run_logs(self) -> str:
        """Path to the folder containing one log file per run."""
        return f"{self.logs}/runs"

    @property
    def source_check(self) -> str:
        """Path to the Parquet folder containing the results of the last dry run."""
        return f"{self.logs}/source_check"

    def gold_table(self, name: str) -> str:
        """Return the path to a gold table's CSV folder."""
        return f"{self.gold}/{name}"
