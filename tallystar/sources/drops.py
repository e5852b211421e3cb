"""List and open drops, the folders in which each day's source files are delivered."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from tallystar.errors import RejectedInputError
from tallystar.schemas import FEEDS, Feed
from tallystar.sources.csv_files import CsvFile
from tallystar.sources.files import FileSystem

# Default time of day for a drop's load timestamp.
LOAD_TIME = time(2, 0)
DROP_FOLDER_PATTERN = "[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]"


@dataclass(frozen=True, order=True)
class Drop:
    """A folder of source files and the timezone-naive load timestamp assigned to its rows."""

    loaded_at: datetime
    folder: str

    @classmethod
    def dated(cls, folder: str) -> Drop:
        """Create a drop from a folder named in YYYY-MM-DD format."""
        drop_date = date.fromisoformat(folder.rsplit("/", 1)[-1])
        return cls(datetime.combine(drop_date, LOAD_TIME), folder)

    @property
    def day(self) -> date:
        return self.loaded_at.date()

    def path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.file_name}"


def list_drops(spark: SparkSession, landing: str) -> list[Drop]:
    """List the drops in a landing folder, oldest first."""
    folders = FileSystem(spark, landing).glob(f"{landing}/{DROP_FOLDER_PATTERN}")
    return sorted(Drop.dated(folder.path) for folder in folders)


def open_sources(spark: SparkSession, folder: str) -> dict[Feed, CsvFile]:
    """Open both source files in a drop. Raises `RejectedInputError` listing any missing files."""
    fs = FileSystem(spark, folder)
    paths = {feed: f"{folder}/{feed.file_name}" for feed in FEEDS}
    if missing_paths := [path for path in paths.values() if not fs.exists(path)]:
        raise RejectedInputError(f"Source file not found: {', '.join(missing_paths)}")
    return {feed: CsvFile.open(spark, path) for feed, path in paths.items()}
