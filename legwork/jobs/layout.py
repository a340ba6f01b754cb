"""Input and output paths for the quarterly analysis."""

from __future__ import annotations

from dataclasses import dataclass

from legwork.sources.storage import join_path

OUTPUT_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class StorageLayout:
    """The directory layout under a root path, and the output format of its tables.

    `gzip` compresses the files of a CSV table without changing its directory name.
    """

    root: str
    output_format: str = "csv"
    gzip: bool = False

    def __post_init__(self) -> None:
        if self.output_format not in OUTPUT_FORMATS:
            raise ValueError(
                f"Expected one of {OUTPUT_FORMATS}, not {self.output_format!r}"
            )

    def raw(self, name: str) -> str:
        """Return the path of a raw CSV input, which may be a single file or a directory."""
        return join_path(self.root, "raw", f"{name}.csv")

    def processed(self, name: str) -> str:
        """Return the output path of a processed table."""
        return join_path(self.root, "processed", f"{name}.{self.output_format}")

    def chart(self, name: str) -> str:
        """Return the output path of a chart's data."""
        return join_path(self.root, "charts", f"{name}.{self.output_format}")
