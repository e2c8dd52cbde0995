"""Folders that are switched in one step.

New contents are written to a folder of their own and then counted in by an
empty file whose name names that folder. Whoever reads before the switch sees
the old contents, whoever reads after it the new ones, and a run that stops
while writing changes nothing. Contents may come in parts, each with versions
of its own. Old versions stay, as others may still read them; ``superseded``
lists what can be deleted once nobody does.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

SWITCHES = "_versions"


@dataclass(frozen=True)
class Versions:
    """The versions below one root folder."""

    spark: SparkSession
    root: str

    def _path(self, *names: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), *names]))

    def _switches(self) -> list[tuple[str, str]]:
        """(folder, part) of every switch, in order."""
        path = self._path(SWITCHES)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []
        return [tuple(name.split("~", 1)) for name in names if "~" in name]

    def subfolders(self, folder: str, prefix: str) -> list[str]:
        """What follows the prefix in the names of the folders that lie in a written folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        names = (f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path))
        return sorted(name.removeprefix(prefix) for name in names if name.startswith(prefix))

    def new_folder(self) -> str:
        """A folder for the next version; it counts once ``switch`` has named it."""
        latest = max((int(folder.split("-")[0]) for folder, _ in self._switches()), default=0)
        return f"{self.root.rstrip('/')}/{latest + 1:010d}-{uuid.uuid4().hex[:12]}"

    def switch(self, folder: str, part: str = "all") -> None:
        """Make a written folder the current version of a part."""
        if not re.fullmatch(r"[\w.-]+", part):
            raise ValueError(f"a part's name may hold letters, digits, '.', '-' and '_' only: {part!r}")
        name = self._path(SWITCHES, f"{folder.rsplit('/', 1)[1]}~{part}")
        if not name.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(name):
            raise FileExistsError(f"{folder} has been switched to before")

    def history(self, part: str = "all") -> list[str]:
        """All folders that were ever a part's version, the current one last."""
        return [f"{self.root.rstrip('/')}/{folder}" for folder, of in self._switches() if of == part]

    def current(self) -> dict[str, str]:
        """The current folder of each part."""
        return {part: f"{self.root.rstrip('/')}/{folder}" for folder, part in self._switches()}

    def superseded(self) -> list[str]:
        """Folders that no new reader opens any more."""
        live = set(self.current().values())
        return [f for folder, _ in self._switches() if (f := f"{self.root.rstrip('/')}/{folder}") not in live]
