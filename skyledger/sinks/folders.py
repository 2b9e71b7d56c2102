"""Crash-safe commit protocol for replacing the files in a table folder.

Spark's overwrite mode deletes a table before the new data is fully written. Here, Spark writes to a staging
directory first. A manifest then records the added and replaced files, the added files are moved into the table,
and the replaced files are moved out. If a commit is interrupted, the next access completes it from the manifest.

The replaced files and the manifest are retained under ``_changes/<table>/<change>`` next to the table, which is
enough to roll back a bad load manually. Only one job may access a table at a time.
"""

import json
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import SparkSession

# Each rename is a slow request on an object store, so large file lists are moved in parallel batches.
_FILES_PER_THREAD = 200
_CHANGE_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"


class TableFolder:
    """A table's folder on any Hadoop file system. Files are identified by their paths relative to the folder.

    If ``keep_changes`` is set, files that this instance wrote and later replaced are deleted after that many further
    commits, which bounds the storage used by a long-running job. Files written by other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_changes: int | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self._keep_changes = keep_changes
        self._on_change = on_change
        self._own_files: set[str] = set()
        self._own_replaced: deque[list[str]] = deque()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        table_path = self._hadoop_path(str(path))
        self._fs = table_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Use the fully qualified URI, since the catalog resolves relative paths against its warehouse directory.
        self.path = self._fs.makeQualified(table_path).toString()
        self._changes = f"{dirname(self.path)}/_changes/{basename(self.path)}"
        self._note = f"{self._changes}/pending.json"
        self._moving = threading.Lock()

    def exists(self) -> bool:
        """Return whether the folder exists, even if it is empty."""
        return self._exists(self.path)

    def files(self, partition: str | None = None) -> list[str]:
        """List the data files of the table or one partition. A missing folder gives ``[]``; other errors propagate."""
        self._finish_pending()
        if partition is None:
            return self._data_files(self.path)
        return [
            f"{partition}/{name}" for name in self._entries(f"{self.path}/{partition}")
        ]

    def partitions(self) -> list[str]:
        """List the names of the table's partition folders, including empty ones."""
        self._finish_pending()
        return [name for name in self._entries(self.path) if "=" in name]

    def has_files(self, partitions: Sequence[str] | None = None) -> bool:
        """Return whether the table, or any of the given partitions, has a data file. Stops at the first match."""
        self._finish_pending()
        names = self._entries(self.path) if partitions is None else partitions
        return any(
            "=" not in name or self._entries(f"{self.path}/{name}") for name in names
        )

    def swap(self, write_fn: Callable[[str], None], replaced: Sequence[str]) -> None:
        """Call ``write_fn`` with a staging directory, then commit its output in place of the ``replaced`` files."""
        self._finish_pending()
        change = f"{datetime.now(timezone.utc):{_CHANGE_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex[:8]}"
        commit_dir = f"{self._changes}/{change}"
        try:
            write_fn(f"{commit_dir}/new")
        except Exception:
            self._fs.delete(self._hadoop_path(commit_dir), True)
            raise
        manifest = {
            "change": change,
            "added": self._data_files(f"{commit_dir}/new"),
            "replaced": list(replaced),
        }
        self._write_text(f"{commit_dir}/note.json", json.dumps(manifest))
        with self._moving:
            self._move(f"{commit_dir}/note.json", self._note)
            self._apply(**manifest)
        if self._keep_changes is not None:
            self._limit_own_history(commit_dir, manifest["added"], replaced)

    def clear(self) -> None:
        """Truncate the table by moving all its data files out."""
        self.swap(lambda staging_dir: None, self.files())

    def changes_before(self, cutoff: datetime) -> list[str]:
        """List the directories of completed commits started before ``cutoff``. The table does not depend on them."""
        self._finish_pending()
        cutoff_prefix = f"{cutoff.astimezone(timezone.utc):{_CHANGE_TIMESTAMP_FORMAT}}"
        return [
            f"{self._changes}/{name}"
            for name in sorted(self._entries(self._changes))
            if name < cutoff_prefix
        ]

    def _limit_own_history(
        self, commit_dir: str, added: Sequence[str], replaced: Sequence[str]
    ) -> None:
        self._own_replaced.append(
            [
                f"{commit_dir}/old/{name}"
                for name in self._own_files.intersection(replaced)
            ]
        )
        self._own_files = self._own_files.difference(replaced).union(added)
        while len(self._own_replaced) > self._keep_changes:
            for file in self._own_replaced.popleft():
                self._fs.delete(self._hadoop_path(file), False)

    def _finish_pending(self) -> None:
        with self._moving:
            if self._exists(self._note):
                self._apply(**json.loads(self._read_text(self._note)))

    def _apply(
        self, change: str, added: Sequence[str], replaced: Sequence[str]
    ) -> None:
        commit_dir = f"{self._changes}/{change}"
        if self._exists(self.path):
            self._move_files(added, f"{commit_dir}/new", self.path)
            self._move_files(replaced, self.path, f"{commit_dir}/old")
        else:
            self._move(f"{commit_dir}/new", self.path)
        self._move(self._note, f"{commit_dir}/note.json")
        self.spark.catalog.refreshByPath(self.path)
        self._on_change()

    def _move_files(self, names: Sequence[str], source: str, target: str) -> None:
        def iter_batches() -> Iterator[list[str]]:
            for _, partition_files in groupby(sorted(names), dirname):
                files = list(partition_files)
                yield from (
                    files[i : i + _FILES_PER_THREAD]
                    for i in range(0, len(files), _FILES_PER_THREAD)
                )

        def move_batch(batch: list[str]) -> None:
            self._fs.mkdirs(self._hadoop_path(dirname(f"{target}/{batch[0]}")))
            for name in batch:
                self._move(f"{source}/{name}", f"{target}/{name}")

        with ThreadPoolExecutor() as pool:
            list(pool.map(move_batch, iter_batches()))

    def _move(self, source: str, target: str) -> None:
        """Move a file or folder. Skips a missing source, so an interrupted commit can be retried safely."""
        source_path = self._hadoop_path(source)
        if self._fs.exists(source_path) and not self._fs.rename(
            source_path, self._hadoop_path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def _data_files(self, folder: str) -> list[str]:
        names = self._entries(folder)
        partitions = [name for name in names if "=" in name]
        return [name for name in names if "=" not in name] + self._children(
            folder, partitions
        )

    def _entries(self, folder: str) -> list[str]:
        if not self._exists(folder):
            return []
        if not self._fs.getFileStatus(self._hadoop_path(folder)).isDirectory():
            raise NotADirectoryError(folder)
        return self._children(folder, [""])

    def _children(self, root: str, folders: Sequence[str]) -> list[str]:
        """List the non-hidden entries of ``folders`` under ``root``. Paths pass through Py4J as one string each way."""
        if not folders:
            return []
        string_utils = getattr(self.spark._jvm, "org.apache.hadoop.util.StringUtils")
        paths = string_utils.stringToPath(
            string_utils.getStrings(
                "\0".join(f"{root}/{folder}" for folder in folders), "\0"
            )
        )
        child_paths = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(self._fs.listStatus(paths))
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(child_paths)
        names = f",{listing[1:-1]}".split(f",{root}/")[1:]
        if len(names) != len(child_paths):
            raise OSError(f"the listing of {root} names files outside it")
        return [name for name in names if not basename(name).startswith(("_", "."))]

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._hadoop_path(path))

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._hadoop_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._hadoop_path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
