"""File utilities for any file system that Spark can read and write."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(hadoop_path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)

    def location(self) -> str:
        """Return the fully qualified path."""
        return self._root.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._root)

    def contains(self, path: str) -> bool:
        """Return whether a fully qualified path is this directory or is located under it."""
        root_uri, other_uri = (
            urlsplit(p.toUri().toString()) for p in (self._root, self._new_path(path))
        )
        return root_uri.netloc == other_uri.netloc and f"{other_uri.path}/".startswith(
            f"{root_uri.path}/"
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._system.exists(self._path(name))

    def glob(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return sorted names matching ``pattern``, or an arbitrary subset of up to ``limit``."""
        prefix_len = len(self._root.toString()) + 1
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            statuses[i].getPath().toString()[prefix_len:]
            for i in range(len(statuses))[:limit]
        )

    def read_note(self, name: str) -> str:
        """Read a small marker file. Return an empty string if it is missing or incomplete."""
        if not self.has(name):
            return ""
        stream = self._system.open(self._path(name))
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return content[:-1].decode() if content.endswith(b"\n") else ""

    def write_note(self, name: str, line: str) -> None:
        """Write a one-line marker file. The trailing newline marks the write as complete."""
        stream = self._system.create(self._path(name), True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def _path(self, name: str):
        return self._new_path(self._root, name)


def input_paths(df: DataFrame) -> list[str]:
    """Return the root paths that ``df`` reads from. ``inputFiles`` would list every file."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    leaves = to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return [
        path.toString()
        for r in file_relations
        for path in to_list(r.location().rootPaths())
    ]
