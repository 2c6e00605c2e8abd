"""Folders on the cluster's shared storage: working space, checkpoints and small marker files."""

import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Driver-side access to a folder through Spark's configured Hadoop file systems.

    Its `path` is a fully qualified URI, so Python code in a task resolves it to the same location.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = (
            self._files.makeQualified(self._to_path(path)).toString().rstrip("/")
        )

    def _entry(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names directly under the folder or `subfolder`. Return an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._entry(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, temporary: bool = False) -> None:
        """Create the folder. A `temporary` folder must not already exist, and is deleted on application exit."""
        if temporary and self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._entry())
        if temporary:
            self._files.deleteOnExit(self._entry())

    def touch(self, name: str) -> None:
        self._files.createNewFile(self._entry(name))

    def new_subfolder(self, name: str) -> str:
        """Create a subfolder and return its path. Raise FileExistsError if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._entry(name))
        return f"{self.path}/{name}"

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")


def _temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    path = f"{parent}/tickwire-{label}-{uuid.uuid4().hex}"
    Folder(spark, path).create(temporary=True)
    return path


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _temporary_folder(spark, f"file:{tempfile.gettempdir()}", "local")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def working_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return _temporary_folder(spark, shared_root(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so no tasks are scheduled for it."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_task_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Folder.path` to a PyArrow file system and a path within it, for Python code running in a task."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
