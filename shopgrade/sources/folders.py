"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path_type(self.path).getFileSystem(hadoop_conf)

    def depth(self) -> int:
        """Return the number of segments in the folder's absolute path."""
        return self._files.makeQualified(self._path_type(self.path)).depth()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def first_line(self, name: str) -> str:
        """Read the first line of a text file."""
        stream = self._files.open(self._at(name))
        try:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
        target = self._at(name)
        temp_path = self._path_type(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "shopgrade"):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._own = self._path_type(self.path)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def copy(self, name: str, new_name: str) -> str:
        """Copy a small file within the folder, and return its new name."""
        fs = self._files
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(fs, self._at(name), fs, self._at(new_name), False, fs.getConf())
        return new_name

    def move(self, name: str, path: str) -> None:
        """Atomically move a file to a path on the same file system, overwriting any file there."""
        target = self._path_type(path)
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = SparkSession.active().sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        self._files.mkdirs(target.getParent())
        file_context.rename(self._at(name), target, options)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._own, True)
        self._files.cancelDeleteOnExit(self._own)
