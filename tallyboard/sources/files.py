"""File operations through Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def names(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file; fails if it exists."""
        fs, p = self._resolve(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._resolve(path)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def rename(self, src: str, dst: str) -> bool:
        """Rename to a path that does not exist yet; atomic on HDFS and local disks."""
        fs, s = self._resolve(src)
        _, d = self._resolve(dst)
        return bool(fs.rename(s, d))

    def delete(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.delete(p, True)
