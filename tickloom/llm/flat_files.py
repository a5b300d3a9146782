"""Read and write flat binary files from tasks, in a directory shared by all executors."""

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_path(directory: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (unescaped, unlike a URI) to an Arrow filesystem and path."""
    if directory.startswith("file:"):
        return LocalFileSystem(), "/" + directory.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))


def create_file(directory: str, filename: str) -> pa.NativeFile:
    """Create a file and open it for writing. Filenames must be unique to each task attempt."""
    fs, root = _resolve_path(directory)
    fs.create_dir(root)
    return fs.open_output_stream(f"{root}/{filename}")


def open_file(directory: str, filename: str) -> pa.NativeFile:
    """Memory-map a file if it is on a mounted filesystem; otherwise open it for range reads."""
    fs, root = _resolve_path(directory)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    return opener(f"{root}/{filename}")
