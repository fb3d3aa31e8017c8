"""Access Spark paths from PyArrow, whose URI schemes differ from Hadoop's for some object stores."""

from pyarrow.fs import FileSystem

# Maps each Hadoop URI scheme to its PyArrow equivalent.
_SCHEMES = {
    **{
        scheme: scheme
        for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "s3", "viewfs")
    },
    **{"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"},
}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the equivalent PyArrow URI."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return uri
    if scheme not in _SCHEMES:
        raise ValueError(f"Packages can lie on {sorted(_SCHEMES)}, but not at {uri}")
    return f"{_SCHEMES[scheme]}:{rest.replace('.blob.', '.dfs.', 1) if scheme.startswith('wasb') else rest}"


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and a path. PyArrow reads its credentials from the environment."""
    return FileSystem.from_uri(to_arrow_uri(uri))
