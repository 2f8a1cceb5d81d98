"""List, read and write text files on executors.

Spark's text source lists every file in one process, skips names that start with ``_`` or ``.``,
strips byte-order marks, and offers no control over output file names. That makes it unsuitable for
a lake of many small files, so this module uses Arrow's file systems. Lines stay in Arrow buffers.

Each task function takes the lake's qualified root and the task's record batches. Paths are relative
to the root.
"""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

FILE_SCHEMA = "file_path STRING, size BIGINT"
LINE_SCHEMA = "file_path STRING, line_start BIGINT, line_text BINARY"

Batches = Iterator[pa.RecordBatch]

_CHUNK_SIZE_BYTES = 16 * 2**20
# Opening a file is a remote call on an object store, so reads run concurrently.
_PARALLEL_READS = 16


def resolve_file_system(root: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to its file system and the path within it."""
    if root.startswith("file:"):
        return LocalFileSystem(), root.removeprefix("file:")
    return FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def list_entries(
    fs: FileSystem, base_path: str, folder: str, recursive: bool = False
) -> list:
    path = f"{base_path}/{folder}".rstrip("/")
    return fs.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    )


def list_files(root: str, batches: Batches) -> Batches:
    """List the files for each (folder, recursive) row as ``FILE_SCHEMA`` rows."""
    fs, base_path = resolve_file_system(root)
    for batch in batches:
        for folder, recursive in zip(*batch.to_pydict().values()):
            if files := [
                info
                for info in list_entries(fs, base_path, folder, recursive)
                if info.is_file
            ]:
                paths = [info.path[len(base_path) + 1 :] for info in files]
                yield pa.record_batch(
                    {"file_path": paths, "size": [info.size for info in files]}
                )


def read_lines(root: str, batches: Batches) -> Batches:
    """Read the lines that start in each (file_path, start, end) range as ``LINE_SCHEMA`` rows."""
    fs, base_path = resolve_file_system(root)

    def read_range(path: str, start: int, end: int) -> tuple[int, bytes]:
        with fs.open_input_file(f"{base_path}/{path}") as file:
            aligned_start = _find_next_line_start(file, start, min(end, file.size()))
            aligned_end = (
                _find_next_line_start(file, end, file.size())
                if aligned_start < end
                else aligned_start
            )
            return aligned_start, file.read_at(
                aligned_end - aligned_start, aligned_start
            )

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        map_fn = map if isinstance(fs, LocalFileSystem) else pool.map
        for batch in batches:
            cumulative_bytes = np.cumsum(
                batch["end"].to_numpy() - batch["start"].to_numpy()
            )
            for start_row, end_row in _iter_run_bounds(
                np.diff(cumulative_bytes // _CHUNK_SIZE_BYTES), len(batch)
            ):
                ranges = batch[start_row:end_row]
                start_offsets, contents = zip(
                    *map_fn(read_range, *ranges.to_pydict().values())
                )
                yield _split_lines(
                    ranges["file_path"], np.array(start_offsets), contents
                )


def write_lines(root: str, in_use: bool, batches: Batches) -> Batches:
    """Write (file_path, content) rows, which must be sorted by file, and yield the file count.

    If the lake is ``in_use``, each file is written to a temporary path and then renamed, so readers
    never see a partial file. A retried task rewrites the same files.
    """
    fs, base_path = resolve_file_system(root)
    last_created_folder, n_files = None, 0
    for path, chunks in groupby(_iter_file_contents(batches), key=itemgetter(0)):
        if ".." in path.split("/"):
            raise ValueError(f"the path {path!r} leads out of the lake")
        folder, _, name = f"{base_path}/{path}".rpartition("/")
        if folder != last_created_folder:
            fs.create_dir(last_created_folder := folder)
        write_path = (
            f"{folder}/.{uuid.uuid4().hex}.tmp" if in_use else f"{folder}/{name}"
        )
        with fs.open_output_stream(write_path, compression=None) as file:
            for _, content in chunks:
                file.write(content)
        if in_use:
            _clear_checksum(fs, f"{folder}/.{name}.crc")
            fs.move(write_path, f"{folder}/{name}")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def move_files(root: str, batches: Batches) -> Batches:
    """Apply (source, target) moves, skipping any done by an earlier attempt; yield row counts."""
    fs, base_path = resolve_file_system(root)
    for batch in batches:
        for source, target in zip(*batch.to_pydict().values()):
            if fs.get_file_info(f"{base_path}/{source}").is_file:
                fs.create_dir(f"{base_path}/{target}".rpartition("/")[0])
                fs.move(f"{base_path}/{source}", f"{base_path}/{target}")
        yield pa.record_batch({"n_files": [len(batch)]})


def _iter_run_bounds(changes: np.ndarray, n_rows: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        [0, *(np.flatnonzero(changes) + 1).tolist(), n_rows] if n_rows else []
    )


def _find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, searching up to ``limit``."""
    while 0 < offset < limit:
        buffer = file.read_at(2**16, offset - 1)
        if b"\n" in buffer:
            return offset + buffer.index(b"\n")
        offset += len(buffer)
    return min(offset, limit)


def _split_lines(
    paths: pa.Array, start_offsets: np.ndarray, contents: tuple[bytes]
) -> pa.RecordBatch:
    trimmed_contents = [
        content.removesuffix(b"\n") if content else None for content in contents
    ]
    lines_by_range = pc.split_pattern(pa.array(trimmed_contents, pa.binary()), "\n")
    lines = lines_by_range.flatten()
    range_idx = pc.list_parent_indices(lines_by_range).to_numpy()
    cumulative_bytes = np.append(
        0, np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64)
    )
    offsets = (
        start_offsets[range_idx]
        + cumulative_bytes[:-1]
        - cumulative_bytes[lines_by_range.offsets.to_numpy()[range_idx]]
    )
    return pa.record_batch(
        {"file_path": paths.take(range_idx), "line_start": offsets, "line_text": lines}
    )


def _iter_file_contents(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and a zero-copy content slice for each run of rows from the same file."""
    for batch in batches:
        paths = batch["file_path"]
        contents = batch["content"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = contents.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[contents.offset :]
        path_changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(
            zero_copy_only=False
        )
        for start_row, end_row in _iter_run_bounds(path_changed, len(batch)):
            yield paths[start_row].as_py(), (data_buffer or b"")[
                offsets[start_row] : offsets[end_row]
            ]


def _clear_checksum(fs: FileSystem, path: str) -> None:
    """Truncate a local checksum file, as Hadoop rejects stale checksums but ignores empty ones."""
    if isinstance(fs, LocalFileSystem) and fs.get_file_info(path).is_file:
        fs.open_output_stream(path, compression=None).close()
