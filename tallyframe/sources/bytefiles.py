"""Files as bytes, opened inside tasks: local ones, and others through ``pyarrow.fs``.

Nothing here decompresses or decodes.  A file is written under a hidden name
and published when it is complete.  Creating without replacing needs a store
that can do it in one step: a hard link on local disks, a rename that refuses
an existing target on HDFS.  Other stores are refused rather than looked at
first and written to later, which would let two writers replace each other.
"""

from __future__ import annotations

import hashlib
import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import fs as pafs

from tallyframe.session import ship_by_value

ship_by_value(sys.modules[__name__])

CHUNK = 4 << 20
#: Schemes whose rename fails when the target exists.
CREATE_BY_RENAME = ("hdfs", "viewfs")


def local_path(path: str) -> str | None:
    """The local path of ``path``, or None for other stores."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return None if "://" in path else path


def size_of(path: str) -> int | None:
    """The size of the file ``path``, or None if there is none."""
    local = local_path(path)
    if local is not None:
        return os.path.getsize(local) if os.path.isfile(local) else None
    store, inner = pafs.FileSystem.from_uri(path)
    info = store.get_file_info(inner)
    return info.size if info.type == pafs.FileType.File else None


def files_below(folder: str) -> Iterator[tuple[str, int]]:
    """``(path, size)`` of every file below ``folder``."""
    local = local_path(folder)
    if local is not None:
        for found, _, names in os.walk(local, onerror=_fail):
            for name in names:
                yield f"{found}/{name}", os.path.getsize(f"{found}/{name}")
        return
    store, inner = pafs.FileSystem.from_uri(folder)
    for info in store.get_file_info(pafs.FileSelector(inner, recursive=True)):
        if info.type == pafs.FileType.File:
            yield folder.rstrip("/") + info.path[len(inner.rstrip("/")):], info.size


def _fail(error: OSError) -> None:
    raise error


def open_read(path: str):
    """A seekable binary reader."""
    local = local_path(path)
    if local is not None:
        return open(local, "rb")
    store, inner = pafs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def open_write(path: str):
    """A binary writer of a new file; missing folders are made."""
    local = local_path(path)
    if local is not None:
        os.makedirs(os.path.dirname(local) or ".", exist_ok=True)
        return open(local, "wb")
    store, inner = pafs.FileSystem.from_uri(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def read_chunks(path: str, start: int = 0, length: int | None = None) -> Iterator[bytes]:
    """The bytes of ``path`` from ``start`` on, a bounded chunk at a time."""
    with open_read(path) as reader:
        reader.seek(start)
        while length is None or length > 0:
            chunk = reader.read(CHUNK if length is None else min(CHUNK, length))
            if not chunk:
                return
            if length is not None:
                length -= len(chunk)
            yield chunk


def digest(path: str, start: int = 0, length: int | None = None) -> tuple[int, str]:
    """The number of bytes and their SHA-256."""
    total, sha = 0, hashlib.sha256()
    for chunk in read_chunks(path, start, length):
        total += len(chunk)
        sha.update(chunk)
    return total, sha.hexdigest()


def copy_bytes(src: str, dst: str) -> tuple[int, str]:
    """Write the bytes of ``src`` to the new file ``dst``; return their number and SHA-256."""
    total, sha = 0, hashlib.sha256()
    with open_write(dst) as writer:
        for chunk in read_chunks(src):
            total += len(chunk)
            sha.update(chunk)
            writer.write(chunk)
    return total, sha.hexdigest()


def hidden_beside(path: str, label: str) -> str:
    """A hidden name in the folder of ``path``."""
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}.{name}.part-{label}"


def replace(part: str, dst: str) -> None:
    """Move ``part`` over ``dst``."""
    if local_path(dst) is not None:
        os.replace(local_path(part), local_path(dst))
        return
    store, inner = pafs.FileSystem.from_uri(dst)
    store.move(pafs.FileSystem.from_uri(part)[1], inner)


def _rename_new(part: str, dst: str) -> bool:
    """Rename ``part`` to ``dst`` unless that exists, in one step of the store."""
    if not dst.startswith(tuple(f"{scheme}://" for scheme in CREATE_BY_RENAME)):
        raise ValueError(f"can't create {dst} without the risk of replacing it: its store has no such operation")
    store, inner = pafs.FileSystem.from_uri(dst)
    try:
        store.move(pafs.FileSystem.from_uri(part)[1], inner)
        return True
    except OSError:
        if size_of(dst) is None:
            raise
        return False


def create_copy(src: str, dst: str, label: str) -> tuple[bool, list[str]]:
    """Copy ``src`` to ``dst`` unless that exists: whether this copy made it, and hidden files to remove.

    ``label`` names the copy.  Calls with the same label, also ones that run at the same time or
    follow one that was stopped, make one copy, and all of them report it as made.  The hidden
    files tell it from another writer's, so they are to be removed only once the outcome is stored.
    """
    part, draft = hidden_beside(dst, label), hidden_beside(dst, f"{label}-{uuid.uuid4().hex}")
    if local_path(dst) is not None:
        here, there = local_path(part), local_path(dst)
        if not os.path.exists(here):
            copy_bytes(src, draft)
            try:
                os.link(local_path(draft), here)
            except FileExistsError:
                pass
            os.unlink(local_path(draft))
        try:
            os.link(here, there)
        except FileExistsError:
            return os.path.samefile(here, there), [part]
        return True, [part]
    # A rename takes the part away, so its mark without it means that it became the target.
    mark = part + ".complete"
    if size_of(mark) is None:
        copy_bytes(src, draft)
        if _rename_new(draft, part):
            open_write(mark).close()
    if size_of(part) is None:
        return True, [mark]
    made = _rename_new(part, dst)
    return made, [mark] if made else [part, mark]


def remove(paths: list[str]) -> None:
    """Remove hidden files that :func:`create_copy` named; a task that runs again finds some gone."""
    for path in paths:
        with suppress(FileNotFoundError):
            if local_path(path) is not None:
                os.unlink(local_path(path))
            else:
                store, inner = pafs.FileSystem.from_uri(path)
                store.delete_file(inner)
