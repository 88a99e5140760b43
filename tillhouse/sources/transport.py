"""Transports for the sales feed. Runs on executors and imports nothing else from the package.

A transport takes a URL and a timeout and returns the status code and an iterator of body blocks.
"""

import re
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import urlopen

import numpy as np
from pyarrow import fs

Transport = Callable[[str, float], tuple[int, Iterator[bytes]]]

BLOCK_BYTES = 1 << 20
MAX_RECORD_BYTES = 64 << 20

_NESTING = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8)
_OBJECT_LINES = re.compile(rb"(?: *+\{.*\} *+\n)*+")
_BREAKS_AS_SPACES = bytes.maketrans(b"\t\r\n", b"   ")


class FeedError(RuntimeError):
    """Raised when the feed rejects a request, times out or returns an incomplete response."""


def http_transport(url: str, timeout: float) -> tuple[int, Iterator[bytes]]:
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        return error.code, iter(())
    return response.status, _read_blocks(response)


def folder_transport(url: str, timeout: float) -> tuple[int, Iterator[bytes]]:
    """Answer ``<folder>/sales?date=D`` from the JSON Lines files in ``<folder>/sales/date=D``."""
    resource, _, query = url.rpartition("?")
    filesystem, folder = fs.FileSystem.from_uri(resource)
    if not filesystem.get_file_info(f"{folder}/_SUCCESS").is_file:
        return HTTPStatus.SERVICE_UNAVAILABLE, iter(())
    entries = filesystem.get_file_info(
        fs.FileSelector(f"{folder}/{query}", allow_not_found=True)
    )
    part_paths = sorted(
        entry.path for entry in entries if entry.base_name.startswith("part-")
    )

    def stream_body() -> Iterator[bytes]:
        pending_block = b"["
        for part_path in part_paths:
            for block in _read_blocks(filesystem.open_input_stream(part_path)):
                yield pending_block
                pending_block = block.replace(b"\n", b",")
        yield pending_block.removesuffix(b",") + b"]"

    return HTTPStatus.OK, stream_body()


def _read_blocks(stream) -> Iterator[bytes]:
    with stream:
        yield from iter(partial(stream.read, BLOCK_BYTES), b"")


def request(
    transport: Transport, url: str, timeout: float, deadline: float | None = None
) -> Iterator[bytes]:
    """Send a request and yield the body blocks of a successful response.

    Each wait is limited to ``timeout`` seconds. If set, ``deadline`` limits the total wait time,
    excluding the time the caller spends processing blocks.
    """
    pool, remaining = ThreadPoolExecutor(max_workers=1), (
        float("inf") if deadline is None else deadline
    )

    def call_with_timeout(func: Callable, *args):
        nonlocal remaining
        effective_timeout, start = min(timeout, remaining), time.monotonic()
        try:
            return pool.submit(func, *args).result(max(effective_timeout, 0))
        except TimeoutError as error:
            if effective_timeout < timeout:
                raise FeedError(
                    f"{url} did not finish within {deadline} seconds"
                ) from error
            raise FeedError(f"{url} did not answer within {timeout} seconds") from error
        finally:
            remaining -= time.monotonic() - start

    try:
        status, blocks = call_with_timeout(transport, url, timeout)
        if status != HTTPStatus.OK:
            raise FeedError(f"{url} answered with status {status}")
        yield from iter(lambda: call_with_timeout(next, blocks, None), None)
    finally:
        pool.shutdown(wait=False)


def as_json_lines(
    blocks: Iterator[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[bytes]:
    """Convert a streamed JSON array of objects to JSON Lines blocks without parsing the objects.

    Only the commas between objects and the whitespace around values change. Memory use is about
    one block, or one record if that is larger.
    """
    buffer = b""
    scanned_bytes = 0
    array_started = False
    is_empty = True
    for block in blocks:
        buffer += block
        if not array_started and (buffer := buffer.lstrip()):
            _check_json_array(buffer.startswith(b"["), buffer)
            buffer, array_started = buffer[1:], True
        # Rescan a long record only once the buffer has doubled or reached the size limit.
        if len(buffer) >= min(2 * scanned_bytes, max_record_bytes):
            lines, buffer = _split_complete_records(buffer)
            if (scanned_bytes := len(buffer)) > max_record_bytes:
                raise FeedError(
                    f"a record is longer than the limit of {max_record_bytes} bytes"
                )
            if lines:
                is_empty = False
                yield lines
    _check_json_array(buffer.rstrip().endswith(b"]"), buffer)
    if (buffer := buffer.rstrip()[:-1].strip()) or not is_empty:
        lines, buffer = _split_complete_records(buffer + b",")
        _check_json_array(not buffer, buffer)
        yield lines


def _split_complete_records(text: bytes) -> tuple[bytes, bytes]:
    """Return the comma-terminated records as JSON Lines, along with the remaining bytes."""
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    in_string = np.logical_xor.accumulate(masked_bytes == ord('"'))
    depths = np.cumsum(_NESTING.take(masked_bytes) * ~in_string, dtype=np.int32)
    comma_indices = np.flatnonzero(
        (masked_bytes == ord(",")) & ~in_string & (depths == 0)
    )
    end = comma_indices.max(initial=-1) + 1
    lines = bytearray(text[:end].translate(_BREAKS_AS_SPACES))
    np.frombuffer(lines, np.uint8)[comma_indices] = ord("\n")
    _check_json_array(
        _OBJECT_LINES.fullmatch(lines)
        and not (in_string & (masked_bytes < ord(" "))).any(),
        text,
    )
    return bytes(lines), text[end:]


def _check_json_array(condition: object, context: bytes) -> None:
    if not condition:
        raise FeedError(
            f"the answer is not a complete JSON array of objects near {context[:60]!r}"
        )
