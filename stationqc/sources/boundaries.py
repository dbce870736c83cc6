"""Find record boundaries in a byte range of a file without reading the preceding data.

In a logger file every line terminator starts a record. In a CSV file it does so only outside quotes, and the quote
state cannot be determined from the range alone. The scan therefore returns offsets for all four combinations of
whether a quoted field was opened before the range and whether the first quote after the range closes one.
"""

from __future__ import annotations

import codecs
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_SEARCH_BYTES = 1 << 16


class RangeScan(NamedTuple):
    """The result of scanning one byte range in isolation.

    Attributes:
        starts: File offsets of the range's records, indexed by ``2 * opened_before + closed_after``.
        closes: Whether the first unpaired quote can close a field; ``None`` if there is none.
        leaves_open: Whether the range ends inside a quoted field, indexed by ``opened_before``.
    """

    starts: list[np.ndarray]
    closes: bool | None = None
    leaves_open: tuple[bool, bool] = (False, False)


def scan_utf16_lines(
    file: pa.NativeFile, start: int, stop: int, size: int
) -> RangeScan:
    """Find line starts in ``[start, stop)`` within the first ``size`` bytes of a file. ``start`` must be even."""
    dtype = ">u2" if file.read_at(2, 0) == codecs.BOM_UTF16_BE else "<u2"
    read_offset = max(start - 2, 0)
    data = file.read_at(min(stop, size) - 1 - read_offset, read_offset)
    starts = (
        read_offset
        + 2
        + 2 * np.flatnonzero(np.frombuffer(data, dtype, len(data) // 2) == _LF)
    )
    return RangeScan([starts if start else np.append(0, starts)] * 4)


def _find_next_line_start(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the first offset at or after ``start`` that follows a line feed, or ``stop`` if there is none."""
    for read_offset in range(start - 1, stop, _SEARCH_BYTES):
        if (
            newline_index := file.read_at(
                min(_SEARCH_BYTES, stop - read_offset), read_offset
            ).find(b"\n")
        ) >= 0:
            return read_offset + newline_index + 1
    return stop


def _is_line_end(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (data[offsets] == _LF) | (data[offsets] == _CR) & (data[offsets + 1] == _LF)


def _compute_quote_states(
    opened_before: bool, can_open: np.ndarray, can_close: np.ndarray
) -> np.ndarray:
    """Return whether a quoted field is open before the first quote and after each quote.

    A quote that could both open and close a field toggles the state. Any other quote resets it regardless of the
    previous state, so parity is counted only from the last reset and a stray quote cannot corrupt later records.
    """
    toggles = np.append(False, can_open & can_close)
    reset_states = np.append(opened_before, can_open)
    toggle_count = np.cumsum(toggles)
    last_reset = np.maximum.accumulate(np.arange(len(toggles)) * ~toggles)
    return (reset_states[last_reset] + toggle_count - toggle_count[last_reset]) % 2 == 1


def scan_csv_records(
    file: pa.NativeFile, start: int, stop: int, size: int
) -> RangeScan:
    """Find CSV record starts in ``[start, stop)`` within the first ``size`` bytes of a file.

    Doubled quotes do not affect the quote state. An unpaired quote at the start of a field opens it, provided that
    the next unpaired quote is at the end of a field. Empty lines are skipped.
    """
    stop = min(stop, size)
    has_bom = file.read_at(3, 0) == codecs.BOM_UTF8
    scan_start = _find_next_line_start(file, start, stop) if start else 3 * has_bom
    scan_end = (
        _find_next_line_start(file, max(stop, scan_start), size)
        if scan_start < stop or not start
        else scan_start
    )
    data = np.frombuffer(
        b"\n" + file.read_at(scan_end - scan_start, scan_start) + b",,", np.uint8
    )

    quote_runs = (np.flatnonzero(np.diff(data == _QUOTE)) + 1).reshape(-1, 2)
    quote_starts, quote_ends = quote_runs[
        (quote_runs[:, 1] - quote_runs[:, 0]) % 2 == 1
    ].T
    can_open = (data[quote_starts - 1] == _COMMA) | (data[quote_starts - 1] == _LF)
    can_close = (data[quote_ends] == _COMMA) | _is_line_end(data, quote_ends)
    line_starts = np.flatnonzero(data[: scan_end - scan_start] == _LF) + 1
    line_starts = line_starts[~_is_line_end(data, line_starts)]
    quotes_before = np.searchsorted(quote_starts, line_starts)

    states = [
        _compute_quote_states(opened_before, can_open, can_close)
        for opened_before in (False, True)
    ]
    quote_masks = (
        state & np.append(can_close, closed_after)
        for state in states
        for closed_after in (False, True)
    )
    return RangeScan(
        [
            scan_start - 1 + line_starts[~in_quotes[quotes_before]]
            for in_quotes in quote_masks
        ],
        bool(can_close[0]) if len(quote_starts) else None,
        (bool(states[0][-1]), bool(states[1][-1])),
    )
