"""Assemble lines into CSV records whose quoted fields may contain line breaks."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A fragment is a complete record unless it `continues` an earlier fragment or is `unfinished`.
FRAGMENT_SCHEMA = "file string, block long, place long, text string, continues boolean, unfinished boolean"

_QUOTED_TEXT = r'[^"]*(?:""[^"]*)*'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*)'
_OPEN_FIELD_PATTERN = re.compile(rf'(?:{_FIELD},)*"{_QUOTED_TEXT}')
_COMPLETE_RECORD_PATTERN = re.compile(rf"(?:{_FIELD},)*{_FIELD}\r?")


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a partition's lines, in file order, into record fragments matching `FRAGMENT_SCHEMA`.

    Input rows have `file`, `block`, `text` and `opens_quoted` (whether the block starts inside a
    quoted field). In the output, `place` is the fragment's index within its block.
    """
    for _, block_batches in groupby(
        _split_batches_by_block(batches),
        lambda batch: (batch["file"][0], batch["block"][0]),
    ):
        pending, continues, place = None, False, 0
        for batch in block_batches:
            if pending is None:
                pending = batch[:0]
                continues = batch["opens_quoted"][0].as_py()
            lines = pa.concat_batches([pending, batch])
            quote_counts = pc.count_substring(lines["text"], '"').to_numpy()
            record_ends = (
                np.flatnonzero((np.cumsum(quote_counts) + continues) % 2 == 0) + 1
            )
            # Emit a record that spans an entire batch as fragments instead of buffering it in memory.
            unfinished = len(record_ends) == 0
            offsets = np.append(0, len(lines) if unfinished else record_ends)
            yield _build_fragment_batch(lines, offsets, place, continues, unfinished)
            pending = lines[offsets[-1] :]
            continues = unfinished
            place = place + len(offsets) - 1
        if len(pending):
            yield _build_fragment_batch(
                pending, np.array([0, len(pending)]), place, False, True
            )


def iter_records_permissive(
    lines: Iterator[str], quote_lines: Iterator[str]
) -> Iterator[str]:
    """Yield a file's records, treating a line with a stray or unclosed quote as its own record.

    `lines` is consumed lazily, one record at a time. Closing quotes are found by looking ahead in
    `quote_lines`, a separate iterator over only the lines that contain an unescaped quote.
    """
    quote_offset = 0
    for line in lines:
        record_lines = [line]
        quote_offset = end_offset = quote_offset + _has_unescaped_quote(line)
        if _OPEN_FIELD_PATTERN.fullmatch(line):
            quote_lines, lookahead = tee(quote_lines)
            end_offset += _count_continuation_lines(
                islice(lookahead, quote_offset, None)
            )
        while quote_offset < end_offset:
            record_lines.append(next(lines))
            quote_offset += _has_unescaped_quote(record_lines[-1])
        yield "\n".join(record_lines).removesuffix("\r")


def _has_unescaped_quote(line: str) -> bool:
    return '"' in line.replace('""', "")


def _count_continuation_lines(quote_lines: Iterable[str]) -> int:
    """Count the `quote_lines` needed to complete a record with an open field; 0 if they never do."""
    for count, line in enumerate(quote_lines, start=1):
        if not _OPEN_FIELD_PATTERN.fullmatch(f'"{line}'):
            return count if _COMPLETE_RECORD_PATTERN.fullmatch(f'"{line}') else 0
    return 0


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at file and block boundaries."""
    for batch in filter(len, batches):
        files, blocks = batch["file"], batch["block"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        offsets = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(offsets))


def _build_fragment_batch(
    lines: pa.RecordBatch,
    offsets: np.ndarray,
    place: int,
    continues: bool,
    unfinished: bool,
) -> pa.RecordBatch:
    indices = np.arange(len(offsets) - 1)
    texts = lines["text"]
    line_break = pa.scalar("\n", texts.type)
    return pa.record_batch(
        {
            "file": lines["file"][: len(indices)],
            "block": lines["block"][: len(indices)],
            "place": place + indices,
            "text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts), line_break
            ),
            "continues": (indices == 0) & continues,
            "unfinished": np.full(len(indices), unfinished),
        }
    )
