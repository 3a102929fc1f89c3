"""Fill-in-the-middle: move the middle lines of texts to their end, and back again.

A text is cut at two line ends into prefix, middle and suffix. The output names each part by
a marker, so that a model learns to write the middle from what stands around it.

Texts are moved as one run of bytes per Arrow batch. Each part of a text is moved by one
distance, so the distances of all bytes are the running sum of a few differences, and one
scatter puts every byte in its place. Restoring gathers the bytes by the same rule. All steps
work through the batch in pieces of :data:`PIECE` bytes, so a very long text needs little more
memory than itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The markers in the order in which each form writes its parts.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
MARKER_BYTES = 3
PIECE = 1 << 20


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(data), PIECE):
        yield at, data[at : at + PIECE]


def _counts(data: np.ndarray, test: Callable[[np.ndarray], np.ndarray], places: np.ndarray) -> np.ndarray:
    """How many bytes before each of the ascending ``places`` pass ``test``."""
    counts, seen = np.zeros(len(places), np.int64), 0
    for at, piece in _pieces(data):
        running = np.cumsum(test(piece), dtype=np.int64)
        low, high = np.searchsorted(places, (at + 1, at + len(piece) + 1))
        counts[low:high] = seen + running[places[low:high] - at - 1]
        seen += int(running[-1])
    return counts


def _is_line_feed(piece: np.ndarray) -> np.ndarray:
    return piece == ord("\n")


def _starts_character(piece: np.ndarray) -> np.ndarray:
    return piece & 0xC0 != 0x80


def _after_line_feeds(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Places right after the line feeds of these ascending numbers, counted from 1 (0: the start)."""
    places, seen = np.zeros(len(numbers), np.int64), 0
    for at, piece in _pieces(data):
        found = np.flatnonzero(_is_line_feed(piece))
        low, high = np.searchsorted(numbers, (seen + 1, seen + len(found) + 1))
        places[low:high] = at + 1 + found[numbers[low:high] - seen - 1]
        seen += len(found)
    return places


def _sources_and_targets(starts: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For every run of ``size`` bytes, where each byte goes.

    A part begins at each of the ascending ``starts`` and moves by its distance; of parts
    that start at one place, all but the last are empty.
    """
    steps = np.diff(distances, prepend=0)
    distance = 0
    for at in range(0, size, PIECE):
        end = min(at + PIECE, size)
        low, high = np.searchsorted(starts, (at, end))
        moves = np.zeros(end - at, np.int64)
        np.add.at(moves, starts[low:high] - at, steps[low:high])
        moves[0] += distance
        np.cumsum(moves, out=moves)
        distance = int(moves[-1])
        moves += np.arange(at, end)
        yield slice(at, end), moves


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _texts_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    parts = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, parts)


def _layout(form: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's prefix, middle and suffix stand in its output, and where its markers do.

    ``sizes`` holds the bytes of the three parts. Markers are in the order of writing.
    """
    prefix, middle, suffix = sizes.T
    first = np.where(form == "psm", prefix, suffix)
    markers = starts[:, None] + np.stack([np.zeros_like(first), first + MARKER_BYTES, prefix + suffix + 2 * MARKER_BYTES], axis=1)
    after = markers + MARKER_BYTES
    spm = form == "spm"
    parts = np.stack([np.where(spm, after[:, 1], after[:, 0]), after[:, 2], np.where(spm, after[:, 0], after[:, 1])], axis=1)
    plain = ~np.isin(form, list(ORDERS))
    parts[plain] = starts[plain, None] + np.cumsum(sizes[plain], axis=1) - sizes[plain]
    return parts, markers


def rearrange(texts: pa.Array, forms: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Outputs of texts, their numbers of lines, and the characters of prefix and middle.

    The prefix ends after the smaller of ``first`` and ``second`` modulo the number of lines
    plus one, and the middle after the larger. Forms other than those of :data:`ORDERS` leave
    a text as it is.
    """
    data, bounds = _bytes_of(texts)
    begin, end = bounds[:-1], bounds[1:]
    feeds = _counts(data, _is_line_feed, bounds)
    whole = np.diff(feeds)
    unfinished = end > begin
    unfinished[unfinished] = data[end[unfinished] - 1] != ord("\n")
    lines = whole + unfinished
    chosen = np.sort(np.stack([first % (lines + 1), second % (lines + 1)], axis=1), axis=1)
    cuts = _after_line_feeds(data, (feeds[:-1, None] + np.minimum(chosen, whole[:, None])).ravel()).reshape(-1, 2)
    cuts = np.where(chosen == 0, begin[:, None], np.where(chosen == lines[:, None], end[:, None], cuts))
    places = np.column_stack([begin, cuts, end])

    marked = np.isin(forms, list(ORDERS))
    sizes = np.diff(places, axis=1)
    out_bounds = np.concatenate([[0], np.cumsum(end - begin + 3 * MARKER_BYTES * marked)])
    parts, markers = _layout(forms, sizes, out_bounds[:-1])
    out = np.empty(out_bounds[-1], np.uint8)
    for read, targets in _sources_and_targets(places[:, :3].ravel(), (parts - places[:, :3]).ravel(), len(data)):
        out[targets] = data[read]
    for form, order in ORDERS.items():
        for place, marker in zip(markers[forms == form].T, order):
            out[place[:, None] + np.arange(MARKER_BYTES)] = np.frombuffer(marker.encode(), np.uint8)
    characters = np.diff(_counts(data, _starts_character, places.ravel()).reshape(-1, 4), axis=1)
    return _texts_of(out, out_bounds), lines, characters


def _marker_places(data: np.ndarray) -> np.ndarray:
    """Where any marker starts, also across the ends of texts."""
    found = []
    for at, _ in _pieces(data):
        piece = data[at : at + PIECE + MARKER_BYTES - 1]
        letters = np.isin(piece[1:-1], np.frombuffer(b"PSM", np.uint8))
        found.append(at + np.flatnonzero((piece[:-2] == ord("<")) & letters & (piece[2:] == ord(">"))))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def put_back(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` made these outputs from, read from markers and forms alone."""
    data, bounds = _bytes_of(outputs)
    marked = np.isin(forms, list(ORDERS))
    places = _marker_places(data)
    row = np.searchsorted(bounds, places, side="right") - 1
    markers = places[marked[row] & (places + MARKER_BYTES <= bounds[row + 1])].reshape(-1, 3)

    sizes = np.column_stack([np.diff(bounds), *np.zeros((2, len(forms)), np.int64)])
    first, second = np.diff(markers, axis=1).T - MARKER_BYTES
    spm = forms[marked] == "spm"
    middle = bounds[1:][marked] - markers[:, 2] - MARKER_BYTES
    sizes[marked] = np.column_stack([np.where(spm, second, first), middle, np.where(spm, first, second)])
    parts, _ = _layout(forms, sizes, bounds[:-1])
    text_bounds = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts = text_bounds[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    text = np.empty(text_bounds[-1], np.uint8)
    for write, sources in _sources_and_targets(starts.ravel(), (parts - starts).ravel(), len(text)):
        text[write] = data[sources]
    return _texts_of(text, text_bounds)


def _drawn(doc_id: Column, seed: int, number: int) -> Column:
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 8 * number + 1, 8)
    return F.conv(digits, 16, 10).cast("long")


def fill_in_middle(doc_id: Column, text: Column, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> Column:
    """Each text with its middle lines last, as ``output``, and how it was made.

    Cuts and forms depend on the id and the seed only, so a rerun makes the same. Of the
    texts, ``percent`` in a hundred are rearranged; of these, ``spm_percent`` put the suffix
    first (``spm``), the others the prefix (``psm``). Returns ``output``, ``form``, ``n``
    (lines), and the characters of prefix and middle.

    Texts that are empty or hold a marker stay ``plain``, with null for both counts. Null
    texts count as empty, and null ids as one id. Rows that repeat an id are cut by the same draws.
    """
    text = F.coalesce(text, F.lit(""))
    holds_marker = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | holds_marker | (_drawn(doc_id, seed, 2) % 100 >= percent), "plain")
        .when(_drawn(doc_id, seed, 3) % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    @F.arrow_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def rearranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        names = forms.to_numpy(zero_copy_only=False)
        outputs, lines, characters = rearrange(texts, names, first.to_numpy(), second.to_numpy())
        plain = names == "plain"
        counts = [pa.array(characters[:, k], mask=plain) for k in (0, 1)]
        columns = [outputs.cast(pa.string()), forms, pa.array(lines), *counts]
        return pa.StructArray.from_arrays(columns, ["output", "form", "n", "prefix_chars", "middle_chars"])

    return rearranged(text, form, _drawn(doc_id, seed, 0), _drawn(doc_id, seed, 1))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an output of a form from."""

    @F.arrow_udf("string")
    def text_of(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return put_back(outputs, forms.to_numpy(zero_copy_only=False)).cast(pa.string())

    return text_of(output, form)
