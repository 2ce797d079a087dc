"""Fill-in-the-middle training texts: cut a text in three and put its middle last."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
# Bytes that are moved at a time, so that a huge text needs little memory.
BLOCK = 1 << 20


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text starts (and the last one ends)."""
    raw = texts.cast(pa.binary())
    starts = np.append(0, np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False), dtype=np.int64))
    return np.frombuffer(b"".join(raw.to_pylist()), np.uint8), starts


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _code_point_bytes(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The bytes where the code points of the given numbers start; ``wanted`` ascends."""
    found, seen = np.full(len(wanted), len(data)), 0
    for first in range(0, len(data), BLOCK):
        at = np.flatnonzero(data[first : first + BLOCK] & 0xC0 != 0x80)
        a, b = np.searchsorted(wanted, [seen, seen + len(at)])
        found[a:b] = first + at[wanted[a:b] - seen]
        seen += len(at)
    return found


def _displacements(starts: np.ndarray, targets: np.ndarray, size: int):
    """For blocks of ``size`` bytes: their first and last byte, and where each of their bytes goes.

    The parts that begin at ``starts``, in order, go to ``targets``.  Where a
    part begins, a difference array holds the change of the shift; its
    cumulative sum is the shift of every byte.
    """
    changes, shift = np.diff(targets - starts, prepend=0), 0
    for first in range(0, size, BLOCK):
        last = min(first + BLOCK, size)
        a, b = np.searchsorted(starts, [first, last])
        steps = np.zeros(last - first, np.int64)
        np.add.at(steps, starts[a:b] - first, changes[a:b])
        steps[0] += shift
        shifts = np.cumsum(steps)
        shift = shifts[-1]
        yield first, last, np.arange(first, last) + shifts


def _targets(form: np.ndarray, base: np.ndarray, sizes: np.ndarray, marks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix of each text start in its output, and where the three marks do.

    ``sizes`` has the bytes of prefix, middle and suffix; ``base`` is where the output starts.
    """
    p, s, m = (np.where(form == PLAIN, 0, len(x)) for x in marks)
    prefix, middle, suffix = sizes.T
    suffix_first = form == SUFFIX_FIRST
    first = base + np.where(suffix_first, s, p)
    second = first + np.where(suffix_first, suffix + p, prefix + s)
    prefix_at, suffix_at = np.where(suffix_first, second, first), np.where(suffix_first, first, second)
    last = second + np.where(suffix_first, prefix, suffix) + m
    # A plain text is one prefix; its empty middle and suffix go nowhere.
    return np.stack([prefix_at, last, suffix_at], 1), np.stack([prefix_at - p, suffix_at - s, last - m], 1)


def arrange(texts: pa.Array, form: np.ndarray, cuts: np.ndarray, marks: Sequence[bytes]) -> pa.Array:
    """Put the parts of each text into the order of its ``form``, each behind its mark.

    ``cuts`` has two ascending code points for each text, where its middle
    starts and ends.  Plain texts stay as they are.
    """
    data, starts = _laid_out(texts)
    chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.where((form == PLAIN)[:, None], chars[:, None], np.minimum(cuts, chars[:, None]))
    inner = _code_point_bytes(data, (cuts + (np.cumsum(chars) - chars)[:, None]).ravel()).reshape(-1, 2)
    bounds = np.column_stack([starts[:-1], inner, starts[1:]])
    sizes = np.diff(bounds, axis=1)
    ends = np.append(0, np.cumsum(sizes.sum(axis=1) + np.where(form == PLAIN, 0, sum(map(len, marks)))))
    targets, mark_at = _targets(form, ends[:-1], sizes, marks)
    out = np.empty(ends[-1], np.uint8)
    for first, last, to in _displacements(bounds[:, :3].ravel(), targets.ravel(), len(data)):
        out[to] = data[first:last]
    for at, mark in zip(mark_at[form != PLAIN].T, marks):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    return _texts(out, ends)


def rejoin(outputs: pa.Array, form: np.ndarray, marks: Sequence[bytes]) -> pa.Array:
    """The texts that :func:`arrange` was given, from its output and their ``form`` alone."""
    data, starts = _laid_out(outputs)
    raw, cut = data.tobytes(), form != PLAIN
    at = np.tile(starts[:-1, None], 3)
    for i, mark in enumerate(marks):
        found = np.array([x.start() for x in re.finditer(re.escape(mark), raw)], np.int64)
        row = np.searchsorted(starts, found, side="right") - 1
        inside = cut[row] & (found + len(mark) <= starts[row + 1])
        at[row[inside], i] = found[inside]
    p, s, m = (np.where(cut, len(x), 0) for x in marks)
    # Each part reaches to the next mark or the end.
    prefix = np.where(cut, np.where(form == SUFFIX_FIRST, at[:, 2], at[:, 1]) - at[:, 0] - p, np.diff(starts))
    suffix = np.where(cut, np.where(form == SUFFIX_FIRST, at[:, 0], at[:, 2]) - at[:, 1] - s, 0)
    middle = np.where(cut, starts[1:] - at[:, 2] - m, 0)
    sizes = np.stack([prefix, middle, suffix], 1)
    ends = np.append(0, np.cumsum(sizes.sum(axis=1)))
    begins = ends[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    sources = np.stack([at[:, 0] + p, at[:, 2] + m, at[:, 1] + s], 1)
    out = np.empty(ends[-1], np.uint8)
    for first, last, origin in _displacements(begins.ravel(), sources.ravel(), len(out)):
        out[first:last] = data[origin]
    return _texts(out, ends)


def _checked(marks: Sequence[str]) -> list[bytes]:
    """The marks as bytes; an error unless they can be told apart wherever they stand."""
    first = marks[0][:1]
    apart = all(x[:1] == first and x.count(first) == 1 for x in marks)
    if len(marks) != 3 or not first or not apart or any(a != b and b.startswith(a) for a in marks for b in marks) or len(set(marks)) < 3:
        raise ValueError("three different marks must begin with one character that they hold nowhere else, and none may begin another")
    return [x.encode() for x in marks]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, marks: Sequence[str] = MARKS) -> DataFrame:
    """Cut every whole text at two random places and move its middle to the end.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (code points),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  Form ``psm``
    is prefix, suffix, middle, each behind its mark; ``spm`` has the suffix
    first, in ``suffix_first_percent`` of the cut texts.  The text stays
    ``plain``, with null lengths, if it is null (then empty), empty or already
    holds a mark, and in ``plain_percent`` of all other cases.

    The draws come from a hash of ``seed`` and ``doc_id``, so they are the same
    in every run; rows without an id share one draw.  Rows that agree in id and
    text have equal outputs.  Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    raw_marks = _checked(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest"))
    rows = rows.withColumn("n", F.length("text").cast("long"))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    form = F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= 100 - plain_percent), PLAIN).when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    one, other = (x % (F.col("n") + 1) for x in draw[:2])

    @F.arrow_udf("string")
    def arranged(texts: pa.Array, forms: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        cuts = np.stack([x.to_numpy(zero_copy_only=False) for x in (first, last)], 1)
        return arrange(texts, np.array(forms.to_pylist(), object), cuts, raw_marks)

    rows = rows.select("doc_id", "n", "text", form.alias("form"), F.least(one, other).alias("_first"), F.greatest(one, other).alias("_last"))
    cut = F.col("form") != PLAIN
    return rows.select(
        "doc_id", "n", "form", F.when(cut, F.col("_first")).alias("prefix_chars"), F.when(cut, F.col("_last") - F.col("_first")).alias("middle_chars"),
        arranged("text", "form", "_first", "_last").alias("output"),
    )


def original_text(output: Column | str, form: Column | str, marks: Sequence[str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` cut, from its ``output`` and ``form``."""
    raw_marks = _checked(marks)

    @F.arrow_udf("string")
    def rejoined(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return rejoin(outputs, np.array(forms.to_pylist(), object), raw_marks)

    return rejoined(output, form)
