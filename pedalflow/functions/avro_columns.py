"""Decoding framed Avro messages by column: one field of all messages of an Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes past the end of the data that a read of a failed message may touch.
_MARGIN = 16
_WIDTHS = {"double": np.dtype("<f8"), "float": np.dtype("<f4")}
_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
          "string": pa.string(), "bytes": pa.binary()}


class _Messages:
    """Where each message is being read. One that fails is marked in ``ok`` and read no further."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at, end
        self.ok = np.ones(len(at), bool)

    def fail(self, rows: np.ndarray) -> None:
        self.ok &= ~rows

    def skip(self, rows: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Pass over ``count`` bytes of ``rows`` and return those that have so many left."""
        short = rows & ((count < 0) | (count > self.end - self.at))
        self.fail(short)
        rows = rows & ~short
        self.at = np.where(rows, self.at + count, self.at)
        return rows

    def varints(self, rows: np.ndarray) -> np.ndarray:
        """The next zigzag number of ``rows``; of the other messages, zero."""
        found = np.zeros(len(self.at), np.uint64)
        going = rows & self.ok
        for shift in range(0, 70, 7):
            if not going.any():
                break
            start = self.at
            going = self.skip(going, 1)
            byte = self.data[start]
            if shift == 63:  # the tenth byte has one bit left
                self.fail(going & (byte > 1))
            found |= np.where(going, (byte & 0x7F).astype(np.uint64) << np.uint64(shift), np.uint64(0))
            going = going & (byte > 0x7F)
        return (found >> np.uint64(1)).astype(np.int64) ^ -(found & np.uint64(1)).astype(np.int64)

    def slices(self, start: np.ndarray, length: np.ndarray) -> pa.Array:
        """The bytes of each message from ``start`` on, as binary values."""
        offsets = np.concatenate([[0], np.cumsum(length)])
        taken = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])
        return pa.Array.from_buffers(pa.large_binary(), len(start), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[taken])])


def _is_text(value: bytes) -> bool:
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _texts(messages: _Messages, values: pa.Array) -> pa.Array:
    """``values`` as text; messages with other bytes fail."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:  # rare: look for the broken ones
        good = np.array([_is_text(v) for v in values.to_pylist()], bool)
        messages.fail(~good)
        return pc.if_else(pa.array(good), values, pa.scalar(b"", values.type)).cast(pa.string())


def _read_field(messages: _Messages, field) -> pa.Array:
    """The next field of every message."""
    rows = messages.ok.copy()
    if field.nullable:
        branch = messages.varints(rows)
        rows &= messages.ok
        messages.fail(rows & (branch != field.null_branch) & (branch != field.value_branch))
        rows &= branch == field.value_branch
    if field.type == "null":
        return pa.nulls(len(rows), pa.string())
    if field.type in ("int", "long"):
        found = messages.varints(rows)
        if field.type == "int":
            messages.fail(rows & (found != found.astype(np.int32)))
            found = found.astype(np.int32)
    elif field.type in ("string", "bytes"):
        length = messages.varints(rows)
        start = messages.at
        whole = messages.skip(rows & messages.ok, length)
        found = messages.slices(start, np.where(whole, length, 0))
        found = _texts(messages, found) if field.type == "string" else found.cast(pa.binary())
    elif field.type == "boolean":
        found = messages.data[messages.at]
        messages.fail(messages.skip(rows, 1) & (found > 1))
        found = found == 1
    else:
        kind, start = _WIDTHS[field.type], messages.at
        messages.skip(rows, kind.itemsize)
        found = messages.data[start[:, None] + np.arange(kind.itemsize)].view(kind)[:, 0]
    found = found if isinstance(found, pa.Array) else pa.array(found, _ARROW[field.type])
    return pc.if_else(pa.array(rows & messages.ok), found, pa.scalar(None, found.type))


def _convert(values: pa.Array, target: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """``values`` as ``target``, and which of them have no such form."""
    if pa.types.is_string(values.type) and pa.types.is_integer(target):
        number = pc.match_substring_regex(values, r"^[+-]?[0-9]{1,18}$")
        wide = pc.if_else(number, pc.replace_substring_regex(values, r"^\+", ""), None).cast(pa.int64())
        most = 2 ** (target.bit_width - 1)
        fits = pc.and_(pc.greater_equal(wide, -most), pc.less_equal(wide, most - 1))
        found = pc.if_else(fits, wide, None).cast(target)
    else:
        found = values.cast(target)
    return found, np.asarray(pc.and_(values.is_valid(), found.is_null()))


def _fine(error: np.ndarray) -> np.ndarray:
    return np.equal(error, None).astype(bool)


def _decode_body(data, at, end, fields, targets) -> tuple[list[pa.Array], np.ndarray]:
    """The target columns of messages with the same schema, and each one's error or None."""
    messages = _Messages(data, at, end)
    found = {field.name: _read_field(messages, field) for field in fields}
    error = np.where(messages.ok, None, "bad_body").astype(object)
    error[messages.ok & (messages.at != end)] = "trailing_bytes"
    columns = []
    for name, target in targets.items():
        values, misfit = _convert(found[name], target) if name in found else (pa.nulls(len(at), target), False)
        error[_fine(error) & misfit] = "bad_value"
        columns.append(values)
    good = pa.array(_fine(error))
    return [pc.if_else(good, column, pa.scalar(None, column.type)) for column in columns], error


def decode_columns(values: pa.Array, schemas: dict[int, list], targets: dict[str, pa.DataType]) -> list[pa.Array]:
    """Columns schema_id, those of ``targets`` and error for the framed messages in ``values``."""
    values = values.cast(pa.large_binary())
    count = len(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + count + 1] if count else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    data = np.concatenate([data[:offsets[-1]], np.zeros(_MARGIN, np.uint8)])
    start, end = offsets[:-1], offsets[1:]

    error = np.full(count, None, object)
    framed = (end - start >= 5) & (data[start] == 0)
    error[~framed] = "bad_frame"
    error[np.asarray(values.is_null())] = "null_message"
    ids = data[np.minimum(start, offsets[-1])[:, None] + np.arange(1, 5)].reshape(-1, 4).copy().view(">i4")[:, 0].astype(np.int32)
    framed = _fine(error)
    known = np.isin(ids, list(schemas))
    error[framed & ~known] = "unknown_schema"

    order, parts = [np.flatnonzero(~(framed & known))], []
    parts.append([pa.nulls(len(order[0]), target) for target in targets.values()])
    for schema_id in np.unique(ids[framed & known]):
        rows = np.flatnonzero(framed & known & (ids == schema_id))
        columns, error[rows] = _decode_body(data, start[rows] + 5, end[rows], schemas[int(schema_id)], targets)
        order.append(rows)
        parts.append(columns)
    back = pa.array(np.argsort(np.concatenate(order)))
    columns = [pa.concat_arrays(pieces).take(back) for pieces in zip(*parts)]
    return [pa.array(ids, pa.int32(), mask=~framed), *columns, pa.array(error, pa.string())]
