"""Arrow batches inside tasks: bounded slices, and whole groups out of sorted rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``column``; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """From rows sorted by the integer column ``key``: batches in which no group is cut.

    A group is held in memory whole, so the caller bounds group sizes first
    (see :func:`skyrank.llm.cells.bounded_cells`).
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield _joined(rest)
            rest = []
        changes = np.flatnonzero(keys != keys[-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield _joined([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield _joined(rest)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One batch with all rows; byte strings get 64-bit offsets, since a group may have more than 2 GiB of them."""
    if len(parts) == 1:
        return parts[0]
    wide = {pa.binary(): pa.large_binary(), pa.string(): pa.large_string()}
    schema = pa.schema([f.with_type(wide.get(f.type, f.type)) for f in parts[0].schema])
    whole = pa.Table.from_batches(parts).cast(schema).combine_chunks().to_batches()
    if len(whole) != 1:
        raise ValueError(f"a group of {sum(p.num_rows for p in parts)} rows does not fit one batch")
    return whole[0]
