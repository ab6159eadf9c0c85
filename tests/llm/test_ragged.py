"""Test ragged array operations against nested Python lists."""

from __future__ import annotations

import numpy as np
import pytest

from leadloom.llm.ragged import RaggedArray


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.int64])
@pytest.mark.parametrize("rows", [[], [[], []], [[1, 2, 3], [], [4], [5, 6], []]])
def test_take_selects_rows_and_where_filters_values(rows, kind):
    ragged = RaggedArray.from_lengths(
        np.array(sum(rows, []), kind), list(map(len, rows))
    )
    for indices in ([], list(reversed(range(len(rows)))) * 2):
        selected = ragged.take(np.array(indices, np.int64))
        assert [row.tolist() for row in selected] == [
            rows[n] for n in indices
        ] and selected.values.dtype == kind
    assert [row.tolist() for row in ragged.where(ragged.values % 2 == 1)] == [
        [n for n in row if n % 2] for row in rows
    ]
