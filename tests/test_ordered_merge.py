"""How the ordered merge reads its rows."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest

from bulkmerge.operators.fold import _python_values


@pytest.mark.parametrize("values, kind", [
    ([1, None, 3, 2**62 + 1, None], pa.int64()),
    (["a", None, "", "é", "b"], pa.string()),
    ([True, None, False, None, True], pa.bool_()),
    ([Decimal("1.5"), None, Decimal("4.0"), None, Decimal("2.0")], pa.decimal128(2, 1)),
    ([["a", None], None, [], ["b"], ["", "c"]], pa.list_(pa.string())),
    ([None, None, None, None, None], pa.list_(pa.string())),
])
def test_columns_become_the_values_they_hold(values, kind):
    column = pa.array(values, kind)
    for start in range(len(values)):
        for end in range(start, len(values) + 1):
            assert _python_values(column.slice(start, end - start)) == values[start:end]
