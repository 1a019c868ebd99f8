"""The search for repeated columns within a task. All numbers are made up for the tests."""

import numpy as np
import pyarrow as pa

from touchline.frames import column_pairs


def test_only_pairs_of_different_columns_that_still_agree_are_compared(monkeypatch):
    compared, isclose = [], np.isclose

    def recording(left, right, **options):
        compared.append(left.shape[1])
        return isclose(left, right, **options)

    monkeypatch.setattr(np, "isclose", recording)
    batches = [
        pa.record_batch({"cells": [row]}) for row in ([1.0, 1.0, 2.0], [3.0, 3.0, 3.0])
    ]
    (found,) = column_pairs._find_equal_column_pairs(batches, 3)
    assert compared == [3, 1]
    rows = sorted(tuple(row.values()) for row in found.to_pylist())
    assert rows == [(0, 0, 2, 1, 3), (0, 1, 2, 1, 3), (1, 1, 2, 1, 3), (2, 2, 2, 2, 3)]
