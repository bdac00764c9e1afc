"""Steps on shapes work on a bounded number of bytes at once."""

import numpy as np
import pandas as pd
from tessera.operators import batches


def test_rows_are_kept_in_order_within_the_limit():
    sizes = [5, 0, 30, 4, 4, 4, 7]
    pdf = pd.DataFrame({"id": range(7), "shape": [bytes(n) if n else None for n in sizes]})
    got = list(batches.by_size([pdf, pdf.iloc[:0]], limit=12))
    assert [g["id"].tolist() for g in got] == [[0, 1], [2], [3, 4, 5], [6]]
